"""Operators that turn a raw document table into training data for language models.

Each module holds one operator as a function from DataFrames to a DataFrame; `queries` applies them to a folder of
staged tables.
"""
