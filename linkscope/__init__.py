"""linkscope: wiki page, link and category analytics on Spark.

The library reads wiki SQL dumps or staged raw tables, builds the curated page-by-category and link tables, ranks
categories by size, finds the most outdated page of a category, and answers ad-hoc SQL over all of them. Every
operator takes and returns DataFrames so that Catalyst plans the whole job.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming", "jobs"]
