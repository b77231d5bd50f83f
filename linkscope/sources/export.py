"""Result sinks: JSON Lines with nulls kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, NULL written as null. Binary comes out as base64."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` as JSON Lines files under a new `path` and return the written lines, one `json` row each."""
    to_json_lines(df).write.mode("errorifexists").text(path)
    return spark.read.text(path).withColumnRenamed("value", "json")
