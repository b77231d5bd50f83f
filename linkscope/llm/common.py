"""Helpers shared by the training-data operators."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.session import scratch_dir
from linkscope.sources import raw

#: Documents a task handles at a time, so that its memory does not follow the size of Spark's Arrow batches.
SLICE_ROWS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A staged table. Python workers on this machine will find this package even if it is not installed."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return raw.read_table(spark, data_dir, name)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new table in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor repeats none of the earlier
    work, and a result that several steps use is computed once.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Spark hands Python SLICE_ROWS rows at a time: larger batches of long texts fill memory on both sides."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(SLICE_ROWS, int(before)) if int(before) > 0 else SLICE_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterator[pd.DataFrame], rows: int = SLICE_ROWS) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def hash_fraction(column: str, seed: int) -> Column:
    """A repeatable pseudo-random number in [0, 1) for each value of a column."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def crc_remainder(column: str, modulus: int) -> Column:
    """crc32 of the value written as text, modulo `modulus`; 0 for null."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(modulus)), F.lit(0))


def bounded_sample(df: DataFrame, strata: str, id_column: str, rows_per_stratum: int, seed: int) -> DataFrame:
    """About `rows_per_stratum` rows of each value of `strata` (all, if fewer), picked by a hash of the id.

    Adds `sample_weight`, the number of rows that each sampled row stands for. The number of strata must be small:
    one count for each is collected.
    """
    counts = {r[0]: r[1] for r in df.groupBy(strata).count().collect() if r[0] is not None}
    if not counts:
        return df.where(F.lit(False)).withColumn("sample_weight", F.lit(1.0))
    share = F.lit(1.0)
    for value, count in counts.items():
        share = F.when(F.col(strata) == F.lit(value), F.lit(min(1.0, rows_per_stratum / count))).otherwise(share)
    return df.withColumn("sample_weight", 1.0 / share).where(hash_fraction(id_column, seed) < 1.0 / F.col("sample_weight"))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit integers with the splitmix64 finalizer."""
    with np.errstate(over="ignore"):
        z = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
