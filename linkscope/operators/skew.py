"""Joins that stay balanced when a few keys hold a large share of the rows.

A link table can send a third of its rows to one target page. A plain shuffle join would put all of them into one
task, so the hot keys are found first and joined by broadcast; only the rest goes through the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.session import shuffle_partitions


def heavy_keys(df: DataFrame, keys: list[str], max_keys: int | None = None, total: int | None = None) -> DataFrame:
    """Keys holding at least 1/`max_keys` of `df`'s rows; by counting, at most `max_keys` of them.

    The default cap is four per shuffle partition, so any key larger than a quarter of an average partition is hot.
    `total` may pass the row count of `df` when it is already known.
    """
    max_keys = max_keys or 4 * shuffle_partitions(df.sparkSession)
    total = df.count() if total is None else total
    threshold = max(1, math.ceil(total / max_keys))
    return df.groupBy(*keys).count().where(F.col("count") >= threshold).select(*keys)


def split_hot_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "left", hot: DataFrame | None = None
) -> DataFrame:
    """`left.join(right, on, how)` with the rows of hot keys joined by broadcast.

    `right` must be unique on `on` (a lookup table); then its hot part has no more rows than `hot`, whose size
    `heavy_keys` bounds, and both broadcasts have a proven size. Left rows with other keys use the shuffle join; the
    hint keeps Spark from sending all of `right` through the driver because its compressed files look small.
    """
    if how not in ("left", "inner"):
        raise ValueError("split_hot_join supports left and inner joins")
    if hot is None:
        hot = heavy_keys(left, on)
    hot_keys = F.broadcast(hot.select(*on))
    cold = left.join(hot_keys, on, "left_anti").join(right.hint("merge"), on, how)
    hot_right = F.broadcast(right.join(hot_keys, on, "left_semi"))
    warm = left.join(hot_keys, on, "left_semi").join(hot_right, on, how)
    return cold.unionByName(warm)
