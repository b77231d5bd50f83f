"""Running aggregates over ordered rows without putting a whole partition key into one task.

A window partitioned by file alone would send every line of a multi-gigabyte dump to one task. Instead rows are cut
into fixed-size buckets of the ordering column: a window runs inside each bucket, the per-bucket totals get their
own (small) running window, and the two combine. Only the bucket summary, one row per bucket, is ever global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 2048


def exclusive_running(
    df: DataFrame, keys: list[str], order: str, values: dict[str, tuple[Column, str]], bucket: int = BUCKET_ROWS
) -> DataFrame:
    """Add, per name in `values`, the aggregate of its expression over the earlier rows of the same `keys`.

    `values` maps an output name to (expression, "max" | "sum"). Earlier means a smaller `order` value, which must be
    unique within `keys` and is a non-negative integer (a line or statement number). A first row gets NULL for max
    and 0 for sum.
    """
    aggs = {"max": F.max, "sum": F.sum}
    staged = df.withColumn("_bucket", F.floor(F.col(order) / bucket))
    for name, (expr, _) in values.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select(
        "*", *[aggs[how](f"_v_{name}").over(within).alias(f"_l_{name}") for name, (_, how) in values.items()]
    )
    summary = staged.groupBy(*keys, "_bucket").agg(
        *[aggs[how](f"_v_{name}").alias(f"_s_{name}") for name, (_, how) in values.items()]
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        "_bucket",
        *[aggs[how](f"_s_{name}").over(before).alias(f"_c_{name}") for name, (_, how) in values.items()],
    )
    out = local.join(carry, [*keys, "_bucket"])
    for name, (_, how) in values.items():
        if how == "max":
            combined = F.greatest(F.col(f"_c_{name}"), F.col(f"_l_{name}"))
        else:
            combined = F.coalesce(F.col(f"_c_{name}"), F.lit(0)) + F.coalesce(F.col(f"_l_{name}"), F.lit(0))
        out = out.withColumn(name, combined)
    helpers = ["_bucket"] + [f"_{p}_{n}" for n in values for p in ("v", "l", "c")]
    return out.drop(*helpers)
