"""Approximate aggregates for dashboards over very large tables.

All three combine map-side: HyperLogLog sketches, quantile summaries and partial counts are merged per key, so a
key holding a third of all rows costs one small state per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions import utf8_text
from linkscope.operators.curate import memberships, resolved_links
from linkscope.operators.curate import wiki_info
from linkscope.operators.ranking import TOP_RANK, category_rank, top_categories
from linkscope.sources.raw import WikiTables

SKETCH_BITS = 14  # a standard error of 0.65%; small groups are kept as they are, so their counts are all but exact
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def approx_category_members(categorylinks: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    return categorylinks.groupBy(utf8_text("cl_to", None).alias("category")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cl_from", sketch_bits)).alias("est_members")
    )


def heavy_link_targets(pagelinks: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets receiving at least `share` of all link rows, with their row counts.

    The counts combine map-side, so the hot target never gathers its rows in one task; the reported counts are
    exact, which meets any tolerance.
    """
    total = pagelinks.count()
    threshold = math.ceil(share * total)
    counts = pagelinks.groupBy("pl_namespace", "pl_title").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= threshold)


def outdated_quantiles(tables: WikiTables, max_rank: int = TOP_RANK) -> DataFrame:
    """Approximate p50, p90 and p99 of the coded durations of each top category's link rows."""
    top = top_categories(category_rank(wiki_info(tables)), max_rank).select("category")
    links = resolved_links(tables)
    durations = links.select(F.col("pl_from").alias("cl_from"), (F.col("page_s") - F.col("link_s")).alias("d")).where(
        F.col("d").isNotNull()
    )
    cats = memberships(tables.categorylinks).join(top, "category", "left_semi")
    rows = durations.join(cats, "cl_from")
    q = F.percentile_approx("d", list(QUANTILES), QUANTILE_ACCURACY)
    out = rows.groupBy(F.col("category").alias("page_category")).agg(q.alias("q"))
    return out.select(
        "page_category", *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )
