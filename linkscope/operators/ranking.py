"""Category sizes and ranks.

A rank is 1 + the number of groups with a strictly larger count, so ties share a rank and leave gaps. It is computed
on the histogram of counts rather than by a global window over all categories: the histogram has at most
sqrt(2 * rows) entries (distinct counts that sum to at most `rows`), so its one-partition window and its broadcast
stay small however many categories there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions import fold_text
from linkscope.operators.curate import wiki_info
from linkscope.operators.oracle_sql import (
    CATEGORY_RANK_CTE,
    DISTINCT_INPUTS_SQL,
    WIKI_INFO_CTE,
    with_ctes,
)
from linkscope.sources.raw import WikiTables

TOP_RANK = 11  # the top-ten step keeps rank <= 11, with the uncategorized NULL group ranked among the categories


def rank_by_count(counts: DataFrame, count_col: str = "pages", rank_col: str = "category_rank") -> DataFrame:
    """Add `rank_col` = 1 + number of rows of `counts` with a strictly larger `count_col`."""
    histogram = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("groups"))
    larger = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        count_col, (F.coalesce(F.sum("groups").over(larger), F.lit(0)) + 1).cast("long").alias(rank_col)
    )
    # The histogram is bounded by sqrt(2 * rows), see the module docstring.
    return counts.join(F.broadcast(ranks), count_col)


def category_page_counts(info: DataFrame) -> DataFrame:
    """Rows of the page-by-category table per category value, the NULL group included."""
    return info.groupBy("category").agg(F.count(F.lit(1)).alias("pages"))


CATEGORY_PAGE_COUNTS_SQL = (
    with_ctes(DISTINCT_INPUTS_SQL, WIKI_INFO_CTE) + "SELECT category, count(*) AS pages FROM wi GROUP BY category"
)


def category_rank(info: DataFrame) -> DataFrame:
    """All categories with their page counts and ranks: (category, pages, category_rank)."""
    return rank_by_count(category_page_counts(info)).select("category", "pages", "category_rank")


def wiki_category_rank(tables: WikiTables) -> DataFrame:
    return category_rank(wiki_info(tables))


WIKI_CATEGORY_RANK_SQL = with_ctes(DISTINCT_INPUTS_SQL, WIKI_INFO_CTE, CATEGORY_RANK_CTE) + "SELECT * FROM cr"


def top_categories(ranked: DataFrame, max_rank: int = TOP_RANK) -> DataFrame:
    """Named categories with rank <= `max_rank`. The NULL group takes part in the ranking but is never chosen."""
    return ranked.where(F.col("category").isNotNull() & (F.col("category_rank") <= max_rank))


TOP_CATEGORIES_SQL = (
    with_ctes(DISTINCT_INPUTS_SQL, WIKI_INFO_CTE, CATEGORY_RANK_CTE)
    + f"SELECT * FROM cr WHERE category IS NOT NULL AND category_rank <= {TOP_RANK}"
)


def named_category_rank(info: DataFrame) -> DataFrame:
    """Ranks over named categories only: the uncategorized group is left out of the ranking."""
    return category_rank(info.where(F.col("category").isNotNull()))


def folded_category_rank(info: DataFrame) -> DataFrame:
    """Ranks with case and accents ignored: one group per folded value, named by its smallest raw spelling.

    Folding runs once per distinct spelling, not once per row, and the spelling-to-group map joins back by key.
    """
    counts = category_page_counts(info)
    spellings = counts.where(F.col("category").isNotNull()).select(
        "category", fold_text("category").alias("folded")
    )
    grouped = counts.join(spellings, "category", "left")
    folded = grouped.groupBy("folded").agg(
        F.min("category").alias("category"), F.sum("pages").cast("long").alias("pages")
    )
    return rank_by_count(folded).select("category", "pages", "category_rank")
