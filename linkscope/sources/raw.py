"""The three raw wiki tables as staged Parquet, plus the change feed and lookup requests."""

from __future__ import annotations

import functools
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

PAGE = "wiki_page"
CATEGORYLINKS = "wiki_categorylinks"
PAGELINKS = "wiki_pagelinks"
PAGE_CHANGES = "page_changes"
CATEGORY_REQUESTS = "category_requests"
DUMP_TEXT = "dump_text"

REQUIRED_COLUMNS = {
    PAGE: ("page_id", "page_namespace", "page_title", "page_touched"),
    CATEGORYLINKS: ("cl_from", "cl_to"),
    PAGELINKS: ("pl_from", "pl_namespace", "pl_title"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def check_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail early, with a clear message, when a raw table lacks a column the pipeline needs.

    Newer pagelinks dumps replace (namespace, title) with a target id; they are caught here.
    """
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}; it has {df.columns}")
    return df


@dataclass(frozen=True)
class WikiTables:
    """The raw snapshot: pages, category memberships and page links.

    With `distinct_rows`, exact repeats of membership and link rows count once, as their source keys allow no
    repeats. Pages are unique by `page_id` already.
    """

    page: DataFrame
    categorylinks: DataFrame
    pagelinks: DataFrame
    stored_pagelinks: DataFrame | None = None
    stored_categorylinks: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, distinct_rows: bool = True) -> "WikiTables":
        return cls.of(
            read_table(spark, data_dir, PAGE),
            read_table(spark, data_dir, CATEGORYLINKS),
            read_table(spark, data_dir, PAGELINKS),
            distinct_rows=distinct_rows,
        )

    @classmethod
    def of(
        cls, page: DataFrame, categorylinks: DataFrame, pagelinks: DataFrame, distinct_rows: bool = True
    ) -> "WikiTables":
        check_columns(page, PAGE)
        check_columns(categorylinks, CATEGORYLINKS)
        check_columns(pagelinks, PAGELINKS)
        stored, stored_memberships = pagelinks, categorylinks
        if distinct_rows:
            categorylinks = categorylinks.dropDuplicates()
            pagelinks = pagelinks.dropDuplicates()
        return cls(page, categorylinks, pagelinks, stored, stored_memberships)

    @functools.cached_property
    def link_row_count(self) -> int:
        """Number of stored link rows, counted once per snapshot."""
        return self.link_rows.count()

    @property
    def link_rows(self) -> DataFrame:
        """The link rows as stored, repeats included: a cheap scan for statistics such as hot targets."""
        return self.stored_pagelinks if self.stored_pagelinks is not None else self.pagelinks

    @property
    def membership_rows(self) -> DataFrame:
        """The membership rows as stored, repeats included, for results that drop repeats of fewer columns anyway."""
        return self.stored_categorylinks if self.stored_categorylinks is not None else self.categorylinks

    def page_ids(self, name: str) -> DataFrame:
        """The ids of all pages as column `name`.

        Compressed, they look small enough to Spark to be sent to every executor through the driver, however many
        there are. The hint keeps them in a shuffled join.
        """
        return self.page.select(self.page.page_id.alias(name)).hint("merge")

    def with_page(self, page: DataFrame) -> "WikiTables":
        return replace(self, page=check_columns(page, PAGE))
