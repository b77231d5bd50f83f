"""Link-graph reports: red links, in-links, orphans, dead ends, self links, redirects and per-category link stats.

Links match pages by namespace and exact title bytes. Repeated link rows are dropped once, up front. Where only counts per
target matter, links are counted by target before pages are joined, so a target that draws a third of all links is one
row by then.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope.functions import utf8_text
from linkscope.operators.curate import TARGET_KEY, hot_sources, hot_targets, memberships
from linkscope.operators.skew import split_hot_join
from linkscope.sources.raw import WikiTables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_N = 100  # the wanted-pages and most-linked reports list 100 pages

_LINKS_OF_PAGES_SQL = """
WITH pl AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM wiki_pagelinks),
src AS (SELECT pl.* FROM pl JOIN wiki_page p ON p.page_id = pl.pl_from),
res AS (SELECT src.*, t.page_id AS link_page_id FROM src
        LEFT JOIN wiki_page t ON t.page_namespace = src.pl_namespace AND t.page_title = src.pl_title)
"""


def existing_links(tables: WikiTables) -> DataFrame:
    """Distinct (pl_from, pl_namespace, pl_title) links whose source page exists."""
    links = tables.link_rows.select("pl_from", *TARGET_KEY).distinct()
    sources = tables.page.select(F.col("page_id").alias("pl_from"))
    return split_hot_join(links, sources, ["pl_from"], "inner", hot_sources(tables))


def distinct_links(tables: WikiTables) -> DataFrame:
    """Distinct links of existing pages with their target id or NULL; of pages with equal titles, the smallest id."""
    targets = tables.page.groupBy(F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")).agg(
        F.min("page_id").alias("link_page_id")
    )
    links = split_hot_join(existing_links(tables), targets, TARGET_KEY, "left", hot_targets(tables))
    return links.select("pl_from", *TARGET_KEY, "link_page_id")


def linked_titles(tables: WikiTables) -> DataFrame:
    """Per link target as written, `linking_pages`: how many existing pages link to it."""
    return existing_links(tables).groupBy(*TARGET_KEY).agg(F.count(F.lit(1)).alias("linking_pages"))


def by_title(page: DataFrame) -> DataFrame:
    """Pages with their namespace and title under the names that links have for them, too."""
    return page.withColumns({"pl_namespace": F.col("page_namespace"), "pl_title": F.col("page_title")})


def broken_links(tables: WikiTables) -> DataFrame:
    return distinct_links(tables).where(F.col("link_page_id").isNull()).select("pl_from", *TARGET_KEY)


BROKEN_LINKS_SQL = _LINKS_OF_PAGES_SQL + "SELECT pl_from, pl_namespace, pl_title FROM res WHERE link_page_id IS NULL"


def _ranked_top(df: DataFrame, order: list, n: int, rank_col: str) -> DataFrame:
    """The first `n` rows in `order` with their position; a distributed top-k, then a window over n rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def wanted_pages(tables: WikiTables, n: int = TOP_N) -> DataFrame:
    """The `n` missing pages most linked to, by distinct existing linking pages; ties by namespace and title."""
    titles = by_title(tables.page).select(*TARGET_KEY)
    counts = linked_titles(tables).join(titles, TARGET_KEY, "left_anti")
    order = [F.col("linking_pages").desc(), F.col("pl_namespace"), F.col("pl_title")]
    return _ranked_top(counts, order, n, "wanted_rank")


WANTED_PAGES_SQL = _LINKS_OF_PAGES_SQL + f"""
SELECT pl_namespace, pl_title, linking_pages,
       CAST(row_number() OVER (ORDER BY linking_pages DESC, pl_namespace, pl_title) AS INT) AS wanted_rank
FROM (SELECT pl_namespace, pl_title, count(DISTINCT pl_from) AS linking_pages FROM res
      WHERE link_page_id IS NULL GROUP BY pl_namespace, pl_title)
ORDER BY linking_pages DESC, pl_namespace, pl_title LIMIT {TOP_N}
"""


def inlink_counts(tables: WikiTables) -> DataFrame:
    """Per linked page, the distinct existing pages linking to it (a self-link counts)."""
    pages = by_title(tables.page).join(linked_titles(tables), TARGET_KEY)
    return pages.select("page_id", "page_namespace", "linking_pages")


INLINK_COUNTS_SQL = _LINKS_OF_PAGES_SQL + """
SELECT r.link_page_id AS page_id, p.page_namespace, count(DISTINCT r.pl_from) AS linking_pages
FROM res r JOIN wiki_page p ON p.page_id = r.link_page_id GROUP BY r.link_page_id, p.page_namespace
"""


def top_linked_pages(tables: WikiTables, n: int = TOP_N) -> DataFrame:
    counts = by_title(tables.page).join(linked_titles(tables), TARGET_KEY).select("page_id", "page_title", "linking_pages")
    order = [F.col("linking_pages").desc(), F.col("page_id")]
    return _ranked_top(counts, order, n, "link_rank").select("page_id", "page_title", "linking_pages", "link_rank")


TOP_LINKED_PAGES_SQL = _LINKS_OF_PAGES_SQL + f"""
SELECT c.page_id, p.page_title, c.linking_pages,
       CAST(row_number() OVER (ORDER BY c.linking_pages DESC, c.page_id) AS INT) AS link_rank
FROM (SELECT link_page_id AS page_id, count(DISTINCT pl_from) AS linking_pages FROM res
      WHERE link_page_id IS NOT NULL GROUP BY link_page_id) c
JOIN wiki_page p ON p.page_id = c.page_id
ORDER BY c.linking_pages DESC, c.page_id LIMIT {TOP_N}
"""


def uncategorized_pages(tables: WikiTables) -> DataFrame:
    members = tables.categorylinks.select(F.col("cl_from").alias("page_id")).distinct()
    return tables.page.join(members, "page_id", "left_anti").select("page_id", "page_namespace", "page_title")


UNCATEGORIZED_PAGES_SQL = """
SELECT page_id, page_namespace, page_title FROM wiki_page p
WHERE NOT EXISTS (SELECT 1 FROM wiki_categorylinks c WHERE c.cl_from = p.page_id)
"""


def _articles(page: DataFrame) -> DataFrame:
    return page.where((F.col("page_namespace") == 0) & (F.col("page_is_redirect") == 0))


def dead_end_pages(tables: WikiTables) -> DataFrame:
    sources = tables.pagelinks.select(F.col("pl_from").alias("page_id")).distinct()
    return _articles(tables.page).join(sources, "page_id", "left_anti").select("page_id", "page_title")


DEAD_END_PAGES_SQL = """
SELECT page_id, page_title FROM wiki_page p
WHERE page_namespace = 0 AND page_is_redirect = 0
  AND NOT EXISTS (SELECT 1 FROM wiki_pagelinks l WHERE l.pl_from = p.page_id)
"""


def orphaned_pages(tables: WikiTables) -> DataFrame:
    sources = existing_links(tables).groupBy(*TARGET_KEY).agg(F.min("pl_from").alias("first"), F.max("pl_from").alias("last"))
    pages = by_title(_articles(tables.page)).join(sources, TARGET_KEY, "left")
    only_itself = (F.col("first") == F.col("page_id")) & (F.col("last") == F.col("page_id"))
    return pages.where(F.col("first").isNull() | only_itself).select("page_id", "page_title")


ORPHANED_PAGES_SQL = _LINKS_OF_PAGES_SQL + """
SELECT page_id, page_title FROM wiki_page p
WHERE page_namespace = 0 AND page_is_redirect = 0
  AND NOT EXISTS (SELECT 1 FROM res WHERE res.link_page_id = p.page_id AND res.pl_from <> p.page_id)
"""


def self_links(tables: WikiTables) -> DataFrame:
    pages = tables.page.select(
        F.col("page_id").alias("pl_from"), F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"),
    )
    hits = tables.pagelinks.select("pl_from", *TARGET_KEY).join(pages, ["pl_from", *TARGET_KEY], "left_semi")
    return hits.select(F.col("pl_from").alias("page_id"), F.col("pl_namespace").alias("page_namespace")).distinct()


SELF_LINKS_SQL = """
SELECT DISTINCT p.page_id, p.page_namespace FROM wiki_page p JOIN wiki_pagelinks l
  ON l.pl_from = p.page_id AND l.pl_namespace = p.page_namespace AND l.pl_title = p.page_title
"""


def links_to_redirects(tables: WikiTables) -> DataFrame:
    redirects = by_title(tables.page.where(F.col("page_is_redirect") == 1))
    return redirects.join(linked_titles(tables), TARGET_KEY).select("page_id", "page_title", "linking_pages")


LINKS_TO_REDIRECTS_SQL = _LINKS_OF_PAGES_SQL + """
SELECT p.page_id, p.page_title, count(DISTINCT r.pl_from) AS linking_pages
FROM res r JOIN wiki_page p ON p.page_id = r.link_page_id WHERE p.page_is_redirect = 1
GROUP BY p.page_id, p.page_title
"""


def member_pages(tables: WikiTables) -> DataFrame:
    """Distinct (cl_from, category) memberships of existing pages."""
    return memberships(tables.membership_rows).dropDuplicates().join(tables.page_ids("cl_from"), "cl_from", "left_semi")


_MEMBERS_SQL = """
WITH members AS (
  SELECT DISTINCT c.cl_from, substring(try(decode(c.cl_to)), 1, 255) AS category
  FROM wiki_categorylinks c JOIN wiki_page p ON p.page_id = c.cl_from
)
"""


def category_link_stats(tables: WikiTables) -> DataFrame:
    """Per category: members, their distinct outgoing links, and how many of those resolve or are broken.

    Links are counted per page first; each link has one source, so per-category sums are distinct counts.
    """
    per_page = distinct_links(tables).groupBy(F.col("pl_from").alias("cl_from")).agg(
        F.count(F.lit(1)).alias("links"), F.count("link_page_id").alias("resolved_links")
    )
    rows = member_pages(tables).join(per_page, "cl_from", "left")
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("links"),
        F.coalesce(F.sum("resolved_links"), F.lit(0)).cast("long").alias("resolved_links"),
    )
    return out.withColumn("broken_links", F.col("links") - F.col("resolved_links"))


CATEGORY_LINK_STATS_SQL = """
WITH pl AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM wiki_pagelinks),
res AS (SELECT pl.*, t.page_id AS link_page_id FROM pl
        LEFT JOIN wiki_page t ON t.page_namespace = pl.pl_namespace AND t.page_title = pl.pl_title),
members AS (
  SELECT DISTINCT c.cl_from, substring(try(decode(c.cl_to)), 1, 255) AS category
  FROM wiki_categorylinks c JOIN wiki_page p ON p.page_id = c.cl_from
)
SELECT m.category, count(DISTINCT m.cl_from) AS members, count(r.pl_from) AS links,
       count(r.link_page_id) AS resolved_links, count(r.pl_from) - count(r.link_page_id) AS broken_links
FROM members m LEFT JOIN res r ON r.pl_from = m.cl_from GROUP BY m.category
"""


def linkless_categories(tables: WikiTables) -> DataFrame:
    """Categories none of whose member pages has a link: the lookup cannot answer them although they exist."""
    sources = tables.pagelinks.select(F.col("pl_from").alias("cl_from"), F.lit(1).alias("has_links")).dropDuplicates(
        ["cl_from"]
    )
    rows = member_pages(tables).join(sources, "cl_from", "left")
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("members"), F.max("has_links").alias("has_links")
    )
    return out.where(F.col("has_links").isNull()).select("category", "members")


LINKLESS_CATEGORIES_SQL = _MEMBERS_SQL + """
SELECT category, count(*) AS members FROM members m GROUP BY category
HAVING bool_and(NOT EXISTS (SELECT 1 FROM wiki_pagelinks l WHERE l.pl_from = m.cl_from))
"""


def orphan_rows(tables: WikiTables) -> tuple[DataFrame, DataFrame]:
    """Membership and link rows, as stored, whose source page does not exist."""
    ids = tables.page.select("page_id")
    cl = tables.categorylinks.join(ids, tables.categorylinks.cl_from == ids.page_id, "left_anti")
    pl = tables.pagelinks.join(ids, tables.pagelinks.pl_from == ids.page_id, "left_anti")
    return cl, pl


def orphan_rows_report(tables: WikiTables) -> DataFrame:
    """Orphan row counts per table: rows, distinct missing sources, and all rows of the table, repeats included."""
    ids = tables.page.select("page_id", F.lit(True).alias("exists"))

    def summary(name: str, table: DataFrame, key: str) -> DataFrame:
        rows = table.select(key).join(ids, F.col(key) == ids.page_id, "left")
        orphan = F.col("exists").isNull()
        return rows.agg(
            F.count(F.when(orphan, True)).alias("rows"),
            F.countDistinct(F.when(orphan, F.col(key))).alias("sources"),
            F.count(F.lit(1)).alias("total_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "sources", "total_rows")

    return summary("wiki_categorylinks", tables.categorylinks, "cl_from").unionByName(
        summary("wiki_pagelinks", tables.pagelinks, "pl_from")
    )


ORPHAN_ROWS_REPORT_SQL = """
SELECT 'wiki_categorylinks' AS table_name,
       count(*) FILTER (WHERE p.page_id IS NULL) AS rows,
       count(DISTINCT c.cl_from) FILTER (WHERE p.page_id IS NULL) AS sources, count(*) AS total_rows
FROM wiki_categorylinks c LEFT JOIN wiki_page p ON p.page_id = c.cl_from
UNION ALL
SELECT 'wiki_pagelinks', count(*) FILTER (WHERE p.page_id IS NULL),
       count(DISTINCT l.pl_from) FILTER (WHERE p.page_id IS NULL), count(*)
FROM wiki_pagelinks l LEFT JOIN wiki_page p ON p.page_id = l.pl_from
"""


def stored_spelling(title: str) -> str:
    """A title as the wiki stores it: underscores for blanks, none at the ends, composed letters, a capital first."""
    text = unicodedata.normalize("NFC", title.replace(" ", "_").strip("_"))
    return text[:1].upper() + text[1:]


@F.pandas_udf(T.StringType())
def _stored_spelling(values: pd.Series) -> pd.Series:
    return values.map(stored_spelling, na_action="ignore")


def unresolved_link_variants(tables: WikiTables) -> DataFrame:
    """Broken links that resolve once their title is spelled as the wiki stores titles, with the page they meant.

    Titles that are not valid UTF-8 never match. Each distinct title is spelled once, in its namespace.
    """
    broken = broken_links(tables)
    titles = broken.select(*TARGET_KEY).distinct()
    spelled = titles.withColumn("spelled", _stored_spelling(utf8_text("pl_title", None)).cast("binary"))
    pages = tables.page.select(
        F.col("page_namespace").alias("pl_namespace"), F.col("page_title").cast("binary").alias("spelled"), "page_id"
    )
    meant = spelled.join(pages, ["pl_namespace", "spelled"]).groupBy(*TARGET_KEY).agg(
        F.min("page_id").alias("suggested_page_id")
    )
    rows = split_hot_join(broken, meant, TARGET_KEY, "inner", hot_targets(tables))
    return rows.select("pl_from", *TARGET_KEY, "suggested_page_id")


UNRESOLVED_LINK_VARIANTS_SQL = _LINKS_OF_PAGES_SQL + """
, broken AS (
  SELECT pl_from, pl_namespace, pl_title,
         nfc_normalize(trim(replace(try(decode(pl_title)), ' ', '_'), '_')) AS title
  FROM res WHERE link_page_id IS NULL
)
SELECT b.pl_from, b.pl_namespace, b.pl_title, min(p.page_id) AS suggested_page_id
FROM broken b JOIN wiki_page p
  ON p.page_namespace = b.pl_namespace AND p.page_title = encode(upper(substring(title, 1, 1)) || substring(title, 2))
GROUP BY b.pl_from, b.pl_namespace, b.pl_title
"""


def request_popularity(tables: WikiTables, requests: DataFrame) -> DataFrame:
    """Per requested text, exactly as typed (NULL one group): how often, and whether a lookup can answer it.

    A text is answerable when it is the category of a member page that links somewhere.
    """
    linking = tables.pagelinks.select(F.col("pl_from").alias("cl_from")).distinct()
    answerable = (
        member_pages(tables).join(linking, "cl_from", "left_semi").select("category").distinct()
        .withColumn("answerable", F.lit(True))
    )
    counts = requests.groupBy("category").agg(F.count(F.lit(1)).alias("requests"))
    joined = counts.join(answerable, counts.category == answerable.category, "left")
    return joined.select(
        counts.category, "requests", F.coalesce(F.col("answerable"), F.lit(False)).alias("answerable")
    )


REQUEST_CATEGORY_POPULARITY_SQL = """
WITH answerable AS (
  SELECT DISTINCT substring(try(decode(c.cl_to)), 1, 255) AS category
  FROM wiki_categorylinks c JOIN wiki_page p ON p.page_id = c.cl_from
  WHERE EXISTS (SELECT 1 FROM wiki_pagelinks l WHERE l.pl_from = c.cl_from)
)
SELECT r.category, count(*) AS requests,
       coalesce(bool_or(a.category IS NOT NULL), false) AS answerable
FROM category_requests r LEFT JOIN answerable a ON a.category = r.category GROUP BY r.category
"""
