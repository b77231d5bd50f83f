"""Table profiles, previews and per-column views of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions import compact_timestamp, decode_binary_columns, touched_problem, utf8_text
from linkscope.operators.curate import wiki_info
from linkscope.operators.oracle_sql import DISTINCT_INPUTS_SQL, WIKI_INFO_CTE, text_sql, ts_sql, with_ctes
from linkscope.sources.raw import WikiTables


def title_text(page: DataFrame) -> DataFrame:
    return page.select("page_id", utf8_text("page_title").alias("page_title"))


BINARY_TO_TEXT_SQL = f"SELECT page_id, {text_sql('page_title')} AS page_title FROM wiki_page"


def touched_times(page: DataFrame) -> DataFrame:
    return page.select("page_id", "page_touched", compact_timestamp("page_touched").alias("last_modification_date"))


COMPACT_TIMESTAMP_SQL = (
    f"SELECT page_id, page_touched, {ts_sql('page_touched')} AS last_modification_date FROM wiki_page"
)


def touched_quarantine(page: DataFrame) -> DataFrame:
    """Pages whose `page_touched` is not a valid yyyyMMddHHmmss value, with reason 'format' or 'date'."""
    return page.select("page_id", "page_touched", touched_problem("page_touched").alias("reason")).where(
        F.col("reason").isNotNull()
    )


TOUCHED_QUARANTINE_SQL = f"""
SELECT page_id, page_touched,
       CASE WHEN NOT coalesce(regexp_full_match(try(decode(page_touched)), '[0-9]{{14}}'), false) THEN 'format'
            ELSE 'date' END AS reason
FROM wiki_page WHERE {ts_sql('page_touched')} IS NULL
"""


def decoded_pages(page: DataFrame) -> DataFrame:
    return decode_binary_columns(page)


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The `n` rows with the smallest `key`: a distributed top-k, never a full sort."""
    return df.orderBy(key).limit(n)


TABLE_PREVIEW_SQL = "SELECT * FROM wiki_page ORDER BY page_id LIMIT 10"


def filter_category(tables: WikiTables, category: str | None) -> DataFrame:
    """The page-by-category rows of one category, matched exactly; NULL gives no rows.

    For a short name the equivalent raw-bytes predicate is added as well, so the Parquet scan skips row groups.
    """
    if category is None:
        return wiki_info(tables).limit(0)
    cl = tables.categorylinks
    if len(category) < 255 and dict(cl.dtypes).get("cl_to") == "binary":
        cl = cl.where(F.col("cl_to") == F.lit(bytearray(category.encode("utf-8"))))
    info = wiki_info(WikiTables(tables.page, cl, tables.pagelinks))
    return info.where(F.col("category") == F.lit(category))


FILTER_CATEGORY_SQL = (
    with_ctes(DISTINCT_INPUTS_SQL, WIKI_INFO_CTE) + "SELECT * FROM wi WHERE category = 'Articles_with_map_points'"
)


def record_unpivot(tables: WikiTables, page_id: int) -> DataFrame:
    """A page's curated rows as (category, field, value) pairs, as the lookup shows its answer."""
    rows = wiki_info(tables).where(F.col("page_id") == page_id)
    fields = ["page_id", "page_namespace", "page_title", "category", "last_modification_date"]
    as_text = rows.select(
        F.col("category").alias("row_category"), *[F.col(c).cast("string").alias(c) for c in fields]
    )
    long = as_text.unpivot(["row_category"], fields, "field", "value")
    return long.select(F.col("row_category").alias("category"), "field", "value")


RECORD_UNPIVOT_SQL = with_ctes(DISTINCT_INPUTS_SQL, WIKI_INFO_CTE) + """
SELECT category, field, value FROM (
  SELECT category, 'page_id' AS field, CAST(page_id AS VARCHAR) AS value FROM wi WHERE page_id = 1
  UNION ALL SELECT category, 'page_namespace', CAST(page_namespace AS VARCHAR) FROM wi WHERE page_id = 1
  UNION ALL SELECT category, 'page_title', page_title FROM wi WHERE page_id = 1
  UNION ALL SELECT category, 'category', category FROM wi WHERE page_id = 1
  UNION ALL SELECT category, 'last_modification_date', strftime(last_modification_date, '%Y-%m-%d %H:%M:%S')
            FROM wi WHERE page_id = 1)
"""


def namespace_summary(page: DataFrame) -> DataFrame:
    return page.groupBy("page_namespace").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("page_is_redirect") == 1, True)).alias("redirects"),
        F.count(F.when(F.col("page_is_new") == 1, True)).alias("new_pages"),
        F.avg("page_len").alias("avg_len"),
        F.max("page_len").alias("max_len"),
        F.count(F.when(touched_problem("page_touched").isNotNull(), True)).alias("bad_touched"),
    )


NAMESPACE_SUMMARY_SQL = f"""
SELECT page_namespace, count(*) AS pages, count(*) FILTER (WHERE page_is_redirect = 1) AS redirects,
       count(*) FILTER (WHERE page_is_new = 1) AS new_pages, avg(page_len) AS avg_len, max(page_len) AS max_len,
       count(*) FILTER (WHERE {ts_sql('page_touched')} IS NULL) AS bad_touched
FROM wiki_page GROUP BY page_namespace
"""


def utc_month(ts_col: str) -> F.Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def category_growth_by_month(tables: WikiTables) -> DataFrame:
    existing = tables.page.select(F.col("page_id").alias("cl_from"))
    rows = tables.categorylinks.join(existing, "cl_from", "left_semi")
    return rows.groupBy(utf8_text("cl_to").alias("category"), utc_month("cl_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("added")
    )


CATEGORY_GROWTH_BY_MONTH_SQL = f"""
WITH cl AS (SELECT DISTINCT * FROM wiki_categorylinks)
SELECT {text_sql('cl.cl_to')} AS category,
       CAST(date_trunc('month', timezone('UTC', cl.cl_timestamp)) AS DATE) AS month, count(*) AS added
FROM cl JOIN wiki_page p ON p.page_id = cl.cl_from GROUP BY ALL
"""
