"""DuckDB spellings of the curated tables' column rules, for the check SQL kept beside each operator.

Each of these DuckDB queries reads the raw tables under their own names (wiki_page, wiki_categorylinks, wiki_pagelinks,
page_changes, category_requests) and states what its operator returns.
"""


def text_sql(x: str) -> str:
    """Bytes as UTF-8 text, NULL when invalid, at most 255 characters."""
    return f"substring(try(decode({x})), 1, 255)"


def ts_sql(x: str) -> str:
    """14 digits yyyyMMddHHmmss as a zoneless timestamp, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(try(decode({x})), '[0-9]{{14}}') "
        f"THEN try_strptime(try(decode({x})), '%Y%m%d%H%M%S') END"
    )


# Distinct raw rows: exact repeats count once.
DISTINCT_INPUTS_SQL = """
cl AS (SELECT DISTINCT * FROM wiki_categorylinks),
pl AS (SELECT DISTINCT * FROM wiki_pagelinks)
"""

def wiki_info_cte(page: str = "wiki_page") -> str:
    """The curated page-by-category table over the page table `page`."""
    return f"""
wi AS (
  SELECT p.page_id, p.page_namespace, {text_sql('p.page_title')} AS page_title, {text_sql('cl.cl_to')} AS category,
         {ts_sql('p.page_touched')} AS last_modification_date
  FROM {page} p LEFT JOIN cl ON p.page_id = cl.cl_from
)
"""


def wiki_page_links_cte(page: str = "wiki_page") -> str:
    """The curated link table over the page table `page`: links of known pages, then the pages without links."""
    return f"""
stamped AS (
  SELECT page_id AS id, page_namespace AS ns, page_title AS raw_title, {text_sql('page_title')} AS title,
         {ts_sql('page_touched')} AS modified
  FROM {page}
),
targets AS (
  SELECT pl.pl_from, stamped.* FROM pl LEFT JOIN stamped ON ns = pl_namespace AND raw_title = pl_title
),
wpl AS (
  SELECT {text_sql('cl_to')} AS page_category, source.id AS page_id, source.ns AS page_namespace,
         source.title AS page_title, source.modified AS page_last_modification_date,
         targets.id AS link_page_id, targets.ns AS link_page_namespace, targets.title AS link_page_title,
         targets.modified AS link_last_modification_date,
         date_diff('second', targets.modified, source.modified) AS page_outdated_duration
  FROM targets JOIN stamped source ON source.id = pl_from LEFT JOIN cl ON cl_from = pl_from
  UNION ALL
  SELECT NULL, id, ns, title, modified, NULL, NULL, NULL, NULL, NULL
  FROM stamped WHERE NOT EXISTS (SELECT 1 FROM pl WHERE pl_from = id)
)
"""


WIKI_INFO_CTE = wiki_info_cte()
WIKI_PAGE_LINKS_CTE = wiki_page_links_cte()

# Category sizes with the NULL group, ranked with ties sharing a rank.
CATEGORY_RANK_CTE = """
cr AS (
  SELECT category, pages, CAST(rank() OVER (ORDER BY pages DESC) AS BIGINT) AS category_rank
  FROM (SELECT category, count(*) AS pages FROM wi GROUP BY category)
)
"""

# Per category of the link table: the page with the largest duration, NULLs last, ties to the smallest id.
CODED_WINNERS_CTE = """
winners AS (
  SELECT page_category, page_id AS most_outdated_page FROM (
    SELECT page_category, page_id,
           row_number() OVER (PARTITION BY page_category
                              ORDER BY page_outdated_duration DESC NULLS LAST, page_id) AS rn
    FROM wpl WHERE page_category IS NOT NULL)
  WHERE rn = 1
)
"""

# Documented gap per page: largest target-minus-page seconds over links to existing pages.
PAGE_GAPS_CTE = f"""
gaps AS (
  SELECT pl.pl_from AS page_id,
         max(date_diff('second', {ts_sql('p.page_touched')}, {ts_sql('t.page_touched')})) AS gap
  FROM pl JOIN wiki_page p ON p.page_id = pl.pl_from
  JOIN wiki_page t ON t.page_namespace = pl.pl_namespace AND t.page_title = pl.pl_title
  GROUP BY pl.pl_from
),
documented AS (
  SELECT category, page_id, outdated_seconds FROM (
    SELECT {text_sql('cl.cl_to')} AS category, g.page_id, g.gap AS outdated_seconds,
           row_number() OVER (PARTITION BY {text_sql('cl.cl_to')} ORDER BY g.gap DESC, g.page_id) AS rn
    FROM cl JOIN gaps g ON g.page_id = cl.cl_from
    WHERE g.gap > 0 AND {text_sql('cl.cl_to')} IS NOT NULL)
  WHERE rn = 1
)
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"

# Raw rows with their repeats, for checks that look at the rows as stored.
RAW_INPUTS_SQL = """
cl AS (SELECT * FROM wiki_categorylinks),
pl AS (SELECT * FROM wiki_pagelinks)
"""

# Answers per category with a winner: 'stored' for top categories (rank <= 11), else 'computed'.
ANSWERS_CTE = """
top AS (SELECT category FROM cr WHERE category IS NOT NULL AND category_rank <= 11),
ans AS (
  SELECT w.page_category AS category, w.most_outdated_page AS page_id,
         CASE WHEN t.category IS NOT NULL THEN 'stored' ELSE 'computed' END AS source
  FROM winners w LEFT JOIN top t ON t.category = w.page_category
)
"""
