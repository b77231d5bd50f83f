"""The most outdated page of a category, as the pipeline codes it and as its documentation defines it.

As coded, a row's duration is the linking page's modification minus the linked page's (page - link), and the winner
of a category is the page with the largest duration over the link rows of that category, NULLs last, ties to the
smallest page id. A category whose durations are all NULL or negative still has a winner.

As documented, a page is outdated when a page it links to was modified after it; its gap is the largest such
difference (link - page); the winner is the member with the largest positive gap.

Both are computed by reducing before the fan-out: the largest duration (or gap) per linking page first, categories
joined afterwards. The winner per category is one aggregate over (has value, value, -page_id) structs, which
combines map-side, so even a category holding a third of all rows sends one row per task to the final merge.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.functions import utf8_text
from linkscope.operators.curate import (
    TARGET_KEY,
    hot_targets,
    memberships,
    page_times,
    resolve_targets,
    resolved_links,
    wiki_info,
    wiki_page_links,
)
from linkscope.operators.oracle_sql import (
    ANSWERS_CTE,
    CATEGORY_RANK_CTE,
    RAW_INPUTS_SQL,
    CODED_WINNERS_CTE,
    DISTINCT_INPUTS_SQL,
    PAGE_GAPS_CTE,
    WIKI_INFO_CTE,
    WIKI_PAGE_LINKS_CTE,
    text_sql,
    ts_sql,
    with_ctes,
)
from linkscope.operators.ranking import TOP_RANK, category_rank, named_category_rank, top_categories
from linkscope.session import staged
from linkscope.sources.raw import WikiTables


def best_per_group(df: DataFrame, group: list[str], value: str, id_col: str = "page_id") -> DataFrame:
    """Per group, the `id_col` with the largest `value` (NULLs last), ties to the smallest id; and that value."""
    best = F.max(
        F.struct(
            F.col(value).isNotNull().alias("has_value"),
            F.col(value).alias("value"),
            (-F.col(id_col)).alias("neg_id"),
        )
    ).alias("best")
    return df.groupBy(*group).agg(best).select(
        *group, (-F.col("best.neg_id")).alias(id_col), F.col("best.value").alias(value)
    )


def link_times(tables: WikiTables, pages: DataFrame | None = None) -> DataFrame:
    """Per existing page with at least one link, broken ones included: its largest duration as coded (`duration`, page -
    link seconds), its largest gap as documented (`gap`, link - page) and the number of stored links that resolve.

    Both extremes follow from the oldest and the newest linked page. So links are reduced to one row per linking page
    before its own time is joined, and repeated rows need not be dropped first.
    """
    pages = pages if pages is not None else page_times(tables.page)
    links = resolve_targets(tables.link_rows.select("pl_from", *TARGET_KEY), pages, hot_targets(tables))
    linked = links.groupBy(F.col("pl_from").alias("page_id")).agg(
        F.count("link_page_id").alias("resolved"), F.min("link_s").alias("oldest_s"), F.max("link_s").alias("newest_s")
    )
    return linked.join(pages.select("page_id", "modified_s").hint("merge"), "page_id").select(
        "page_id", "resolved",
        (F.col("modified_s") - F.col("oldest_s")).alias("duration"), (F.col("newest_s") - F.col("modified_s")).alias("gap"),
    )


def page_durations(tables: WikiTables, pages: DataFrame | None = None) -> DataFrame:
    """Per linking page, the largest coded duration (page - link seconds) over all its links; NULL if none has one.

    Every existing page with at least one link appears, broken links included.
    """
    return link_times(tables, pages).select("page_id", "duration")


def page_gaps(tables: WikiTables, pages: DataFrame | None = None) -> DataFrame:
    """Per page with links to existing pages, gap = largest link - page seconds (NULL times ignored)."""
    return link_times(tables, pages).where(F.col("resolved") > 0).select("page_id", "gap")


def _named_memberships(tables: WikiTables, only: DataFrame | None) -> DataFrame:
    """Memberships with a readable category, repeats included: no winner depends on them."""
    cats = memberships(tables.membership_rows).where(F.col("category").isNotNull())
    return cats if only is None else cats.join(only.select("category"), "category", "left_semi")


def _category_rows(per_page: DataFrame, tables: WikiTables, only: DataFrame | None) -> DataFrame:
    cats = _named_memberships(tables, only)
    return per_page.join(cats, per_page.page_id == cats.cl_from).drop("cl_from")


def links_of_members(tables: WikiTables, categories: DataFrame | None) -> WikiTables:
    """`tables` with only the links of pages in `categories`; all links without any.

    The links kept are written once, so that hot keys are counted on them and no other link is looked at again.
    """
    if categories is None:
        return tables
    members = _named_memberships(tables, categories).select(F.col("cl_from").alias("pl_from")).distinct()
    links = tables.link_rows.select("pl_from", *TARGET_KEY).join(members, "pl_from", "left_semi").distinct()
    kept = staged(links, "links-of-members")
    return replace(tables, pagelinks=kept, stored_pagelinks=kept)


def coded_winners(tables: WikiTables, categories: DataFrame | None = None) -> DataFrame:
    """Winner as coded for every named category of the link table, or only for `categories` (a `category` column).

    Returns (page_category, most_outdated_page, page_outdated_duration).
    """
    rows = _category_rows(page_durations(links_of_members(tables, categories)), tables, categories)
    best = best_per_group(rows, ["category"], "duration")
    return best.select(
        F.col("category").alias("page_category"),
        F.col("page_id").alias("most_outdated_page"),
        F.col("duration").alias("page_outdated_duration"),
    )


def documented_winners(tables: WikiTables, categories: DataFrame | None = None) -> DataFrame:
    """Winner as documented: per category, the member page with the largest positive gap, ties to the smallest id.

    Returns (category, page_id, outdated_seconds); categories without an outdated member are absent.
    """
    gaps = page_gaps(links_of_members(tables, categories)).where(F.col("gap") > 0)
    rows = _category_rows(gaps, tables, categories)
    best = best_per_group(rows, ["category"], "gap")
    return best.select("category", "page_id", F.col("gap").alias("outdated_seconds"))


def most_outdated_top_ten(tables: WikiTables, max_rank: int = TOP_RANK, ranked: DataFrame | None = None) -> DataFrame:
    """The flagship table: winner as coded of each top category (rank <= 11, NULL group ranked but never chosen)."""
    ranked = ranked if ranked is not None else category_rank(wiki_info(tables))
    return coded_winners(tables, top_categories(ranked, max_rank)).select("page_category", "most_outdated_page")


MOST_OUTDATED_TOP_TEN_SQL = with_ctes(
    DISTINCT_INPUTS_SQL, WIKI_INFO_CTE, WIKI_PAGE_LINKS_CTE, CATEGORY_RANK_CTE, CODED_WINNERS_CTE
) + f"""
SELECT w.* FROM winners w JOIN cr ON cr.category = w.page_category WHERE cr.category_rank <= {TOP_RANK}
"""


def most_outdated_top_ten_literal(tables: WikiTables, max_rank: int = 10) -> DataFrame:
    """The flagship read literally: the ten largest named categories, uncategorized pages left out of the ranking."""
    ranked = named_category_rank(wiki_info(tables))
    return coded_winners(tables, top_categories(ranked, max_rank)).select("page_category", "most_outdated_page")


MOST_OUTDATED_TOP_TEN_LITERAL_SQL = with_ctes(
    DISTINCT_INPUTS_SQL, WIKI_INFO_CTE, WIKI_PAGE_LINKS_CTE, CODED_WINNERS_CTE
) + """
, named AS (
  SELECT category, rank() OVER (ORDER BY count(*) DESC) AS category_rank
  FROM wi WHERE category IS NOT NULL GROUP BY category
)
SELECT w.* FROM winners w JOIN named n ON n.category = w.page_category WHERE n.category_rank <= 10
"""


MOST_OUTDATED_ALL_CATEGORIES_SQL = (
    with_ctes(DISTINCT_INPUTS_SQL, WIKI_PAGE_LINKS_CTE, CODED_WINNERS_CTE) + "SELECT * FROM winners"
)

MOST_OUTDATED_DOCUMENTED_SQL = with_ctes(DISTINCT_INPUTS_SQL, PAGE_GAPS_CTE) + "SELECT * FROM documented"

MOST_OUTDATED_TOP_TEN_DOCUMENTED_SQL = with_ctes(
    DISTINCT_INPUTS_SQL, WIKI_INFO_CTE, CATEGORY_RANK_CTE, PAGE_GAPS_CTE
) + f"""
SELECT d.* FROM documented d JOIN cr ON cr.category = d.category WHERE cr.category_rank <= {TOP_RANK}
"""


def top_ten_documented(tables: WikiTables, max_rank: int = TOP_RANK) -> DataFrame:
    top = top_categories(category_rank(wiki_info(tables)), max_rank)
    return documented_winners(tables, top)


def page_rows(tables: WikiTables) -> DataFrame:
    """Page columns as the curated tables show them, keyed by page_id."""
    return page_times(tables.page).select(
        "page_id", "page_namespace", utf8_text("page_title").alias("page_title"),
        F.col("modified").alias("last_modification_date"),
    )


def winner_rows(winners: DataFrame, tables: WikiTables) -> DataFrame:
    """Each (page_category, most_outdated_page) as the winner's curated page row in that category."""
    pages = page_rows(tables)
    return winners.join(pages, winners.most_outdated_page == pages.page_id).select(
        "page_id", "page_namespace", "page_title", F.col("page_category").alias("category"), "last_modification_date"
    )


def answers(tables: WikiTables, max_rank: int = TOP_RANK, categories: DataFrame | None = None) -> DataFrame:
    """Answers for every category that has a winner, or only for `categories`: source 'stored' for top categories, else
    'computed'.

    The lookup's two steps, the precomputed top table and the on-demand computation from the link table, give the
    same winner for a top category, so one pass over all categories answers both.
    """
    ranked = category_rank(wiki_info(tables))
    top = top_categories(ranked, max_rank).select(F.col("category").alias("page_category"), F.lit(True).alias("top"))
    winners = coded_winners(tables, categories).join(top, "page_category", "left")
    pages = page_rows(tables)
    rows = winners.join(pages, winners.most_outdated_page == pages.page_id)
    return rows.select(
        F.col("page_category").alias("category"),
        F.when(F.col("top"), F.lit("stored")).otherwise(F.lit("computed")).alias("source"),
        "page_id", "page_namespace", "page_title", "last_modification_date",
    )


def lookup(requests: DataFrame, answer_table: DataFrame, request_col: str = "category") -> DataFrame:
    """Answer each request exactly as typed; a NULL or unknown category is 'not_found' with NULL page columns.

    The category is matched as data in a join, never spliced into SQL text.
    """
    joined = requests.join(answer_table, requests[request_col] == answer_table["category"], "left")
    return joined.select(
        "request_id",
        requests[request_col].alias("category"),
        F.coalesce(answer_table["source"], F.lit("not_found")).alias("source"),
        "page_id", "page_namespace", "page_title", "last_modification_date",
    )


def on_demand(tables: WikiTables, category: str) -> DataFrame:
    """One category's winner computed from the link table, as its page row; no row if the category has no links."""
    if category is None:
        raise ValueError("a category name is required")
    wanted = tables.page.sparkSession.createDataFrame([(category,)], "category string")
    winners = coded_winners(tables, wanted)
    return winner_rows(winners, tables)


def precomputed(tables: WikiTables, max_rank: int = TOP_RANK) -> DataFrame:
    """Every top category's stored winner as its curated page row."""
    return winner_rows(most_outdated_top_ten(tables, max_rank), tables)


def coded_vs_documented(tables: WikiTables) -> DataFrame:
    """Both winners of each category, from one pass over the links and one over the memberships."""
    rows = _category_rows(link_times(tables), tables, None).withColumn("neg_id", -F.col("page_id"))
    coded = F.max(F.struct(F.col("duration").isNotNull().alias("has_value"), "duration", "neg_id"))
    documented = F.max(F.when(F.col("gap") > 0, F.struct("gap", "neg_id")))
    both = rows.groupBy("category").agg(coded.alias("coded"), documented.alias("documented")).select(
        "category", (-F.col("coded.neg_id")).alias("coded_page"), (-F.col("documented.neg_id")).alias("documented_page")
    )
    return both.withColumn("same", F.coalesce(F.col("coded_page") == F.col("documented_page"), F.lit(False)))


def page_staleness(tables: WikiTables) -> DataFrame:
    """Per page with resolved links: how many, how many newer than the page, and the largest gaps either way."""
    links = resolved_links(tables).where(F.col("link_page_id").isNotNull())
    links = links.dropDuplicates(["pl_from", "pl_namespace", "pl_title"])
    diff: Column = F.col("page_s") - F.col("link_s")
    return links.groupBy(F.col("pl_from").alias("page_id")).agg(
        F.count(F.lit(1)).alias("resolved_links"),
        F.count(F.when(F.col("link_s") > F.col("page_s"), True)).alias("newer_links"),
        F.max(diff).alias("max_page_minus_link"),
        F.max(-diff).alias("max_link_minus_page"),
    )


def outdated_pages_per_category(tables: WikiTables) -> DataFrame:
    """Per category: distinct member pages, those linking to an existing page, and those that are outdated."""
    pages = page_times(tables.page)
    gaps = page_gaps(tables, pages)
    cats = memberships(tables.categorylinks).join(
        pages.select(F.col("page_id").alias("cl_from")), "cl_from"
    ).dropDuplicates(["cl_from", "category"])
    rows = cats.join(gaps, cats.cl_from == gaps.page_id, "left")
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("page_id").alias("linking_members"),
        F.count(F.when(F.col("gap") > 0, True)).alias("outdated_members"),
    )
    return out.withColumn("share", F.col("outdated_members") / F.col("members"))


def pages_outdating_others(tables: WikiTables) -> DataFrame:
    """Per page, how many pages link to it and were last modified before it, and by how many seconds at most."""
    links = replace(tables, pagelinks=tables.link_rows.select("pl_from", "pl_namespace", "pl_title").distinct())
    later = resolved_links(links).where(F.col("link_s") > F.col("page_s"))
    return later.groupBy(F.col("link_page_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("outdated_pages"), F.max(F.col("link_s") - F.col("page_s")).alias("max_outdated_seconds")
    )


PAGES_OUTDATING_OTHERS_SQL = f"""
WITH times AS (SELECT *, {ts_sql('page_touched')} AS modified FROM wiki_page)
SELECT t.page_id, count(DISTINCT p.page_id) AS outdated_pages,
       max(date_diff('second', p.modified, t.modified)) AS max_outdated_seconds
FROM wiki_pagelinks l JOIN times p ON p.page_id = l.pl_from
JOIN times t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title AND t.modified > p.modified
GROUP BY t.page_id
"""


def folded_lookup(requests: DataFrame, tables: WikiTables, max_rank: int = TOP_RANK) -> DataFrame:
    """Answer requests ignoring case and accents: a request matches the smallest category (by UTF-8 bytes) among
    those with a winner whose folded text equals the request's; the answer is that category's exact-match answer.

    Folding runs once per distinct category and once per distinct request text.
    """
    from linkscope.functions import fold_text

    answer_table = answers(tables, max_rank)
    names = answer_table.select("category").distinct().select("category", fold_text("category").alias("folded"))
    matched = names.groupBy("folded").agg(F.min("category").alias("matched_category"))
    by_fold = matched.join(answer_table, matched.matched_category == answer_table.category).drop("category")
    texts = requests.select("category").distinct().where(F.col("category").isNotNull())
    folded_requests = requests.join(
        texts.select("category", fold_text("category").alias("folded")), "category", "left"
    )
    joined = folded_requests.join(by_fold, "folded", "left")
    return joined.select(
        "request_id", "category", "matched_category",
        F.coalesce(F.col("source"), F.lit("not_found")).alias("source"),
        "page_id", "page_namespace", "page_title", "last_modification_date",
    )


_WINNER_TABLES = (DISTINCT_INPUTS_SQL, WIKI_INFO_CTE, WIKI_PAGE_LINKS_CTE, CATEGORY_RANK_CTE, CODED_WINNERS_CTE)

MOST_OUTDATED_LOOKUP_SQL = with_ctes(*_WINNER_TABLES, ANSWERS_CTE) + """
SELECT r.request_id, r.category, coalesce(a.source, 'not_found') AS source,
       wi.page_id, wi.page_namespace, wi.page_title, wi.last_modification_date
FROM category_requests r LEFT JOIN ans a ON a.category = r.category
LEFT JOIN wi ON wi.page_id = a.page_id AND wi.category = r.category
"""

MOST_OUTDATED_PRECOMPUTED_SQL = with_ctes(*_WINNER_TABLES) + f"""
SELECT wi.* FROM winners w JOIN cr ON cr.category = w.page_category AND cr.category_rank <= {TOP_RANK}
JOIN wi ON wi.page_id = w.most_outdated_page AND wi.category = w.page_category
"""

MOST_OUTDATED_ON_DEMAND_SQL = with_ctes(*_WINNER_TABLES) + """
SELECT wi.* FROM winners w JOIN wi ON wi.page_id = w.most_outdated_page AND wi.category = w.page_category
WHERE w.page_category = 'Café_culture'
"""

CODED_VS_DOCUMENTED_SQL = with_ctes(DISTINCT_INPUTS_SQL, WIKI_PAGE_LINKS_CTE, CODED_WINNERS_CTE, PAGE_GAPS_CTE) + """
SELECT w.page_category AS category, w.most_outdated_page AS coded_page, d.page_id AS documented_page,
       coalesce(w.most_outdated_page = d.page_id, false) AS same
FROM winners w LEFT JOIN documented d ON d.category = w.page_category
"""

PAGE_STALENESS_SQL = f"""
WITH pl AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM wiki_pagelinks),
r AS (
  SELECT pl.pl_from, {ts_sql('p.page_touched')} AS ps, {ts_sql('t.page_touched')} AS lt
  FROM pl JOIN wiki_page p ON p.page_id = pl.pl_from
  JOIN wiki_page t ON t.page_namespace = pl.pl_namespace AND t.page_title = pl.pl_title
)
SELECT pl_from AS page_id, count(*) AS resolved_links, count(*) FILTER (WHERE lt > ps) AS newer_links,
       max(date_diff('second', lt, ps)) AS max_page_minus_link, max(date_diff('second', ps, lt)) AS max_link_minus_page
FROM r GROUP BY pl_from
"""

OUTDATED_PAGES_PER_CATEGORY_SQL = with_ctes(DISTINCT_INPUTS_SQL, PAGE_GAPS_CTE) + f"""
, members AS (
  SELECT DISTINCT c.cl_from, {text_sql('c.cl_to')} AS category
  FROM wiki_categorylinks c JOIN wiki_page p ON p.page_id = c.cl_from
)
SELECT m.category, count(*) AS members, count(g.page_id) AS linking_members,
       count(*) FILTER (WHERE g.gap > 0) AS outdated_members,
       CAST(count(*) FILTER (WHERE g.gap > 0) AS DOUBLE) / count(*) AS share
FROM members m LEFT JOIN gaps g ON g.page_id = m.cl_from GROUP BY m.category
"""

UNIQUE_KEY_VIOLATIONS_SQL = with_ctes(RAW_INPUTS_SQL, WIKI_PAGE_LINKS_CTE) + """
SELECT page_category, page_id, link_page_id, count(*) AS rows FROM wpl
WHERE page_category IS NOT NULL AND link_page_id IS NOT NULL
GROUP BY page_category, page_id, link_page_id HAVING count(*) > 1
"""


def top_category_links(tables: WikiTables, max_rank: int = TOP_RANK) -> DataFrame:
    """Rows of the link table whose category is a top category; a NULL category never matches.

    Memberships in other categories and links of other pages are left out first, so they are never joined.
    """
    top = staged(top_categories(category_rank(wiki_info(tables)), max_rank).select("category"), "top-categories")
    members = staged(tables.categorylinks.join(top, utf8_text("cl_to") == top.category, "left_semi"), "top-members")
    links = tables.pagelinks.join(members.select(F.col("cl_from").alias("pl_from")).distinct(), "pl_from", "left_semi")
    links = staged(links, "top-links")
    kept = replace(
        tables, categorylinks=members, stored_categorylinks=members, pagelinks=links, stored_pagelinks=links
    )
    return wiki_page_links(kept).where(F.col("page_category").isNotNull())


TOP_CATEGORY_LINKS_SQL = with_ctes(DISTINCT_INPUTS_SQL, WIKI_INFO_CTE, WIKI_PAGE_LINKS_CTE, CATEGORY_RANK_CTE) + f"""
SELECT * FROM wpl WHERE page_category IN (SELECT category FROM cr WHERE category_rank <= {TOP_RANK})
"""


def links_with_category_winner(tables: WikiTables) -> DataFrame:
    """Every link-table row with a named category, carrying its category's winner as `most_outdated_page`.

    The winners are computed by aggregate, rather than by a window over each category, so the largest category is never
    sorted in one task. They are joined to the memberships, before these multiply the links.
    """
    winners = coded_winners(tables).select(F.col("page_category").alias("category"), "most_outdated_page")
    return wiki_page_links(tables, winners).where(F.col("page_category").isNotNull())


LINKS_WITH_CATEGORY_WINNER_SQL = with_ctes(DISTINCT_INPUTS_SQL, WIKI_PAGE_LINKS_CTE, CODED_WINNERS_CTE) + """
SELECT wpl.*, w.most_outdated_page FROM wpl JOIN winners w ON w.page_category = wpl.page_category
"""
