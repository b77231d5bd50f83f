"""What a change feed does to results: categories whose winner changes, and links that break.

Only what the changed pages can reach is looked at again. A page's changes touch its own categories and, through its old
and its new title, the categories of the pages that link to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.operators import oracle_sql, outdated
from linkscope.operators.changes import MERGED_PAGES_CTE, PAGE_COLUMNS
from linkscope.operators.curate import TARGET_KEY, hot_targets, memberships
from linkscope.operators.skew import split_hot_join
from linkscope.sources.raw import WikiTables


def changed_pages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pages that differ between two states of the page table: `page_id` and structs `old` and `new`, NULL if missing."""
    values = F.struct(*PAGE_COLUMNS[1:])
    old, new = before.select("page_id", values.alias("old")), after.select("page_id", values.alias("new"))
    return old.join(new, "page_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))


def changed_titles(changed: DataFrame) -> DataFrame:
    """The link targets under which changed pages were or are found."""
    state = F.explode(F.array("old", "new")).alias("page")
    titles = changed.select(state).select(F.col("page.page_namespace").alias("pl_namespace"), F.col("page.page_title").alias("pl_title"))
    return titles.dropna().distinct()


def affected_pages(tables: WikiTables, changed: DataFrame) -> DataFrame:
    """Pages whose outdatedness may differ: the changed ones and those that link to them under any of their titles."""
    links = tables.link_rows.select("pl_from", *TARGET_KEY)
    linking = split_hot_join(links, changed_titles(changed), TARGET_KEY, "inner", hot_targets(tables))
    return linking.select(F.col("pl_from").alias("page_id")).unionByName(changed.select("page_id")).distinct()


def _winner(candidate: Column, duration: Column) -> Column:
    """The member page with the largest duration, missing ones last, ties to the smallest id; NULL without candidates."""
    order = F.struct(duration.isNotNull(), duration, -F.col("page_id"))
    return F.max_by(F.when(candidate, F.col("page_id")), F.when(candidate, order))


def winner_changes(tables: WikiTables, after: DataFrame, affected: DataFrame) -> DataFrame:
    """Categories whose most outdated page, as the pipeline codes it, differs once `after` is the page table.

    `affected` are the pages found by `affected_pages`. Categories without any of them keep their winner and are not
    computed. In the others, the duration of a page that is not affected counts for both states.
    """
    cats = memberships(tables.categorylinks).where(F.col("category").isNotNull())
    names = cats.join(affected, cats.cl_from == affected.page_id, "left_semi").select("category").distinct()
    old = outdated.page_durations(outdated.links_of_members(tables, names)).withColumn("was", F.lit(True))
    sources = affected.select(F.col("page_id").alias("pl_from"))
    own_links = WikiTables(after, tables.categorylinks, tables.pagelinks.join(sources, "pl_from", "left_semi"), tables.stored_pagelinks)
    new = outdated.page_durations(own_links).select("page_id", F.col("duration").alias("new_duration"), F.lit(True).alias("found"))
    new = affected.join(new, "page_id", "left").withColumn("affected", F.lit(True))
    both = old.join(new, "page_id", "full_outer").select(
        "page_id",
        "duration",
        F.col("was").isNotNull().alias("was"),
        F.when(F.col("affected"), F.col("new_duration")).otherwise(F.col("duration")).alias("new_duration"),
        F.when(F.col("affected"), F.col("found").isNotNull()).otherwise(F.lit(True)).alias("is"),
    )
    rows = both.join(cats.join(names, "category", "left_semi"), both.page_id == F.col("cl_from"))
    winners = rows.groupBy(F.col("category").alias("page_category")).agg(
        _winner(F.col("was"), F.col("duration")).alias("old_page"), _winner(F.col("is"), F.col("new_duration")).alias("new_page")
    )
    return winners.where(~F.col("old_page").eqNullSafe(F.col("new_page")))


REFRESH_WINNER_CHANGES_SQL = f"""
WITH before AS ({outdated.MOST_OUTDATED_ALL_CATEGORIES_SQL}),
after AS (
{oracle_sql.with_ctes(
    MERGED_PAGES_CTE, oracle_sql.DISTINCT_INPUTS_SQL, oracle_sql.wiki_page_links_cte("mp"), oracle_sql.CODED_WINNERS_CTE
)} SELECT * FROM winners)
SELECT page_category, b.most_outdated_page AS old_page, a.most_outdated_page AS new_page
FROM before b FULL JOIN after a USING (page_category)
WHERE b.most_outdated_page IS DISTINCT FROM a.most_outdated_page
"""


def links_broken_by_changes(tables: WikiTables, after: DataFrame) -> DataFrame:
    """Links that found a page before but find none in `after`, with that page and its new namespace and title.

    Titles are settled first: only those that a changed page gave up, and no other page took over, are looked up among the
    links. Of several pages with a title, the one with the smallest id was meant.
    """
    changed = changed_pages(tables.page, after)
    as_target = [F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")]
    given_up = changed.select("old.*").select(*as_target).distinct()
    lost = given_up.join(after.select(*as_target), TARGET_KEY, "left_anti")
    meant = tables.page.select("page_id", *as_target).join(lost, TARGET_KEY, "left_semi")
    meant = meant.groupBy(*TARGET_KEY).agg(F.min("page_id").alias("old_page_id"))
    new = changed.select(
        F.col("page_id").alias("old_page_id"),
        F.col("new.page_namespace").alias("new_namespace"),
        F.col("new.page_title").alias("new_title"),
    )
    links = tables.link_rows.select("pl_from", *TARGET_KEY)
    broken = split_hot_join(links, meant.join(new, "old_page_id"), TARGET_KEY, "inner", hot_targets(tables)).distinct()
    sources = after.select(F.col("page_id").alias("pl_from"))
    return broken.join(sources, "pl_from", "left_semi").select("pl_from", *TARGET_KEY, "old_page_id", "new_namespace", "new_title")


LINKS_BROKEN_BY_CHANGES_SQL = oracle_sql.with_ctes(MERGED_PAGES_CTE) + """
SELECT l.pl_from, l.pl_namespace, l.pl_title, l.old_page_id, n.page_namespace AS new_namespace, n.page_title AS new_title
FROM (
  SELECT pl_from, pl_namespace, pl_title, min(p.page_id) AS old_page_id
  FROM wiki_pagelinks JOIN wiki_page p ON p.page_namespace = pl_namespace AND p.page_title = pl_title
  WHERE pl_from IN (SELECT page_id FROM mp)
    AND NOT EXISTS (SELECT 1 FROM mp t WHERE t.page_namespace = pl_namespace AND t.page_title = pl_title)
  GROUP BY ALL
) l LEFT JOIN mp n ON n.page_id = l.old_page_id
"""
