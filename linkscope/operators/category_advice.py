"""Upkeep of categories: which ones share their pages, and which one an uncategorized article belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.curate import TARGET_KEY, hot_targets
from linkscope.operators.links import member_pages
from linkscope.operators.oracle_sql import text_sql
from linkscope.operators.skew import heavy_keys, split_hot_join
from linkscope.session import staged
from linkscope.sources.raw import WikiTables

#: Categories of one page that are paired in one group; a page in more of them is dealt over several groups.
PAIRED_AT_ONCE = 500


def named_members(tables: WikiTables) -> DataFrame:
    """Distinct (cl_from, category) memberships of existing pages in named categories, written once for all their uses."""
    return staged(member_pages(tables).where(F.col("category").isNotNull()), "named-members")


def category_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("category").agg(F.count(F.lit(1)).alias("members"))


def category_overlap(tables: WikiTables, paired_at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """Every two categories with common pages: how many, and their share of the pages that are in either.

    Pairs come only from pages that are in both. The categories of a page are dealt into blocks and each two blocks are
    paired on their own, so a page in very many categories is worked on by many tasks. Sizes travel with the
    memberships, so the pairs are shuffled once, after they were counted within each task.
    """
    members = named_members(tables)
    sized = split_hot_join(members, category_sizes(members), ["category"], "inner", heavy_keys(members, ["category"]))
    blocks = members.groupBy("cl_from").agg(F.ceil(F.count(F.lit(1)) / paired_at_once).alias("blocks"))
    dealt = sized.join(blocks.hint("merge"), "cl_from").withColumn("block", F.pmod(F.xxhash64("category"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    a = dealt.select("cl_from", F.col("block").alias("block_a"), others.alias("block_b"),
                     F.col("category").alias("category_a"), F.col("members").alias("members_a"))
    b = dealt.select("cl_from", others.alias("block_a"), F.col("block").alias("block_b"),
                     F.col("category").alias("category_b"), F.col("members").alias("members_b"))
    pairs = a.join(b.hint("merge"), ["cl_from", "block_a", "block_b"]).where(F.col("category_a") < F.col("category_b"))
    shared = pairs.groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("shared_pages"), F.first(F.col("members_a") + F.col("members_b")).alias("members")
    )
    overlap = F.col("shared_pages") / (F.col("members") - F.col("shared_pages"))
    return shared.select("category_a", "category_b", "shared_pages", overlap.alias("overlap"))


_NAMED_MEMBERS_SQL = f"""
WITH m AS (
  SELECT DISTINCT cl_from, {text_sql('cl_to')} AS category
  FROM wiki_categorylinks JOIN wiki_page ON page_id = cl_from WHERE {text_sql('cl_to')} IS NOT NULL
),
sizes AS (SELECT category, count(*) AS members FROM m GROUP BY category)
"""

CATEGORY_OVERLAP_SQL = _NAMED_MEMBERS_SQL + """
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_pages,
       count(*) / CAST(any_value(sa.members) + any_value(sb.members) - count(*) AS DOUBLE) AS overlap
FROM m a JOIN m b ON a.cl_from = b.cl_from AND a.category < b.category
JOIN sizes sa ON sa.category = a.category JOIN sizes sb ON sb.category = b.category
GROUP BY a.category, b.category
"""


def suggested_categories(tables: WikiTables) -> DataFrame:
    """For each uncategorized article the category that holds most of the pages it links to, and how many of them.

    Ties go to the category with fewer members, then to the first name in bytes. Each page's categories are gathered
    before links are joined, so a target that draws a large share of all links can be joined by broadcast.
    """
    is_article = (F.col("page_namespace") == 0) & (F.col("page_is_redirect") == 0)
    categorized = tables.membership_rows.select(F.col("cl_from").alias("page_id")).distinct().hint("merge")
    articles = tables.page.where(is_article).select("page_id").join(categorized, "page_id", "left_anti").hint("merge")
    links = tables.link_rows.select(F.col("pl_from").alias("page_id"), *TARGET_KEY).join(articles, "page_id", "left_semi").distinct()
    members = named_members(tables)
    titles = tables.page.select(
        F.col("page_id").alias("cl_from"), F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")
    ).distinct()
    gathered = members.join(titles.hint("merge"), "cl_from").groupBy(*TARGET_KEY).agg(F.collect_list("category").alias("categories"))
    found = split_hot_join(links, gathered, TARGET_KEY, "inner", hot_targets(tables))
    counts = found.select("page_id", F.explode("categories").alias("category")).groupBy("page_id", "category").agg(
        F.count(F.lit(1)).alias("linked_members")
    )
    sized = split_hot_join(counts, category_sizes(members), ["category"], "inner", heavy_keys(members, ["category"]))
    best = F.min(F.struct((-F.col("linked_members")).alias("fewest"), "members", "category")).alias("best")
    return sized.groupBy("page_id").agg(best).select("page_id", "best.category", (-F.col("best.fewest")).alias("linked_members"))


SUGGESTED_CATEGORIES_SQL = _NAMED_MEMBERS_SQL + """
, linked AS (
  SELECT DISTINCT p.page_id, t.page_id AS target
  FROM wiki_page p JOIN wiki_pagelinks ON pl_from = p.page_id
  JOIN wiki_page t ON t.page_namespace = pl_namespace AND t.page_title = pl_title
  WHERE p.page_namespace = 0 AND p.page_is_redirect = 0 AND p.page_id NOT IN (SELECT cl_from FROM wiki_categorylinks)
),
counted AS (SELECT page_id, category, count(*) AS linked_members FROM linked JOIN m ON cl_from = target GROUP BY ALL)
SELECT page_id, category, linked_members FROM counted JOIN sizes USING (category)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY linked_members DESC, members, category) = 1
"""
