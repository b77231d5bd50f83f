"""One page owning a third of all links and one target drawing a third: results equal the plain joins."""

import re

from pyspark.sql import functions as F

from linkscope.functions import compact_epoch_seconds, utf8_text
from linkscope.operators import curate, outdated
from linkscope.operators.links import member_pages
from linkscope.operators.skew import heavy_keys, split_hot_join
from linkscope.sources.raw import WikiTables
from tests.helpers import CL_SCHEMA, PAGE_SCHEMA, PL_SCHEMA, b, rows_of


def _skewed(spark):
    # Made-up pages for the test: page 1 links to 600 pages, 600 pages link to page 2, the rest link sparsely.
    n = 1200
    pages = [(i, 0, b(f"T{i}"), b(f"2022010{1 + i % 9}00{i % 60:02d}00")) for i in range(1, n + 1)]
    links = [(1, 0, b(f"T{i}")) for i in range(3, 603)]
    links += [(i, 0, b("T2")) for i in range(603, 1203) if i <= n]
    links += [(i, 0, b(f"T{(i * 7) % n + 1}")) for i in range(3, 600)]
    links += [(i, 0, b("Missing")) for i in range(3, 50)]
    cats = [(i, b(f"C{i % 5}")) for i in range(1, n + 1) if i % 4]
    return WikiTables.of(
        spark.createDataFrame(pages, PAGE_SCHEMA), spark.createDataFrame(cats, CL_SCHEMA),
        spark.createDataFrame(links, PL_SCHEMA),
    )


def _plain_link_table(t):
    p1 = t.page.select(
        "page_id", "page_namespace", "page_title", compact_epoch_seconds("page_touched").alias("s1")
    )
    p2 = t.page.select(
        F.col("page_id").alias("link_page_id"), F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"), compact_epoch_seconds("page_touched").alias("s2"),
    )
    rows = (
        p1.join(t.pagelinks, p1.page_id == t.pagelinks.pl_from, "left")
        .join(p2, ["pl_namespace", "pl_title"], "left")
        .join(t.categorylinks, F.col("pl_from") == t.categorylinks.cl_from, "left")
    )
    return rows.select(
        utf8_text("cl_to").alias("page_category"), "page_id", "link_page_id", (F.col("s1") - F.col("s2")).alias("d")
    )


def test_hot_keys_are_found(spark):
    t = _skewed(spark)
    sources = {r.pl_from for r in heavy_keys(t.pagelinks.select("pl_from"), ["pl_from"], max_keys=10).collect()}
    targets = {bytes(r.pl_title) for r in heavy_keys(t.pagelinks.select("pl_namespace", "pl_title"),
                                                     ["pl_namespace", "pl_title"], max_keys=10).collect()}
    assert sources == {1} and targets == {b"T2"}


def test_skewed_link_table_equals_plain_joins(spark):
    t = _skewed(spark)
    got = curate.wiki_page_links(t).select("page_category", "page_id", "link_page_id", "page_outdated_duration")
    assert rows_of(got) == rows_of(_plain_link_table(t))
    assert rows_of(curate.wiki_info(t).select("page_id", "category")) == rows_of(
        t.page.join(t.categorylinks, t.page.page_id == t.categorylinks.cl_from, "left")
        .select("page_id", utf8_text("cl_to").alias("category"))
    )


def test_skewed_winners_equal_the_wide_table(spark):
    t = _skewed(spark)
    wide = _plain_link_table(t).where(F.col("page_category").isNotNull())
    expected = outdated.best_per_group(wide, ["page_category"], "d").select("page_category", "page_id")
    got = outdated.coded_winners(t).select("page_category", F.col("most_outdated_page").alias("page_id"))
    assert rows_of(got) == rows_of(expected)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_ids_do_not_go_through_the_driver(spark):
    assert "BroadcastExchange" not in _plan(member_pages(_skewed(spark)))


def test_only_hot_keys_of_a_lookup_table_are_broadcast(spark):
    left, right = spark.range(100).withColumn("a", F.lit(1)), spark.range(50).withColumn("b", F.lit(2))
    plan = _plan(split_hot_join(left, right, ["id"], "inner", spark.range(2)))
    assert "SortMergeJoin [id" in plan


def test_links_of_a_page_travel_as_one_row_for_each_category(spark):
    tables = _skewed(spark)
    packed = curate.packed_page_links(tables)
    few, spread = packed.where("page_id = 10"), packed.where("page_id = 1")
    assert rows_of(few.select("page_category", F.size("link_page_id"))) == [("C0", 2)]
    assert spread.count() > 1 and spread.agg(F.max(F.size("link_page_id"))).first()[0] < 50  # a third of all links
    assert rows_of(curate.unpacked_page_links(spread)) == rows_of(curate.wiki_page_links(tables).where("page_id = 1"))


def test_links_are_reduced_before_the_time_of_their_page_is_joined(spark):
    assert "Join [pl_from" not in _plan(outdated.page_durations(_skewed(spark)))


def test_both_winners_come_from_one_pass_over_the_memberships(spark):
    tables = _skewed(spark)
    both = outdated.coded_vs_documented(tables)
    assert len(re.findall(r"Aggregate\(keys?=\[category#\d+\]", _plan(both))) == 2  # within tasks, then over all
    coded = outdated.coded_winners(tables).select("page_category", "most_outdated_page")
    assert rows_of(both.select("category", "coded_page")) == rows_of(coded)
    documented = outdated.documented_winners(tables).select("category", "page_id")
    assert rows_of(both.where("documented_page IS NOT NULL").select("category", "documented_page")) == rows_of(documented)


def test_only_links_of_top_categories_are_joined(spark):
    made = _skewed(spark)
    large = spark.createDataFrame([(i, b("Large")) for i in range(800, 1201)], CL_SCHEMA)
    tables = WikiTables.of(made.page, made.categorylinks.union(large), made.pagelinks)
    top = outdated.top_category_links(tables, 1)
    joined = spark.read.parquet(*[path for path in top.inputFiles() if "top-links" in path])
    assert joined.count() == 401 < tables.pagelinks.count() / 2
    assert rows_of(top) == rows_of(curate.wiki_page_links(tables).where("page_category = 'Large'"))


def test_winners_are_joined_before_categories_multiply_the_links(spark):
    tables = _skewed(spark)
    rows = outdated.links_with_category_winner(tables)
    assert "Join [page_category" not in _plan(rows)
    winners = outdated.coded_winners(tables).select("page_category", "most_outdated_page")
    assert rows_of(rows) == rows_of(curate.wiki_page_links(tables).join(winners, "page_category"))
