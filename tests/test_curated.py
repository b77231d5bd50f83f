"""Golden tests on the eight-page graph F1 and the rank cut-off cases F2."""

import datetime

import pytest
from pyspark.sql import functions as F

from linkscope.operators import curate, outdated, ranking
from linkscope.operators.ranking import rank_by_count, top_categories
from linkscope.sources.raw import WikiTables
from tests.helpers import PAGE_SCHEMA, CL_SCHEMA, PL_SCHEMA, b, f1_tables, rows_of


@pytest.fixture(scope="module", params=[False, True], ids=["binary", "string"])
def f1(spark, request):
    return f1_tables(spark, as_text=request.param)


def test_wiki_info_rows(f1):
    got = rows_of(curate.wiki_info(f1).select("page_id", "category"))
    assert got == sorted(
        [(1, "Months"), (2, "Months"), (3, "Months"), (3, "Food"), (4, None), (5, "Linkless"), (6, "Broken"),
         (7, "Months"), (8, "Loops")],
        key=lambda r: (r[0], r[1] is None, r[1]),
    )


def test_wiki_info_decodes_and_parses(f1):
    row = curate.wiki_info(f1).where("page_id = 3").first()
    assert row.page_title == "Café"
    assert row.last_modification_date == datetime.datetime(2022, 1, 1, 0, 10, 0)


def test_category_rank(f1):
    got = {r.category: (r.pages, r.category_rank) for r in ranking.wiki_category_rank(f1).collect()}
    assert got == {"Months": (4, 1), "Food": (1, 2), "Linkless": (1, 2), "Broken": (1, 2), "Loops": (1, 2),
                   None: (1, 2)}


def test_wiki_page_links_rows(f1):
    got = rows_of(curate.wiki_page_links(f1).select("page_category", "page_id", "link_page_id", "page_outdated_duration"))
    expected = [
        ("Months", 1, 2, -60), ("Months", 1, 3, -600), ("Months", 2, 1, 60), ("Months", 3, 1, 600),
        ("Months", 7, 3, -600), ("Food", 3, 1, 600), ("Loops", 8, 8, 0), ("Broken", 6, None, None),
        ("Broken", 6, None, None), (None, 4, 1, 3600), (None, 5, None, None),
    ]
    assert got == rows_of(f1.page.sparkSession.createDataFrame(expected, "c string, p long, l long, d long"))


def test_row_count_law(f1):
    wpl = curate.wiki_page_links(f1)
    links = f1.pagelinks.join(f1.page.select(F.col("page_id").alias("pl_from")), "pl_from").groupBy("pl_from").count()
    cats = f1.categorylinks.groupBy(F.col("cl_from").alias("pl_from")).agg(F.count("*").alias("c"))
    pages = f1.page.select(F.col("page_id").alias("pl_from"))
    law = pages.join(links, "pl_from", "left").join(cats, "pl_from", "left").select(
        F.when(F.col("count").isNull(), 1).otherwise(F.col("count") * F.greatest(F.coalesce("c", F.lit(0)), F.lit(1)))
        .alias("n")
    )
    assert wpl.count() == law.agg(F.sum("n")).first()[0]


def test_coded_winners(f1):
    got = {r.page_category: r.most_outdated_page for r in outdated.coded_winners(f1).collect()}
    assert got == {"Months": 3, "Food": 3, "Broken": 6, "Loops": 8}


def test_top_ten_matches_wide_table(f1):
    top = {r.page_category: r.most_outdated_page for r in outdated.most_outdated_top_ten(f1).collect()}
    assert top == {"Months": 3, "Food": 3, "Broken": 6, "Loops": 8}


def test_documented_winners(f1):
    got = rows_of(outdated.documented_winners(f1))
    assert got == [("Months", 1, 600)]


def test_tie_goes_to_smallest_page(spark):
    tables = f1_tables(spark, extra_links=[(7, 0, b("May"))], extra_cats=[(1, b("Pair")), (7, b("Pair"))])
    got = {r.page_category: r.most_outdated_page for r in outdated.coded_winners(tables).collect()}
    assert got["Pair"] == 1


def test_lookup_hit_fallback_and_miss(spark):
    tables = f1_tables(spark)
    requests = spark.createDataFrame(
        # Made-up requests, including quote-injection text, for the test.
        [(1, "Months"), (2, "Food"), (3, "Linkless"), (4, "Orphan"), (5, "x' OR '1'='1"), (6, None), (7, "months")],
        "request_id long, category string",
    )
    got = {r.request_id: (r.source, r.page_id) for r in outdated.lookup(requests, outdated.answers(tables, 1)).collect()}
    assert got == {1: ("stored", 3), 2: ("computed", 3), 3: ("not_found", None), 4: ("not_found", None),
                   5: ("not_found", None), 6: ("not_found", None), 7: ("not_found", None)}
    folded = {r.request_id: (r.matched_category, r.page_id) for r in outdated.folded_lookup(requests, tables).collect()}
    assert folded[7] == ("Months", 3)


def test_on_demand_and_precomputed_agree(spark):
    tables = f1_tables(spark)
    stored = {r.category: r.page_id for r in outdated.precomputed(tables).collect()}
    for category, page in stored.items():
        assert [r.page_id for r in outdated.on_demand(tables, category).collect()] == [page]
    assert outdated.on_demand(tables, "Linkless").count() == 0
    with pytest.raises(ValueError):
        outdated.on_demand(tables, None)


def _f2(spark, sizes, uncategorized):
    pages, cats, links, pid = [], [], [], 1
    for k, size in enumerate(sizes, start=1):
        for _ in range(size):
            pages.append((pid, 0, b(f"P{pid}"), b("20220101000000")))
            cats.append((pid, b(f"C{k:02d}")))
            links.append((pid, 0, b("P1")))
            pid += 1
    for _ in range(uncategorized):
        pages.append((pid, 0, b(f"P{pid}"), b("20220101000000")))
        links.append((pid, 0, b("P1")))
        pid += 1
    return WikiTables.of(spark.createDataFrame(pages, PAGE_SCHEMA), spark.createDataFrame(cats, CL_SCHEMA),
                         spark.createDataFrame(links, PL_SCHEMA))


@pytest.mark.parametrize(
    "sizes,uncategorized,expected",
    [
        (list(range(13, 1, -1)), 20, [f"C{k:02d}" for k in range(1, 11)]),
        (list(range(13, 1, -1)), 0, [f"C{k:02d}" for k in range(1, 12)]),
        (list(range(13, 3, -1)) + [4, 4], 20, [f"C{k:02d}" for k in range(1, 13)]),
    ],
)
def test_rank_cut_off(spark, sizes, uncategorized, expected):
    tables = _f2(spark, sizes, uncategorized)
    got = sorted(r.page_category for r in outdated.most_outdated_top_ten(tables).collect())
    assert got == expected


def test_rank_by_count_matches_window(spark):
    counts = spark.createDataFrame([(f"c{i}", (i * 7) % 5) for i in range(40)], "category string, pages long")
    got = {r.category: r.category_rank for r in rank_by_count(counts).collect()}
    values = {r.category: r.pages for r in counts.collect()}
    for c, v in values.items():
        assert got[c] == 1 + sum(1 for x in values.values() if x > v)
    assert top_categories(rank_by_count(counts), 1).count() == sum(1 for v in values.values() if v == 4)


def test_hot_split_join_equals_plain_join(spark, sf001):
    from linkscope.operators.curate import TARGET_KEY, links_of_pages, page_times, resolve_targets
    from linkscope.operators.skew import heavy_keys

    tables = WikiTables.load(spark, sf001)
    pages = page_times(tables.page)
    links = links_of_pages(tables, pages)
    hot = heavy_keys(links.select(*TARGET_KEY), TARGET_KEY, max_keys=50)
    assert 0 < hot.count() <= 50
    split = resolve_targets(links, pages, hot)
    none_hot = resolve_targets(links, pages, hot.limit(0))
    assert rows_of(split) == rows_of(none_hot)
