"""Lookups by page, effects of page changes, retired tables and category advice on small wikis made up for the tests."""

import datetime
import os

import pytest

from linkscope.operators import category_advice, outdated
from linkscope.plans import refresh
from linkscope.sources.raw import WikiTables
from linkscope.sources.store import TableStore
from tests.helpers import CL_SCHEMA, PAGE_SCHEMA, PL_SCHEMA, b, f1_tables, rows_of

CHANGES = "change_id long, page_id long, page_namespace int, page_title binary, page_touched binary, change_kind string, event_time timestamp"


def feed(spark, *rows):
    """Changes of (page id, kind, title or None, touched or None), one minute apart."""
    start = datetime.datetime(2026, 10, 1)
    return spark.createDataFrame(
        [
            (k, page, 0, title and b(title), touched and b(touched), kind, start + datetime.timedelta(minutes=k))
            for k, (page, kind, title, touched) in enumerate(rows)
        ],
        CHANGES,
    )


def rows_read(df):
    """Rows that the table scan of a filter without shuffles passes on: those of row groups that it could not skip."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def winners_by_full_runs(tables, after):
    old, new = (
        {r.page_category: r.most_outdated_page for r in outdated.coded_winners(state).collect()}
        for state in (tables, tables.with_page(after))
    )
    return sorted((c, old.get(c), new.get(c)) for c in old | new if old.get(c) != new.get(c))


def test_suggested_category_breaks_ties_by_size_then_name(spark):
    pages = [(k, 0, b(f"P{k}"), b("20220101000000"), 0) for k in range(1, 9)]
    cats = [(1, "Big"), (2, "Big"), (3, "Big"), (1, "Small"), (2, "Small"), (4, "B"), (4, "A"), (4, "\udcff")]
    links = [(6, 1), (6, 2), (6, 1), (7, 4), (8, 5), (5, 3), (5, 4), (1, 4)]
    tables = WikiTables.of(
        spark.createDataFrame(pages, PAGE_SCHEMA + ", page_is_redirect int"),
        spark.createDataFrame([(page, name.encode("utf-8", "surrogateescape")) for page, name in cats], CL_SCHEMA),
        spark.createDataFrame([(page, 0, b(f"P{target}")) for page, target in links], PL_SCHEMA),
    )
    found = category_advice.suggested_categories(tables).collect()
    assert {tuple(r) for r in found} == {(6, "Small", 2), (7, "A", 1), (5, "A", 1)}


def test_overlap_of_pages_in_many_categories_is_counted_in_blocks(spark):
    cats = [(1, b(f"C{k:02}")) for k in range(30)] + [(2, b("C03")), (2, b("C07")), (3, b("C03")), (2, b("C07")), (98, b("C01"))]
    tables = f1_tables(spark)
    tables = WikiTables.of(tables.page, spark.createDataFrame(cats, CL_SCHEMA), tables.pagelinks)
    found = rows_of(category_advice.category_overlap(tables, paired_at_once=4))
    assert found == rows_of(category_advice.category_overlap(tables)) and len(found) == 30 * 29 // 2
    assert {(a, c): (shared, share) for a, c, shared, share in found}["C03", "C07"] == (2, round(2 / 3, 6))


def test_only_replaced_tables_of_the_same_run_are_removed(spark, tmp_folder):
    tables = f1_tables(spark)
    other, store = TableStore(spark, tmp_folder), TableStore(spark, tmp_folder)
    kept = other.save({"notes": spark.range(2)})["notes"]
    left = refresh.refresh_and_retire(tables, feed(spark, (3, "delete", None, None)), store)
    assert store.names() == ["notes", *sorted(left)] and all(store.read(name).count() for name in store.names())
    assert len(os.listdir(f"{tmp_folder}/published")) == 2
    files = [os.path.join(folder, name) for folder, _, names in os.walk(f"{tmp_folder}/data") for name in names]
    assert {name.split("/data/")[1].split("/")[1] for name in files} == {"notes", *left}
    with pytest.raises(ValueError, match="not written by this store"):
        store.remove(kept)
    first, second = (path.split("/")[-2] for path in (store.save({"t": spark.range(1)})["t"], store.save({"u": spark.range(1)})["u"]))
    with pytest.raises(ValueError, match="does not replace"):
        store.retire(first, replaced_by=second)
