import json

import pytest
from pyspark.sql import functions as F

from linkscope.plans import refresh
from linkscope.sources.export import write_json_lines
from linkscope.sources.store import TableStore
from tests.helpers import f1_tables, rows_of


def test_overwrite_replaces_and_old_stays_until_published(spark, tmp_folder):
    store = TableStore(spark, tmp_folder)
    first = store.overwrite("t", spark.range(3))
    assert first.count() == 3
    generation = "99999999T999999999999Z-unpublished"
    store.write("t", spark.range(10), generation)
    assert store.read("t").count() == 3
    assert store.overwrite("t", spark.range(5)).count() == 5


def test_snapshot_keeps_to_one_generation(spark, tmp_folder):
    store = TableStore(spark, tmp_folder)
    store.save({"a": spark.range(1), "b": spark.range(1)})
    a, b = store.snapshot("a", "b")
    store.save({"a": spark.range(2), "b": spark.range(2)})
    assert (a.count(), b.count()) == (1, 1)
    assert [table.count() for table in store.snapshot("b", "a")] == [2, 2]
    with pytest.raises(LookupError):
        store.snapshot("a", "c")


def test_full_refresh_publishes_all_and_reruns_identically(spark, tmp_folder):
    tables = f1_tables(spark)
    store = TableStore(spark, tmp_folder)
    first = {k: rows_of(v) for k, v in refresh.full_refresh(tables, store).items()}
    again = {k: rows_of(v) for k, v in refresh.full_refresh(tables, store).items()}
    assert first == again
    assert sorted(store.names()) == ["wiki_category_rank", "wiki_info", "wiki_most_outdated_top_ten",
                                     "wiki_page_links"]
    assert dict(r for r in first["wiki_most_outdated_top_ten"]) == {"Months": 3, "Food": 3, "Broken": 6, "Loops": 8}


def test_clustered_write_lets_a_category_filter_skip_files(spark, sf001, tmp_folder):
    from linkscope import jobs

    spark.conf.set("spark.linkscope.warehouse", tmp_folder)
    table = jobs.clustered_write(spark, sf001)
    files = table.select(F.input_file_name()).distinct().count()
    hit = table.where(F.col("page_category") == "Articles_with_map_points").select(F.input_file_name()).distinct()
    assert files > 1 and hit.count() < files


def test_json_lines_keep_nulls(spark, tmp_folder):
    df = spark.createDataFrame([(None, 3, 1), ("a\"b", 1, 2)], "category string, pages long, category_rank long")
    lines = [json.loads(r.json) for r in write_json_lines(spark, df, f"{tmp_folder}/out").collect()]
    assert sorted(lines, key=lambda d: d["pages"]) == [
        {"category": "a\"b", "pages": 1, "category_rank": 2}, {"category": None, "pages": 3, "category_rank": 1}
    ]
    assert list(lines[0]) == ["category", "pages", "category_rank"]


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys, tmp_folder):
    from linkscope.__main__ import job_names, main

    assert {"full_refresh", "most_outdated_lookup", "ingest_dumps"} <= set(job_names())
    assert main(["--list"]) == 0
    assert "full_refresh" in capsys.readouterr().out.split()
    assert main(["top_categories", sf0001, "--out", f"{tmp_folder}/top"]) == 0
    assert spark.read.parquet(f"{tmp_folder}/top").count() >= 10
