"""Approximate aggregates within their error bounds, and the plan shapes the jobs rely on."""

from pyspark.sql import functions as F

from linkscope import jobs
from linkscope.operators import curate, outdated
from linkscope.sources.raw import WikiTables


def test_approx_category_members_within_bounds(spark, sf001):
    est = {r.category: r.est_members for r in jobs.approx_category_members(spark, sf001).collect()}
    cl = spark.read.parquet(f"{sf001}/wiki_categorylinks.parquet")
    exact = {r.c: r.n for r in cl.groupBy(F.try_validate_utf8(F.col("cl_to").cast("string")).alias("c"))
             .agg(F.countDistinct("cl_from").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(est[c] - n) <= (2 if n <= 100 else 0.05 * n), c


def test_heavy_link_targets_bounds(spark, sf001):
    pl = spark.read.parquet(f"{sf001}/wiki_pagelinks.parquet")
    n = pl.count()
    counts = {(r.pl_namespace, bytes(r.pl_title)): r["count"] for r in pl.groupBy("pl_namespace", "pl_title").count()
              .where(F.col("count") >= 0.009 * n).collect()}
    got = {(r.pl_namespace, bytes(r.pl_title)): r.est_rows for r in jobs.approx_heavy_link_targets(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= got.keys() <= counts.keys()
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_outdated_quantiles_ranks(spark, sf001):
    tables = WikiTables.load(spark, sf001)
    got = {r.page_category: r for r in jobs.approx_outdated_quantiles(spark, sf001).collect()}
    wpl = curate.wiki_page_links(tables).where(F.col("page_outdated_duration").isNotNull())
    for category, row in got.items():
        values = sorted(r[0] for r in wpl.where(F.col("page_category") == category)
                        .select("page_outdated_duration").collect())
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (category, q)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_no_cartesian(spark, sf001):
    plan = jobs.most_outdated_top_ten(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "Join Cross" not in plan


def test_category_filter_reaches_the_scan(spark, sf001):
    df = jobs.filter_category(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cl_to), EqualTo(cl_to," in plan


def test_reduced_winners_equal_the_wide_table(spark, sf001):
    tables = WikiTables.load(spark, sf001)
    wide = curate.wiki_page_links(tables).where(F.col("page_category").isNotNull())
    best = outdated.best_per_group(wide, ["page_category"], "page_outdated_duration")
    reduced = outdated.coded_winners(tables).select("page_category", F.col("most_outdated_page").alias("page_id"))
    assert sorted(best.select("page_category", "page_id").collect()) == sorted(reduced.collect())
