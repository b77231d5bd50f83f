"""Queries without reference SQL, checked against plain-Python computations over the same staged rows."""

import collections

from pyspark.sql import functions as F

from linkscope import jobs
from linkscope.functions.text import fold_value
from linkscope.operators.links import inlink_counts, unresolved_link_variants
from tests.helpers import b, f1_tables


def _text(b):
    try:
        return bytes(b).decode("utf-8")[:255]
    except UnicodeDecodeError:
        return None


def _wiki_info_categories(spark, sf001):
    pages = {r.page_id for r in spark.read.parquet(f"{sf001}/wiki_page.parquet").select("page_id").collect()}
    cl = {(r.cl_from, r.cl_to_b) for r in spark.read.parquet(f"{sf001}/wiki_categorylinks.parquet")
          .select("cl_from", F.col("cl_to").alias("cl_to_b")).distinct().collect()}
    rows = collections.Counter()
    has = set()
    for cl_from, cl_to in {(a, bytes(b)) for a, b in cl}:
        if cl_from in pages:
            rows[_text(cl_to)] += 1
            has.add(cl_from)
    rows[None] += len(pages - has)
    return rows


def test_folded_rank_matches_python(spark, sf001):
    counts = _wiki_info_categories(spark, sf001)
    groups, names = collections.Counter(), {}
    for category, n in counts.items():
        key = None if category is None else fold_value(category)
        groups[key] += n
        if category is not None:
            names[key] = min(names.get(key, category), category, key=lambda s: s.encode("utf-8"))
    expected = {names.get(k): (n, 1 + sum(1 for m in groups.values() if m > n)) for k, n in groups.items()}
    got = {r.category: (r.pages, r.category_rank) for r in jobs.category_rank_folded(spark, sf001).collect()}
    assert got == expected


def test_folded_lookup_agrees_with_exact_answers(spark, sf001):
    exact = {r.request_id: r for r in jobs.most_outdated_lookup(spark, sf001).collect()}
    folded = jobs.most_outdated_lookup_folded(spark, sf001).collect()
    answered = {r.page_category for r in jobs.most_outdated_all_categories(spark, sf001).collect()}
    for r in folded:
        if r.category is None:
            assert r.source == "not_found"
            continue
        candidates = sorted((c for c in answered if fold_value(c) == fold_value(r.category)), key=lambda s: s.encode())
        if r.matched_category is not None:
            assert fold_value(r.matched_category) == fold_value(r.category)
        if candidates:
            assert r.matched_category == candidates[0]
        if r.category in answered and r.matched_category == r.category:
            assert r.page_id == exact[r.request_id].page_id


def test_unresolved_variants(spark):
    decomposed = "Cafe\u0301"
    # Made-up misspelled links; a title all in capitals, one of another namespace and odd bytes mean no page.
    meant = {(1, b("april")): 1, (1, b("_May_")): 2, (5, b(decomposed)): 3, (5, b(" Red")): 6}
    links = [(source, 0, title) for source, title in meant] + [(1, 0, b("LONELY")), (1, 1, b("red")), (1, 0, b"\xff")]
    found = unresolved_link_variants(f1_tables(spark, extra_links=links)).collect()
    assert {(r.pl_from, bytes(r.pl_title)): r.suggested_page_id for r in found} == meant and len(found) == len(meant)


def test_category_closure_matches_python(spark, sf001):
    page = spark.read.parquet(f"{sf001}/wiki_page.parquet")
    cl = spark.read.parquet(f"{sf001}/wiki_categorylinks.parquet")
    cat_pages = {r.page_id: _text(r.page_title) for r in page.where("page_namespace = 14").collect()}
    parents = collections.defaultdict(set)
    for r in cl.where("cl_type = 'subcat'").select("cl_from", "cl_to").distinct().collect():
        child, parent = cat_pages.get(r.cl_from), _text(r.cl_to)
        if child is not None and parent is not None and r.cl_from in cat_pages:
            parents[child].add(parent)
    expected = {}
    for start in list(parents):
        frontier, depth, seen = {start}, 0, {}
        while frontier:
            depth += 1
            nxt = set()
            for c in frontier:
                for p in parents.get(c, ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        for anc, d in seen.items():
            expected[(start, anc)] = d
    got = {(r.category, r.ancestor): r.depth for r in jobs.category_ancestors(spark, sf001).collect()}
    assert got == expected

    existing = {r.page_id for r in page.select("page_id").collect()}
    direct = collections.defaultdict(set)
    for r in cl.where("cl_type in ('page', 'file')").select("cl_from", "cl_to").distinct().collect():
        if r.cl_from in existing:
            direct[_text(r.cl_to)].add(r.cl_from)
    below = collections.defaultdict(set)
    for (c, a) in expected:
        below[a].add(c)
    sizes = {r.category: (r.direct_pages, r.deep_pages) for r in jobs.category_deep_sizes(spark, sf001).collect()}
    for category, (d, deep) in sizes.items():
        members = set(direct.get(category, set()))
        for c in below.get(category, ()):
            members |= direct.get(c, set())
        assert (d, deep) == (len(direct.get(category, set())), len(members)), category


def test_streamed_lookup_survives_restart(spark, sf001, tmp_folder):
    from linkscope.operators import outdated
    from linkscope.sources.raw import WikiTables
    from linkscope.streaming.lookups import run_lookup_answers

    requests = spark.read.parquet(f"{sf001}/category_requests.parquet")
    ordered = requests.orderBy("requested_at").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], requests.schema).write.parquet(f"{tmp_folder}/in/part=0")
    spark.createDataFrame(ordered[half:], requests.schema).write.parquet(f"{tmp_folder}/in/part=1")
    answer_table = outdated.answers(WikiTables.load(spark, sf001))
    for parts in ("0", "{0,1}"):
        stream = spark.readStream.schema(requests.schema).parquet(f"{tmp_folder}/in/part={parts}")
        run_lookup_answers(stream, answer_table, f"{tmp_folder}/out", f"{tmp_folder}/ck")
    got = spark.read.parquet(f"{tmp_folder}/out")
    assert got.count() == requests.count() == got.select("request_id").distinct().count()
    expected = {r.request_id: tuple(r) for r in jobs.most_outdated_lookup(spark, sf001).collect()}
    assert {r.request_id: tuple(r) for r in got.collect()} == expected
