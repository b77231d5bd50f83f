"""Runnable jobs: each takes a session and the folder holding the staged tables and returns the result DataFrame.

Jobs that store tables write them to the session's warehouse (see `linkscope.session.warehouse_dir`) through the
versioned table store and return the stored table read back.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import approx, category_advice, change_effects, changes, checks, curate, graph, links, outdated
from linkscope.operators import profile, ranking
from linkscope.plans import lookup as served
from linkscope.plans import refresh, sql
from linkscope.session import scratch_dir, warehouse_dir
from linkscope.sources import dumps, export, raw
from linkscope.sources.store import TableStore, new_generation
from linkscope.streaming import changes as change_streams
from linkscope.streaming import lookups as lookup_streams


def _tables(spark: SparkSession, data_dir: str) -> raw.WikiTables:
    return raw.WikiTables.load(spark, data_dir)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, f"{warehouse_dir(spark)}/{name}")


def build_wiki_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated pages by category, stored clustered by (category, page_id) for category and page lookups."""
    info = curate.wiki_info(_tables(spark, data_dir))
    return _store(spark, "wiki_info").overwrite("wiki_info", info, cluster_by=["category", "page_id"])


def build_wiki_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated link table, checked for unique-key violations and stored clustered by (page_category, page_id)."""
    return refresh.build_link_table(_tables(spark, data_dir), _store(spark, "wiki_page_links"))


def build_wiki_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All categories, the uncategorized group included, ranked by page count; stored as wiki_category_rank."""
    ranked = ranking.wiki_category_rank(_tables(spark, data_dir))
    return _store(spark, "wiki_category_rank").overwrite("wiki_category_rank", ranked)


def build_most_outdated_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of each top category (rank <= 11), as the pipeline codes it; stored as wiki_most_outdated_top_ten."""
    top = outdated.most_outdated_top_ten(_tables(spark, data_dir))
    return _store(spark, "wiki_most_outdated_top_ten").overwrite("wiki_most_outdated_top_ten", top)


def most_outdated_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result without storing it."""
    return outdated.most_outdated_top_ten(_tables(spark, data_dir))


def most_outdated_top_ten_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners of exactly the ten largest named categories, uncategorized pages left out of the ranking."""
    return outdated.most_outdated_top_ten_literal(_tables(spark, data_dir))


def most_outdated_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of every named category of the link table, so any lookup can be a stored answer."""
    return outdated.coded_winners(_tables(spark, data_dir)).select("page_category", "most_outdated_page")


def most_outdated_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the member page whose linked page changed latest after it (the documented metric)."""
    return outdated.documented_winners(_tables(spark, data_dir))


def most_outdated_top_ten_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented winner of each top category."""
    return outdated.top_ten_documented(_tables(spark, data_dir))


def most_outdated_precomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top category's stored winner as its curated page row."""
    return outdated.precomputed(_tables(spark, data_dir))


ON_DEMAND_CATEGORY = "Café_culture"


def most_outdated_on_demand(spark: SparkSession, data_dir: str, category: str = ON_DEMAND_CATEGORY) -> DataFrame:
    """One category's winner computed from the link table, as its curated page row."""
    return outdated.on_demand(_tables(spark, data_dir), category)


def most_outdated_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every staged category request: stored, computed or not found."""
    requests = raw.read_table(spark, data_dir, raw.CATEGORY_REQUESTS)
    return outdated.lookup(requests, outdated.answers(_tables(spark, data_dir), categories=requests))


def pages_outdating_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the pages that its last modification made outdated: where an edit calls for most follow-up work."""
    return outdated.pages_outdating_others(_tables(spark, data_dir))


def coded_vs_documented_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the winner as coded next to the documented one, and whether they agree."""
    return outdated.coded_vs_documented(_tables(spark, data_dir))


def page_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linking page: resolved links, links newer than the page, and the largest gaps either way."""
    return outdated.page_staleness(_tables(spark, data_dir))


def outdated_pages_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: member pages, those linking to existing pages, and the outdated share."""
    return outdated.outdated_pages_per_category(_tables(spark, data_dir))


def category_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page memberships per category, uncategorized pages as one NULL group."""
    return ranking.category_page_counts(curate.wiki_info(_tables(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str, max_rank: int = ranking.TOP_RANK) -> DataFrame:
    """Categories with rank <= 11 (ties kept, the NULL group ranked but not listed)."""
    return ranking.top_categories(ranking.wiki_category_rank(_tables(spark, data_dir)), max_rank)


def category_rank_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ranks with case and accents ignored, each group named by its smallest spelling."""
    return ranking.folded_category_rank(curate.wiki_info(_tables(spark, data_dir)))


def resolve_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct link of an existing page with its target page id, NULL for a red link."""
    return links.distinct_links(_tables(spark, data_dir))


def timestamp_diff_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed seconds between each linking page and its resolved target (page minus target)."""
    return curate.link_durations(_tables(spark, data_dir))


# Link graph reports.


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links of existing pages whose target page does not exist."""
    return links.broken_links(_tables(spark, data_dir))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 missing pages most linked to, by distinct existing linking pages."""
    return links.wanted_pages(_tables(spark, data_dir))


def unresolved_link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken links that resolve after normalizing the title spelling, with the page meant."""
    return links.unresolved_link_variants(_tables(spark, data_dir))


def inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked page, the distinct existing pages linking to it."""
    return links.inlink_counts(_tables(spark, data_dir))


def top_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 pages with the most distinct existing pages linking to them."""
    return links.top_linked_pages(_tables(spark, data_dir))


def uncategorized_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without any category membership."""
    return links.uncategorized_pages(_tables(spark, data_dir))


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles (namespace 0, not redirects) that link nowhere."""
    return links.dead_end_pages(_tables(spark, data_dir))


def orphaned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that no other existing page links to."""
    return links.orphaned_pages(_tables(spark, data_dir))


def self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that link to themselves."""
    return links.self_links(_tables(spark, data_dir))


def links_to_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per redirect page, the distinct existing pages linking to it instead of the article."""
    return links.links_to_redirects(_tables(spark, data_dir))


def category_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: members, their distinct outgoing links, resolved and broken."""
    return links.category_link_stats(_tables(spark, data_dir))


def linkless_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose member pages have no links, which a lookup cannot answer."""
    return links.linkless_categories(_tables(spark, data_dir))


def orphan_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of membership and link rows whose source page is missing; the rows go to a quarantine table."""
    stored = raw.WikiTables.load(spark, data_dir, distinct_rows=False)
    cl, pl = links.orphan_rows(stored)
    _store(spark, "orphan_rows").save({"wiki_categorylinks_orphans": cl, "wiki_pagelinks_orphans": pl})
    return links.orphan_rows_report(stored)


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two categories with common pages, and how far they overlap: candidates to merge or nest."""
    return category_advice.category_overlap(_tables(spark, data_dir))


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category for each uncategorized article: the most common one among the pages it links to."""
    return category_advice.suggested_categories(_tables(spark, data_dir))


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category's ancestors through the subcategory graph, with the shortest distance."""
    return graph.category_ancestors(graph.category_edges(_tables(spark, data_dir)))


def category_deep_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: direct member pages and distinct pages in it or any category below it."""
    return graph.category_deep_sizes(_tables(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every page over resolved links (damping 0.85, self-links left out)."""
    return graph.page_rank(_tables(spark, data_dir))


DISTANCE_TARGET = 1


def link_distance_to_page(spark: SparkSession, data_dir: str, target: int = DISTANCE_TARGET) -> DataFrame:
    """Fewest link hops from every page that can reach the target page (page 1 by default)."""
    return graph.link_distance(_tables(spark, data_dir), target)


# Table views and checks.


def binary_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page titles as text the way the curated tables store them."""
    return profile.title_text(raw.read_table(spark, data_dir, raw.PAGE))


def compact_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's last-touched value parsed as a zoneless timestamp, NULL when invalid."""
    return profile.touched_times(raw.read_table(spark, data_dir, raw.PAGE))


def touched_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with an invalid last-touched value, written apart as a quarantine table and read back."""
    bad = profile.touched_quarantine(raw.read_table(spark, data_dir, raw.PAGE))
    return _store(spark, "touched_quarantine").overwrite("touched_quarantine", bad)


def decode_binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page table with every byte column decoded to text for display."""
    return profile.decoded_pages(raw.read_table(spark, data_dir, raw.PAGE))


PREVIEW_ROWS = 10


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages with the smallest ids, all columns unchanged."""
    return profile.preview(raw.read_table(spark, data_dir, raw.PAGE), "page_id", PREVIEW_ROWS)


FILTER_CATEGORY = "Articles_with_map_points"


def filter_category(spark: SparkSession, data_dir: str, category: str = FILTER_CATEGORY) -> DataFrame:
    """The page-by-category rows of one category, matched exactly."""
    return profile.filter_category(_tables(spark, data_dir), category)


UNPIVOT_PAGE = 1


def record_unpivot(spark: SparkSession, data_dir: str, page_id: int = UNPIVOT_PAGE) -> DataFrame:
    """A page's curated rows as (category, field, value) pairs."""
    return profile.record_unpivot(_tables(spark, data_dir), page_id)


def namespace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per namespace: pages, redirects, new pages, sizes and invalid timestamps."""
    return profile.namespace_summary(raw.read_table(spark, data_dir, raw.PAGE))


def category_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New memberships per category and UTC calendar month."""
    return profile.category_growth_by_month(_tables(spark, data_dir))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link table's unique key checked on the raw rows, repeats kept."""
    stored = raw.WikiTables.load(spark, data_dir, distinct_rows=False)
    return checks.key_violations(curate.wiki_page_links(stored), checks.LINK_KEY)


def request_category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested text: how often it was asked and whether a lookup can answer it."""
    requests = raw.read_table(spark, data_dir, raw.CATEGORY_REQUESTS)
    return links.request_popularity(_tables(spark, data_dir), requests)


# Approximate aggregates.


def approx_category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct member pages per category (HyperLogLog++, about 1% error)."""
    return approx.approx_category_members(raw.read_table(spark, data_dir, raw.CATEGORYLINKS))


def approx_heavy_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets receiving at least 1% of all link rows, with their counts."""
    return approx.heavy_link_targets(raw.read_table(spark, data_dir, raw.PAGELINKS))


def approx_outdated_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the coded durations within each top category."""
    return approx.outdated_quantiles(_tables(spark, data_dir))


# Change feed.


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_table(spark, data_dir, raw.PAGE_CHANGES)


def apply_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page table merged with the change feed, stored as the new page table and read back."""
    merged = changes.apply_changes(raw.read_table(spark, data_dir, raw.PAGE), _changes(spark, data_dir))
    return _store(spark, "page_after_changes").overwrite("page", merged)


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of event time: changes, late arrivals and the worst delay."""
    return changes.late_change_report(_changes(spark, data_dir))


def page_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page of the change feed: changes by kind and the last event time."""
    return changes.page_edit_activity(_changes(spark, data_dir))


def refresh_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the page table, rebuild and publish all tables; returns the top ten."""
    store = _store(spark, "refresh_after_changes")
    return refresh.refresh_after_changes(_tables(spark, data_dir), _changes(spark, data_dir), store)[
        "wiki_most_outdated_top_ten"
    ]


def _pages_after_changes(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    """The page table after the change feed, written once for the steps that compare it with the one before."""
    merged = changes.apply_changes(raw.read_table(spark, data_dir, raw.PAGE), _changes(spark, data_dir))
    return _store(spark, purpose).overwrite("page", merged)


def refresh_winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose most outdated page differs once the change feed is merged, with the old and the new page.

    Only categories that the changed pages can affect are computed.
    """
    tables = _tables(spark, data_dir)
    after = _pages_after_changes(spark, data_dir, "refresh_winner_changes")
    affected = change_effects.affected_pages(tables, change_effects.changed_pages(tables.page, after))
    affected = _store(spark, "refresh_winner_changes").overwrite("affected_pages", affected)
    return change_effects.winner_changes(tables, after, affected)


def links_broken_by_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that page moves and deletions of the change feed break, with the page meant and its new title."""
    after = _pages_after_changes(spark, data_dir, "links_broken_by_changes")
    return change_effects.links_broken_by_changes(_tables(spark, data_dir), after)


# Storage and refresh.


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored category ranking with a fresh one; readers switch from the old to the new at once."""
    ranked = ranking.wiki_category_rank(_tables(spark, data_dir))
    return _store(spark, "table_overwrite").overwrite("wiki_category_rank", ranked)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated link table stored range-partitioned and sorted by (page_category, page_id)."""
    store, generation = _store(spark, "clustered_write"), new_generation()
    path = refresh.write_page_links(_tables(spark, data_dir), store, generation)
    store.publish(generation, {"wiki_page_links": path})
    return spark.read.parquet(path)


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category ranking written as JSON Lines with nulls kept; returns the written lines."""
    ranked = ranking.wiki_category_rank(_tables(spark, data_dir))
    return export.write_json_lines(spark, ranked, scratch_dir(spark, "json_export"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four curated and aggregate tables and publish them together; returns the top ten."""
    store = _store(spark, "full_refresh")
    return refresh.full_refresh(_tables(spark, data_dir), store)["wiki_most_outdated_top_ten"]


def retire_old_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the tables twice, the second time after the change feed, and remove the first set.

    Returns the tables that are left, with their number of rows.
    """
    store = TableStore(spark, scratch_dir(spark, "retire_old_tables"))
    refresh.refresh_and_retire(_tables(spark, data_dir), _changes(spark, data_dir), store)
    counts = [store.read(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name in store.names()]
    return functools.reduce(DataFrame.unionByName, counts)


def page_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated rows, as stored before the changes, of every page that the change feed names."""
    store = _store(spark, "page_lookup_by_id")
    served.store_by_page(_tables(spark, data_dir), store)
    return served.rows_of_pages(store, _changes(spark, data_dir))


def sql_over_published_tables(spark: SparkSession, data_dir: str, statements: list[str] | None = None) -> DataFrame:
    """Publish all tables, then run users' statements over the stored files; statements that could write are refused."""
    store = _store(spark, "sql_over_published_tables")
    refresh.publish_with_raw(_tables(spark, data_dir), store)
    sql.register_published(store)
    return sql.run_statements(spark, sql.USER_STATEMENTS if statements is None else statements)


SQL_EXAMPLE = """
SELECT r.category, r.pages, r.category_rank, t.most_outdated_page
FROM wiki_category_rank r LEFT JOIN wiki_most_outdated_top_ten t ON t.page_category = r.category
WHERE r.category_rank <= :max_rank
"""


def sql_query(spark: SparkSession, data_dir: str, text: str = SQL_EXAMPLE, args: dict | None = None) -> DataFrame:
    """Run read-only SQL over the seven tables: raw page, categorylinks, pagelinks, the curated and aggregates."""
    tables = _tables(spark, data_dir)
    info = curate.wiki_info(tables)
    ranked = ranking.category_rank(info)
    sql.register_views(
        {
            "page": tables.page,
            "categorylinks": tables.categorylinks,
            "pagelinks": tables.pagelinks,
            "wiki_info": info,
            "wiki_page_links": curate.wiki_page_links(tables),
            "wiki_category_rank": ranked,
            "wiki_most_outdated_top_ten": outdated.most_outdated_top_ten(tables, ranked=ranked),
        }
    )
    return sql.run_query(spark, text, args if args is not None else {"max_rank": ranking.TOP_RANK})


# SQL dumps.


def _dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_table(spark, data_dir, raw.DUMP_TEXT)


def dump_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """DROP, CREATE and INSERT statements of the staged dump files, with their table names."""
    return dumps.statement_table(_dump_lines(spark, data_dir))


def dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns each dump declares in its CREATE TABLE, with source and Spark types."""
    return dumps.column_catalog(_dump_lines(spark, data_dir))


def dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tuple of every INSERT as a row of untyped field bytes."""
    return dumps.rows_table(_dump_lines(spark, data_dir))


def dump_bad_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuples with the wrong field count, written apart as a quarantine table and read back."""
    bad = dumps.bad_tuples(_dump_lines(spark, data_dir))
    return _store(spark, "dump_quarantine").overwrite("bad_tuples", bad).drop("field_values")


def _dumped(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return refresh.load_dumped_table(_dump_lines(spark, data_dir), _store(spark, "dumped_tables"), table_name)


def dump_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dumped page table loaded as a typed raw table."""
    return _dumped(spark, data_dir, "page")


def dump_categorylinks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dumped categorylinks table loaded as a typed raw table."""
    return _dumped(spark, data_dir, "categorylinks")


def dump_pagelinks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dumped pagelinks table loaded as a typed raw table."""
    return _dumped(spark, data_dir, "pagelinks")


def ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dumped table as a typed raw table, published together; returns rows and columns per table."""
    return refresh.ingest_dumps(_dump_lines(spark, data_dir), _store(spark, "ingested_dumps"))


def dumps_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps, build every table from them and publish all together; returns the top ten."""
    store = _store(spark, "dumps_to_answers")
    return refresh.dumps_to_answers(_dump_lines(spark, data_dir), store)["wiki_most_outdated_top_ten"]


# Streams. Each run uses fresh output and checkpoint folders under the shared checkpoint folder.


def _feed(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = raw.read_table(spark, data_dir, name).schema
    return change_streams.read_feed(spark, _feed(data_dir, name), schema)


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and pass each change on exactly once."""
    run = scratch_dir(spark, "stream_dedup_changes")
    change_streams.run_dedup(_stream(spark, data_dir, raw.PAGE_CHANGES), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and count changes per event hour and kind, late arrivals left out."""
    run = scratch_dir(spark, "stream_edit_counts")
    change_streams.run_hourly_counts(
        _stream(spark, data_dir, raw.PAGE_CHANGES), f"{run}/out", f"{run}/checkpoint", closed=f"{run}/closed"
    )
    return change_streams.read_hourly_counts(spark, f"{run}/out")


def stream_page_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the page table (merge-on-read) and return the merged table."""
    run = scratch_dir(spark, "stream_page_changes_upsert")
    base = raw.read_table(spark, data_dir, raw.PAGE)
    change_streams.run_page_upsert(_stream(spark, data_dir, raw.PAGE_CHANGES), f"{run}/log", f"{run}/checkpoint")
    return change_streams.compact_pages(spark, base, f"{run}/log", TableStore(spark, f"{run}/tables"))


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the category requests and answer each against the stored answers."""
    run = scratch_dir(spark, "stream_lookup_answers")
    answers = TableStore(spark, f"{run}/tables").overwrite("answers", outdated.answers(_tables(spark, data_dir)))
    requests = _stream(spark, data_dir, raw.CATEGORY_REQUESTS)
    lookup_streams.run_lookup_answers(requests, answers, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def most_outdated_lookup_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer category requests ignoring case and accents."""
    requests = raw.read_table(spark, data_dir, raw.CATEGORY_REQUESTS)
    return outdated.folded_lookup(requests, _tables(spark, data_dir))


# Join and window primitives of the curated tables, each as a job of its own.


def join_page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with each of its memberships, NULL when it has none."""
    return curate.page_categories(_tables(spark, data_dir))


def join_page_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with each of its outgoing links, NULL when it links nowhere."""
    return curate.page_outlinks(_tables(spark, data_dir))


def join_link_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of an existing page with each membership of its source page."""
    return curate.link_categories(_tables(spark, data_dir))


def semi_join_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the link table that belong to a top category."""
    return outdated.top_category_links(_tables(spark, data_dir))


def first_value_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link-table row of a named category with that category's winner."""
    return outdated.links_with_category_winner(_tables(spark, data_dir))


def most_outdated_lookup_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the tables, then answer every category request from the published tables."""
    store = TableStore(spark, scratch_dir(spark, "served_tables"))
    refresh.full_refresh(_tables(spark, data_dir), store)
    requests = raw.read_table(spark, data_dir, raw.CATEGORY_REQUESTS)
    return served.answer_from_store(store, requests)
