"""The full rebuild in dependency order, published as one set of tables.

raw tables -> wiki_info -> wiki_page_links (unique key checked) -> wiki_category_rank ->
wiki_most_outdated_top_ten. The curated tables are written first and the aggregates computed from the written
files, so each table is computed once and later stages read it instead of recomputing its joins. Nothing becomes
visible until all four are written; a failure leaves the previous generation published and a rerun starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators import changes, curate, oracle_sql, outdated, ranking
from linkscope.operators.checks import LINK_KEY, key_violations, require_unique_link_key
from linkscope.sources import dumps
from linkscope.sources.raw import WikiTables
from linkscope.sources.store import TableStore, new_generation

CURATED_LAYOUT = {
    "wiki_info": ["category", "page_id"],
    "wiki_page_links": ["page_category", "page_id"],
}


def top_ten_from_links(links: DataFrame, ranked: DataFrame, max_rank: int = ranking.TOP_RANK) -> DataFrame:
    """The flagship table from a stored link table: semi join to the top categories before picking winners."""
    top = ranking.top_categories(ranked, max_rank).select(F.col("category").alias("page_category"))
    rows = links.join(top, "page_category", "left_semi")
    best = outdated.best_per_group(rows, ["page_category"], "page_outdated_duration")
    return best.select("page_category", F.col("page_id").alias("most_outdated_page"))


def full_refresh(tables: WikiTables, store: TableStore, max_rank: int = ranking.TOP_RANK) -> dict[str, DataFrame]:
    """Rebuild and publish the four tables together; returns them read back from the published files."""
    generation = new_generation()
    return _published(store, generation, write_refreshed(tables, store, generation, max_rank))


def _published(store: TableStore, generation: str, paths: dict[str, str]) -> dict[str, DataFrame]:
    store.publish(generation, paths)
    return {name: store.spark.read.parquet(path) for name, path in paths.items()}


def write_page_links(tables: WikiTables, store: TableStore, generation: str) -> str:
    """Write the curated link table clustered by (page_category, page_id) into a generation without publishing it.

    The links of a page are sorted as one row per category and unpacked afterwards.
    """
    packed = curate.packed_page_links(tables)
    return store.write("wiki_page_links", packed, generation, CURATED_LAYOUT["wiki_page_links"], curate.unpacked_page_links)


def write_refreshed(tables: WikiTables, store: TableStore, generation: str, max_rank: int = ranking.TOP_RANK) -> dict[str, str]:
    """Write the four tables into a generation without publishing them; stops if the link table's key repeats."""
    paths: dict[str, str] = {}
    paths["wiki_info"] = store.write("wiki_info", curate.wiki_info(tables), generation, CURATED_LAYOUT["wiki_info"])
    paths["wiki_page_links"] = write_page_links(tables, store, generation)
    spark = tables.page.sparkSession
    links = spark.read.parquet(paths["wiki_page_links"])
    require_unique_link_key(links)
    ranked = ranking.category_rank(spark.read.parquet(paths["wiki_info"]))
    paths["wiki_category_rank"] = store.write("wiki_category_rank", ranked, generation)
    ranked = spark.read.parquet(paths["wiki_category_rank"])
    top = top_ten_from_links(links, ranked, max_rank)
    paths["wiki_most_outdated_top_ten"] = store.write("wiki_most_outdated_top_ten", top, generation)
    return paths


def refresh_after_changes(
    tables: WikiTables, page_changes: DataFrame, store: TableStore, max_rank: int = ranking.TOP_RANK
) -> dict[str, DataFrame]:
    """Merge the change feed into the page table, rebuild everything on the merged pages, and publish all five at once."""
    merged = changes.apply_changes(tables.page, page_changes)
    generation = new_generation()
    page_path = store.write("page", merged, generation)
    refreshed = tables.with_page(tables.page.sparkSession.read.parquet(page_path))
    return _published(store, generation, {"page": page_path} | write_refreshed(refreshed, store, generation, max_rank))


def refresh_and_retire(
    tables: WikiTables, page_changes: DataFrame, store: TableStore, max_rank: int = ranking.TOP_RANK
) -> dict[str, DataFrame]:
    """Publish the four tables, publish them again with the change feed merged in, and remove the first set.

    The merged page table is only needed in between and goes too. Returns the tables that are left.
    """
    first, second = new_generation(), new_generation()
    store.publish(first, write_refreshed(tables, store, first, max_rank))
    page_path = store.write("page", changes.apply_changes(tables.page, page_changes), second)
    refreshed = tables.with_page(store.spark.read.parquet(page_path))
    result = _published(store, second, write_refreshed(refreshed, store, second, max_rank))
    store.retire(first, replaced_by=second)
    store.remove(page_path)
    return result


def publish_with_raw(tables: WikiTables, store: TableStore, max_rank: int = ranking.TOP_RANK) -> dict[str, DataFrame]:
    """Publish the raw tables and the four built from them as one set, for queries over all of them."""
    generation = new_generation()
    named = {"page": tables.page, "categorylinks": tables.categorylinks, "pagelinks": tables.pagelinks}
    paths = {name: store.write(name, table, generation) for name, table in named.items()}
    stored = WikiTables.of(*[store.spark.read.parquet(path) for path in paths.values()])
    return _published(store, generation, paths | write_refreshed(stored, store, generation, max_rank))


def write_dumped(dump_lines: DataFrame, store: TableStore, generation: str) -> tuple[dict[str, str], dict[str, list]]:
    """Write every dumped table into a generation without publishing it; returns the paths and column layouts."""
    states = dumps.line_states(dump_lines)
    catalog = dumps.column_catalog(dump_lines, states)
    collected = dumps.catalog_rows(catalog)
    layouts = {name: dumps.table_schema(collected, name) for name in dumps.dumped_tables(collected)}
    paths = {
        name: store.write(name, dumps.typed_table(dump_lines, name, catalog, states, layout), generation)
        for name, layout in layouts.items()
    }
    return paths, layouts


def dumps_to_answers(dump_lines: DataFrame, store: TableStore, max_rank: int = ranking.TOP_RANK) -> dict[str, DataFrame]:
    """From dump files to the top categories' most outdated pages in one run.

    The raw tables are written first and the curated ones built from the written files. All of them are published
    together once the last is written; a bad tuple or a repeated link key stops the run before that.
    """
    generation = new_generation()
    paths, _ = write_dumped(dump_lines, store, generation)
    read = store.spark.read.parquet
    tables = WikiTables.of(*[read(paths[name]) for name in ("page", "categorylinks", "pagelinks")])
    return _published(store, generation, paths | write_refreshed(tables, store, generation, max_rank))


def ingest_dumps(dump_lines: DataFrame, store: TableStore) -> DataFrame:
    """Load every dumped table into the store as typed raw tables, all published together.

    Each table's schema comes from its CREATE TABLE; a tuple with the wrong field count stops the job before
    anything is published; a rerun publishes a new generation instead of appending to the old one.
    Returns (table_name, rows, columns) computed from the published tables.
    """
    generation = new_generation()
    paths, layouts = write_dumped(dump_lines, store, generation)
    store.publish(generation, paths)
    spark = dump_lines.sparkSession
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(layouts[name])).alias("columns")
        )
        for name in paths
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def load_dumped_table(dump_lines: DataFrame, store: TableStore, table_name: str) -> DataFrame:
    """Load one dumped table as a raw table in the store and return it read back."""
    return store.overwrite(table_name, dumps.typed_table(dump_lines, table_name))


def build_link_table(tables: WikiTables, store: TableStore, stop_on_violation: bool = False) -> DataFrame:
    """Write the curated link table clustered by (page_category, page_id) and check its unique key on the written
    files. Keys without NULLs that repeat are published beside it as `wiki_page_links_key_violations`, or, with
    `stop_on_violation`, stop the job before anything is published."""
    spark = tables.page.sparkSession
    generation = new_generation()
    path = write_page_links(tables, store, generation)
    written = spark.read.parquet(path)
    if stop_on_violation:
        require_unique_link_key(written)
        paths = {"wiki_page_links": path}
    else:
        violations = store.write(
            "wiki_page_links_key_violations", key_violations(written, LINK_KEY), generation
        )
        paths = {"wiki_page_links": path, "wiki_page_links_key_violations": violations}
    store.publish(generation, paths)
    return written


# The top-ten table after the change feed is merged into the page table.
REFRESH_AFTER_CHANGES_SQL = oracle_sql.with_ctes(
    changes.MERGED_PAGES_CTE,
    oracle_sql.DISTINCT_INPUTS_SQL,
    oracle_sql.wiki_info_cte("mp"),
    oracle_sql.wiki_page_links_cte("mp"),
    oracle_sql.CATEGORY_RANK_CTE,
    oracle_sql.CODED_WINNERS_CTE,
) + f"SELECT w.* FROM winners w JOIN cr ON cr.category = w.page_category WHERE cr.category_rank <= {ranking.TOP_RANK}"

_AFTER_CHANGES_CTES = oracle_sql.with_ctes(
    changes.MERGED_PAGES_CTE,
    oracle_sql.DISTINCT_INPUTS_SQL,
    oracle_sql.wiki_info_cte("mp"),
    oracle_sql.wiki_page_links_cte("mp"),
    oracle_sql.CATEGORY_RANK_CTE,
)

# Rows of each table that is left after the second refresh.
TABLES_AFTER_RETIREMENT_SQL = _AFTER_CHANGES_CTES + f"""
SELECT 'wiki_info' AS table_name, count(*) AS rows FROM wi
UNION ALL SELECT 'wiki_page_links', count(*) FROM wpl
UNION ALL SELECT 'wiki_category_rank', count(*) FROM cr
UNION ALL SELECT 'wiki_most_outdated_top_ten', count(*) FROM cr
WHERE category_rank <= {ranking.TOP_RANK} AND category IN (SELECT page_category FROM wpl)
"""
