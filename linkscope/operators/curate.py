"""The curated tables: pages by category, and resolved links with their categories and time gaps.

Timestamps are parsed once per page, before any join. Links of missing pages and memberships of missing pages
vanish, exactly as inner parts of the outer joins would drop them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions import compact_epoch_seconds, compact_timestamp, seconds_to_timestamp, utf8_text
from linkscope.operators.oracle_sql import (
    DISTINCT_INPUTS_SQL,
    WIKI_INFO_CTE,
    WIKI_PAGE_LINKS_CTE,
    text_sql,
    ts_sql,
    with_ctes,
)
from linkscope.operators.skew import heavy_keys, split_hot_join
from linkscope.sources.raw import WikiTables

TARGET_KEY = ["pl_namespace", "pl_title"]
#: Rows over which the links of a page with a large share of all links are dealt.
LINK_PARTS = 256
#: What `packed_page_links` holds of each link. Times are kept as seconds only, from which the timestamps follow.
LINK_FIELDS = ["link_page_id", "link_page_namespace", "link_page_title", "link_s"]


def page_times(page: DataFrame) -> DataFrame:
    """Pages with their last modification parsed once: `modified` (timestamp_ntz) and `modified_s` (epoch s)."""
    return page.select(
        "page_id",
        "page_namespace",
        "page_title",
        compact_timestamp("page_touched").alias("modified"),
        compact_epoch_seconds("page_touched").alias("modified_s"),
    )


def memberships(categorylinks: DataFrame) -> DataFrame:
    """Membership rows as (cl_from, category text)."""
    return categorylinks.select("cl_from", utf8_text("cl_to").alias("category"))


def hot_sources(tables: WikiTables) -> DataFrame:
    """Source pages owning a large share of the link rows (a one-column scan of the stored rows)."""
    return heavy_keys(tables.link_rows.select("pl_from"), ["pl_from"], total=tables.link_row_count)


def links_of_pages(tables: WikiTables, pages: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Links whose source page exists, with the source page's modification seconds as `page_s`.

    `extra` names more page columns to carry, renamed with a `src_` prefix. A source page with a large share of
    all links is joined by broadcast, so its links do not gather in one task.
    """
    pages = pages if pages is not None else page_times(tables.page)
    sources = pages.select(
        F.col("page_id").alias("pl_from"), F.col("modified_s").alias("page_s"),
        *[F.col(c).alias(f"src_{c}") for c in extra],
    )
    links = tables.pagelinks.select("pl_from", *TARGET_KEY)
    return split_hot_join(links, sources, ["pl_from"], "inner", hot_sources(tables))


def resolve_targets(links: DataFrame, pages: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Add the target page of each link, matched on namespace and exact title bytes; NULLs for a missing target.

    Adds `link_page_id`, `link_page_namespace`, `link_page_title` (bytes), `link_modified` and `link_s`. Targets
    that draw a large share of all links are joined by broadcast (see `split_hot_join`).
    """
    targets = pages.select(
        F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"),
        F.col("page_id").alias("link_page_id"),
        F.col("page_namespace").alias("link_page_namespace"),
        F.col("page_title").alias("link_page_title"),
        F.col("modified").alias("link_modified"),
        F.col("modified_s").alias("link_s"),
    )
    if hot is None:
        hot = heavy_keys(links.select(*TARGET_KEY), TARGET_KEY)
    return split_hot_join(links, targets, TARGET_KEY, "left", hot)


def hot_targets(tables: WikiTables) -> DataFrame:
    """Link targets drawing a large share of the link rows, counted on the stored rows (a two-column scan)."""
    return heavy_keys(tables.link_rows.select(*TARGET_KEY), TARGET_KEY, total=tables.link_row_count)


def resolved_links(tables: WikiTables, pages: DataFrame | None = None) -> DataFrame:
    """Every link of an existing page with its resolved target (or NULLs) and both pages' modification seconds."""
    pages = pages if pages is not None else page_times(tables.page)
    return resolve_targets(links_of_pages(tables, pages), pages, hot_targets(tables))


def wiki_info(tables: WikiTables) -> DataFrame:
    """One row per page and membership, or one NULL-category row for a page without any.

    Written as memberships joined to their pages plus the pages without memberships, rather than a left join from
    pages: the many side stays on the left, where a page with very many memberships can be split across tasks, and
    the anti join only sees distinct member ids.
    """
    pages = page_times(tables.page)
    cats = memberships(tables.categorylinks)
    columns = [
        "page_id",
        "page_namespace",
        utf8_text("page_title").alias("page_title"),
        "category",
        F.col("modified").alias("last_modification_date"),
    ]
    member_rows = cats.join(pages, cats.cl_from == pages.page_id).select(*columns)
    members = cats.select(F.col("cl_from").alias("page_id")).distinct()
    alone = pages.join(members, "page_id", "left_anti").withColumn("category", F.lit(None).cast("string"))
    return member_rows.unionByName(alone.select(*columns))


WIKI_INFO_SQL = with_ctes(DISTINCT_INPUTS_SQL, WIKI_INFO_CTE) + "SELECT * FROM wi"


def packed_page_links(tables: WikiTables, of_category: DataFrame | None = None) -> DataFrame:
    """The rows of `wiki_page_links` with the links of a page as arrays: one row for each category of the page.

    Targets are found first, from the bare links. The links of a page then travel together, without its title and times,
    and meet its categories. Those of a page with a large share of all links are dealt over LINK_PARTS rows (`part`).
    `of_category` may hold more columns for some values of `category`; memberships in others are then left out.
    """
    pages = page_times(tables.page)
    hot = F.broadcast(hot_sources(tables).select(F.col("pl_from").alias("hot_id")))
    links = resolve_targets(tables.pagelinks.select("pl_from", *TARGET_KEY), pages, hot_targets(tables))
    part = F.when(F.col("hot_id").isNotNull(), F.pmod(F.xxhash64(*TARGET_KEY), F.lit(LINK_PARTS))).otherwise(0).cast("int")
    link = F.struct(*[utf8_text(c).alias(c) if c == "link_page_title" else F.col(c) for c in LINK_FIELDS])
    packed = links.join(hot, F.col("pl_from") == F.col("hot_id"), "left").groupBy("pl_from", part.alias("part")).agg(
        F.collect_list(link).alias("links")
    )
    cats = memberships(tables.categorylinks)
    more = [] if of_category is None else [c for c in of_category.columns if c != "category"]
    named = cats if of_category is None else split_hot_join(cats, of_category, ["category"], "inner")
    members = named.join(pages.hint("merge"), named.cl_from == pages.page_id).drop("cl_from")
    alone = pages.join(cats.select(F.col("cl_from").alias("page_id")).distinct().hint("merge"), "page_id", "left_anti")
    sources = members.unionByName(alone.withColumn("category", F.lit(None).cast("string")), allowMissingColumns=True)
    parts = F.when(F.col("hot_id").isNotNull(), F.sequence(F.lit(0), F.lit(LINK_PARTS - 1))).otherwise(F.array(F.lit(0)))
    sources = sources.join(hot, F.col("page_id") == F.col("hot_id"), "left").withColumn("part", F.explode(parts))
    linked = packed.join(sources.hint("merge"), (packed.pl_from == sources.page_id) & (packed.part == sources.part))
    own = [F.col("category").alias("page_category"), "page_id", "page_namespace", "page_title", "modified_s", *more]
    linked = linked.select(*own, *[F.col(f"links.{c}").alias(c) for c in LINK_FIELDS])
    linking = tables.link_rows.select(F.col("pl_from").alias("page_id")).distinct().hint("merge")
    unlinked = pages.join(linking, "page_id", "left_anti").withColumn("page_category", F.lit(None).cast("string"))
    return linked.unionByName(unlinked.select(*[F.col(c) if c in unlinked.columns else F.lit(None).cast(t).alias(c) for c, t in linked.dtypes]))


def unpacked_page_links(packed: DataFrame) -> DataFrame:
    """One row for each link of `packed_page_links`, in its order; pages without links keep one row."""
    own = [c for c in packed.columns if c not in LINK_FIELDS]
    links = F.arrays_zip(*LINK_FIELDS)
    return packed.select(*own, F.explode_outer(links).alias("link")).select(
        "page_category",
        "page_id",
        "page_namespace",
        utf8_text("page_title").alias("page_title"),
        seconds_to_timestamp("modified_s").alias("page_last_modification_date"),
        "link.link_page_id",
        "link.link_page_namespace",
        "link.link_page_title",
        seconds_to_timestamp("link.link_s").alias("link_last_modification_date"),
        (F.col("modified_s") - F.col("link.link_s")).alias("page_outdated_duration"),
        *own[own.index("modified_s") + 1 :],
    )


def wiki_page_links(tables: WikiTables, of_category: DataFrame | None = None) -> DataFrame:
    """Each page x each of its links (one NULL link if none) x the link's target x each category of the source.

    Categories join on the link's source, so a page without links keeps no category. A page with L links and C
    memberships gives L * max(C, 1) rows, or one row if L = 0. `page_outdated_duration` is page minus link seconds.
    `of_category` adds columns, see `packed_page_links`.
    """
    return unpacked_page_links(packed_page_links(tables, of_category))


WIKI_PAGE_LINKS_SQL = with_ctes(DISTINCT_INPUTS_SQL, WIKI_PAGE_LINKS_CTE) + "SELECT * FROM wpl"


def link_durations(tables: WikiTables, pages: DataFrame | None = None) -> DataFrame:
    """Resolved links to existing pages as (page_id, link_page_id, page_outdated_duration = page - link seconds)."""
    once = replace(tables, pagelinks=tables.link_rows.select("pl_from", *TARGET_KEY).distinct())
    return resolved_links(once, pages).where(F.col("link_page_id").isNotNull()).select(
        F.col("pl_from").alias("page_id"),
        "link_page_id",
        (F.col("page_s") - F.col("link_s")).alias("page_outdated_duration"),
    )


RESOLVED_LINK_DURATIONS_SQL = f"""
WITH pl AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM wiki_pagelinks)
SELECT pl.pl_from AS page_id, t.page_id AS link_page_id,
       date_diff('second', {ts_sql('t.page_touched')}, {ts_sql('p.page_touched')}) AS page_outdated_duration
FROM pl JOIN wiki_page p ON p.page_id = pl.pl_from
JOIN wiki_page t ON t.page_namespace = pl.pl_namespace AND t.page_title = pl.pl_title
"""


RESOLVE_LINK_TARGETS_SQL = """
WITH pl AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM wiki_pagelinks)
SELECT pl.pl_from, pl.pl_namespace, pl.pl_title, t.page_id AS link_page_id
FROM pl JOIN wiki_page p ON p.page_id = pl.pl_from
LEFT JOIN wiki_page t ON t.page_namespace = pl.pl_namespace AND t.page_title = pl.pl_title
"""

PAGE_TITLE_TEXT_SQL = f"SELECT page_id, {text_sql('page_title')} AS page_title FROM wiki_page"


def page_categories(tables: WikiTables) -> DataFrame:
    """Pages left-joined to their memberships: every page, with NULL `cl_to` when it has none."""
    cl = tables.categorylinks.select("cl_from", "cl_to")
    return tables.page.join(cl, tables.page.page_id == cl.cl_from, "left").select(
        "page_id", "page_namespace", "page_title", "cl_to"
    )


PAGE_CATEGORIES_SQL = """
WITH cl AS (SELECT DISTINCT * FROM wiki_categorylinks)
SELECT p.page_id, p.page_namespace, p.page_title, cl.cl_to FROM wiki_page p LEFT JOIN cl ON p.page_id = cl.cl_from
"""


def page_outlinks(tables: WikiTables) -> DataFrame:
    """Every page with its outgoing links, or with one NULL target when it links nowhere.

    The links are the left side, where a page with very many of them is joined by broadcast; pages without come apart.
    """
    pages = tables.page.select(F.col("page_id").alias("pl_from"))
    links = tables.pagelinks.select("pl_from", *TARGET_KEY)
    linked = split_hot_join(links, pages, ["pl_from"], "inner", hot_sources(tables))
    unlinked = pages.join(tables.link_rows.select("pl_from").distinct().hint("merge"), "pl_from", "left_anti")
    return linked.unionByName(unlinked, allowMissingColumns=True).withColumnRenamed("pl_from", "page_id")


PAGE_OUTLINKS_SQL = """
WITH pl AS (SELECT DISTINCT * FROM wiki_pagelinks)
SELECT p.page_id, pl.pl_namespace, pl.pl_title FROM wiki_page p LEFT JOIN pl ON p.page_id = pl.pl_from
"""


def link_categories(tables: WikiTables) -> DataFrame:
    """Links of existing pages left-joined to the memberships of their source page."""
    links = links_of_pages(tables).drop("page_s")
    cl = tables.categorylinks.select("cl_from", "cl_to")
    return links.join(cl, links.pl_from == cl.cl_from, "left").select("pl_from", *TARGET_KEY, "cl_to")


LINK_CATEGORIES_SQL = """
WITH pl AS (SELECT DISTINCT * FROM wiki_pagelinks), cl AS (SELECT DISTINCT * FROM wiki_categorylinks)
SELECT pl.pl_from, pl.pl_namespace, pl.pl_title, cl.cl_to
FROM pl JOIN wiki_page p ON p.page_id = pl.pl_from LEFT JOIN cl ON pl.pl_from = cl.cl_from
"""
