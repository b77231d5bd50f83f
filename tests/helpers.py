import datetime
import decimal

from pyspark.sql import DataFrame, SparkSession

from linkscope.sources.raw import WikiTables

PAGE_SCHEMA = "page_id bigint, page_namespace int, page_title binary, page_touched binary"
CL_SCHEMA = "cl_from bigint, cl_to binary"
PL_SCHEMA = "pl_from bigint, pl_namespace int, pl_title binary"


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def b(s: str) -> bytes:
    return s.encode("utf-8")


# Fixture F1: an eight-page graph built for these tests. Pages: (id, namespace, title, touched, categories, links).
F1_PAGES = [
    (1, 0, "April", "20220101000000", ["Months"], [(0, "May"), (0, "Café")]),
    (2, 0, "May", "20220101000100", ["Months"], [(0, "April")]),
    (3, 0, "Café", "20220101001000", ["Months", "Food"], [(0, "April")]),
    (4, 1, "April", "20220101010000", [], [(0, "April")]),
    (5, 0, "Lonely", "20220101000000", ["Linkless"], []),
    (6, 0, "Red", "20220101000000", ["Broken"], [(0, "Nope"), (1, "May")]),
    (7, 0, "Twin", "20220101000000", ["Months"], [(0, "Café")]),
    (8, 0, "O'Self", "20220101000030", ["Loops"], [(0, "O'Self")]),
]


def f1_frames(spark: SparkSession, extra_links=(), extra_cats=(), as_text=False):
    pages = [(i, ns, b(t), b(ts)) for i, ns, t, ts, _, _ in F1_PAGES]
    cats = [(i, b(c)) for i, *_, cs, _ in F1_PAGES for c in cs] + [(99, b("Orphan"))] + list(extra_cats)
    links = [(i, ns, b(t)) for i, *_, ls in F1_PAGES for ns, t in ls] + [(98, 0, b("April"))] + list(extra_links)
    page = spark.createDataFrame(pages, PAGE_SCHEMA)
    cl = spark.createDataFrame(cats, CL_SCHEMA)
    pl = spark.createDataFrame(links, PL_SCHEMA)
    if as_text:
        page = page.withColumn("page_title", page.page_title.cast("string")).withColumn(
            "page_touched", page.page_touched.cast("string")
        )
        cl = cl.withColumn("cl_to", cl.cl_to.cast("string"))
        pl = pl.withColumn("pl_title", pl.pl_title.cast("string"))
    return page, cl, pl


def f1_tables(spark: SparkSession, **kwargs) -> WikiTables:
    return WikiTables.of(*f1_frames(spark, **kwargs))
