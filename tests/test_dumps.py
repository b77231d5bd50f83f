"""The dump reader on fixture F4, on made-up dumps with odd bytes, and on the staged sister-wiki dumps."""

import random

import pytest
from pyspark.sql import functions as F

from linkscope.plans import refresh
from linkscope.sources import dumps
from linkscope.sources.store import TableStore

# A small made-up dump for the test, with quotes, escapes and separators inside values.
F4 = r"""-- Table structure for table `t`
DROP TABLE IF EXISTS `t`;
/*!40101 SET character_set_client = utf8 */;
CREATE TABLE `t` (
  `id` int(8) unsigned NOT NULL DEFAULT 0,
  `title` varbinary(255) NOT NULL DEFAULT '',
  `kind` enum('page','subcat','file') DEFAULT NULL,
  `score` double DEFAULT NULL,
  PRIMARY KEY (`id`)
) ENGINE=InnoDB DEFAULT CHARSET=binary;
-- Dumping data for table `t`
INSERT INTO `t` VALUES (1,'a),(b;','page',0.5),(2,'O\'Self',NULL,NULL),(3,'NULL','file',-1.5e-3);
INSERT INTO `t` VALUES (4,'','page',0),(5,'Café','subcat',1),(6,'x\\n\\','page',2),(7,'x\ny','page',3);
"""


def lines_frame(spark, files: dict[str, bytes]):
    rows = [(name, i + 1, line) for name, data in files.items() for i, line in enumerate(data.split(b"\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def test_f4_statements_schema_and_rows(spark):
    d = lines_frame(spark, {"t.sql": F4.encode("utf-8")})
    st = dumps.statement_table(d).orderBy("statement_no").collect()
    assert [(r.statement_no, r.kind, r.table_name) for r in st] == [(1, "DROP", "t"), (2, "CREATE", "t"),
                                                                     (3, "INSERT", "t"), (4, "INSERT", "t")]
    assert bytes(st[0].statement) == b"DROP TABLE IF EXISTS `t`;"
    schema = [(r.column_name, r.source_type, r.nullable, r.spark_type)
              for r in dumps.column_catalog(d).orderBy("ordinal").collect()]
    assert schema == [("id", "int(8) unsigned", False, "bigint"), ("title", "varbinary(255)", False, "binary"),
                      ("kind", "enum('page','subcat','file')", True, "string"), ("score", "double", True, "double")]
    typed = dumps.typed_table(d, "t").orderBy("id").collect()
    assert [bytes(r.title) for r in typed] == [b"a),(b;", b"O'Self", b"NULL", b"", b"Caf\xc3\xa9", b"x\\n\\", b"x\ny"]
    assert typed[1].kind is None and typed[1].score is None
    assert typed[2].score == -1.5e-3 and typed[4].kind == "subcat"
    rows = dumps.rows_table(d).orderBy("row_no").collect()
    assert [r.row_no for r in rows] == list(range(1, 8))


def _quote(value: bytes) -> bytes:
    out = value.replace(b"\\", b"\\\\").replace(b"'", b"\\'").replace(b"\n", b"\\n").replace(b"\r", b"\\r")
    return b"'" + out.replace(b"\x00", b"\\0").replace(b"\x1a", b"\\Z") + b"'"


def _dump(table: str, rows: list[tuple[int, bytes | None]], per_line: int) -> bytes:
    head = [b"-- made-up dump for the test", b"", f"DROP TABLE IF EXISTS `{table}`;".encode(),
            f"CREATE TABLE `{table}` (".encode(), b"  `id` int(10) NOT NULL,", b"  `v` blob,",
            b"  PRIMARY KEY (`id`)", b") ENGINE=InnoDB;", b"/*!40000 ALTER TABLE x DISABLE KEYS */;"]
    body = []
    for k in range(0, len(rows), per_line):
        parts = [b"(%d,%s)" % (i, b"NULL" if v is None else _quote(v)) for i, v in rows[k:k + per_line]]
        body.append(f"INSERT INTO `{table}` VALUES ".encode() + b",".join(parts) + b";")
    return b"\n".join(head + body + [b"-- Dump completed", b""])


def test_random_bytes_round_trip(spark):
    # Made-up values for the test: random bytes, most of them not valid UTF-8.
    rng = random.Random(7)
    values = [bytes(rng.randrange(256) for _ in range(rng.randrange(0, 40))) for _ in range(400)]
    values += [b"\xff\xfe", b"NULL", b"''", b"\\", b"a'),('b", b"x" * 300_000, None]
    rows = list(enumerate(values, start=1))
    files = {"r1.sql": _dump("r", rows[:200], 37), "r2.sql": _dump("r", rows[200:], 53)}
    d = lines_frame(spark, files)
    got = {r.id: (None if r.v is None else bytes(r.v)) for r in dumps.typed_table(d, "r").collect()}
    assert got == dict(rows)
    nums = dumps.rows_table(d).groupBy("file_name").agg(F.min("row_no"), F.max("row_no"), F.count("*")).collect()
    assert sorted(tuple(r)[1:] for r in nums) == sorted([(1, 200, 200), (1, len(rows) - 200, len(rows) - 200)])


def test_no_inserts_and_two_tables(spark):
    empty = _dump("e", [], 10)
    two = _dump("a", [(1, b"x")], 5) + _dump("b", [(2, b"y"), (3, None)], 5)
    d = lines_frame(spark, {"e.sql": empty, "two.sql": two})
    assert dumps.typed_table(d, "e").count() == 0
    assert dumps.typed_table(d, "b").count() == 2
    assert sorted(dumps.dumped_tables(dumps.column_catalog(d))) == ["a", "b", "e"]


def test_wrong_field_count_fails_and_is_reported(spark):
    bad = _dump("t", [(1, b"ok")], 5).replace(b"(1,'ok')", b"(1,'ok'),(2)")
    d = lines_frame(spark, {"bad.sql": bad})
    found = dumps.bad_tuples(d).collect()
    assert [(r.row_no, r.fields, r.expected, [bytes(v) for v in r.field_values]) for r in found] == [(2, 1, 2, [b"2"])]
    with pytest.raises(Exception, match="fields"):
        dumps.typed_table(d, "t").collect()


def test_blanks_between_fields_and_unread_text(spark):
    spaced = _dump("t", [(1, b"a, b"), (2, None)], 5).replace(b"(1,'a, b'),(2,NULL)", b"( 1 , 'a, b' ), (2, NULL )")
    got = dumps.typed_table(lines_frame(spark, {"t.sql": spaced}), "t").collect()
    assert {r.id: r.v and bytes(r.v) for r in got} == {1: b"a, b", 2: None}
    broken = spaced.replace(b"), (2", b") oops (2")
    with pytest.raises(Exception, match="between the tuples"):
        dumps.typed_table(lines_frame(spark, {"t.sql": broken}), "t").collect()


# Made-up INSERTs for the test: one tuple to a line, values that look like SQL, a raw newline inside a value, a tuple
# over two lines, an escaped quote at a line's end, and a last statement that never ends.
LONG_INSERT = rb"""-- don't count this quote
CREATE TABLE `m` (
  `id` int(10) NOT NULL,
  `v` blob
);
INSERT INTO `m`
VALUES
(1,'a'),
(2,'first
(3,''not a tuple'')
last'),
(4,
'two lines')
,(5,'it\'s'),
(6,'ends in \\'),
(7,NULL);
insert into `m` VALUES (8,'x;
(9,''y'')');
INSERT INTO `m` VALUES (10,'z');
INSERT INTO `m` VALUES (11,'cut off'),
(12,'here')"""


def test_insert_over_many_lines_is_read_tuple_by_tuple(spark):
    text = LONG_INSERT.replace(b"x;\n", b"x\n")
    d = lines_frame(spark, {"m.sql": text})
    expected = [(1, b"a"), (2, b"first\n(3,'not a tuple')\nlast"), (4, b"two lines"), (5, b"it's"), (6, b"ends in \\"),
                (7, None), (8, b"x\n(9,'y')"), (10, b"z")]
    got = dumps.typed_table(d, "m").orderBy("id").collect()
    assert [(r.id, r.v if r.v is None else bytes(r.v)) for r in got] == expected
    numbered = dumps.rows_table(d).orderBy("row_no").collect()
    assert [(r.row_no, int(r.fields[0])) for r in numbered] == list(enumerate([1, 2, 4, 5, 6, 7, 8, 10], start=1))
    found = dumps.statement_table(d).orderBy("statement_no").collect()
    assert [r.kind for r in found] == ["CREATE", "INSERT", "INSERT", "INSERT"]
    assert {r.table_name for r in found} == {"m"}
    assert b"-- don't count this quote\n" + b"\n".join(bytes(r.statement) for r in found) == text.rsplit(b"\n", 2)[0]


def test_long_insert_never_becomes_one_row(spark):
    # A made-up dump with one tuple to a line.
    body = b",\n".join(b"(%d,'v')" % i for i in range(5000))
    d = lines_frame(spark, {"m.sql": b"CREATE TABLE `m` (\n  `id` int(10),\n  `v` blob\n);\nINSERT INTO `m` VALUES\n" + body + b";"})
    states = dumps.line_states(d).where("kind = 'INSERT'")
    assert states.agg(F.max("piece_lines")).first()[0] == 1
    assert dumps.typed_table(d, "m", states=dumps.line_states(d)).distinct().count() == 5000


def test_line_text_stays_in_place(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/dump_text.parquet")
    plan = dumps.tuples(lines, with_row_numbers=False)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    physical = dumps.tuples(lines, with_row_numbers=False)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical and "SortMergeJoin" not in physical


def test_insert_without_readable_values_stops(spark):
    # A made-up INSERT with a column list, which could name the columns in another order than the table.
    d = lines_frame(spark, {"m.sql": b"CREATE TABLE `m` (\n  `a` blob,\n  `b` blob\n);\nINSERT INTO `m` (`b`,`a`) VALUES ('1','2');"})
    with pytest.raises(Exception, match="between the tuples"):
        dumps.typed_table(d, "m").collect()


def test_staged_dumps_load(spark, sf001, tmp_folder):
    lines = spark.read.parquet(f"{sf001}/dump_text.parquet")
    assert dumps.bad_tuples(lines).count() == 0
    store = TableStore(spark, tmp_folder)
    counts = {r.table_name: (r.rows, r.columns) for r in refresh.ingest_dumps(lines, store).collect()}
    assert counts["page"][1] == 12 and counts["categorylinks"][1] == 7 and counts["pagelinks"][1] == 4
    assert counts["page"][0] == dumps.rows_table(lines).where("table_name = 'page'").count()
    again = {r.table_name: (r.rows, r.columns) for r in refresh.ingest_dumps(lines, store).collect()}
    assert again == counts
    page = store.read("page")
    assert page.columns[:3] == ["page_id", "page_namespace", "page_title"]
    assert page.select("page_id").distinct().count() == page.count()


def test_dumps_lead_to_the_same_answers_as_their_tables(spark, sf001, tmp_folder):
    from linkscope.operators.outdated import most_outdated_top_ten
    from linkscope.sources.raw import WikiTables
    from tests.helpers import rows_of

    store = TableStore(spark, tmp_folder)
    built = refresh.dumps_to_answers(spark.read.parquet(f"{sf001}/dump_text.parquet"), store)
    assert len(store.names()) == len(built) == 7
    tables = WikiTables.of(*[store.read(name) for name in ("page", "categorylinks", "pagelinks")])
    found = rows_of(built["wiki_most_outdated_top_ten"])
    assert found and found == rows_of(most_outdated_top_ten(tables))


def test_dump_files_read_back_with_line_numbers(spark, tmp_folder):
    import gzip
    import os

    from pyspark.sql import functions as F

    # Made-up dump text for the test: many short lines, so a small split size cuts the plain file into pieces.
    data = _dump("s", [(i, b"v%05d;x" % i) for i in range(1, 3001)], 1)
    os.makedirs(f"{tmp_folder}/files")
    with open(f"{tmp_folder}/files/plain.sql", "wb") as f:
        f.write(data)
    with gzip.open(f"{tmp_folder}/files/packed.sql.gz", "wb") as f:
        f.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = dumps.read_dump_files(spark, f"{tmp_folder}/files/*", name_from_path=lambda p: F.regexp_extract(p, r"([^/]+)$", 1))
        expected = data.split(b"\n")
        if expected[-1] == b"":
            expected = expected[:-1]
        for name in ("plain.sql", "packed.sql.gz"):
            got = [bytes(r.line) for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
            numbers = [r.line_no for r in lines.where(F.col("file_name") == name).select("line_no").collect()]
            assert got == expected and sorted(numbers) == list(range(1, len(expected) + 1)), name
        assert dumps.typed_table(lines.where(F.col("file_name") == "plain.sql"), "s").count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
