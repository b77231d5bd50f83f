import datetime
import unicodedata

from linkscope.functions import compact_timestamp, decode_binary_columns, fold_text, touched_problem, utf8_text
from linkscope.functions.text import fold_value
from linkscope.operators.links import stored_spelling

# Made up for the test: valid UTF-8, deliberately broken sequences and long values.
ODD_BYTES = [b"Caf\xc3\xa9", b"\xff\xfe", b"", b"a" * 300, b"\xe2\x82", b"ok\xc3", "é".encode() * 200]


def test_utf8_text(spark):
    df = spark.createDataFrame([(x,) for x in ODD_BYTES], "x binary")
    got = [r.t for r in df.select(utf8_text("x").alias("t")).collect()]
    expected = []
    for x in ODD_BYTES:
        try:
            expected.append(x.decode("utf-8")[:255])
        except UnicodeDecodeError:
            expected.append(None)
    assert got == expected


def test_decode_replaces_ill_formed_bytes(spark):
    df = spark.createDataFrame([(1, x, "kept") for x in ODD_BYTES] + [(2, None, None)], "i int, x binary, s string")
    out = decode_binary_columns(df)
    assert dict(out.dtypes) == {"i": "int", "x": "string", "s": "string"}
    got = [r.x for r in out.orderBy("i").collect()]
    assert got == [x.decode("utf-8", errors="replace") for x in ODD_BYTES] + [None]


def test_compact_timestamp_rules(spark):
    values = [b"20220313023000", b"20230231120000", b"20221301000000", b"00000000000000", b"", b"2022-03-13 02:30:00",
              b"2022031302300", b"20220313023000\n", b"2022031302300x", None]
    df = spark.createDataFrame([(v,) for v in values], "v binary")
    rows = df.select(compact_timestamp("v").alias("t"), touched_problem("v").alias("p")).collect()
    assert rows[0].t == datetime.datetime(2022, 3, 13, 2, 30) and rows[0].p is None
    assert [r.t for r in rows[1:]] == [None] * (len(values) - 1)
    assert [r.p for r in rows[1:]] == ["date", "date", "date", "format", "format", "format", "format", "format",
                                       "format"]


def test_fold(spark):
    df = spark.createDataFrame([("Café",), ("CAFE",), ("Cafe\u0301",), ("Straße",), (None,)], "c string")
    got = [r.f for r in df.select(fold_text("c").alias("f")).collect()]
    assert got == ["cafe", "cafe", "cafe", "strasse", None]
    assert fold_value("Ö_x") == "o_x"


def test_stored_spelling():
    assert stored_spelling("orrinvale") == stored_spelling("_Orrinvale ") == "Orrinvale"
    assert stored_spelling("new York") == "New_York"
    assert stored_spelling(unicodedata.normalize("NFD", "Café")) == "Café"
    assert stored_spelling("") == stored_spelling(" ") == ""
