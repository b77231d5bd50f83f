"""Property tests: arbitrary bytes survive a dump round trip; ranks equal a direct count of larger groups."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkscope.operators.ranking import rank_by_count
from linkscope.sources import dumps
from tests.test_dumps import _dump, lines_frame

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.binary(max_size=60)), min_size=1, max_size=40), st.integers(1, 7))
def test_any_bytes_round_trip(spark, values, per_line):
    rows = list(enumerate(values, start=1))
    d = lines_frame(spark, {"p.sql": _dump("p", rows, per_line)})
    got = {r.id: (None if r.v is None else bytes(r.v)) for r in dumps.typed_table(d, "p").collect()}
    assert got == dict(rows)


@SETTINGS
@given(st.lists(st.integers(0, 6), min_size=1, max_size=50))
def test_rank_is_one_plus_larger_groups(spark, sizes):
    counts = spark.createDataFrame([(f"c{i}", s) for i, s in enumerate(sizes)], "category string, pages long")
    got = {r.category: r.category_rank for r in rank_by_count(counts).collect()}
    assert got == {f"c{i}": 1 + sum(1 for t in sizes if t > s) for i, s in enumerate(sizes)}
