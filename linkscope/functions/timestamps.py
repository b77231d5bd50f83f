"""Compact `yyyyMMddHHmmss` timestamps, as stored in `page_touched`.

Parsing goes through an ISO rewrite and `try_cast`, which is zone-free and yields NULL for impossible dates; the
session time zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_PATTERN = r"\A[0-9]{14}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_text(c: Column | str) -> tuple[Column, Column]:
    s = _col(c).cast("string")
    iso = F.concat(
        F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2), F.lit(" "),
        F.substring(s, 9, 2), F.lit(":"), F.substring(s, 11, 2), F.lit(":"), F.substring(s, 13, 2),
    )
    return s.rlike(COMPACT_PATTERN), iso


def compact_timestamp(c: Column | str) -> Column:
    """14 ASCII digits as a zoneless `timestamp_ntz`; anything else (other formats, month 13, 31 February) is NULL."""
    ok, iso = _iso_text(c)
    return F.when(ok, iso.try_cast("timestamp_ntz"))


def compact_epoch_seconds(c: Column | str) -> Column:
    """The same instant as whole seconds since 1970-01-01 00:00:00, read as UTC; NULL where `compact_timestamp` is."""
    ok, iso = _iso_text(c)
    return F.when(ok, F.unix_seconds(F.concat(iso, F.lit("Z")).try_cast("timestamp")))


def seconds_to_timestamp(c: Column | str) -> Column:
    """The zoneless `timestamp_ntz` that `compact_epoch_seconds` gave these seconds for."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=_col(c).cast("decimal(18,6)"))


def touched_problem(c: Column | str) -> Column:
    """Why a value is not a valid compact timestamp: 'format' (not 14 digits), 'date' (no such date), else NULL."""
    ok, iso = _iso_text(c)
    return F.when(~ok | _col(c).isNull(), F.lit("format")).when(iso.try_cast("timestamp_ntz").isNull(), F.lit("date"))
