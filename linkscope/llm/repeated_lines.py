"""Dropping lines that many documents share, with counts that can be taken back.

An exact table holds, for every line, how many documents contain it. New documents add to the counts and deleted ones
are subtracted, so after a deletion the table is what it would have been without the document. Cuckoo filters, one for
each shard of the lines, hold a short mark of every line that is repeated often enough; they support deletion too, and
are brought up to date by the lines that crossed the threshold. When documents are cleaned, the filters sort out nearly
all lines on the spot, and the exact table decides about the rest.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.common import slices, staged, text_or_empty
from linkscope.operators.skew import split_hot_join

BLANKS = b"\t\n\x0b\x0c\r "
COUNTS = "high bigint, low bigint, documents bigint"
BUCKETS, SLOTS, MOST_MOVES = 1 << 13, 4, 500
#: Lines for each filter, so that its first layer is three quarters full.
LINES_IN_SHARD = BUCKETS * SLOTS * 3 // 4
#: Filters that every task holds, of about 64 kB each. Lines of further shards all go to the exact table.
FILTERS_AT_HAND = 1024


def line_keys(text: str) -> list[bytes]:
    """A digest of every line, with blanks at both ends and the case of A to Z ignored; empty for a blank line."""
    lines = [line.strip(BLANKS) for line in text.encode().lower().split(b"\n")]  # of bytes, lower() changes A to Z only
    return [xxhash.xxh3_128_digest(line) if line else b"" for line in lines]


def as_numbers(keys: list[bytes]) -> np.ndarray:
    """Digests as rows of two 64-bit numbers, `high` and `low`."""
    return np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)


def count_lines(documents: DataFrame) -> DataFrame:
    """The number of documents that contain each line, as `high`, `low` (its digest) and `documents`."""

    def distinct_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            found = [key for text in rows["text"] for key in set(line_keys(text)) if key]
            yield pd.DataFrame(as_numbers(found), columns=["high", "low"])

    lines = documents.select(text_or_empty().alias("text")).mapInPandas(distinct_lines, "high bigint, low bigint")
    return lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("documents"))


class CuckooFilter:
    """A set of lines that keeps 16 bits of each and may take a few others for members, but never misses one.

    A line's mark lies in one of two buckets, either of which follows from the other and the mark. A full filter gets
    another layer of buckets.
    """

    def __init__(self, stored: bytes = b""):
        marks = np.frombuffer(stored, np.uint16).reshape(-1, BUCKETS, SLOTS)
        self.layers = marks.tolist() if len(marks) else [[[0] * SLOTS for _ in range(BUCKETS)]]

    def to_bytes(self) -> bytes:
        return np.array(self.layers, np.uint16).tobytes()

    @staticmethod
    def places(low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The marks of lines, never 0, and their two buckets."""
        low = low.astype(np.uint64)
        marks = np.maximum(low & np.uint64(0xFFFF), np.uint64(1)).astype(np.int64)
        first = ((low >> np.uint64(16)) % np.uint64(BUCKETS)).astype(np.int64)
        return marks, first, first ^ CuckooFilter.step(marks)

    @staticmethod
    def step(mark):
        return (mark * 0x5BD1E995 >> 13) % BUCKETS

    def change(self, mark: int, buckets: tuple[int, int], old: int, new: int) -> bool:
        """Replace `old` by `new` in the first slot of the two buckets that holds it."""
        for layer in self.layers:
            for bucket in buckets:
                if old in layer[bucket]:
                    layer[bucket][layer[bucket].index(old)] = new
                    return True
        return False

    def insert(self, low: np.ndarray) -> None:
        rng = random.Random(len(low))
        for mark, first, second in zip(*map(np.ndarray.tolist, self.places(low)), strict=True):
            if self.change(mark, (first, second), 0, mark):
                continue
            bucket = rng.choice((first, second))
            for _ in range(MOST_MOVES):  # push out another mark, which moves to its own other bucket
                slots, slot = self.layers[-1][bucket], rng.randrange(SLOTS)
                mark, slots[slot] = slots[slot], mark
                bucket ^= self.step(mark)
                if self.change(mark, (bucket, bucket), 0, mark):
                    break
            else:
                self.layers.append([[0] * SLOTS for _ in range(BUCKETS)])
                self.layers[-1][bucket][0] = mark

    def delete(self, low: np.ndarray) -> None:
        """Take out lines that were inserted before."""
        for mark, first, second in zip(*map(np.ndarray.tolist, self.places(low)), strict=True):
            self.change(mark, (first, second), mark, 0)


def may_contain(stored: bytes, low: np.ndarray) -> np.ndarray:
    """For each line whether a stored filter may hold it."""
    marks, first, second = CuckooFilter.places(low)
    found = np.zeros(len(low), bool)
    for layer in np.frombuffer(stored, np.uint16).reshape(-1, BUCKETS, SLOTS):
        found |= ((layer[first] == marks[:, None]) | (layer[second] == marks[:, None])).any(axis=1)
    return found


def shard_of(high: Column, shards: int) -> Column:
    return F.pmod(high, F.lit(shards)).cast("int")


@dataclass(frozen=True)
class LineCounts:
    """Exact counts of lines, and filters of those found in at least `least` documents. Both are written tables."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int

    @classmethod
    def of(cls, documents: DataFrame, least: int = 10) -> "LineCounts":
        """Count the lines of all `documents`, of which only `text` is used."""
        counts = staged(count_lines(documents), "line-counts")
        shards = max(1, -(-counts.where(F.col("documents") >= least).count() // LINES_IN_SHARD))
        empty = counts.sparkSession.createDataFrame([], "shard int, filter binary")
        crossed = counts.where(F.col("documents") >= least).select("high", "low", F.lit(True).alias("repeated"))
        return cls(counts, cls._updated(empty, crossed, shards), shards, least)

    @staticmethod
    def _updated(filters: DataFrame, crossed: DataFrame, shards: int) -> DataFrame:
        """The filters after lines became `repeated`, or ceased to be. A shard's lines are few, whatever the data."""

        def update(stored: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
            if lines.empty:
                return stored
            marks = CuckooFilter(stored["filter"].iloc[0] if len(stored) else b"")
            marks.delete(lines.loc[~lines["repeated"], "low"].to_numpy())
            marks.insert(lines.loc[lines["repeated"], "low"].to_numpy())
            shard = (lines if stored.empty else stored)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "filter": [marks.to_bytes()]})

        lines = crossed.select(shard_of(F.col("high"), shards).alias("shard"), "low", "repeated")
        updated = filters.groupBy("shard").cogroup(lines.groupBy("shard")).applyInPandas(update, "shard int, filter binary")
        return staged(updated, "line-filters")

    def _changed(self, documents: DataFrame, sign: int) -> "LineCounts":
        change = count_lines(documents).withColumn("change", sign * F.col("documents")).drop("documents")
        both = self.counts.withColumn("change", F.lit(0).cast("bigint")).unionByName(
            change.withColumn("documents", F.lit(0).cast("bigint"))
        )
        sums = both.groupBy("high", "low").agg(F.sum("documents").alias("before"), F.sum("change").alias("change"))
        sums = staged(sums.withColumn("documents", F.col("before") + F.col("change")), "line-counts")
        repeated = F.col("documents") >= self.least
        crossed = sums.where(repeated != (F.col("before") >= self.least)).select("high", "low", repeated.alias("repeated"))
        counts = sums.where("documents > 0").select("high", "low", "documents")
        return LineCounts(counts, self._updated(self.filters, crossed, self.shards), self.shards, self.least)

    def with_documents(self, documents: DataFrame) -> "LineCounts":
        """The counts after `documents` were added."""
        return self._changed(documents, 1)

    def without_documents(self, documents: DataFrame) -> "LineCounts":
        """The counts as if `documents`, which must have been counted before, had never been there."""
        return self._changed(documents, -1)


def drop_repeated_lines(documents: DataFrame, lines: LineCounts) -> DataFrame:
    """Drop every line that `lines` knows from at least `lines.least` documents.

    `documents` needs `doc_id` and `text`; other columns are ignored. Returns a row for each document: `doc_id`, `text`
    (the lines that stay), `n_lines` (before) and `n_dropped`. A line ends at a line feed. Lines count as equal if they
    differ only in blanks at their ends or in the case of A to Z; blank lines always stay. A null or empty text has one
    blank line. Repeated rows count as documents of their own; an empty table gives an empty one.
    """
    filters = {row.shard: bytes(row.filter) for row in lines.filters.where(F.col("shard") < FILTERS_AT_HAND).collect()}
    at_hand, shards = documents.sparkSession.sparkContext.broadcast(filters), lines.shards

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            keys = [line_keys(text) for text in rows["text"]]
            places = [(row, line) for row, own in enumerate(keys) for line, key in enumerate(own) if key]
            row, line = np.array(places, np.int64).reshape(-1, 2).T
            high, low = as_numbers([key for own in keys for key in own if key]).T
            shard = high % shards
            maybe = shard >= FILTERS_AT_HAND
            for k in np.unique(shard[~maybe]):
                if k in at_hand.value:
                    own = np.flatnonzero(shard == k)
                    maybe[own] = may_contain(at_hand.value[k], low[own])
            row = row[maybe]
            a, b = rows["a"].to_numpy()[row], rows["b"].to_numpy()[row]
            yield pd.DataFrame({"a": a, "b": b, "line": line[maybe], "high": high[maybe], "low": low[maybe]})

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        kept = []
        for text, numbers in zip(texts, dropped, strict=True):
            own, gone = text.split("\n"), set(() if numbers is None else numbers)
            left = [line for k, line in enumerate(own) if k not in gone] if gone else own
            kept.append(("\n".join(left), len(own), len(own) - len(left)))
        return pd.DataFrame(kept, columns=["text", "n_lines", "n_dropped"])

    # Two hashes stand for a row, so rows need no number that a repeated task might give anew.
    rows = documents.select("doc_id", text_or_empty().alias("text"))
    rows = rows.withColumns({"a": F.xxhash64(F.lit(1), "doc_id", "text"), "b": F.xxhash64(F.lit(2), "doc_id", "text")})
    suspected = rows.select("a", "b", "text").mapInPandas(suspects, "a bigint, b bigint, line int, high bigint, low bigint")
    repeated = lines.counts.where(F.col("documents") >= lines.least).select("high", "low")
    found = split_hot_join(staged(suspected, "suspected-lines"), repeated, ["high", "low"], "inner")
    dropped = found.groupBy("a", "b").agg(F.collect_set("line").alias("dropped"))  # of one text, so bounded by it
    cleaned = rows.join(dropped, ["a", "b"], "left").select("doc_id", without_lines("text", "dropped").alias("cleaned"))
    return cleaned.select("doc_id", "cleaned.*")
