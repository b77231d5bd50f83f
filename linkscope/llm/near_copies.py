"""Near-copies of documents by order-keeping minimum hashes, verified by alignment.

A sketch picks the few k-word runs of a text with the smallest hashes (a repeated run counts again under its occurrence
number) and keeps them in text order, so texts share a sketch when they share words in the same order. Texts with equal
sketches are compared word by word with an edit distance confined to a band around the diagonal.

In a set of texts with equal sketches each is first aligned with a pivot, not with every other. To begin with a text meets
only the pivot of its largest set, so a large group of near-copies costs about one alignment for each text. Then every pair with an equal sketch that is not connected yet is looked
at, and aligned unless their words alone show that they are unlike. So any two like texts with an equal sketch share a group.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope.llm.common import mix64, short_batches, slices, staged, text_or_empty
from linkscope.operators.skew import split_hot_join

WORDS_IN_RUN = 5
RUNS_IN_SKETCH = 2
#: So many that texts with a fifth of their words edited, anywhere, still share one.
SKETCHES = 80
SIMILARITY = 0.8
#: Hashes that are looked at together, so that those of a long text stay in the processor's cache.
RANKED_AT_ONCE = 1 << 16
#: Share of like pairs among those aligned with pivots from which on another turn of pivots is worth it.
PIVOTS_PAY = 0.1
#: Words of several texts that are hashed together.
WORDS_AT_ONCE = 1 << 18
#: Texts of a set that are compared with as many others at a time, and cells in which their words are counted for that.
BLOCK_TEXTS, WORD_CELLS = 2048, 2048
#: Cells after adding up those that are this number apart: quicker to compare, for a first look.
COARSE_CELLS = 256
#: Odd factors: multiplying hashes by one of them, modulo 2^32, puts them into another random order.
ORDERS = (mix64(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def content_key(text: Column, words: Column) -> Column:
    """Equal for texts with the same words in the same order; texts without words must be equal as they are."""
    digest = F.md5(F.when(F.size(words) == 0, F.concat(F.lit("\n"), text)).otherwise(F.array_join(words, " ")))
    return F.substring(F.base64(F.unhex(digest)), 1, 22)  # shorter than in hexadecimal


def with_content_key(rows: DataFrame) -> DataFrame:
    """`rows` with a `text` that is never null get their `words` and `text_key`. Texts are split once for both."""
    return rows.withColumn("words", words(F.col("text"))).withColumn("text_key", content_key(F.col("text"), F.col("words")))


def labelled_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given as the hashes of its words, the hashes of its runs of WORDS_IN_RUN words in text order.

    A run that a text repeats gets another hash each time. A shorter text is one run; an empty one has none.
    """
    texts = [np.pad(text, (0, WORDS_IN_RUN - len(text))) if 0 < len(text) < WORDS_IN_RUN else text for text in texts]
    lengths = np.array([len(text) for text in texts])
    counts = np.maximum(lengths - WORDS_IN_RUN + 1, 0)
    with np.errstate(over="ignore"):
        flat = np.concatenate([*texts, np.zeros(WORDS_IN_RUN, np.int64)]).astype(np.int64).view(np.uint64)
        first = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        runs = np.zeros(len(first), np.uint64)
        for k in range(WORDS_IN_RUN):
            runs = mix64(runs + flat[first + k])
        own = mix64(runs + np.repeat(np.arange(len(texts), dtype=np.uint64), counts) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(own, kind="stable")
        fresh = np.append(True, own[order[1:]] != own[order[:-1]])[: len(own)]
        place = np.arange(len(runs))
        occurrence = np.empty(len(runs), np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
        return np.split(mix64(runs + occurrence * np.uint64(0xD6E8FEB86659FD93)), np.cumsum(counts)[:-1])


def least_runs(labelled: np.ndarray) -> np.ndarray:
    """For each sketch, the RUNS_IN_SKETCH runs of a text that come first in the sketch's random order, in text order."""
    places = np.empty((SKETCHES, RUNS_IN_SKETCH), np.int64)
    short = labelled.astype(np.uint32)
    at_once = max(1, RANKED_AT_ONCE // len(short))
    for start in range(0, SKETCHES, at_once):
        ranks = short * ORDERS[start : start + at_once]
        for k in range(RUNS_IN_SKETCH):
            least = ranks.argmin(axis=1)
            places[start : start + at_once, k] = least
            ranks[np.arange(len(ranks)), least] = np.iinfo(np.uint32).max
    return labelled[np.sort(places, axis=1)]


def order_sketches(texts: list[np.ndarray]) -> list[np.ndarray]:
    """SKETCHES hashes for each text, given as the hashes of its words; none for an empty text."""
    runs = labelled_runs(texts)
    picked = [least_runs(labelled) for labelled in runs if len(labelled)]
    if not picked:
        return [np.zeros(0, np.int64)] * len(texts)
    picked = np.stack(picked)
    with np.errstate(over="ignore"):
        sketches = np.arange(1, SKETCHES + 1, dtype=np.uint64)
        for k in range(RUNS_IN_SKETCH):
            sketches = mix64(sketches + picked[:, :, k])
    found = iter(sketches.view(np.int64))
    return [next(found) if len(labelled) else np.zeros(0, np.int64) for labelled in runs]


def banded_distance(a: list, b: list, band: int) -> int:
    """Edit distance of two sequences, or band + 1 if it is larger. Whole columns of the band are handled as integers.

    Bit r of an integer stands for the row r - band below the diagonal.
    """
    if abs(len(a) - len(b)) > band:
        return band + 1
    if len(a) <= band:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return min(row[-1], band + 1)
    rows: dict = {}
    for i, x in enumerate(a):
        rows[x] = rows.get(x, 0) | 1 << i
    full = (1 << (2 * band + 1)) - 1
    up, down, distance = full >> band << band, 0, band
    for j, y in enumerate(b):
        equal, shift = rows.get(y, 0), j - band
        equal = (equal >> shift if shift >= 0 else equal << -shift) & full
        same = ((((equal & up) + up) ^ up) | equal | down) & full
        right = down | (full & ~(same | up))
        left = same & up
        at = len(a) - 1 - j + band  # the last row, once it is within the band
        if at >= 2 * band:
            distance += not same >> (2 * band) & 1
        else:
            distance += (right >> at & 1) - (left >> at & 1)
        if distance > 2 * band + len(b) - len(a):  # the rest of the last row can take off no more
            return band + 1
        up = left | (full & ~(same >> 1 | right))
        down = same >> 1 & right
    return min(distance, band + 1)


def alike(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether at most 1 - `similarity` of the longer text's words must be edited to get the other."""
    band = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
    return banded_distance(a.tolist(), b.tolist(), band) <= band


def connected(links: DataFrame) -> DataFrame:
    """From links `high`, `low` (high > low) of a graph: `high` and the least node it is connected with, as `low`.

    Alternates between hanging each node's larger neighbours, and then its smaller ones, below its least neighbour.
    """
    links, before = staged(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return links
        before = state
        ends = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = ends.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        larger = ends.join(least, "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        links = staged(
            smaller.select("high", F.col("least").alias("low"))
            .unionByName(smaller.where(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct(),
            "links",
        )


def with_sketches(texts: DataFrame) -> DataFrame:
    """Add `sketches` to rows with `words`, the hashes of a text's words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            together = rows["words"].map(len).cumsum() // WORDS_AT_ONCE
            for _, part in rows.groupby(together, sort=False):
                yield part.assign(sketches=order_sketches(list(part["words"])))

    return texts.mapInPandas(run, T.StructType([*texts.schema, T.StructField("sketches", T.ArrayType(T.LongType()))]))


def bags_of_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text its `length` and how many of its words fall into each of WORD_CELLS cells, up to 255."""
    for rows in slices(batches):
        counts = [np.bincount(np.asarray(x) % WORD_CELLS, minlength=WORD_CELLS) for x in rows["words"]]
        bags = [np.minimum(count, 255).astype(np.uint8).tobytes() for count in counts]
        yield pd.DataFrame({"text_id": rows["text_id"], "length": rows["words"].map(len), "bag": bags})


def likely_pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of texts in a set, or across two blocks of it, that may be alike and are not connected (`root`) yet.

    Left out are pairs whose words alone, in any order, differ too much.
    """
    ids, root, block, lengths = (rows[c].to_numpy() for c in ("text_id", "root", "block", "length"))
    bags = np.frombuffer(b"".join(rows["bag"]), np.uint8).reshape(len(rows), WORD_CELLS).astype(np.int16)
    coarse = bags.reshape(len(rows), -1, COARSE_CELLS).sum(axis=1, dtype=np.int16)
    across = block.min() < block.max()
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero((root[i + 1 :] != root[i]) & ((block[i + 1 :] != block[i]) | (not across)))
        for counts in (coarse, bags):
            added = np.maximum(counts[others] - counts[i], 0).sum(axis=1)
            edits = np.maximum(added, added - lengths[others] + lengths[i])  # at least so many
            others = others[edits <= (1 - SIMILARITY) * np.maximum(lengths[others], lengths[i]) + 1e-9]
        yield np.maximum(ids[others], ids[i]), np.minimum(ids[others], ids[i])


def length_grade(length: Column) -> Column:
    """Lengths whose ratio is at least SIMILARITY, as those of like texts, have grades that differ by one at most."""
    return F.floor(F.log(F.greatest(length, F.lit(1))) / -math.log(SIMILARITY))


def linked_texts(texts: DataFrame) -> DataFrame:
    """For each text id (`high`) that is linked with smaller ones, the least id of its component (`low`).

    `texts` has the `text_id`, `words` and `sketches` of every distinct text. A set of texts is known by its sketch.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            yield rows[["high", "low"]].assign(alike=[alike(a, b) for a, b in zip(rows["a"], rows["b"], strict=True)])

    def pair_up(rows: pd.DataFrame) -> pd.DataFrame:
        none = np.zeros(0, np.int64)
        high, low = zip((none, none), *likely_pairs(rows), strict=True)
        return pd.DataFrame({"high": np.concatenate(high), "low": np.concatenate(low)})

    def compared_pairs(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(a, "high").join(b, "low").select("high", "low", "a", "b")
        return staged(both.mapInPandas(compare, "high bigint, low bigint, alike boolean"), "compared")

    one_set = ["sketch"]
    sets = texts.select(F.explode("sketches").alias("sketch"), "text_id")
    shared = lambda sets, root: sets.groupBy(one_set).agg(F.min(root).alias("least"), F.max(root).alias("most")).where("least < most").select(one_set)
    sets = staged(sets.join(shared(sets, "text_id"), one_set), "sketch-sets")
    sets = sets.withColumns({"root": F.col("text_id"), "links": F.lit(0).cast("bigint")})
    # Each turn moves these words, so texts that share no sketch are left out.
    sequences = staged(texts.select("text_id", "words").join(sets.select("text_id").distinct(), "text_id", "left_semi"), "sequences")
    a = sequences.select(F.col("text_id").alias("high"), F.col("words").alias("a"))
    b = sequences.select(F.col("text_id").alias("low"), F.col("words").alias("b"))
    links = roots = compared = None
    for turn in itertools.count():
        # The text with the most links, as the original of many copies has, connects the most others.
        pivots = sets.groupBy(one_set).agg(F.min(F.struct((-F.col("links")).alias("links"), "text_id", "root")).alias("pivot"), F.count(F.lit(1)).alias("size"))
        others = sets.join(pivots, one_set).where(F.col("text_id") != F.col("pivot.text_id"))
        apart = others.where(F.col("root") != F.col("pivot.root"))
        if turn == 0:
            apart = apart.groupBy("text_id").agg(F.max_by("pivot", F.struct("size", "pivot.text_id")).alias("pivot"))
        pairs = apart.select(F.greatest("text_id", "pivot.text_id").alias("high"), F.least("text_id", "pivot.text_id").alias("low"))
        if turn == 1:
            pairs = pairs.join(compared.select("high", "low"), ["high", "low"], "left_anti")
        compared = compared_pairs(pairs)
        found = compared.where("alike").select("high", "low")
        links = found if links is None else links.unionByName(found)
        roots = connected(found if roots is None else roots.unionByName(found))
        # After the first turn a pivot is settled with all of its set. The others stay, linked or not, unless all of them
        # are connected.
        ends = links.select(F.explode(F.array("high", "low")).alias("text_id")).groupBy("text_id").agg(F.count(F.lit(1)).alias("links"))
        known = sequences.select("text_id").join(roots.select(F.col("high").alias("text_id"), F.col("low").alias("root")), "text_id", "left")
        known = known.join(ends, "text_id", "left").select("text_id", F.coalesce("root", "text_id").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
        sets = staged((others if turn else sets).select(*one_set, "text_id").join(known, "text_id"), "sketch-sets")
        sets = staged(sets.join(shared(sets, "root"), one_set), "sketch-sets")
        if sets.isEmpty():
            return roots
        done = compared.agg(F.count_if("alike").alias("alike"), F.count(F.lit(1)).alias("all")).first()
        if turn > 1 and done["alike"] < PIVOTS_PAY * done["all"]:
            break
    # No pivot connects many of the rest, so all pairs of about the same length are looked at, block by block.
    sizes = sets.groupBy(one_set).agg((F.count(F.lit(1)) > BLOCK_TEXTS).alias("large"))
    # A text is in many sets, so only its counts of words go there; the texts follow for the few pairs that pass.
    left = sequences.join(sets.select("text_id").distinct(), "text_id", "left_semi")
    bags = staged(left.mapInPandas(bags_of_words, "text_id bigint, length int, bag binary"), "bags-of-words")
    graded = sets.join(sizes, one_set).join(bags.select("text_id", "length"), "text_id")
    graded = graded.withColumn("grade", F.when(F.col("large"), length_grade(F.col("length"))).otherwise(0).cast("bigint"))
    blocks = graded.groupBy(*one_set, "grade").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks"))
    blocks = blocks.groupBy(one_set).agg(F.map_from_entries(F.collect_list(F.struct("grade", "blocks"))).alias("blocks"))
    number = lambda grade, k: grade * (1 << 32) + k
    blocks_of = lambda grade: F.transform(
        F.sequence(F.lit(1).cast("bigint"), F.element_at("blocks", grade)), lambda k: number(grade, k - 1)
    )
    near = F.filter(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.col("grade") + step), lambda x: F.map_contains_key("blocks", x))
    members = graded.join(blocks, one_set).withColumn(
        "block", number(F.col("grade"), F.pmod(F.xxhash64("text_id"), F.element_at("blocks", F.col("grade"))))
    )
    members = members.withColumn("other", F.explode(F.flatten(F.transform(near, blocks_of))))
    members = members.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    one_task = [*one_set, "first", "second"]
    members = members.select(*one_task, "block", "text_id", "root").join(bags, "text_id")
    # Dealt out anew, or the blocks of a set would stay in the task that counted them.
    pairs = members.repartition(*one_task).groupBy(one_task).applyInPandas(pair_up, "high bigint, low bigint")
    return connected(roots.unionByName(compared_pairs(pairs).where("alike").select("high", "low")))


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """The group of near-copies of every document.

    `documents` needs `doc_id` and `text`; other columns are ignored. Returns `doc_id`, `text_key` (equal for texts with
    the same words), `group_key` (a number for the group) and `group_id`, the smallest `doc_id` of the group (null if none has an id). A text like
    no other is a group of its own. A null text counts as an empty one; texts without words are copies only of equal
    texts; repeated rows share a group; an empty table gives an empty one.
    """
    rows = with_content_key(documents.select("doc_id", text_or_empty().alias("text")))
    rows = staged(rows.select("doc_id", "text_key", F.transform("words", lambda word: F.hash(word)).alias("words")), "words")
    texts = rows.groupBy("text_key").agg(F.first("words").alias("words"), F.min("doc_id").alias("least_id"))
    # Sets of texts are many times as large as this table, so they hold short numbers for the keys.
    with short_batches(documents.sparkSession):
        texts = staged(with_sketches(texts.withColumn("text_id", F.monotonically_increasing_id())), "texts")
        links = linked_texts(texts)
    root = links.select(F.col("high").alias("text_id"), F.col("low").alias("root"))
    texts = texts.drop("words", "sketches").join(root, "text_id", "left").withColumn("group_key", F.coalesce("root", "text_id"))
    groups = texts.groupBy("group_key").agg(F.min("least_id").alias("group_id"))
    texts = staged(texts.join(groups, "group_key").select("text_key", "group_key", "group_id"), "groups")
    # A text may be copied into a large share of all rows.
    return split_hot_join(rows.select("doc_id", "text_key"), texts, ["text_key"], "inner").select("doc_id", "text_key", "group_key", "group_id")


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of near-copies, with all its columns: that with the smallest `doc_id`."""
    groups = near_copy_groups(documents)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("group_id"))).groupBy("group_key").agg(
        F.min("text_key").alias("text_key"), F.first("group_id").alias("group_id")
    )
    rows = with_content_key(documents.select(F.struct("*").alias("row"), text_or_empty().alias("text"))).select("row", "text_key")
    chosen = rows.join(kept, "text_key").where(F.col("row.doc_id").eqNullSafe(F.col("group_id")))
    return chosen.dropDuplicates(["text_key"]).select("row.*")
