"""Document fingerprints from randomised subsets of a mid-frequency lexicon.

Very common terms say nothing about a document, and very rare ones are often slips, so only terms within a band of
inverse document frequency count. Several random lexicons are drawn from the band. Each is a chain of nested subsets,
every one half of the one before it; a document takes the smallest subset that still holds any of its terms, sorts the
distinct terms found there, and hashes them. An edit changes only the hashes of the lexicons whose few chosen terms it
touches, so the share of equal hashes measures how alike two documents are.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkscope.llm.common import text_or_empty
from linkscope.session import shuffle_partitions

LEXICONS = 16
#: Shares of all documents between which a term's document frequency must lie.
BAND = (0.005, 0.1)
#: Terms are counted in this many cells by hash; the lexicon is one bit for each, so its size does not follow the data.
CELLS = 1 << 18


def terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text, sorted. A term is a run of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.array_sort(F.transform(F.array_distinct(words), lambda word: F.xxhash64(word)))


def lexicon(documents: DataFrame, band: tuple[float, float] = BAND) -> Column:
    """One bit for each of CELLS cells, in words of 64: whether the cell's terms lie within the band.

    The words come to the driver, CELLS / 64 of them however large the data are, and go out with the plan.
    """
    cells = documents.select(
        F.explode(F.array_distinct(F.transform(terms(text_or_empty()), lambda term: F.pmod(term, F.lit(CELLS))))).alias("cell")
    )
    total = documents.count()
    inside = cells.groupBy("cell").count().where(F.col("count").between(*[max(2, math.ceil(total * share)) for share in band]))
    words = inside.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(cell % 64)))"))
    found = dict(map(tuple, words.collect()))
    return F.split(F.lit(",".join(str(found.get(k, 0)) for k in range(CELLS // 64))), ",").cast("array<bigint>")


def in_lexicon(term: Column, words: Column) -> Column:
    cell = F.pmod(term, F.lit(CELLS))
    return F.getbit(F.get(words, F.shiftright(cell, 6).cast("int")), (cell % 64).cast("int")) == 1


def term_ranks(found: Column, lexicon: int) -> Column:
    """The places of terms in one random lexicon: a term below 2^-k of the range is in the k-th subset of its chain."""
    return F.transform(found, lambda term: F.shiftrightunsigned(F.xxhash64(term, F.lit(lexicon)), 1))


def smallest_subset_hash(ranks: Column, least: Column) -> Column:
    """Hash of the terms, in order, that lie in the smallest subset of the chain which holds any."""
    # Numbers of as many bits as the least one are those whose XOR with it clears the highest bit.
    return F.xxhash64(F.filter(ranks, lambda rank: rank.bitwiseXOR(least) <= least))


def with_fingerprint(rows: DataFrame, text: str, name: str, words: Column, lexicons: int = LEXICONS) -> DataFrame:
    """Add an array of one hash for each lexicon. Without a term in the band all terms count; without terms, the text."""
    found = F.col("_found")
    return (
        rows.withColumn("_terms", terms(F.col(text)))
        .withColumn("_found", F.filter("_terms", lambda term: in_lexicon(term, words)))
        .withColumn("_found", F.when(F.size(found) > 0, found).otherwise(F.col("_terms")))
        .withColumn("_found", F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(text))))
        .withColumn("_ranks", F.array(*[term_ranks(found, k) for k in range(lexicons)]))
        .withColumn("_least", F.transform("_ranks", F.array_min))
        .withColumn(name, F.zip_with("_ranks", "_least", smallest_subset_hash))
        .drop("_terms", "_found", "_ranks", "_least")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of lexicons for which two fingerprints agree."""
    agreed = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(agreed) / F.greatest(F.size(a), F.lit(1))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add `next_<column>`: the values of the row with the next larger key; after the last comes the first.

    Rows are dealt into ranges of the key, one for each shuffle partition, cut at keys that occur. The row at each cut
    also goes to the range before it, so every range finds its successors on its own and all rows move once. Null keys
    come first; rows that share a key follow each other in any order.
    """
    partitions = shuffle_partitions(rows.sparkSession)
    keyed = rows.withColumn("_key", F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))))
    shares = [k / partitions for k in range(partitions)]
    found = keyed.agg(F.percentile_approx("_key", shares, 100 * partitions), F.min("_key")).first()
    if found[1] is None:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    cuts = sorted({found[1], *found[0]})
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("_key")))
    own = keyed.withColumns({"_range": place, "_guest": F.lit(False)})
    guests = own.where(F.col("_key").isin(cuts)).withColumns(
        {"_range": F.when(F.col("_range") == 1, F.lit(len(cuts))).otherwise(F.col("_range") - 1), "_guest": F.lit(True)}
    )
    following = Window.partitionBy("_range").orderBy("_guest", "_key")
    both = own.unionByName(guests)
    return (
        both.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
        .where(~F.col("_guest"))
        .drop("_key", "_range", "_guest")
    )


def fingerprint_documents(documents: DataFrame, band: tuple[float, float] = BAND, lexicons: int = LEXICONS) -> DataFrame:
    """Fingerprint every text and a copy of it whose last quarter is replaced by the start of the next document.

    `documents` needs `doc_id` and `text`; other columns are ignored. Returns `doc_id`, `text`, `edited_text`,
    `next_hashes`, `hashes` and `edited_hashes`, the latter three arrays with one hash for each lexicon. The next
    document is that with the next larger `doc_id`, after the last the first. A null text counts as an empty one; equal
    texts have equal hashes; an empty table gives an empty one. The lexicon is counted over all documents.
    """
    rows = documents.select("doc_id", text_or_empty().alias("text"))
    words = lexicon(rows, band)
    paired = with_next(with_fingerprint(rows, "text", "hashes", words, lexicons), "doc_id", ["text", "hashes"])
    length = F.length("text")
    replaced = F.floor(length / 4).cast("int")
    # The whole last quarter goes, even where the next text is shorter.
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - replaced), F.substring(F.col("next_text"), F.lit(1), replaced))
    return with_fingerprint(paired.withColumn("edited_text", edited), "edited_text", "edited_hashes", words, lexicons).select(
        "doc_id", "text", "edited_text", "hashes", "edited_hashes", "next_hashes"
    )
