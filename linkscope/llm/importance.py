"""Quality selection by importance resampling.

Two generative models over hashed n-grams are counted, one on texts of known good quality and one on all raw text. Their
likelihood ratio is a document's importance weight; adding Gumbel noise to its logarithm and taking the k largest draws
k documents without replacement in proportion to the weights. k is the number of documents whose ratio lies above the
value that best parts good from bad labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.common import bounded_sample, hash_fraction, slices, staged, text_or_empty

BITS, GRAM = 16, 4
#: Ratios are those of a text of this many n-grams, so long texts do not outweigh short ones.
STANDARD_LENGTH = 500
#: N-grams of average text that each text is taken to have besides its own; they steady the ratio of very short ones.
PRIOR_LENGTH = 20
#: Labelled documents used, at most, for each of the two labels (a hashed sample, so about that many).
LABELLED_DOCUMENTS = 10_000
REPEAT = "\1"


def grams(text: str) -> np.ndarray:
    """Hashes of the text's byte n-grams. A word that repeats the one before it is written as one mark."""
    words = text.split(" ")
    marked = [word if word != last else REPEAT for last, word in zip([None, *words], words)]
    data = np.frombuffer(("\n" + " ".join(marked) + "\n" * GRAM).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found = np.zeros(len(data) - GRAM + 1, np.uint32)
    for k in range(GRAM):
        found = found * np.uint32(257) + data[k : len(found) + k]
    return found * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each hashed n-gram occurs in `text` of all rows. One number for each of the 2^BITS hashes is collected."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << BITS, np.int64)
        for rows in slices(batches):
            for text in rows["text"]:
                counts += np.bincount(grams(text), minlength=1 << BITS)
        there = np.flatnonzero(counts)
        yield pd.DataFrame({"gram": there, "times": counts[there]})

    found = texts.select("text").mapInPandas(run, "gram bigint, times bigint").groupBy("gram").agg(F.sum("times")).collect()
    counts = np.zeros(1 << BITS)
    for gram, times in found:
        counts[gram] = times
    return counts


def log_weight(text: str, ratios: np.ndarray) -> float:
    found = ratios[grams(text)]
    return STANDARD_LENGTH * float(found.sum()) / (len(found) + PRIOR_LENGTH)


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The value that parts good (above) from bad texts with the fewest errors, in the middle of its gap."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    errors = np.append(0, np.cumsum(good)) + np.append(np.cumsum(~good[::-1])[::-1], 0) * 1.0
    errors[1:-1][weights[1:] == weights[:-1]] = np.inf  # equal weights cannot be parted
    at = int(errors.argmin())
    return float(np.append(-np.inf, weights)[at] + np.append(weights, np.inf)[at]) / 2 if 0 < at < len(weights) else (-np.inf, np.inf)[at > 0]


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a double column, found by counting in ever finer bins; no sort, and no row collected."""
    low, high, total = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or not total:
        return float("inf")
    k = min(k, total)
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        inside = values.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
        for _, number, least, most in sorted(inside.agg(F.count(F.lit(1)), F.min(column), F.max(column)).collect(), reverse=True):
            if number >= k:
                if (least, most) == (low, high):  # neighbouring numbers, which no bin can part
                    return low if k > values.where(F.col(column) == high).count() else high
                low, high = least, most
                break
            k -= number
    return low


def fit_importance(documents: DataFrame, labels: DataFrame, per_label: int = LABELLED_DOCUMENTS) -> tuple[np.ndarray, float]:
    """The log ratio of each hashed n-gram between good and raw text, and the cut between good and bad documents.

    `labels` has `doc_id` and `quality` (1: good, 0: bad). At most about `per_label` documents of each are used; the raw
    text is all of `documents`.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = bounded_sample(known, "quality", "doc_id", per_label, seed=6).select("doc_id", "quality", "sample_weight")
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    labelled = staged(texts.join(F.broadcast(sample), "doc_id"), "quality-sample")
    target, raw = gram_counts(labelled.where("quality = 1")), gram_counts(texts)
    base = (raw + 1) / (raw + 1).sum()
    smoothed = lambda counts: (counts + 1000 * base) / (counts.sum() + 1000)
    ratios = np.log(smoothed(target) / smoothed(raw)) if target.any() else np.zeros(1 << BITS)
    weigh = weigher(ratios)
    found = labelled.select(weigh("text").alias("weight"), "quality").toPandas()
    return ratios, best_cut(found["weight"].to_numpy(float), found["quality"].to_numpy() == 1) if len(found) else -np.inf


def weigher(ratios: np.ndarray) -> Callable:
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([log_weight(text, ratios) for text in texts], dtype=float)

    return F.pandas_udf(run, "double")


def importance_sample(documents: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """Add to every document `log_weight`, `sample_key` (with Gumbel noise) and `selected`: whether it was drawn.

    `documents` needs `doc_id` and `text`, `labels` `doc_id` and `quality`; columns with the added names are replaced.
    A null text counts as an empty one, whose weight is 0 or close to it. Rows with equal id and text are drawn
    together, and so are ties at the last place. Without labels all are drawn; an empty table gives an empty one.
    """
    ratios, cut = fit_importance(documents, labels)
    noise = -F.log(-F.log(hash_fraction("doc_id", seed) + F.lit(0.5 / (1 << 30))))
    scored = documents.drop("log_weight", "sample_key", "selected").withColumn("log_weight", weigher(ratios)(text_or_empty()))
    scored = scored.withColumn("sample_key", F.col("log_weight") + noise)
    keys = staged(scored.select("log_weight", "sample_key"), "sample-keys")
    last = kth_largest(keys, "sample_key", keys.where(F.col("log_weight") > cut).count())
    return scored.withColumn("selected", F.col("sample_key") >= last)
