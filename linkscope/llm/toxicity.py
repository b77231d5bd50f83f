"""Toxicity scores that see through disguised spelling.

Writers hide words as `1d10t`, `i d i o t` or `idiiiot`. Each such stretch of text is taken as the noisy output of a plain
word: a lattice holds the letters that every character may stand for, and the path that is likeliest under a character
model of the corpus restores the word. The restored text is then scored with terms learned from labelled documents.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.common import bounded_sample, slices, staged, text_or_empty
from linkscope.llm.near_copies import words as word_column

#: Letters that digits and signs stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SEPARATORS = " .-_*"
#: Characters of the model: a word's edge, a to z, and other letters dealt into the rest by code.
SYMBOLS = 64
#: Longer stretches are decoded each time, so that the memory for known ones stays small.
LONGEST_REMEMBERED = 40
#: Labelled documents used, at most, for each of the two labels (a hashed sample, so about that many).
LABELLED_DOCUMENTS = 6_000
PREFIXES = (4, 5)
REMEMBERED_WORDS = 400_000

LETTERS = np.array([chr(k).isalpha() for k in range(256)])
SIGNS = np.array([chr(k) in STANDS_FOR for k in range(256)])
DIGITS = np.array([chr(k).isdigit() and k < 128 for k in range(256)])
GAPS = np.array([chr(k) in SEPARATORS for k in range(256)])
WORD = re.compile(r"[^\W\d_]+")


def symbols(codes: np.ndarray) -> np.ndarray:
    """The model's symbol of each character code of a lower-case text; 0 for what is no letter."""
    plain = (codes >= 97) & (codes <= 122)
    other = (codes >= 0xAA) & (codes != 0xD7) & (codes != 0xF7)
    return np.where(plain, codes - 96, np.where(other, 27 + codes % (SYMBOLS - 27), 0))


def count_characters(texts: DataFrame) -> np.ndarray:
    """Counts of all three-character sequences of `text` over all rows; what is collected is bounded by SYMBOLS ** 3."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for rows in slices(batches):
            for text in rows["text"]:
                s = symbols(np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64))
                counts += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3) if len(s) > 2 else 0
        there = np.flatnonzero(counts)
        yield pd.DataFrame({"sequence": there, "times": counts[there]})

    found = texts.select("text").mapInPandas(run, "sequence bigint, times bigint").groupBy("sequence").agg(F.sum("times")).collect()
    counts = np.zeros(SYMBOLS**3)
    for sequence, times in found:
        counts[sequence] = times
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Finds disguised words and decodes them under the character model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 0.1
        pairs = pairs / pairs.sum(axis=1, keepdims=True)
        self.chances = np.log((counts + 5 * pairs[None]) / (counts.sum(axis=2, keepdims=True) + 5))
        self.decode = functools.lru_cache(100_000)(self._decode)

    def __reduce__(self):
        return _restored, (self.chances,)

    def _decode(self, stretch: str) -> str:
        """The likeliest plain words: a sign may stand for some letters, repeats for one, a separator for a word's edge or none."""
        symbol = lambda letter: int(symbols(np.array([ord(letter)]))[0])
        paths, last = {(0, 0): (0.0, None)}, ""  # the texts of the paths are linked lists, which share their beginnings
        for character in stretch.lower() + "\n":
            if character in SEPARATORS:
                for (a, b), (score, text) in list(paths.items()):
                    split = score + self.chances[a, b, 0]
                    if b and split > paths.get((b, 0), (-math.inf,))[0]:
                        paths[b, 0] = split, (text, " ")
                continue
            letters = "\n" if character == "\n" else STANDS_FOR.get(character, character if character.isalpha() else "")
            after: dict = {}
            for (a, b), (score, text) in paths.items():
                steps = [(b, symbol(x), x, self.chances[a, b, symbol(x)]) for x in letters]
                if character == last or not letters:
                    steps.append((a, b, "", -1.0))
                for old, new, letter, gain in steps:
                    if score + gain > after.get((old, new), (-math.inf,))[0]:
                        after[old, new] = score + gain, (text, letter) if letter else text
            paths, last = after, character
        text, letters = max(paths.values(), key=lambda path: path[0])[1], []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def disguised(self, text: str) -> list[str]:
        """Stretches that may hide a word: signs next to letters, letters three times over, and single letters in a row."""
        codes = np.frombuffer(f" {text}        ".replace("\n", " ").encode("latin-1", "replace"), np.uint8)
        letter, sign = LETTERS[codes], SIGNS[codes]
        odd = sign[1:-6] & letter[2:-5] | letter[:-7] & (DIGITS & SIGNS)[codes[1:-6]]
        odd |= letter[1:-6] & (codes[1:-6] == codes[2:-5]) & (codes[1:-6] == codes[3:-4])
        single = (letter | sign)[1:-1] & GAPS[codes[:-2]] & GAPS[codes[2:]]
        row = single[:-6] & single[2:-4] & single[4:-2] & single[6:]
        found, end = [], 0
        plain = text.replace("\n", " ") if odd.any() or row.any() else ""
        for at in np.flatnonzero(odd):
            if at >= end:
                start, end = plain.rfind(" ", 0, at) + 1, plain.find(" ", at)
                end = len(plain) if end < 0 else end
                found.append(plain[start:end].strip(".,;:?\"'()[]{}*&%#"))
        end = 0
        for at in np.flatnonzero(row):
            if at >= end:
                end = int(at)
                while end < len(single) and single[end]:
                    end += 2
                found.append(plain[at : end - 1])
        return found

    def words(self, text: str) -> set[str]:
        """The words of the text as written and as restored, in lower case."""
        words = set(text.lower().split())
        for stretch in self.disguised(text):
            words.update((self.decode if len(stretch) <= LONGEST_REMEMBERED else self._decode)(stretch).split())
        return words


def _restored(chances: np.ndarray) -> Restorer:
    restorer = Restorer.__new__(Restorer)
    restorer.chances = chances
    restorer.decode = functools.lru_cache(100_000)(restorer._decode)
    return restorer


def term_features(word: str) -> set[str]:
    """The letters of a word, and its beginnings (written with a hyphen), which stand for its other forms."""
    return {x for part in WORD.findall(word) for x in (part, *(part[:n] + "-" for n in PREFIXES if len(part) >= n))}


class ToxicTerms:
    """A logistic model over the terms that occur in a text, each counted once."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], base: float):
        self.restorer, self.weights, self.base = restorer, weights, base
        self.known: dict[str, tuple[str, ...]] = {}

    def terms(self, text: str) -> set[str]:
        """The model's terms that occur in the text, as written or disguised."""
        found, known = set(), self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in self.restorer.words(text):
            terms = known.get(word)
            if terms is None:
                terms = known[word] = tuple(x for x in term_features(word) if x in self.weights)
            found.update(terms)
        return found

    def score(self, text: str) -> float:
        return float(logistic(self.base + sum(map(self.weights.__getitem__, self.terms(text)))))


def logistic(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def logistic_weights(found: list[list[int]], toxic: np.ndarray, rows: np.ndarray, terms: int) -> tuple[np.ndarray, float]:
    """Weights of terms, and the base, that fit labelled documents with the given terms; `rows` weighs the documents."""
    document = np.repeat(np.arange(len(found)), list(map(len, found)))
    term = np.array([x for y in found for x in y], int)
    weights, share = np.zeros(terms), float(np.average(toxic, weights=rows))
    base = math.log((share + 1e-6) / (1 - share + 1e-6))
    seen = 1 + np.bincount(term, rows[document], minlength=terms) / 4  # bounds the curvature along each weight
    length = max(map(len, found), default=1) or 1
    for _ in range(2000):
        slope = rows * (toxic - logistic(base + np.bincount(document, weights[term], minlength=len(found))))
        weights += (np.bincount(term, slope[document], minlength=terms) - 0.1 * weights) / seen / length
        base += slope.sum() / rows.sum()
    return weights, base


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = LABELLED_DOCUMENTS) -> ToxicTerms:
    """Learn the character model from all documents and the terms from labelled ones.

    `labels` has `doc_id` and `toxic` (1 or 0). At most about `per_label` documents of each are used, and of near-copies
    among them one, so that the chance words of a text that was copied often do not pass for toxic terms.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    restorer = Restorer(count_characters(texts))
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = bounded_sample(known, "toxic", "doc_id", per_label, seed=2).select("doc_id", "toxic", "sample_weight")
    labelled = texts.join(F.broadcast(sample), "doc_id").withColumn("_words", word_column(F.col("text")))
    marks = [f"_mark{k}" for k in range(3)]
    after = lambda k, n: F.get(F.col("_words"), k + n)
    run_hash = lambda seed: lambda word, k: F.xxhash64(word, after(k, 1), after(k, 2), F.lit(seed))
    least_hash = lambda seed: F.coalesce(F.array_min(F.transform("_words", run_hash(seed))), F.lit(0))
    labelled = labelled.withColumns({mark: least_hash(k) for k, mark in enumerate(marks)})
    labelled = labelled.drop("_words")
    for mark in marks:
        labelled = labelled.dropDuplicates(["toxic", mark])
    labelled = staged(labelled.drop(*marks), "toxicity-sample")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, every = Counter(), Counter()
        for rows in slices(batches):
            for text, label in zip(rows["text"], rows["toxic"], strict=True):
                terms = {x for word in restorer.words(text) for x in term_features(word)}
                every.update(terms)
                toxic.update(terms if label else ())
        yield pd.DataFrame({"term": list(every), "toxic": [toxic[x] for x in every], "rows": list(every.values())})

    sizes = {row[0]: row[1] for row in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return ToxicTerms(restorer, {}, -10.0)
    share = sizes[1] / sum(sizes.values())
    terms = staged(
        labelled.mapInPandas(run, "term string, toxic bigint, rows bigint")
        .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("toxic", "rows")]),
        "toxicity-terms",
    )
    # Of thousands of terms some occur in toxic texts only, by chance. Keep those so lopsided that, by the bound on a
    # binomial tail, fewer than one among all terms would be so if none of them mattered.
    part = F.col("toxic") / F.col("rows")
    surprise = part * F.log(part / share) + F.when(part < 1, (1 - part) * F.log((1 - part) / max(1 - share, 1e-9))).otherwise(0.0)
    kept = terms.where("toxic > 0").where((part > share) & (F.col("rows") * surprise > math.log(max(2, terms.count()))))
    # All terms of the labelled sample that pass, so their number is bounded by the sample.
    places = {row["term"]: k for k, row in enumerate(kept.select("term").orderBy("term").collect())}
    model = ToxicTerms(restorer, dict.fromkeys(places, 0.0), 0.0)

    def occurring(texts: pd.Series) -> pd.Series:
        return pd.Series([[places[term] for term in model.terms(text)] for text in texts], dtype=object)

    sample = labelled.select("toxic", "sample_weight", F.pandas_udf(occurring, "array<int>")("text").alias("found")).toPandas()
    weights, model.base = logistic_weights(
        [list(x) for x in sample["found"]], sample["toxic"].to_numpy(float), sample["sample_weight"].to_numpy(float), len(places)
    )
    model.weights = dict(zip(places, weights.tolist(), strict=True))
    return model


def score_toxicity(documents: DataFrame, model: ToxicTerms) -> DataFrame:
    """Add `toxicity` (0 to 1, higher: likelier toxic) to every row, from its `text` alone.

    A column of that name is replaced and all others kept. A text that is null or has no words gets the lowest score.
    Equal texts get equal scores; an empty table gives an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by SYMBOLS and the labelled sample

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(text) for text in batch], dtype=float)

    return documents.drop("toxicity").withColumn("toxicity", F.pandas_udf(run, "double")(text_or_empty()))
