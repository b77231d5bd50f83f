"""Language identification by unigram models over a fixed subword vocabulary, summed over all segmentations.

Each language has a probability for every piece of a public vocabulary. The probability of a word is the sum over all
ways to cut it into pieces, which a forward pass over its characters adds up; a text's score is the sum of the logs over
its words. No single segmentation has to be right.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.common import bounded_sample, slices, text_or_empty

UNDETERMINED = "und"
SPACE_MARK = "▁"
#: Characters after which the running products of chances are scaled, long before they could vanish.
SCALED_EVERY = 12
REMEMBERED_WORDS = 400_000
#: A worker takes about this much text, and scores this many new words, in one go.
CHARACTERS_AT_A_TIME, WORDS_AT_A_TIME = 2_000_000, 20_000
#: Labelled documents that each language's model is counted on, at most (a hashed sample, so about that many).
DOCUMENTS_PER_LANGUAGE = 4_000
BASE = np.uint64(1_000_003)


def hashed(characters: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Hashes of strings that are one character longer than those of `before`."""
    with np.errstate(over="ignore"):
        start = np.uint64(7) if before is None else before
        return start * BASE + characters.astype(np.uint64) + np.uint64(1)


class SegmentationModel:
    """Piece probabilities of several languages, and the scores of words under them."""

    def __init__(self, languages: list[str], pieces: list[str], counts: np.ndarray):
        """`counts` has a row for each piece and a column for each language."""
        self.languages = languages
        known = [k for k, piece in enumerate(pieces) if piece]
        self.longest_piece = max((len(pieces[k]) for k in known), default=1)
        smoothed = counts[known].astype(float) + 0.05
        rows = {self._key(pieces[k]): row for row, k in enumerate(known)}
        # Beginnings of pieces are keys too, of chance 0: what begins no piece need not be read on.
        keys = sorted(rows.keys() | {self._key(pieces[k][:n]) for k in known for n in range(1, len(pieces[k]))})
        self.keys = np.array(keys, np.uint64)
        self.chances = np.vstack([smoothed / smoothed.sum(axis=0), np.zeros(len(languages))])[[rows.get(key, -1) for key in keys]]
        self.is_piece = np.array([key in rows for key in keys], bool)
        self.unknown = 0.1 * self.chances[self.is_piece].min(axis=0, initial=1.0)  # of a character that is no piece
        self.words: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    @staticmethod
    def _key(piece: str) -> int:
        """The same number as `hashed` gives for the characters of the piece."""
        key = 7
        for character in piece:
            key = (key * int(BASE) + ord(character) + 1) % (1 << 64)
        return key

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations of the whole word."""
        marked = [SPACE_MARK + word for word in words]
        length = np.array(list(map(len, marked)))
        longest, ring = int(length.max()), self.longest_piece + 1
        characters = np.array(marked, f"U{longest}").view(np.uint32).reshape(len(words), longest)
        # Only the positions that a piece can still reach are kept, and their values are scaled up now and then.
        forward = np.zeros((ring, len(words), len(self.languages)))
        forward[0] = 1
        scores = np.zeros((len(words), len(self.languages)))
        for start in range(longest):
            key, rows, now = None, np.flatnonzero(length > start), forward[start % ring]
            if start % SCALED_EVERY == SCALED_EVERY - 1:
                reached = now[rows]
                scores[rows] += np.log(reached)
                forward[:, rows] /= reached
            for end in range(start, min(start + self.longest_piece, longest)):
                inside = length[rows] > end
                rows = rows[inside]
                if not len(rows):
                    break
                key = hashed(characters[rows, end], key if key is None else key[inside])
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                begins = self.keys[at] == key
                if end == start:
                    chance = np.where((begins & self.is_piece[at])[:, None], self.chances[at], self.unknown)
                    forward[(end + 1) % ring, rows] += now[rows] * chance
                rows, key, at = rows[begins], key[begins], at[begins]
                if end > start:
                    piece = self.is_piece[at]
                    forward[(end + 1) % ring, rows[piece]] += now[rows[piece]] * self.chances[at[piece]]
            now[:] = 0  # the place of a later position from here on
            ended = np.flatnonzero(length == start + 1)
            scores[ended] += np.log(forward[(start + 1) % ring, ended])
        return scores

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Log probability of each text in each language; case is ignored."""
        split = [text.lower().split() for text in texts]
        self._remember(split)
        return np.array([self.scores[[self.words[word] for word in words]].sum(axis=0) for words in split])

    def _remember(self, split: list[list[str]]) -> None:
        """Score the words that are new, all at once: the forward pass costs about the same for one word as for hundreds."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.scores = {}, self.scores[:0]
        new = sorted((word for word in set(chain.from_iterable(split)) if word not in self.words), key=len)
        found = [self.word_scores(words) for words in groups_of_words(new)]
        self.words.update(zip(new, count(len(self.words)), strict=False))
        self.scores = np.vstack([self.scores, *found])

    def predict(self, texts: Iterable[str]) -> Iterator[tuple[str, float]]:
        """For each text the likeliest language and its probability if all were equally common; `und` and 0 without a letter."""
        for group in groups_of_texts(texts):
            lettered = [text for text in group if self.languages and has_letter(text)]
            scores = iter(self.text_scores(lettered))
            for text in group:
                if not self.languages or not has_letter(text):
                    yield UNDETERMINED, 0.0
                else:
                    chances = next(scores)
                    best = int(chances.argmax())
                    yield self.languages[best], float(1 / np.exp(chances - chances[best]).sum())


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def groups_of_words(words: list[str]) -> Iterator[list[str]]:
    """Words that are sorted by length in lists whose words, padded to equal length, stay within CHARACTERS_AT_A_TIME."""
    group: list[str] = []
    for word in words:
        if group and (len(group) >= WORDS_AT_A_TIME or len(group) * len(word) >= CHARACTERS_AT_A_TIME):
            yield group
            group = []
        group.append(word)
    if group:
        yield group


def groups_of_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, in lists that end once they hold CHARACTERS_AT_A_TIME."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= CHARACTERS_AT_A_TIME:
            yield group
            group, held = [], 0
    if group:
        yield group


def fit_languages(labelled: DataFrame, vocabulary_path: str, per_language: int = DOCUMENTS_PER_LANGUAGE) -> SegmentationModel:
    """Count the pieces of every language in `labelled` (`doc_id`, `text`, `lang`).

    At most about `per_language` documents of each language are used. What is collected has a row for each language and
    piece that occurs, which the vocabulary bounds.
    """
    import sentencepiece

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
        counts: dict[str, Counter] = {}
        for rows in slices(batches):
            for lang, text in zip(rows["lang"], rows["text"], strict=True):
                counts.setdefault(lang, Counter()).update(library.encode(text.lower()))
        for lang, found in counts.items():
            yield pd.DataFrame({"lang": lang, "piece": list(found.keys()), "times": list(found.values())})

    sample = bounded_sample(labelled.where("text is not null and lang is not null"), "lang", "doc_id", per_language, seed=9)
    found = sample.select("lang", "text").mapInPandas(run, "lang string, piece int, times bigint").groupBy("lang", "piece").agg(F.sum("times")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    pieces = ["" if library.is_byte(k) or library.is_control(k) or library.is_unknown(k) else library.id_to_piece(k) for k in range(library.get_piece_size())]
    languages = sorted({row[0] for row in found})
    counts = np.zeros((len(pieces), len(languages)))
    for lang, piece, times in found:
        counts[piece, languages.index(lang)] = times
    return SegmentationModel(languages, pieces, counts)


def identify_languages(documents: DataFrame, model: SegmentationModel) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1) to every row, from its `text` alone.

    Columns of these names are replaced and all others kept. A text that is null or has no letter gets `und` and 0, as
    does every text if no language was learned. Equal texts get equal results; an empty table gives an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary times the languages

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(list(shared.value.predict(batch)), columns=["lang", "score"])

    # Declared so that a later filter on the result does not make Spark predict every text twice.
    predict = F.pandas_udf(run, "lang string, score double").asNondeterministic()
    rows = documents.drop("lang_pred", "lang_score").select(F.struct("*").alias("row"), predict(text_or_empty()).alias("found"))
    return rows.select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("lang_score"))
