"""Packing tokenized documents into fixed-size training sequences.

Whole windows of a long document are sequences of their own. What remains of each document is shorter than a window;
these remainders are packed by a plan: all shallow combinations of length classes that fill a window are listed,
non-negative least squares finds how often to use each so that together they match the histogram of lengths, and the
counts are rounded down. Remainders that the plan leaves over are laid end to end: they fill the small gaps of the
planned sequences, then sequences of their own.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from linkscope.llm.common import slices, text_or_empty

#: A task plans and packs this many tokens at a time, which bounds its memory and, by the last sequence, the padding.
BLOCK_TOKENS = 4_000_000
#: Length classes in a window, and the most documents of one planned sequence.
CLASSES, DEPTH = 32, 4
REMEMBERED_WORDS = 400_000
END_OF_WORD = "</w>"


@functools.cache
def combinations_filling(total: int, depth: int) -> np.ndarray:
    """One column for each multiset of at most `depth` classes 1..`total` that adds up to `total`; rows are classes."""

    def parts(rest: int, most: int, left: int) -> Iterator[list[int]]:
        if rest == 0:
            yield []
        elif left:
            for part in range(min(rest, most), 0, -1):
                for more in parts(rest - part, part, left - 1):
                    yield [part, *more]

    found = list(parts(total, total, depth))
    columns = np.zeros((total, len(found)))
    for k, combination in enumerate(found):
        for part in combination:
            columns[part - 1, k] += 1
    return columns


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimizes |a x - b|, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (trial[free] > 0).all():
                break
            below = free & (trial <= 0)
            step = (x[below] / np.maximum(x[below] - trial[below], 1e-300)).min()
            x = x + step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
        x = trial
    return x


def pack_lengths(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length); each token of each document lies in exactly one of them.

    All sequences are full, but for those that hold the last tokens: their lengths are powers of two.
    """
    sequences, waiting, unit = [], defaultdict(list), max(1, window // CLASSES)
    for doc, length in enumerate(lengths):
        whole = length // window * window
        sequences += [[(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            waiting[min(CLASSES, -(-(length - whole) // unit))].append((doc, whole, length - whole))
    columns = combinations_filling(CLASSES, DEPTH)
    histogram = np.array([len(waiting[k + 1]) for k in range(CLASSES)], float)
    planned = []
    for column, times in zip(columns.T, non_negative_least_squares(columns, histogram), strict=True):
        needed = [(k + 1, int(n)) for k, n in enumerate(column) if n]
        for _ in range(int(min(times + 1e-6, *(len(waiting[k]) // n for k, n in needed)))):
            planned.append([waiting[k].pop() for k, n in needed for _ in range(n)])
    rest = [piece for k in sorted(waiting, reverse=True) for piece in waiting[k]]
    gap = lambda pieces: window - sum(length for _, _, length in pieces)
    gaps, left = sum(map(gap, planned)), sum(length for _, _, length in rest)
    while gaps > left:  # too little is left over to fill the gaps: take planned sequences apart
        pieces = planned.pop()
        gaps, left = gaps - gap(pieces), left + window - gap(pieces)
        rest += pieces
    rest.reverse()
    while planned or rest:
        pieces = planned.pop() if planned else []
        room = gap(pieces)
        if not pieces and left < room:
            room = 1 << (left.bit_length() - 1)
        while room:
            doc, start, length = rest.pop()
            taken = min(room, length)
            pieces.append((doc, start, taken))
            if taken < length:
                rest.append((doc, start + taken, length - taken))
            room, left = room - taken, left - taken
        sequences.append(pieces)
    return sequences


class WordTokenizer:
    """Ids as the tokenizer's own library gives them, with the ids of known words remembered.

    The tokenizer must drop white space, so that words can be tokenized on their own.
    """

    WORD_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
    PLAIN = re.compile("[!-~À-ɏ]*")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)", re.IGNORECASE)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        # Byte-level tokenizers write each byte as a printable character: itself, or the next one from 256 on.
        self.letters = {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        probe = "it's 42 words, nïve_and GRÖSSER don't!?x"
        whole = self.library.encode(probe, add_special_tokens=False).ids
        self.by_part = whole == [i for word in probe.split() for i in np.frombuffer(self._by_part(word), np.uint32)]

    def _by_part(self, word: str) -> bytes:
        found = []
        for part in self.WORD_PARTS.findall(unicodedata.normalize("NFC", word).lower()):
            ids = self.parts.get(part)
            if ids is None:
                shown = part if part.isascii() else "".join([self.letters[b] for b in part.encode()])
                ids = array("I", [token.id for token in self.library.model.tokenize(shown)]).tobytes()
                self.parts[part] = ids
            found.append(ids)
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        if self.by_part and "İ" not in word and self.PLAIN.fullmatch(word) and not self.added.search(word):
            return self._by_part(word)
        return np.array(self.library.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words, known = text.replace("\n", " ").split(" "), self.words
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            if len(self.parts) > REMEMBERED_WORDS:
                self.parts.clear()
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
        return b"".join([known[word] for word in words])


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize every text, add `end_id`, and pack the ids into sequences of at most `window` tokens.

    `documents` needs `doc_id` and `text`; other columns are ignored. Returns a row for each piece: `doc_id`, `start`
    (its document's ids before it), `length`, `ids` (binary: little-endian unsigned 32-bit numbers), `doc_tokens` (with
    the end id), `sequence_id` (unique, not consecutive) and `offset` (tokens before it in its sequence). A null text
    counts as an empty one and so has one id; repeated rows are packed each; an empty table gives an empty one.

    Each task packs its own documents in blocks of about BLOCK_TOKENS, so nothing is shuffled and the work of a lost
    executor is repeated task by task with the same result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, last = word_tokenizer(tokenizer_path), np.uint32(end_id).tobytes()
        ids: list[bytes] = []
        names: list = []
        held, number = 0, TaskContext.get().partitionId() << 33

        def packed() -> Iterator[pd.DataFrame]:
            nonlocal number
            sequences = pack_lengths([len(x) // 4 for x in ids], window)
            for at in range(0, len(sequences), 1000):
                rows = []
                for pieces in sequences[at : at + 1000]:
                    offset = 0
                    for doc, start, length in pieces:
                        cut = ids[doc][4 * start : 4 * (start + length)]
                        rows.append((names[doc], start, length, cut, len(ids[doc]) // 4, number, offset))
                        offset += length
                    number += 1
                frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                yield frame.astype({"doc_id": "Int64"}) if integral else frame

        for rows in slices(batches):
            for name, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids.append(tokenizer.ids(text) + last)
                names.append(None if pd.isna(name) else name)
                held += len(ids[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield from packed()
                    ids, names, held = [], [], 0
        if ids:
            yield from packed()

    kind = dict(documents.dtypes)["doc_id"]
    integral = kind in ("tinyint", "smallint", "int", "bigint")
    rows = documents.select("doc_id", text_or_empty().alias("text"))
    return rows.mapInPandas(
        run,
        f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
