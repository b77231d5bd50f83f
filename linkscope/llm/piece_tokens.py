"""Subword encoding that keeps the original byte span of every piece.

Text is first rewritten by the model's compiled character map, always taking the longest source prefix that the map
holds; the rewriting records where each output byte came from. Pieces of the rewritten text are then projected back
through that record to byte offsets of the original text.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from linkscope.llm.common import slices, text_or_empty

SPACE_MARK = "▁"
#: Distinct words whose pieces a worker remembers; it forgets them all when full, which only costs time.
REMEMBERED_WORDS = 400_000
SEGMENT = re.compile(" *[^ ]+| +")


class CharacterMap:
    """The compiled character map of a model: a double-array trie from source bytes to replacement text."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.targets = blob[4 + size :] if blob else b""

    def longest_prefix(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """(bytes consumed, replacement) of the longest mapped prefix of data[start:], if any."""
        units, found = self.units, None
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for at in range(start, len(data)):
            node ^= data[at]
            unit = units[node]
            if unit & 0x800000FF != data[at]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                found = (at + 1 - start, units[node] & 0x7FFFFFFF)
        if found is None:
            return None
        return found[0], self.targets[found[1] : self.targets.index(b"\0", found[1])]

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """The rewritten text, and for each of its bytes (and its end) the source byte where its character began.

        The record is None where nothing changes.
        """
        if not self.units:
            return text, None
        data, out, source, at = text.encode("utf-8", "replace"), [], [], 0
        while at < len(data):
            step = self.longest_prefix(data, at)
            if step is None:
                width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                step = width, data[at : at + width]
            out.append(step[1])
            source += [at] * len(step[1])
            at += step[0]
        return b"".join(out).decode("utf-8"), np.array([*source, len(data)], np.int64)


class PieceEncoder:
    """Ids and byte spans as the model's own library gives them, with the pieces of known words remembered."""

    def __init__(self, model_path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        with open(model_path, "rb") as file:
            spec = proto.ModelProto.FromString(file.read()).normalizer_spec
        if spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces:
            raise ValueError("only models that keep white space and put a space before a text are supported")
        self.map = CharacterMap(spec.precompiled_charsmap)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.width = np.array(
            [
                0 if self.library.is_control(i) else 1 if self.library.is_byte(i) else len(p.replace(SPACE_MARK, " ").encode())
                for i, p in enumerate(pieces)
            ],
            np.int64,
        )
        # No piece continues over the start of a word, so words can be encoded on their own.
        self.by_word = self.map.units == [] and not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces)
        self.exact_widths = self.library.is_byte(self.library.piece_to_id("<0x00>"))
        self.mark = self.library.piece_to_id(SPACE_MARK)
        self.words: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if not self.by_word or SPACE_MARK in text:
            return np.array(self.library.encode(text), np.int32)
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [word[1:] for word in SEGMENT.findall(" " + text)]
        else:
            words = text.split(" ")
        known = self.words
        try:
            return np.frombuffer(b"".join([known[word] for word in words]), np.int32)
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = [word for word in dict.fromkeys(words) if word not in known]
            for word, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
                known[word] = np.array(ids if word else [self.mark], np.int32).tobytes()
        return np.frombuffer(b"".join([known[word] for word in words]), np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text, and for each the byte of the original text where its piece ends.

        Pieces lie side by side: one starts where the one before it ends, the first at 0.
        """
        if not self.exact_widths:
            raise ValueError("spans need a model with byte fallback")
        normal, source = self.map.normalize(text)
        ids = self.ids(text)
        ends = np.maximum(np.cumsum(self.width[ids]) - 1, 0)  # the space put before the text has no source
        if SPACE_MARK in normal:  # a literal mark has three bytes and counts as a space
            normal_bytes = normal.encode("utf-8", "replace").replace(SPACE_MARK.encode(), b" \xff\xff")
            starts = np.flatnonzero(np.frombuffer(normal_bytes, np.uint8) != 0xFF)
            ends = np.append(starts, len(normal_bytes))[ends]
        return ids, ends if source is None else source[ends]


@functools.cache
def encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def encode_pieces(documents: DataFrame, model_path: str, end_id: bool = True) -> DataFrame:
    """Encode and decode every text.

    `documents` needs `doc_id` and `text`; other columns are ignored. Returns, for each row, `doc_id`, `ids` (array of
    int), `ends` (array of int: the UTF-8 byte of the original text at which each piece ends; a piece starts where the
    one before it ends) and `decoded` (the text that the ids stand for). With `end_id`, the model's end id follows, as
    an empty span. A null text counts as an empty one, repeated rows are encoded each, and an empty table gives an
    empty one. `model_path` must be readable on every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = encoder(model_path)
        last = np.array([model.library.eos_id()] if end_id else [], np.int32)
        for rows in slices(batches):
            ids, ends = zip(*map(model.encode, rows["text"]), strict=True)
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"],
                    "ids": [np.concatenate([x, last]) for x in ids],
                    "ends": [np.concatenate([x, x[-1:] if len(x) else last * 0]).astype(np.int32) if end_id else x.astype(np.int32) for x in ends],
                    "decoded": [model.library.decode(x.tolist()) for x in ids],
                }
            )

    rows = documents.select("doc_id", text_or_empty().alias("text"))
    kind = dict(documents.dtypes)["doc_id"]
    return rows.mapInPandas(run, f"doc_id {kind}, ids array<int>, ends array<int>, decoded string")
