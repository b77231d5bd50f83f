"""Finding personal data by fixed patterns, and more of it by the contexts that they turn up in.

Addresses, cards and phone numbers of a standard form are found by rule. They are the seeds: the words before them become
lexical patterns. Patterns and the strings that follow them form a graph, over which belief is passed in turns: a pattern
is trusted as far as what it introduces is known to be of one kind, and a string as far as trusted patterns introduce it.
Strings that end up believed are reported too, though no rule matches them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.common import staged, text_or_empty

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits before a match would lengthen it, so a match starts where its digits start.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a string must look like to be taken for a kind on the word of its context alone.
LOOKS = {
    "ip": re.compile(r"[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}"),
    "card": re.compile(r"[0-9](?:[ ./-]?[0-9]){11,18}"),
    "phone": re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"),
}
#: An address from its sign on; the part before the sign is looked for backwards from there.
ADDRESS_END = re.compile(r" ?(?:@|\(at\)|\[at\]) ?[\w-]+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\w-]+)*")
LIKELY = re.compile(r"[0-9@]|\((?:at)\)|\[at\]|::")
WORD_BEFORE = re.compile(r"[^\W\d_]+")
LINE_BREAK = re.compile("\n")
#: Turns of belief, distinct seeds that a pattern needs, and the belief at which patterns and strings are accepted.
TURNS, SEEDS, ACCEPTED = 3, 3, 0.8


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all that the rules find, in order; the kind is a place in KINDS."""
    found, at, end = [], text.find("@"), 0
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if start < at else None
        end = match.end() if match else at + 1
        if match:
            found.append((start, 0, end))
        at = text.find("@", end)
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def patterns_before(text: str, starts: list[int]) -> list[str]:
    """The lexical pattern in front of each position: the last two words, in lower case, if they are on its line."""
    words = [match.span() for match in WORD_BEFORE.finditer(text)] if starts else []
    begins, breaks = [a for a, _ in words], [match.start() for match in LINE_BREAK.finditer(text)] if starts else []
    patterns = []
    for start in starts:
        at, line = bisect_left(begins, start), bisect_left(breaks, start)
        line_start = breaks[line - 1] if line else -1
        patterns.append(" ".join([text[a : min(b, start)] for a, b in words[max(0, at - 2) : at] if a > line_start]).lower())
    return patterns


def written_addresses(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of what looks like an address, if with its signs written out. Found by its sign, then backwards."""
    free = 0
    for match in ADDRESS_END.finditer(text):
        start = match.start()
        while start > free and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
            start -= 1
        if start < match.start():
            free = match.end()
            yield start, free


def other_strings(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of strings that look like a kind, outside the spans that the rules found."""
    if not LIKELY.search(text):
        return
    starts = [a for a, _, _ in spans]
    reached = list(accumulate((b for _, _, b in spans), max))
    for kind, name in enumerate(KINDS):
        found = written_addresses(text) if name == "email" else (match.span() for match in LOOKS[name].finditer(text))
        for start, end in found:
            inside = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
            before = bisect_left(starts, end)  # spans that start before the end must all have ended before the start
            if not inside and (not before or reached[before - 1] <= start):
                yield start, kind, end


SPANS = "array<struct<start: int, kind: int, end: int>>"
STRINGS = "array<struct<start: int, kind: int, end: int, pattern: string, string: string, seed: boolean>>"


def scan_texts(texts: pd.Series) -> pd.DataFrame:
    """For each text `base`, what the rules find, and `strings`, its edges of the graph of patterns and strings."""
    base, strings = [], []
    for text in texts:
        spans = standard_spans(text)
        edges = [(*span, True) for span in spans] + [(*span, False) for span in other_strings(text, spans)]
        patterns = patterns_before(text, [a for a, *_ in edges])
        base.append([{"start": a, "kind": kind, "end": b} for a, kind, b in spans])
        strings.append(
            [
                {"start": a, "kind": kind, "end": b, "pattern": pattern, "string": text[a:b], "seed": seed}
                for (a, kind, b, seed), pattern in zip(edges, patterns, strict=True)
            ]
        )
    return pd.DataFrame({"base": base, "strings": strings})


def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield scan_texts(batch)


def believed_strings(edges: DataFrame) -> DataFrame:
    """`pattern` and `kind` of all patterns that are trusted in the end, from (`pattern`, `kind`, `string`, `seed`).

    A string that follows a pattern thousands of times counts once, so copies of a text add no weight. Strings that nothing
    speaks for count against a pattern, and strings believed in one turn are seeds in the next.
    """
    edges = edges.where("pattern <> ''").groupBy("pattern", "kind", "string").agg(F.max("seed").alias("seed"))
    edges = staged(edges.withColumn("belief", F.col("seed").cast("double")), "patterns")
    followers = staged(edges.select("pattern", "string").distinct().groupBy("pattern").agg(F.count(F.lit(1)).alias("strings")), "patterns")
    for turn in range(TURNS):
        kinds = edges.where("belief > 0").groupBy("pattern", "kind").agg(F.sum("belief").alias("known"), F.count(F.lit(1)).alias("seeds"))
        kinds = kinds.where(F.col("seeds") >= SEEDS).join(followers, "pattern").withColumn("trust", F.col("known") / F.col("strings"))
        trusted = kinds.where(F.col("trust") >= ACCEPTED).select("pattern", "kind", "trust")
        if turn == TURNS - 1:
            return trusted
        doubt = F.exp(F.sum(F.log(1.001 - F.col("trust"))))  # that every pattern in front of the string is wrong
        strings = edges.join(trusted, ["pattern", "kind"]).groupBy("string", "kind").agg((1 - doubt).alias("new"))
        edges = staged(
            edges.join(strings, ["string", "kind"], "left")
            .withColumn("belief", F.greatest("belief", F.when(F.col("new") >= ACCEPTED, F.col("new")).otherwise(0.0)))
            .drop("new"),
            "patterns",
        )


def with_spans(rows: DataFrame) -> DataFrame:
    """Add `_base` and `_spans` to rows of any columns, from `_text`, which is dropped. The rows are written out once."""
    found = F.pandas_udf(scan, f"base {SPANS}, strings {STRINGS}")(text_or_empty("_text"))
    scanned = rows.withColumn("_found", found).withColumn("_row", F.monotonically_increasing_id())
    scanned = scanned.withColumns({"_base": F.col("_found.base"), "_strings": F.col("_found.strings")})
    scanned = staged(scanned.drop("_text", "_found"), "personal-data")
    edges = scanned.where(F.size("_strings") > 0).select("_row", F.inline("_strings"))
    trusted = believed_strings(edges.select("pattern", "kind", "string", "seed"))
    added = edges.where("not seed").join(trusted, ["pattern", "kind"]).groupBy("_row").agg(
        F.collect_set(F.struct("start", "kind", "end")).alias("_added")  # of one text, so bounded by it
    )
    # Only the few rows with strings that no rule matches can gain spans; the others need no join.
    open_rows = F.exists("_strings", lambda x: ~x["seed"])
    both = F.array_sort(F.concat("_base", F.coalesce("_added", F.array().cast(SPANS))))
    gaining = scanned.where(open_rows).join(added, "_row", "left").withColumn("_spans", both).drop("_added")
    return scanned.where(~open_rows).withColumn("_spans", F.col("_base")).unionByName(gaining).drop("_row", "_strings")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Every span of personal data in every text.

    `documents` needs `doc_id` and `text`; other columns are ignored. Returns a row for each document: `doc_id`, `base`
    (what the rules find) and `spans` (with what the contexts add), both arrays of `start`, `kind` (a place in KINDS) and
    `end` in characters, sorted. A null text counts as an empty one and has no spans; repeated rows are scanned each; an
    empty table gives an empty one.
    """
    found = with_spans(documents.select("doc_id", F.col("text").alias("_text")))
    return found.select("doc_id", F.col("_base").alias("base"), F.col("_spans").alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` with every span of personal data in `text` replaced by its kind, such as <EMAIL>.

    All columns are kept; `n_chars`, if there, follows the new text. A null text stays null.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        masked = []
        for text, found in zip(texts, spans, strict=True):
            parts, at = [], 0
            for span in found if text is not None else ():
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"<{KINDS[span['kind']].upper()}>"]
                at = max(at, span["end"])
            masked.append(text if text is None else "".join([*parts, text[at:]]))
        return pd.Series(masked, dtype=object)

    found = with_spans(documents.select(F.struct("*").alias("row"), F.col("text").alias("_text")))
    text = F.when(F.size("_spans") > 0, mask("row.text", "_spans")).otherwise(F.col("row.text"))
    masked = found.select("row", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("text").cast(dict(documents.dtypes)["n_chars"])
    return masked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
