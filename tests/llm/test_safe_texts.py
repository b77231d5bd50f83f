"""Texts that are long, odd or crowded, against plain versions. All addresses, cards and numbers are made up."""

import math
import random
import re
import time

import numpy as np
import pytest

from linkscope.llm import language, personal_data

CHARACTERS = ["a", "é", "7", "0", "1", "25", "4000 0000-0000", "@", ".", ",", "-", "+", " ", "(", "\n", "x@y.z", "1.2.3.4", "+49 30 1234567"]


def luhn(digits):
    numbers = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in numbers) % 10 == 0


def plain_spans(text):
    """The rules as plain patterns, each tried at every place."""
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda match: all(int(part) <= 255 for part in match[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda match: 14 <= len(digits(match)) <= 19 and luhn(digits(match))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
    ]
    found = [(m.start(), kind, m.end()) for kind, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m)]
    return sorted(found)


def test_rules_equal_plain_patterns():
    rng = random.Random(3)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randrange(1, 25))) for _ in range(20_000)]
    assert sum(len(plain_spans(text)) for text in texts) > 10_000
    for text in texts:
        assert personal_data.standard_spans(text) == plain_spans(text), text


@pytest.mark.parametrize(
    "text",
    ["0" * 5000 + ".1.1.1", "1.1.1." + "9" * 5000, "x" * 10**6 + " a@b.cd", "x" * 10**6 + "(at)b", "call 12-34 " * 50_000, "1::2 " * 50_000, "@a" * 300_000],
    ids=["zeros", "nines", "letters", "written", "numbers", "colons", "signs"],
)
def test_long_texts_take_seconds(text):
    start = time.process_time()
    found = personal_data.scan_texts([text])
    assert time.process_time() - start < 10
    assert text[0] != "0" or found["base"][0] == [{"start": 0, "kind": 1, "end": 5006}]


def test_patterns_are_the_last_two_whole_words_of_the_line():
    text = "Write to extraordinarilylongwordsthatgoonandonandonandonandonandonandon me: \nor call 5"
    assert personal_data.patterns_before(text, [0, 8, text.index(":"), text.index("or call"), len(text) - 1]) == [
        "", "write to", "extraordinarilylongwordsthatgoonandonandonandonandonandonandon me", "", "or call",
    ]


def test_addresses_with_written_signs():
    text = "to bob(at)site.org or @x jo [at] y (dot) z, @@ a@b@c"
    assert [text[a:b] for a, b in personal_data.written_addresses(text)] == ["bob(at)site.org", "or @x", "jo [at] y (dot) z", "a@b"]


def test_words_are_scored_over_all_segmentations_with_pieces_of_any_length():
    pieces = ["▁", "a", "b", "ab", "▁a", "abababababababab"]
    counts = np.array([[5, 1], [3, 1], [2, 9], [4, 0], [1, 2], [7, 3]])
    model = language.SegmentationModel(["x", "y"], pieces, counts)
    chances = dict(zip(pieces, (counts + 0.05) / (counts + 0.05).sum(axis=0), strict=True))
    for word in ["ab" * 8, "b" + "ab" * 9, "abba"]:
        marked = "▁" + word
        sums = [np.ones(2)]
        for end in range(1, len(marked) + 1):
            sums.append(sum(sums[start] * chances.get(marked[start:end], np.zeros(2)) for start in range(end)))
        assert np.allclose(model.word_scores([word])[0], np.log(sums[-1]))
    long = model.word_scores(["ab" * 20_000, "a"])
    assert np.isfinite(long).all() and long[0, 0] < long[1, 0]
    assert math.isclose(long[1, 0], model.word_scores(["a"])[0, 0])


def test_numerals_are_no_letters():
    model = language.SegmentationModel(["x"], ["▁", "a"], np.array([[1], [1]]))
    assert [found[0] for found in model.predict(["½ ² Ⅷ ①", "", "漢"])] == ["und", "und", "x"]
