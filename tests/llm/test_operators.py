"""The training-data operators against brute-force versions and exact round trips. All texts here are made up."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkscope.llm import common, importance, language, lexicon_fingerprint, near_copies, packing, personal_data
from linkscope.llm import piece_tokens, pivot_search, shard_table, toxicity
from linkscope.llm.common import tokenizer_file

ODD_TEXTS = [None, "", " ", "a  b ", "▁x ▁", "Ünï 漢字 \U0001f600!!", "it's DON'T 12_3", "\x1cq\x85 ²٣", "<s> </s>", "word " * 3000, "a<|endoftext|>b <|ENDOFTEXT|>"]
COLUMNS = "doc_id bigint, text string, lang string, ids int, slot string"


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(k, text, lang and lang[k], 1, "x") for k, text in enumerate(texts)], COLUMNS)


def sentences(seed, count, words):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(60)) for _ in range(count)]


def test_piece_ids_match_the_library_and_spans_cover_the_text(spark):
    model = piece_tokens.encoder(tokenizer_file("piece_bpe_32k.model"))
    rows = piece_tokens.encode_pieces(documents(spark, ODD_TEXTS), tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == [*model.library.encode(text), model.library.eos_id()]
        assert row.decoded == model.library.decode(row.ids[:-1])
        assert row.ends == sorted(row.ends) and (not text or row.ends[-1] == len(text.encode()))


def test_compiled_character_map_takes_the_longest_prefix():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    spec = proto.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    mapped = piece_tokens.CharacterMap(spec.precompiled_charsmap)
    text = "ﬁne Å ①x ガ"
    normal, source = mapped.normalize(text)
    assert normal == "fine Å 1x ガ"
    assert source[0] == source[1] == 0 and source[2] == 3 and source[-1] == len(text.encode())


def test_packing_covers_every_token_once(spark):
    rows = packing.pack_documents(documents(spark, ODD_TEXTS * 5), tokenizer_file("word_bpe_49k.json"), window=64).collect()
    fresh = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for doc, text in enumerate(ODD_TEXTS * 5):
        own = sorted(pieces[doc], key=lambda x: x.start)
        ids = np.frombuffer(b"".join(bytes(x.ids) for x in own), "<u4").tolist()
        assert ids == [*fresh.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x.start for x in own] == np.cumsum([0, *[x.length for x in own[:-1]]]).tolist()
    for own in sequences.values():
        own.sort(key=lambda x: x.offset)
        total = sum(x.length for x in own)
        assert [x.offset for x in own] == np.cumsum([0, *[x.length for x in own[:-1]]]).tolist()
        assert total <= 64 and total & (total - 1) == 0


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(1)
    a, b = rng.random((8, 20)), rng.random(8) * 10
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and abs(slope[x > 0]).max() < 1e-6


def test_banded_distance_is_the_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(3)
    for _ in range(3000):
        a = [rng.randint(0, 3) for _ in range(rng.randint(0, 14))]
        b = [x for x in a if rng.random() > 0.15] + [rng.randint(0, 3) for _ in range(rng.randint(0, 2))]
        band = rng.randint(0, 6)
        assert near_copies.banded_distance(a, b, band) == min(plain(a, b), band + 1)


def test_texts_get_the_same_sketches_together_and_alone():
    rng = np.random.default_rng(3)
    texts = [rng.integers(-(2**31), 2**31, size).astype(np.int32) for size in (0, 1, 4, 5, 6, 200, 0, 3000)]
    texts += [np.array([7] * 9, np.int32), texts[5]]
    together = near_copies.order_sketches(texts)
    assert [len(sketches) for sketches in together] == [near_copies.SKETCHES if len(text) else 0 for text in texts]
    assert all((near_copies.order_sketches([text])[0] == sketches).all() for text, sketches in zip(texts, together, strict=True))
    assert (together[5] == together[-1]).all() and not set(together[5]) & set(together[7])


def test_repeated_runs_are_told_apart():
    repeated, short = near_copies.labelled_runs([np.array([7] * 9, np.int32), np.array([7, 8], np.int32)])
    assert len(set(repeated)) == len(repeated) == 9 - near_copies.WORDS_IN_RUN + 1 and len(short) == 1


def test_near_copies_share_a_group(spark):
    rng = random.Random(5)
    words = [f"w{chr(97 + k % 26)}{k}" for k in range(3000)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(200)]
        for edits in (0, 0, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(200)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", "?!", "?!", "short", "short"]
    found = {row.doc_id: row.group_id for row in near_copies.near_copy_groups(documents(spark, texts)).collect()}
    assert found == {k: k // 4 * 4 for k in range(48)} | {48: 48, 49: 48, 50: 50, 51: 50, 52: 52, 53: 52}
    kept = near_copies.without_near_copies(documents(spark, texts))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(found.values()))
    assert kept.columns == ["doc_id", "text", "lang", "ids", "slot"]


def test_copies_like_the_original_only_share_its_group(spark):
    rng = random.Random(8)
    some = lambda count: [f"w{rng.randrange(10**6)}" for _ in range(count)]
    original, texts = some(200), []
    for k in range(80):
        at = 2 * k + 10
        texts.append(" ".join([*original[:at], *some(40), *original[at:]]))
    texts.append(" ".join(original))
    found = {row.doc_id: row.group_id for row in near_copies.near_copy_groups(documents(spark, texts)).collect()}
    assert found == dict.fromkeys(range(81), 0)


def test_near_copies_among_texts_that_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)
    rng = random.Random(9)
    some = lambda count: [f"w{rng.randrange(10**6)}" for _ in range(count)]
    passage, texts = some(120), []
    for _ in range(60):
        own = some(60)
        texts += [" ".join([*passage, *own]), " ".join([*passage, *own[:28], *some(32)])]
    found = {row.doc_id: row.group_id for row in near_copies.near_copy_groups(documents(spark, texts)).collect()}
    assert found == {k: k // 2 * 2 for k in range(120)}


def test_words_tell_texts_apart_that_share_a_long_passage():
    rng = np.random.default_rng(12)
    passage = rng.integers(0, 10**6, 600)
    words = [np.concatenate([rng.integers(0, 10**6, 230), passage]) for _ in range(40)]
    words.append(np.concatenate([words[0][:200], rng.integers(0, 10**6, 30), passage]))
    rows = next(near_copies.bags_of_words(iter([pd.DataFrame({"text_id": range(41), "words": words})])))
    pairs = [(high, low) for a, b in near_copies.likely_pairs(rows.assign(root=range(41), block=0)) for high, low in zip(a, b, strict=True)]
    assert pairs == [(40, 0)]


def test_a_group_of_near_copies_takes_about_one_comparison_for_each(spark, monkeypatch):
    compared, staged = [], near_copies.staged

    def counted(rows, purpose):
        rows = staged(rows, purpose)
        compared.extend([rows.count()] if purpose == "compared" else [])
        return rows

    monkeypatch.setattr(near_copies, "staged", counted)
    rng = random.Random(13)
    original, texts = [f"w{rng.randrange(10**6)}" for _ in range(200)], []
    for _ in range(150):
        copy = list(original)
        for place in rng.sample(range(200), 8):
            copy[place] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    found = near_copies.near_copy_groups(documents(spark, texts)).collect()
    assert {row.group_id for row in found} == {0} and sum(compared) < 2 * len(texts)


@pytest.mark.parametrize("edited", [0.1, 0.15, 0.2])
def test_texts_with_scattered_edits_are_found(spark, edited):
    """All pairs here are alike, by brute force over the edits, and 90 of 100 must be found."""
    rng = random.Random(11)
    some = lambda count: [f"w{rng.randrange(10**6)}" for _ in range(count)]
    texts = []
    for _ in range(150):
        original = some(200)
        copy = list(original)
        for place in rng.sample(range(200), int(200 * edited)):
            copy[place] = some(1)[0]
        assert near_copies.alike(np.array(original), np.array(copy))
        texts += [" ".join(original), " ".join(copy)]
    found = {row.doc_id: row.group_id for row in near_copies.near_copy_groups(documents(spark, texts)).collect()}
    assert all(group in (doc, doc - 1) for doc, group in found.items())
    assert sum(found[k] == k - 1 for k in range(1, 300, 2)) >= 135


def test_texts_of_unlike_length_are_not_compared(spark):
    lengths = spark.createDataFrame([(n, m) for n in (1, 7, 50, 999) for m in (n, -(-n * 4 // 5), 2 * n)], "n int, m int")
    grades = lengths.select("n", "m", (near_copies.length_grade(F.col("n")) - near_copies.length_grade(F.col("m"))).alias("apart"))
    assert all((abs(row.apart) <= 1) == (row.m <= row.n) for row in grades.collect())


def test_connected_nodes_share_the_least(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "c"), ("e", "d"), ("z", "y")], "high string, low string")
    assert {tuple(row) for row in near_copies.connected(links).collect()} == {("b", "a"), ("c", "a"), ("d", "a"), ("e", "a"), ("z", "y")}


def test_fingerprints(spark):
    words = [f"t{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400)]
    texts = [*sentences(1, 40, words), None, "", "x"]
    texts.append(texts[0])
    rows = {row.doc_id: row for row in lexicon_fingerprint.fingerprint_documents(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[0].hashes == rows[43].hashes
    for doc, row in rows.items():
        text, after = texts[doc] or "", texts[(doc + 1) % len(texts)] or ""
        part = len(text) // 4
        assert row.edited_text == text[: len(text) - part] + after[:part]
        assert row.next_hashes == rows[(doc + 1) % len(texts)].hashes
    same = lambda a, b: sum(x == y for x, y in zip(a, b))
    assert np.mean([same(rows[k].hashes, rows[k].edited_hashes) - same(rows[k].hashes, rows[k].next_hashes) for k in range(40)]) > 3


@pytest.mark.parametrize("repeated", [0, 60])
def test_search_equals_brute_force(spark, repeated):
    rng = np.random.default_rng(7)
    vectors = [(int(k), rng.normal(size=6).tolist()) for k in range(150)]
    vectors += [(1000 + k, vectors[3][1]) for k in range(repeated)]
    odd = [(2000, None), (2020, [1.0, None, 0, 0, 0, 0]), (2040, [math.nan] * 6), (2060, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v], "x") for i, v in vectors + odd], "vec_id bigint, embedding array<double>, score string")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    expected = set()
    for i, v in whole.items():
        if i % 20 == 0:
            others = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole.items() if j != i)[:20]
            expected |= {(i, k, j, -s) for k, (s, j) in enumerate(others, 1)}
    assert {tuple(row) for row in pivot_search.top_products(table).collect()} == expected


def test_languages_of_unseen_texts(spark):
    english = "the of and that with have this from they would there their what about which when".split()
    german = "der die und das nicht von sie ist des sich mit dem dass ein auch auf werden".split()
    texts = [*sentences(1, 30, english), *sentences(2, 30, german), None, "12 !?", "", "with that and"]
    lang = ["en"] * 30 + ["de"] * 30 + [None] * 4
    docs = documents(spark, texts, lang)
    model = language.fit_languages(docs.where("doc_id % 3 <> 0"), tokenizer_file("piece_bpe_32k.model"))
    found = {row.doc_id: row.lang_pred for row in language.identify_languages(docs, model).collect()}
    assert found == {k: x for k, x in enumerate(lang) if x} | {60: "und", 61: "und", 62: "und", 63: "en"}


def test_word_chance_sums_all_segmentations():
    model = language.SegmentationModel(["x"], ["▁", "a", "b", "ab", "▁a"], np.array([[5], [3], [2], [4], [1]]))
    chance = dict(zip(["▁", "a", "b", "ab", "▁a"], (np.array([5, 3, 2, 4, 1]) + 0.05) / 15.25))
    every = chance["▁"] * (chance["a"] * chance["b"] + chance["ab"]) + chance["▁a"] * chance["b"]
    assert model.word_scores(["ab"])[0, 0] == pytest.approx(math.log(every))


def test_texts_get_the_same_language_together_and_alone(monkeypatch):
    pieces = ["▁", "a", "b", "ab", "▁a", "abba"]
    model = lambda: language.SegmentationModel(["x", "y"], pieces, np.array([[5, 1], [3, 1], [2, 9], [4, 0], [1, 2], [0, 7]]))
    texts = ["ab ba", "", "12", "abba " * 40, "q" * 60, "b", "ab ba"]
    alone = [next(model().predict([text])) for text in texts]
    assert list(model().predict(texts)) == alone
    monkeypatch.setattr(language, "CHARACTERS_AT_A_TIME", 3)
    monkeypatch.setattr(language, "WORDS_AT_A_TIME", 1)
    monkeypatch.setattr(language, "REMEMBERED_WORDS", 1)
    assert list(model().predict(texts)) == alone
    assert [found[0] for found in alone[1:3]] == ["und", "und"]


def test_disguised_words_are_restored(spark):
    plain = sentences(1, 200, "the idiot of and moron that with stupid have loser from".split())
    restorer = toxicity.Restorer(toxicity.count_characters(documents(spark, plain)))
    for text, word in {"an 1d10t here": "idiot", "you i d i o t": "idiot", "l0s3r": "loser", "st00pid $tupid": "stupid"}.items():
        assert word in restorer.words(text)
    plain += sentences(2, 200, "such a loser you idiot they said that is what people of this town have".split())
    restorer = toxicity.Restorer(toxicity.count_characters(documents(spark, plain)))
    for text, word in {"such a l o s e r": "loser", "y o u i d i o t": "idiot", " ".join("youidiot" * 9): "idiot"}.items():
        assert word in restorer.words(text)
    assert {"idiot", "loser"} >= restorer.words(" ".join("idiotloser" * 9)) - set("idotlser")
    assert restorer.disguised("Plain words, 12 of them; and 3.5% more.\n") == []


def test_toxicity_of_held_out_texts(spark):
    words = [f"n{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    texts = [text + (" you idiot" if k % 4 == 0 else "") for k, text in enumerate(sentences(4, 200, words))] + [None, "", "1d10t"]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)], "doc_id bigint, toxic int")
    docs = documents(spark, texts)
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    toxic = {row.doc_id for row in found.where("toxicity >= 0.5").collect()}
    assert toxic == {k for k in range(200) if k % 4 == 0} | {202}


def test_quality_sample_keeps_what_resembles_good_texts(spark):
    words = [f"n{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    texts = [text.upper() if k % 5 == 0 else text for k, text in enumerate(sentences(4, 200, words))]
    labels = spark.createDataFrame([(k, int(k % 5 != 0)) for k in range(100)], "doc_id bigint, quality int")
    found = importance.importance_sample(documents(spark, texts), labels).collect()
    assert {row.doc_id for row in found if row.selected} == {k for k in range(200) if k % 5}


def test_kth_largest(spark):
    values = [random.Random(2).choice([1.5, 2.0, 2.0000001, -7.0, 1e9]) * (1 + k % 7) for k in range(500)]
    table = spark.createDataFrame([(x,) for x in values], "x double")
    for k in (1, 77, 500):
        assert importance.kth_largest(table, "x", k, bins=4) == sorted(values, reverse=True)[k - 1]


def test_standard_personal_data():
    text = "é a.b+c@x-y.example.com @no.example x@y 1.2.3.4 and 300.1.1.1 or 4539 1488 0343 6467 at +1 (635) 555-6187 not 4539148803436468"
    assert [(text[a:b], personal_data.KINDS[kind]) for a, kind, b in personal_data.standard_spans(text)] == [
        ("a.b+c@x-y.example.com", "email"), ("1.2.3.4", "ip"), ("4539 1488 0343 6467", "card"), ("+1 (635) 555-6187", "phone")
    ]


def test_contexts_reveal_unseen_numbers(spark):
    texts = [f"Hello. Please call me at +1 (555) 010-00{k} today" for k in range(10, 16)]
    texts += ["Please call me at 555 010 0042 today", "Order number is 555 010 0042 77", None, ""]
    rows = {row.doc_id: row for row in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [len(rows[k].spans) for k in range(10)] == [1] * 7 + [0] * 3 and rows[6].base == []
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert masked[6] == "Please call me at <PHONE> today" and masked[7] == texts[7] and masked[8] is None


def test_contexts_are_trusted_by_all_that_follows_them(spark):
    # Made-up numbers: about one in ten passes the card checksum by chance.
    numbers = [str(4000123412340000 + 7 * k) for k in range(60)]
    texts = [f"Your order number {x} was sent" for x in numbers]
    assert sum(map(personal_data.passes_luhn, numbers)) >= 3
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert all(row.spans == row.base for row in found)


def test_found_strings_reveal_new_contexts(spark):
    texts = [f"Please call me at +1 (555) 010-0{k} today" for k in range(100, 250)]
    texts += [f"Please call me at 555 010 00{k} today" for k in range(10, 20)]
    texts += [f"The office line is 555 010 00{k} now" for k in range(10, 21)]
    found = {row.doc_id: row for row in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[170].base == [] and len(found[170].spans) == 1


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(20)]
    before, after = shard_table.fill_table(names, 2003), shard_table.fill_table(names[:-1], 2003)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a != b for a, b in zip(before, after) if a != 19]) < 0.2
    placed = shard_table.place_on_shards(documents(spark, ["a", "b", None]), "doc_id", names, 2003)
    assert placed.count() == 3 and placed.where("shard is null").isEmpty() and "text" in placed.columns


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    for result in (
        piece_tokens.encode_pieces(none, vocabulary),
        packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")),
        near_copies.near_copy_groups(none),
        lexicon_fingerprint.fingerprint_documents(none),
        language.identify_languages(none, language.fit_languages(none, vocabulary)),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)),
        importance.importance_sample(none, labels),
        personal_data.find_personal_data(none),
        shard_table.place_on_shards(none, "doc_id", ["a"], 7),
        pivot_search.top_products(spark.createDataFrame([], "vec_id bigint, embedding array<float>")),
    ):
        assert result.collect() == []


def test_best_cut():
    assert importance.best_cut(np.array([1.0, 2, 5, 6]), np.array([False, False, True, True])) == 3.5
    assert pd.isna(importance.best_cut(np.array([1.0]), np.array([True]))) is False


def test_near_copies_reach_python_in_short_batches(spark, monkeypatch):
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(setting)
    linked = near_copies.linked_texts
    monkeypatch.setattr(near_copies, "linked_texts", lambda texts: seen.append(int(spark.conf.get(setting))) or linked(texts))
    texts = spark.createDataFrame([(1, "one two three"), (2, "one two three"), (3, "four")], "doc_id long, text string")
    assert near_copies.near_copy_groups(texts).select("group_id").distinct().count() == 2
    assert seen == [common.SLICE_ROWS] and spark.conf.get(setting) == before
