"""Manifests, clusters and repeated lines against plain Python. All texts here are made up for the tests."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.llm import centroid_clusters, manifest, queries, repeated_lines

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def folder(spark, tmp_folder):
    """Writes rows as a staged table."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_folder}/{name}.parquet")
        return tmp_folder

    return write


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs(nodes):
    return [nodes[k : k + 8] for k in range(0, len(nodes), 8)]


def proofs_of(leaves):
    """The root of a list of digests, and for each the siblings' digests on its way up, level by level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(run)) for run in runs(levels[-1])])
    proofs = []
    for place in range(len(leaves)):
        steps = []
        for level in levels[:-1]:
            run = runs(level)[place // 8]
            steps.append((run[: place % 8], run[place % 8 + 1 :]))
            place //= 8
        proofs.append(steps)
    return levels[-1][0], proofs


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])))


def made_up_documents(count, seed=1):
    rng = random.Random(seed)
    langs = ["en"] * 7 + [None, "de", "Zz", "ß"]
    rows = [(3 * k, rng.choice([None, "", f"Text {k} ÄB", f"small {k}"]), rng.choice(langs), "s", k) for k in range(count)]
    return [*rows, (10**15 + 1, "A", "only", None, None)]


@pytest.mark.parametrize("count", [0, 700, 9000])  # the last one needs more than one block for a language
def test_manifest_equals_a_tree_built_in_memory(spark, folder, count):
    documents = made_up_documents(count)
    random.Random(2).shuffle(documents)
    trees = {}
    for row in sorted(documents, key=lambda row: row[0]):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda name: b"" if name is None else b"=" + name.encode())
    built = {name: proofs_of([leaf_of(row) for row in trees[name]]) for name in names}
    root, upper = proofs_of([built[name][0] for name in names])
    expected = {}
    for name, above in zip(names, upper, strict=True):
        for row, steps in zip(trees[name], built[name][1], strict=True):
            steps = steps + above
            changed = row
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None:
                changed = (row[0], "".join(c.lower() if c.isascii() else c for c in row[1]), *row[2:])
            folded = leaf_of(changed)
            for before, after in steps:
                folded = sha("".join([*before, folded, *after]))
            proof = sha("".join("".join([*before, *after]) for before, after in steps))
            expected[row[0]] = (leaf_of(row), built[name][0], root, proof, folded, folded == root)
    rows = queries.proved_documents(spark, folder("documents", documents, SCHEMA)).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == expected
    assert len(rows) == len(documents) and (count == 0 or {row.verified for row in rows} == {True, False})


def test_manifest_keeps_columns_and_takes_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a", 2**60 + 1), (None, "a", None), (1, None, 3)], "proof int, tree string, place bigint")
    proved = manifest.prove_rows(rows.withColumn("leaf", manifest.row_digest(F.col("place"))), "leaf", "tree", "place")
    assert proved.columns == ["tree", "place", "leaf", "subroot", "root", "proof"]
    found = proved.withColumn("again", manifest.recomputed_root(F.col("leaf"), F.col("proof"))).collect()
    assert {row.place for row in found} == {2**60 + 1, None, 3} and all(row.again == row.root for row in found)
    assert manifest.prove_rows(rows.withColumn("leaf", F.lit("x")).limit(0), "leaf", "tree", "place").count() == 0


def test_clusters_equal_plain_integer_arithmetic(spark, folder):
    rng = np.random.default_rng(5)
    vectors = [(k, rng.normal(size=64).astype(np.float32).tolist()) for k in range(300)]
    odd = [(900, None), (901, [0.5] * 63), (902, [math.nan] * 64), (903, [None] * 64), (904, [math.inf] + [0.0] * 63), (905, [])]
    path = folder("embeddings", vectors + odd + vectors[:20], "vec_id bigint, embedding array<float>")
    kept = vectors + vectors[:20]
    whole = [[math.floor(64 * x) for x in vector] for _, vector in kept]
    order = sorted(range(len(kept)), key=lambda k: (sha(f"1:{kept[k][0]}"), whole[k]))
    centroids = [whole[k] for k in order[:16]]

    def assign():
        far = [[sum((x - y) ** 2 for x, y in zip(v, c, strict=True)) for c in centroids] for v in whole]
        return [(min(row), row.index(min(row))) for row in far]

    for _ in range(3):
        found = assign()
        for k in range(16):
            own = [v for v, (_, cluster) in zip(whole, found, strict=True) if cluster == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    inertia = Counter()
    for distance, cluster in found:
        inertia[cluster] += distance
    expected = sorted(
        (vec_id, cluster, distance, inertia[cluster], sum(inertia.values()), sha(",".join(map(str, centroids[cluster]))))
        for (vec_id, _), (distance, cluster) in zip(kept, found, strict=True)
    )
    assert sorted(map(tuple, queries.clustered_vectors(spark, path).collect())) == expected


def test_clusters_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.01]), (2, [3.0, 3.0])], "vec_id int, embedding array<double>")
    found = centroid_clusters.cluster_vectors(rows, dimensions=2)
    assert {(row.vec_id, row.distance, tuple(row.centroid)) for row in found.collect()} == {(1, 0, (32, -1)), (2, 0, (192, 192))}
    assert centroid_clusters.cluster_vectors(rows.limit(0), dimensions=2).count() == 0


LINES = ["Menu", " menu\t", "MENÜ", "menü", "", "  ", "Home\r", "home", "a b", "A  b", "\x1cmenu", "…"]


def made_up_lines(seed, count):
    rng = random.Random(seed)
    texts = ["\n".join(rng.choice([*LINES, f"own {rng.random()}"]) for _ in range(rng.randrange(1, 9))) for _ in range(count)]
    return [*texts, None, "", "\n", "menu\n" * 3000]


def keys_of(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [line.strip(" \t\n\x0b\x0c\r").translate(lower) for line in (text or "").split("\n")]


def cleaned(texts, counted, least=10):
    counts = Counter(key for text in counted for key in set(keys_of(text)))
    result = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys_of(text), strict=True) if not key or counts[key] < least]
        result.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def test_repeated_lines_go_from_every_document(spark, folder):
    texts = made_up_lines(3, 60)
    path = folder("documents", [(k, text, None, None, None) for k, text in enumerate(texts)], SCHEMA)
    rows = sorted(queries.documents_without_repeated_lines(spark, path).collect())
    assert [tuple(row) for row in rows] == [(k, n, gone, sha(text)) for k, (text, n, gone) in enumerate(cleaned(texts, texts))]
    assert sum(row.n_dropped for row in rows) > 3000


@pytest.mark.parametrize("at_hand", [0, 1024])
def test_line_counts_take_documents_back(spark, monkeypatch, at_hand):
    monkeypatch.setattr(repeated_lines, "FILTERS_AT_HAND", at_hand)
    frame = lambda texts: spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id int, text string")
    result = lambda texts, lines: [tuple(row)[1:] for row in sorted(repeated_lines.drop_repeated_lines(frame(texts), lines).collect())]
    first, second = made_up_lines(4, 15), made_up_lines(5, 25)
    lines = repeated_lines.LineCounts.of(frame(first))
    assert result(second, lines) == cleaned(second, first)
    both = lines.with_documents(frame(second))
    assert result(second, both) == cleaned(second, first + second)
    back = both.without_documents(frame(second))
    assert sorted(back.counts.collect()) == sorted(lines.counts.collect())
    assert result(second, back) == cleaned(second, first)
    assert result(["a"], repeated_lines.LineCounts.of(frame(["a"]).limit(0))) == [("a", 1, 0)]


def test_filter_keeps_its_members_beyond_its_first_layer():
    low = np.random.default_rng(1).integers(-(2**63), 2**63, 70_000)
    marks = repeated_lines.CuckooFilter()
    marks.insert(low)
    assert len(marks.layers) > 1 and repeated_lines.may_contain(marks.to_bytes(), low).all()
    again = repeated_lines.CuckooFilter(marks.to_bytes())
    again.delete(low[:50_000])
    stored = again.to_bytes()
    assert repeated_lines.may_contain(stored, low[50_000:]).all()
    assert repeated_lines.may_contain(stored, low[:50_000]).mean() < 0.01
