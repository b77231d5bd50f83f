"""The training-data operators applied to a folder of staged tables: each is `query(spark, data_dir)`."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm import (
    centroid_clusters,
    importance,
    language,
    lexicon_fingerprint,
    manifest,
    near_copies,
    packing,
    personal_data,
    piece_tokens,
    pivot_search,
    repeated_lines,
    shard_table,
    toxicity,
)
from linkscope.llm.common import crc_remainder, read_table, tokenizer_file

SHARDS = [f"shard-{k:03d}" for k in range(256)]


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's piece ids, of the text that they decode to, and of the pieces' ends."""
    encoded = piece_tokens.encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.array_join("ends", " "), 256).alias("span_ends_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies of every document: the smallest id in it."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents")).select("doc_id", "group_id")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness to each other and to the next one."""
    found = lexicon_fingerprint.fingerprint_documents(read_table(spark, data_dir, "documents"))
    shown = lambda hashes: F.array_join(F.transform(hashes, lambda x: F.lower(F.hex(x))), " ")
    return found.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        shown("hashes").alias("fingerprint"),
        shown("edited_hashes").alias("edited_fingerprint"),
        lexicon_fingerprint.likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        lexicon_fingerprint.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document in sequences of at most 2,048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole document with its shard among 256, by its id."""
    return shard_table.place_on_shards(read_table(spark, data_dir, "documents"), "doc_id", SHARDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out quarter."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_remainder("doc_id", 4) == 2
    model = language.fit_languages(documents.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return language.identify_languages(documents.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance weight of every document towards texts of good quality, and whether it was drawn."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.importance_sample(documents, read_table(spark, data_dir, "labels")).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones outside a held-out fifth."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc_remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return pivot_search.top_products(read_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of what fixed rules find, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))
    shown = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    of_kind = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint")
    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(shown("base"), 256).alias("base_sha256"), shown("spans").alias("spans"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector among 16, its distance from the centroid, and how tight the clusters are."""
    found = centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    centroid = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a tree of digests by language, and whether its proof shows up a changed text.

    A third of the documents are checked with their text in lower case, the others as they are.
    """
    documents = read_table(spark, data_dir, "documents")
    leaf = lambda text: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(crc_remainder("doc_id", 3) == 0, leaf(lowered)).otherwise(F.col("leaf"))
    leaves = documents.withColumn("leaf", leaf(F.col("text"))).select("doc_id", "lang", "leaf", changed.alias("checked_leaf"))
    proved = manifest.prove_rows(leaves, "leaf", group="lang", order="doc_id")
    proof = F.col("proof")
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(proof), 256).alias("proof_sha256"),
        manifest.recomputed_root(F.col("checked_leaf"), proof).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because ten or more documents share them, and a digest of what stays."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = repeated_lines.drop_repeated_lines(documents, repeated_lines.LineCounts.of(documents))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
