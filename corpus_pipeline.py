"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. All but the last return the columns of `documents`; every
stage's result is written as a table and read again, so a lost executor never sends the work back further than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.common import read_table, tokenizer_file
from linkscope.llm.importance import importance_sample
from linkscope.llm.language import UNDETERMINED, fit_languages, identify_languages
from linkscope.llm.near_copies import without_near_copies
from linkscope.llm.packing import pack_documents
from linkscope.llm.personal_data import mask_personal_data
from linkscope.session import scratch_dir


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resemble texts labelled as good."""
    return importance_sample(docs, read_table(spark, sf_dir, "labels")).where("selected").select(*docs.columns)


def select_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a language that the labelled ones know, and label those that have none."""
    model = fit_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    known = identify_languages(docs, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= 0.5))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return without_near_copies(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", select_quality),
    ("language", select_languages),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
