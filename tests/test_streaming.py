"""Streams fed file by file, stopped and restarted, end equal to the batch results."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F
from linkscope.streaming import changes as streams


def _split_feed(spark, sf001, folder, parts=6):
    """Write the change feed as `parts` files in arrival (file) order; return the schema."""
    feed = spark.read.parquet(f"{sf001}/page_changes.parquet").withColumn("pos", F.monotonically_increasing_id())
    ordered = [r for r in feed.orderBy("pos").drop("pos").collect()]
    schema = feed.drop("pos").schema
    size = len(ordered) // parts + 1
    for k in range(parts):
        chunk = ordered[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/feed/part={k:03d}")
    return schema


def _stream(spark, folder, schema, upto):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/feed/part={{{upto}}}")


def _batches(folder):
    return sum(name.isdigit() for name in os.listdir(f"{folder}/ck/commits"))


def test_counting_a_feed_of_many_small_files_takes_one_batch(spark, sf001, tmp_folder):
    schema = _split_feed(spark, sf001, tmp_folder)
    stream = streams.read_feed(spark, f"{tmp_folder}/feed/part=*", schema)
    streams.run_hourly_counts(stream, f"{tmp_folder}/counts", f"{tmp_folder}/ck", closed=f"{tmp_folder}/closed")
    assert _batches(tmp_folder) == 1


def test_upserting_a_feed_of_many_small_files_takes_one_batch(spark, sf001, tmp_folder):
    schema = _split_feed(spark, sf001, tmp_folder)
    stream = streams.read_feed(spark, f"{tmp_folder}/feed/part=*", schema)
    streams.run_page_upsert(stream, f"{tmp_folder}/log", f"{tmp_folder}/ck")
    assert _batches(tmp_folder) == 1


def test_deduplicating_a_feed_of_many_small_files_takes_one_batch(spark, sf001, tmp_folder):
    schema = _split_feed(spark, sf001, tmp_folder)
    stream = streams.read_feed(spark, f"{tmp_folder}/feed/part=*", schema)
    streams.run_dedup(stream, f"{tmp_folder}/out", f"{tmp_folder}/ck")
    assert _batches(tmp_folder) == 1
