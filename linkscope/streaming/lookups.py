"""Category lookups answered as the requests stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkscope.operators.outdated import lookup


def run_lookup_answers(requests: DataFrame, answer_table: DataFrame, output: str, checkpoint: str) -> None:
    """Join each streamed request with the static answers table and append the answers to Parquet files.

    The join is stateless, so the file sink's commit log alone makes every answer appear exactly once.
    """
    answered = lookup(requests, answer_table)
    query = (
        answered.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(output)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
