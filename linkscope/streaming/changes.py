"""Streaming jobs over the change feed, read in arrival order.

Exactly-once comes from Spark's checkpoints: the file sink logs committed files per micro-batch, and a foreachBatch
sink that replays an epoch writes the same rows again, which readers collapse. Results therefore do not depend on
batch sizes or restarts.

Every change id seen stays in the state, so a copy is recognised however late it comes and in whatever order files are
read. That state grows with the feed; `linkscope.session` keeps it in RocksDB, on disk, rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope.operators.changes import (
    HOUR_MICROS,
    PAGE_COLUMNS,
    apply_last_changes,
    delay_micros,
    last_change_struct,
    micros_floor,
)
from linkscope.sources.store import TableStore

#: Bytes of files that a micro-batch reads; each batch has a fixed cost, however small its files are.
BATCH_BYTES = 256 << 20


def read_feed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The files of a feed as a stream, in micro-batches of BATCH_BYTES or, if given, of `files_per_batch` files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each change once, however late its copies come and in whatever order files are read; the ids stay in the state."""
    return stream.dropDuplicates(["change_id"])


def _run(writer, output: str | None = None) -> None:
    query = writer.trigger(availableNow=True).start(output) if output else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_dedup(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Pass each change on exactly once into Parquet files at `output`."""
    writer = deduplicated(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"), output)


def _epoch_sink(output: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(output)

    return write


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Final rows of an update-mode log: per key, the row of the newest epoch (replayed epochs are identical)."""
    values = [c for c in updates.columns if c not in keys and c != "epoch"]
    best = F.max(F.struct("epoch", *values)).alias("best")
    return updates.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in values])


def _write_once(rows: DataFrame, folder: str) -> None:
    """Write an epoch's rows unless an earlier attempt at the same epoch finished."""
    spark = rows.sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        rows.write.mode("append").parquet(folder)


def _closing_sink(output: str, closed: str, late_after_micros: int):
    """Append each epoch's updated counts to `output`, then the closed hours that it settles to `closed`.

    An hour closes once the latest counted arrival, minus the lateness limit, passes its end. Files may be read out of
    arrival order, so a change can still reach a closed hour: its new count is then appended as a correction, and an
    hour's newest epoch holds. `<closed>_horizon` keeps one small row per epoch, the latest arrival, so that a batch
    reads only the logged counts of hours that it closes.
    """
    keys = ["window_start", "change_kind"]
    limit = F.expr(f"INTERVAL {late_after_micros} MICROSECONDS") + F.expr("INTERVAL 1 HOUR")
    horizon = f"{closed}_horizon"

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        _write_once(batch.withColumn("epoch", F.lit(epoch).cast("long")), f"{output}/part={epoch}")
        updated = spark.read.parquet(f"{output}/part={epoch}")
        latest = updated.agg(F.max("last_arrival").alias("last_arrival"))
        _write_once(latest, f"{horizon}/epoch={epoch}")
        edges = spark.read.schema("last_arrival timestamp, epoch long").parquet(horizon).where(F.col("epoch") <= epoch).agg(
            F.max(F.when(F.col("epoch") < epoch, F.col("last_arrival"))).alias("before"),
            F.max("last_arrival").alias("now"),
        ).select((F.col("before") - limit).alias("before"), (F.col("now") - limit).alias("now")).first()
        start, before, now = F.col("window_start"), F.lit(edges["before"]), F.lit(edges["now"])
        was_closed = F.coalesce(start <= before, F.lit(False))
        log = spark.read.parquet(output).drop("part").where((F.col("epoch") <= epoch) & (start <= now))
        newly = latest_per_key(log if edges["before"] is None else log.where(start > before), keys)
        settled = newly.select(*keys, "changes").unionByName(updated.where(was_closed).select(*keys, "changes"))
        _write_once(settled, f"{closed}/closed_epoch={epoch}")

    return write


def run_hourly_counts(
    stream: DataFrame, output: str, checkpoint: str, late_after_micros: int = HOUR_MICROS, closed: str | None = None
) -> None:
    """Count changes per event hour and kind.

    The state holds one row per (hour, kind). Every epoch's updated counts are appended to `output`; with `closed`,
    each hour is also appended there once it closes, and again if a change still reaches it.
    """
    counted = deduplicated(stream).where(delay_micros() <= late_after_micros)
    counts = counted.groupBy(micros_floor("event_time", HOUR_MICROS).alias("window_start"), "change_kind").agg(
        F.count(F.lit(1)).alias("changes"), F.max("arrival_time").alias("last_arrival")
    )
    sink = _closing_sink(output, closed, late_after_micros) if closed else _epoch_sink(output)
    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    _run(writer.option("checkpointLocation", checkpoint))


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final counts per (window_start, change_kind) after everything streamed so far."""
    return latest_per_key(spark.read.parquet(output).drop("part"), ["window_start", "change_kind"]).drop("last_arrival")


def read_closed_hours(spark: SparkSession, closed: str) -> DataFrame:
    """Closed hours with their newest counts, one row per (window_start, change_kind)."""
    rows = spark.read.parquet(closed).withColumnRenamed("closed_epoch", "epoch")
    return latest_per_key(rows, ["window_start", "change_kind"])


def run_page_upsert(stream: DataFrame, log: str, checkpoint: str) -> None:
    """Upsert the change feed into the page table, merge-on-read.

    The stream's state is each page's last change by event time (max over event time and change id, so copies and
    late arrivals need no special care). Each micro-batch appends the pages whose last change moved to the table's
    delta log at `log`, tagged with its epoch: a batch costs its own size, not the table's. `upserted_pages` reads
    the table as base rows merged with each page's newest log row; `compact_pages` publishes that merge.
    """
    last = stream.groupBy("page_id").agg(F.max(last_change_struct()).alias("last"))
    writer = last.writeStream.outputMode("update").foreachBatch(_epoch_sink(log))
    _run(writer.option("checkpointLocation", checkpoint))


def upserted_pages(spark: SparkSession, base: DataFrame, log: str) -> DataFrame:
    """The page table after every change logged so far: base rows merged with each page's last change."""
    try:
        updates = spark.read.parquet(log)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return base.select(*PAGE_COLUMNS)
        raise
    return apply_last_changes(base, latest_per_key(updates, ["page_id"]))


def compact_pages(spark: SparkSession, base: DataFrame, log: str, store: TableStore, table: str = "page") -> DataFrame:
    """Publish the merged page table as a new generation of `table` and return it."""
    return store.overwrite(table, upserted_pages(spark, base, log))
