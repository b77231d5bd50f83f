"""A versioned table store on shared storage, built only from Spark's own readers and writers.

Every write lands in a fresh generation folder that nobody reads yet. Publishing writes one small JSON marker, in a
folder of its own, that names the folders of all tables written together; readers take, per table, the newest published marker. So a
reader sees the old or the new set of tables, never a mix; a failed or stopped run leaves the previous tables
readable and can simply run again. Nothing is deleted unless asked for, and then only what the same store object wrote.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
    ]
)


def new_generation() -> str:
    """A sortable, unique generation id: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables under `root`: data in `root/data/<generation>/<name>`, markers in `root/published/<generation>`.

    No two writes share an output folder, so concurrent jobs publishing into the same store never meet in one
    folder's temporary files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @property
    def _markers(self) -> str:
        return f"{self.root}/published"

    def write(
        self, name: str, df: DataFrame, generation: str, cluster_by: list[str] | None = None,
        unpack: Callable[[DataFrame], DataFrame] | None = None,
    ) -> str:
        """Write `df` into a generation folder without publishing it.

        `cluster_by` range-partitions and sorts the rows on those columns, so Parquet min/max statistics let a filter
        on the leading column skip the files and row groups whose ranges cannot hold it. Finding the ranges reads the
        rows once more, so they are written unsorted first rather than computed twice; that copy is removed again.

        With `unpack`, `df` has few rows with arrays, which are moved and sorted as they are, without a copy; `unpack`
        then turns them into the rows to store and must keep their order.
        """
        path = f"{self.root}/data/{generation}/{name}"
        if not cluster_by:
            df.write.mode("errorifexists").parquet(path, compression="zstd")
            self._written.add(path)
            return path
        if unpack:
            unpack(df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)).write.mode("errorifexists").parquet(path, compression="zstd")
            self._written.add(path)
            return path
        unsorted = self.write(f"{name}-unsorted", df, generation)
        rows = self.spark.read.schema(df.schema).parquet(unsorted)
        rows.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by).write.mode("errorifexists").parquet(path, compression="zstd")
        self.remove(unsorted)
        self._written.add(path)
        return path

    def publish(self, generation: str, paths: dict[str, str]) -> None:
        """Make the written tables visible together: one marker file names all of them."""
        rows = [(generation, name, path) for name, path in sorted(paths.items())]
        marker = self.spark.createDataFrame(rows, _MARKER_SCHEMA).coalesce(1)
        marker.write.mode("errorifexists").json(f"{self._markers}/{generation}")
        self._written.add(f"{self._markers}/{generation}")

    def remove(self, path: str) -> None:
        """Delete a table or marker that this object wrote; anything else is refused."""
        if path not in self._written:
            raise ValueError(f"{path} was not written by this store object")
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written.remove(path)

    def retire(self, generation: str, replaced_by: str) -> None:
        """Delete the tables of a generation that this object published, once a newer one holds all of them.

        The marker goes first, so whoever looks up the tables from then on finds the newer set, which is complete.
        """
        markers = self.spark.read.schema(_MARKER_SCHEMA).json(f"{self._markers}/*").where(F.col("generation").isin(generation, replaced_by))
        tables = {(row["generation"], row["table_name"]): row["path"] for row in markers.collect()}
        old = {name: path for (owner, name), path in tables.items() if owner == generation}
        if missing := [name for name in old if (replaced_by, name) not in tables or replaced_by <= generation]:
            raise ValueError(f"generation {replaced_by} does not replace {missing}")
        self.remove(f"{self._markers}/{generation}")
        for path in old.values():
            self.remove(path)

    def save(self, tables: dict[str, DataFrame], cluster_by: dict[str, list[str]] | None = None) -> dict[str, str]:
        """Write all `tables` as one generation, then publish them at once. Returns the written paths."""
        generation = new_generation()
        cluster_by = cluster_by or {}
        paths = {name: self.write(name, df, generation, cluster_by.get(name)) for name, df in tables.items()}
        self.publish(generation, paths)
        return paths

    def overwrite(self, name: str, df: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
        """Replace table `name` with `df` and return the content this call wrote, read back.

        Reading the written generation rather than the newest one keeps the result right even when another
        writer publishes the same table meanwhile.
        """
        paths = self.save({name: df}, {name: cluster_by} if cluster_by else None)
        return self.spark.read.parquet(paths[name])

    def current_path(self, name: str) -> str | None:
        try:
            markers = self.spark.read.schema(_MARKER_SCHEMA).json(f"{self._markers}/*")
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
                return None
            raise
        row = (
            markers.where(F.col("table_name") == name)
            .orderBy(F.col("generation").desc())
            .select("path")
            .limit(1)
            .collect()
        )
        return row[0]["path"] if row else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"no published table {name} under {self.root}")
        return self.spark.read.parquet(path)

    def snapshot(self, *names: str) -> list[DataFrame]:
        """The named tables as they stood at one moment.

        All paths come from one look at the markers, so a generation published meanwhile is seen for every table or none.
        """
        markers = self.spark.read.schema(_MARKER_SCHEMA).json(f"{self._markers}/*").where(F.col("table_name").isin(*names))
        paths = dict(markers.groupBy("table_name").agg(F.max_by("path", "generation")).collect())
        if missing := [name for name in names if name not in paths]:
            raise LookupError(f"no published tables {missing} under {self.root}")
        return [self.spark.read.parquet(paths[name]) for name in names]

    def names(self) -> list[str]:
        try:
            markers = self.spark.read.schema(_MARKER_SCHEMA).json(f"{self._markers}/*")
        except Exception:
            return []
        return sorted(r["table_name"] for r in markers.select("table_name").distinct().collect())
