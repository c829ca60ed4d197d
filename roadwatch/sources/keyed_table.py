"""A table with one row per key whose rows are replaced by newer ones.

Keys are spread over a fixed number of buckets by hash.  An update reads and
rewrites only the buckets of its own keys, into a fresh folder; a single small
file then names the new folder of each bucket.  Until that file is in place,
readers see the state before the update, and a stopped update leaves no trace
in the table.  Which row of a key wins depends on the rows alone, so updates
may come in any order and be repeated.

Replaced folders stay until they are cleaned up; one that is no longer named
by :meth:`KeyedTable.folders` can go once nobody reads it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.store_io import read_if_exists

_SWITCHES = "version bigint, bucket int, folder string"


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path`` with columns ``schema``: of each ``key`` the row with the greatest ``newest`` columns.

    ``buckets`` is fixed for the life of a table.  Choose it so that a bucket is
    a file of usual size when the table is fully grown: an update or a search for
    few keys then touches few of the files.  Assumes one writer at a time.
    """

    path: str
    schema: str
    key: str
    newest: Sequence[str]
    buckets: int = 64

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return [r.bucket for r in rows.select(self._bucket().alias("bucket")).distinct().collect()]

    def _winners(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != self.key]
        best = F.max_by(F.struct(*others), F.struct(*self.newest)).alias("best")
        return rows.groupBy(self.key).agg(best).select(self.key, "best.*").select(*rows.columns)

    def folders(self, spark: SparkSession) -> tuple[dict[int, str], int]:
        """The current folder of every bucket that has rows, and the number of the last update."""
        switches = read_if_exists(spark, f"{self.path}/switches", _SWITCHES)
        if switches is None:
            return {}, 0
        rows = switches.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("last")).collect()
        return {r.bucket: r.last.folder for r in rows}, max((r.last.version for r in rows), default=0)

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of all keys or of those in ``buckets``."""
        return self._read(spark, self.folders(spark)[0], buckets)

    def _read(self, spark: SparkSession, folders: dict[int, str], buckets: Iterable[int] | None) -> DataFrame:
        chosen = list(folders) if buckets is None else [b for b in buckets if b in folders]
        if not chosen:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/{folders[b]}/bucket={b}" for b in chosen])

    def around(self, rows: DataFrame) -> DataFrame:
        """The part of the table that can hold keys of ``rows``: whole buckets, and no others are read."""
        return self.read(rows.sparkSession, self._buckets_of(rows.select(self.key)))

    def replace(self, rows: DataFrame) -> None:
        """Bring ``rows`` in, where they are newer than what the table has."""
        spark, folder = rows.sparkSession, uuid.uuid4().hex
        rows = self._winners(rows).persist()
        touched = self._buckets_of(rows)
        if touched:
            folders, version = self.folders(spark)
            merged = self._winners(self._read(spark, folders, touched).unionByName(rows))
            (merged.withColumn("bucket", self._bucket()).repartition("bucket")
             .write.partitionBy("bucket").parquet(f"{self.path}/rows/{folder}"))
            switch = spark.createDataFrame([(version + 1, b, folder) for b in touched], _SWITCHES)
            switch.coalesce(1).write.mode("append").parquet(f"{self.path}/switches")
        rows.unpersist()
