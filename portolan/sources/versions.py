"""Stored tables whose partitions are replaced in one step.

Rows go to a folder of a new version, which no reader opens yet.  Then one small
file is added to the log ``published``; it says which partitions, of all tables
that were written, now come from the new version.  A run that stops before that
changes nothing, and readers see either all of a replacement or nothing of it.
Files of other partitions are never touched; replaced ones stay on disk for
readers that opened them earlier.

One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portolan.session import few_writers
from portolan.sources.tables import read_table_or_none

_LOG = "version string, partition string"


class VersionedTables:
    """Tables below ``root``, all partitioned by the columns ``by``; ``schemas`` names their columns, those of ``by`` included."""

    def __init__(self, spark: SparkSession, root: str, by: list[str], schemas: dict[str, StructType]):
        self.spark, self.root, self.by, self.schemas = spark, root.rstrip("/"), by, schemas

    def _partition(self) -> Column:
        """Text that names the partition of a row; null is a value of its own."""
        return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in self.by])

    def _current(self) -> dict[str, str]:
        """Version of each partition: as many entries as there are partitions."""
        log = read_table_or_none(self.spark, f"{self.root}/published")
        return {} if log is None else {r.partition: r.version for r in log.groupBy("partition").agg(F.max("version").alias("version")).collect()}

    def replace(self, frames: dict[str, DataFrame], partitions: list[tuple] | None = None, arranged: bool = False) -> None:
        """Replace ``partitions`` of the tables in ``frames``, all in one step.

        Frames hold rows of these partitions only; one without rows leaves its partition empty.  Without ``partitions``,
        those that the frames hold are replaced.  All tables have to be given, since they share their versions.
        Rows of given ``partitions`` that are ``arranged``, those of a partition lying in few tasks, are written without a shuffle.
        """
        if set(frames) != set(self.schemas):
            raise ValueError(f"rows are needed for all of {sorted(self.schemas)}")
        version = f"{1 + max((int(v.split('-')[0]) for v in self._current().values()), default=0):012d}-{uuid.uuid4().hex[:8]}"
        frames = {name: rows.select(*self.schemas[name].names) for name, rows in frames.items()}

        def write(name: str) -> None:
            rows = frames[name]
            if partitions is None:
                # Many partitions: each task writes neighbouring ones, and a very large one is split by its rows' hashes.
                rows = rows.repartitionByRange(*self.by, F.xxhash64(*rows.columns))
            elif not arranged:
                rows = rows.hint("rebalance", *self.by)
            rows.write.partitionBy(*self.by).parquet(f"{self.root}/{name}/version={version}")

        with few_writers(self.spark) if partitions is None else nullcontext(), ThreadPoolExecutor(max_workers=len(frames)) as pool:
            list(pool.map(write, frames))
        if partitions is None:
            held = [rows.select(*self.by).distinct() for rows in frames.values()]
        else:
            types = StructType([next(iter(self.schemas.values()))[c] for c in self.by])
            held = [self.spark.createDataFrame(partitions, types)]
        found = held[0]
        for more in held[1:]:
            found = found.unionByName(more)
        log = found.select(F.lit(version).alias("version"), self._partition().alias("partition")).distinct()
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def _files(self, name: str) -> DataFrame:
        return self.spark.read.schema(StructType(self.schemas[name].fields).add("version", "string")).parquet(f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """The table as last published; only files of current partitions are read.  Nothing published: no rows."""
        current = self._current()
        if not current:
            return self.spark.createDataFrame([], self.schemas[name])
        at = F.concat_ws("/", "version", self._partition())
        return self._files(name).where(at.isin([f"{version}/{partition}" for partition, version in current.items()])).select(*self.schemas[name].names)
