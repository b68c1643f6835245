"""Readers for raw landing files: folder listings, CSV text, code-list text and SAS datasets.

Each reader returns the same shape as the matching landing table of
``portolan.sources.landing``, so every job runs unchanged on raw files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.model import RAW_ARRIVAL_COLUMNS, ddl

def list_landing_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``path, size_bytes, modified_at`` of every file below ``root``, at any depth.

    Uses the binary-file source with only path, length and time selected, so
    file contents are never read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(root).select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def _snake(name: str) -> str:
    return re.sub(r"[\s\-]+", "_", name.strip()).lower()


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """City demographics from ``;``-separated CSV with a header; all columns text, names snake-cased."""
    df = spark.read.csv(path, sep=";", header=True, inferSchema=False,
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return df.toDF(*[_snake(c) for c in df.columns])


def read_temperatures_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """City temperatures from every CSV file matching ``pattern``; all columns text."""
    return spark.read.csv(pattern, header=True, inferSchema=False,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_label_texts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Code-list text files as ``path, modified_at, content`` (one row per file, whole text)."""
    df = spark.read.text(paths, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as ordered lines: ``file, line_no, line`` (1-based; CRLF or LF line ends).

    Each file is read whole by one task and split there, so line numbers are
    exact however large the folder; files are read in parallel.
    """
    whole = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), "value")
    return whole.select("file", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).alias("line_no"), "line")


SAS_SCHEMA = ddl(RAW_ARRIVAL_COLUMNS + [("source_file", "string"), ("received_at", "timestamp")])


def _sas_source():
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class _FilePartition(InputPartition):
        def __init__(self, path: str):
            super().__init__(path)
            self.path = path

    class SasReader(DataSourceReader):
        def __init__(self, options):
            self.paths = [p for p in options.get("paths", "").split("\n") if p]
            self.chunk = int(options.get("chunk_rows", "100000"))

        def partitions(self):
            return [_FilePartition(p) for p in self.paths]

        def read(self, partition):
            # Runs in a Python worker on an executor: one task decodes one file in chunks.
            import datetime
            import os

            import pandas as pd
            import pyarrow as pa

            local = partition.path.removeprefix("file:")
            received = datetime.datetime.fromtimestamp(os.path.getmtime(local), datetime.UTC).replace(tzinfo=None)
            names = [n for n, _ in RAW_ARRIVAL_COLUMNS]
            kinds = dict(RAW_ARRIVAL_COLUMNS)
            for chunk in pd.read_sas(local, format="sas7bdat", chunksize=self.chunk, encoding="latin-1"):
                chunk.columns = [c.lower() for c in chunk.columns]
                arrays = []
                for n in names:
                    if n not in chunk.columns:
                        arrays.append(pa.nulls(len(chunk), pa.string() if kinds[n] == "string" else pa.float64()))
                    elif kinds[n] == "string":
                        col = chunk[n].astype("object").where(chunk[n].notna(), None)
                        arrays.append(pa.array([None if v is None or str(v).strip() == "" else str(v)
                                                for v in col], pa.string()))
                    else:
                        arrays.append(pa.array(pd.to_numeric(chunk[n], errors="coerce"), pa.float64(),
                                               from_pandas=True))
                arrays.append(pa.array([partition.path] * len(chunk), pa.string()))
                arrays.append(pa.array([received] * len(chunk), pa.timestamp("us")))
                yield pa.RecordBatch.from_arrays(arrays, names=names + ["source_file", "received_at"])

    class SasDataSource(DataSource):
        @classmethod
        def name(cls):
            return "sas7bdat"

        def schema(self):
            return SAS_SCHEMA

        def reader(self, schema):
            return SasReader(self.options)

    return SasDataSource


def read_sas_files(spark: SparkSession, paths: list[str], chunk_rows: int = 100_000) -> DataFrame:
    """Arrival records from SAS7BDAT files: one partition per file, decoded on the executors.

    The result has the raw arrival layout plus ``source_file`` and
    ``received_at`` (the file's modification time).  Blank text and NaN
    become NULL.  Executors must be able to open the paths.
    """
    spark.dataSource.register(_sas_source())
    return (
        spark.read.format("sas7bdat")
        .option("paths", "\n".join(paths))
        .option("chunk_rows", str(chunk_rows))
        .load()
    )
