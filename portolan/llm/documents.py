"""Opening a corpus: tables of ``<folder>/<name>.parquet`` and columns that can't clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.session import new_work_dir
from portolan.sources.tables import written_once


def open_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text as stored; a null text counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into compressed files of the shared work folder; for large steps."""
    return written_once(df, new_work_dir(df.sparkSession, "step"))


def numbered(df: DataFrame, *columns: str | Column, as_read: bool = False) -> tuple[DataFrame, str]:
    """``columns`` of ``df`` (or all) with a number for each row, and the name of that column, which no other one has.

    Numbers follow the partitions of the input, which may differ from one job to the next.  So the rows are stored with
    their numbers, and every later step reads these.  With ``as_read``, ``df`` is a Parquet table as Spark opened it: its
    rows are numbered by file and place in the file, which never change, and nothing is stored.
    """
    name, taken = "row", {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    if as_read:
        at = df.metadataColumn("_metadata")
        # Each file starts at a place of its own, far from others; halved, so that adding a row's place never overflows.
        return df.select(*(columns or ["*"]), (F.shiftright(F.xxhash64(at["file_path"]), 1) + at["row_index"]).alias(name)), name
    return stored(df.select(*(columns or ["*"]), F.monotonically_increasing_id().alias(name))), name


def text_rows(df: DataFrame, name: str = "row") -> DataFrame:
    """``row``, ``doc_id`` and the whole ``text`` of rows with a number."""
    return df.select(F.col(name).alias("row"), F.col("doc_id"), whole_text().alias("text"))


def small_side(df: DataFrame, most: int = 500_000) -> DataFrame:
    """A computed ``df`` of few narrow columns for a join: sent to every executor if it has up to ``most`` rows, else shuffled."""
    return F.broadcast(df) if df.count() <= most else df
