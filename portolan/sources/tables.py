"""Parquet table sinks and readers for the stored warehouse.

Writers replace whole tables, or only the partitions a frame holds.  A table
that is rewritten from data read out of itself is first materialised with
``checkpoint()`` (stored under ``spark.checkpoint.dir``), which cuts the
lineage back to the files about to be replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from portolan.model import TableSpec
from portolan.session import checkpoint_root, shuffles_removed


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Replace the table at ``path``.

    Partitioned writes first ``rebalance`` on the partition columns: rows of a
    key land in few files, and adaptive execution splits a key that holds a
    large share of the rows instead of sending it all to one task.
    """
    cols = list(partition_by)
    writer_df = df.hint("rebalance", *cols) if cols else df
    writer = writer_df.write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; every other partition keeps its files."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, values: dict[str, int]) -> None:
    """Overwrite the one partition with these ``values`` by the rows of ``df``; without rows it ends up empty."""
    folder = "/".join([path.rstrip("/"), *(f"{name}={value}" for name, value in values.items())])
    df.drop(*values).hint("rebalance").write.mode("overwrite").parquet(folder)


def append_rows(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a frame over the result."""
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.checkpoint(eager=True)


def written_once(df: DataFrame, path: str) -> DataFrame:
    """Compute ``df`` once into compressed columnar files of the new folder ``path`` and return a frame over them; for large steps."""
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_sized_tasks(df: DataFrame, rows: int, per_task: int = 20_000) -> DataFrame:
    """``df``, known to have about ``rows`` rows, in tasks of at least ``per_task``; large tables stay as they are.

    Iterative jobs shrink from round to round, and the shuffle files of hundreds of nearly empty tasks would outweigh their rows.
    """
    return df.coalesce(rows // per_task + 1)


def read_table(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Open a stored table, discovering partitions.

    With ``spec`` the declared schema is imposed, so a partition value such as
    '060' keeps its text type; without it, types come from the files.
    """
    reader = spark.read.option("basePath", path)
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(path)


def read_table_or_none(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame | None:
    """``read_table``, or None when the path is missing or holds no readable files."""
    try:
        df = read_table(spark, path, spec)
        _ = df.schema  # file discovery happens here
        return df
    except AnalysisException:
        return None


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``table_name, row_count`` for stored tables, in one job over all of them.

    A missing path counts as 0 rows.
    """
    parts = []
    for name, path in tables.items():
        df = read_table_or_none(spark, path)
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "table_name string, row_count bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
