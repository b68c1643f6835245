"""Quality checks on a stored warehouse.

Checks return rows instead of printing, so a build can store, compare and
fail on them.  Missing tables are reported as failures, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.model import IMMIGRATIONS, TableSpec
from portolan.sources import tables as store


def non_empty(spark: SparkSession, root: str, specs: tuple[TableSpec, ...]) -> DataFrame:
    """``table_name, row_count, passed``: a table passes when it holds at least one row."""
    counts = store.row_counts(spark, {s.name: store.table_path(root, s.name) for s in specs})
    return counts.select("table_name", "row_count", (F.col("row_count") > 0).alias("passed"))


def stored_schema(spark: SparkSession, root: str, spec: TableSpec) -> list[tuple[str, str]]:
    """``(column, type)`` of a stored table read without an imposed schema; empty when missing."""
    df = store.read_table_or_none(spark, store.table_path(root, spec.name))
    if df is None:
        return []
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def schema_rows(spark: SparkSession, root: str, specs: tuple[TableSpec, ...]) -> list[tuple]:
    """``(table, column, expected_type, stored_type, passed)`` over the union of model and stored columns.

    Column order and nullability are ignored; a partition column counts
    wherever it is stored.  Only schema metadata is read.
    """
    out = []
    for spec in specs:
        expected = dict(spec.columns)
        stored = dict(stored_schema(spark, root, spec))
        for name in list(expected) + [n for n in stored if n not in expected]:
            e, s = expected.get(name), stored.get(name)
            out.append((spec.name, name, e, s, e is not None and e == s))
    return out


SCHEMA_CHECK_SCHEMA = (
    "table_name string, column_name string, expected_type string, stored_type string, passed boolean"
)


def schema_check(spark: SparkSession, root: str, specs: tuple[TableSpec, ...]) -> DataFrame:
    return spark.createDataFrame(schema_rows(spark, root, specs), SCHEMA_CHECK_SCHEMA)


def month_coverage(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """``table_name, months, passed``: distinct non-null months of the stored fact (NULL never counts)."""
    fact = store.read_table_or_none(spark, store.table_path(root, IMMIGRATIONS.name), IMMIGRATIONS)
    if fact is None:
        return spark.createDataFrame([(IMMIGRATIONS.name, 0, False)], "table_name string, months bigint, "
                                                                     "passed boolean")
    return fact.agg(F.count_distinct("month").alias("months")).select(
        F.lit(IMMIGRATIONS.name).alias("table_name"), "months", (F.col("months") >= months).alias("passed")
    )


QUALITY_REPORT_SCHEMA = "table_name string, check_name string, observed bigint, expected bigint, passed boolean"


def quality_report(spark: SparkSession, root: str, specs: tuple[TableSpec, ...], months: int = 12) -> DataFrame:
    """One row per check and table: non_empty, schema and month_coverage."""
    ne = non_empty(spark, root, specs).select(
        "table_name", F.lit("non_empty").alias("check_name"), F.col("row_count").alias("observed"),
        F.lit(1).cast("bigint").alias("expected"), "passed",
    )
    mismatches: dict[str, int] = {s.name: 0 for s in specs}
    for table, _, _, _, ok in schema_rows(spark, root, specs):
        mismatches[table] += 0 if ok else 1
    sc = spark.createDataFrame(
        [(t, "schema", n, 0, n == 0) for t, n in mismatches.items()], QUALITY_REPORT_SCHEMA
    )
    mc = month_coverage(spark, root, months).select(
        "table_name", F.lit("month_coverage").alias("check_name"), F.col("months").alias("observed"),
        F.lit(months).cast("bigint").alias("expected"), "passed",
    )
    return ne.unionByName(sc).unionByName(mc)


class QualityCheckFailed(RuntimeError):
    """Raised when a build's quality report holds a failed check."""
