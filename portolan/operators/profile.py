"""Profiling: column types, value counts and inferred types of tables.

Each profile computes all columns in a single aggregate (one scan), then
unpivots the one-row result into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.casts import ISO_DATE, PLAIN_INTEGER, PLAIN_NUMBER


def _unpivot_struct(one_row: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row frame of ``<field>__<name>`` columns into one row per name."""
    rows = F.array(*[
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ])
    return one_row.select(F.inline(rows))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its type as read, all rows, and rows where it is not NULL (NaN and '' count as present)."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.col(f"`{n}`")).alias(f"non_null__{i}") for i, n in enumerate(names)]
    one = df.agg(*aggs)
    types = dict(df.dtypes)
    rows = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(types[n]).alias("data_type"),
                 F.col("rows").alias("rows"), F.col(f"non_null__{i}").alias("non_null"))
        for i, n in enumerate(names)
    ])
    return one.select(F.inline(rows))


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    """``(position, column_name, data_type)`` of a frame's schema, 1-based."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def infer_text_types(df: DataFrame, table_name: str) -> DataFrame:
    """Infer int, bigint, double, date or string for every text column from its values.

    Empty text counts as NULL.  A column is int when every value is an
    optionally signed run of digits within the int range, else bigint within
    64 bits, else double when every value is a plain decimal number, else date
    when every value is a valid ISO date, else string; a column without
    values is string.  One aggregate computes all tests for all columns.
    """
    names = df.columns
    aggs = []
    for i, n in enumerate(names):
        v = F.when(F.col(f"`{n}`") != "", F.col(f"`{n}`").cast("string"))
        is_int = v.rlike(PLAIN_INTEGER) & v.try_cast("int").isNotNull()
        is_big = v.rlike(PLAIN_INTEGER) & v.try_cast("bigint").isNotNull()
        is_num = v.rlike(PLAIN_NUMBER)
        is_date = v.rlike(ISO_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
        present = v.isNotNull()
        aggs += [
            F.count(v).alias(f"non_null__{i}"),
            F.coalesce(F.bool_and(F.when(present, is_int)), F.lit(False)).alias(f"int__{i}"),
            F.coalesce(F.bool_and(F.when(present, is_big)), F.lit(False)).alias(f"bigint__{i}"),
            F.coalesce(F.bool_and(F.when(present, is_num)), F.lit(False)).alias(f"double__{i}"),
            F.coalesce(F.bool_and(F.when(present, is_date)), F.lit(False)).alias(f"date__{i}"),
        ]
    one = df.agg(*aggs)
    cols = _unpivot_struct(one, names, ["non_null", "int", "bigint", "double", "date"])
    inferred = (
        F.when(F.col("non_null") == 0, "string")
        .when(F.col("int"), "int")
        .when(F.col("bigint"), "bigint")
        .when(F.col("double"), "double")
        .when(F.col("date"), "date")
        .otherwise("string")
    )
    return cols.select(F.lit(table_name).alias("table_name"), "column_name", inferred.alias("inferred_type"),
                       "non_null")


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values per column, NULL counted as one value when present.

    All columns are counted in one job: Spark expands each row once per
    column and deduplicates (column, value) pairs with a partial aggregate
    before the shuffle.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count_distinct(F.col(c)).alias(f"d__{i}"),
            F.max(F.col(c).isNull()).alias(f"has_null__{i}"),
        ]
    one = df.agg(*aggs)
    rows = _unpivot_struct(one, columns, ["d", "has_null"])
    return rows.select(
        "column_name",
        (F.col("d") + F.col("has_null").cast("bigint")).alias("distinct_values"),
        F.coalesce("has_null", F.lit(False)).alias("has_null"),
    )


_CASTS = {"int": "int", "bigint": "bigint", "double": "double", "date": "date", "string": "string"}


def cast_to_inferred(df: DataFrame, table_name: str = "table") -> DataFrame:
    """Cast every text column to the type ``infer_text_types`` finds for it.

    Inference is one aggregate job; its result is one row per column, so
    only those few rows reach the driver.  Values that fit the inferred type
    cast exactly (every value passed the type's test); empty text becomes
    NULL.
    """
    types = {r.column_name: r.inferred_type for r in infer_text_types(df, table_name).collect()}
    cols = []
    for name in df.columns:
        v = F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))
        kind = types[name]
        if kind == "date":
            cols.append(F.try_to_date(v, "yyyy-MM-dd").alias(name))
        elif kind == "string":
            cols.append(F.col(f"`{name}`").alias(name))
        else:
            cols.append(v.try_cast(_CASTS[kind]).alias(name))
    return df.select(*cols)
