"""Staging: type the raw inputs without dropping or merging rows.

Each stager is one projection, so Catalyst collapses it into the scan's
whole-stage-codegen span and prunes columns that later steps do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.casts import double_to_decimal, double_to_int, text_to_date, text_to_double, text_to_int
from portolan.model import (
    ARRIVAL_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    DEMOGRAPHIC_DOUBLE_COLUMNS,
    DEMOGRAPHIC_INT_COLUMNS,
    LANDING_COLUMNS,
)
from portolan.sources.landing import conform_raw_arrivals, file_manifest, records_of_files


def conform_arrival_types(raw: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Cast conformed raw arrival columns to their declared types.

    Integers truncate toward zero (NULL, NaN and out-of-range give NULL); the
    admission number rounds half away from zero to decimal(18,0); day numbers
    stay doubles; text is kept exactly as given.
    """
    cols = []
    for name, kind in ARRIVAL_COLUMNS:
        c = F.col(name)
        if kind == "int":
            c = double_to_int(c)
        elif kind.startswith("decimal"):
            c = double_to_decimal(c)
        cols.append(c.alias(name))
    if keep_landing:
        cols += [F.col(name) for name, _ in LANDING_COLUMNS]
    return raw.select(*cols)


def stage_arrivals(records: DataFrame, listing: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Union of every listed arrival data file, conformed to the 28 declared columns.

    Rows of files outside the listing's data files are left out; repeated rows
    stay.  With no files the result is empty with the same schema.
    """
    listed = records_of_files(records, file_manifest(listing))
    return conform_arrival_types(conform_raw_arrivals(listed), keep_landing=keep_landing)


def stage_landed_arrivals(records: DataFrame, keep_landing: bool = True) -> DataFrame:
    """Conform arrival records as they land, without consulting a file listing."""
    return conform_arrival_types(conform_raw_arrivals(records), keep_landing=keep_landing)


def stage_demographics(raw: DataFrame) -> DataFrame:
    """Type the demographics text.

    City and state are upper-cased with the full Unicode mapping; the five
    population counts parse as plain decimal numbers truncated to int; median
    age and household size parse as doubles.  Anything else becomes NULL.
    """
    cols = []
    for name in DEMOGRAPHIC_COLUMNS:
        c = F.col(name)
        if name in ("city", "state"):
            c = F.upper(c)
        elif name in DEMOGRAPHIC_INT_COLUMNS:
            c = text_to_int(c)
        elif name in DEMOGRAPHIC_DOUBLE_COLUMNS:
            c = text_to_double(c)
        cols.append(c.alias(name))
    return raw.select(*cols)


def stage_temperatures(raw: DataFrame) -> DataFrame:
    """Type the temperature text: dates, measures, upper-cased names, year and month."""
    dt = text_to_date(F.col("dt"))
    return raw.select(
        dt.alias("dt"),
        text_to_double("AverageTemperature").alias("AverageTemperature"),
        text_to_double("AverageTemperatureUncertainty").alias("AverageTemperatureUncertainty"),
        F.upper("City").alias("City"),
        F.upper("Country").alias("Country"),
        F.col("Latitude"),
        F.col("Longitude"),
        F.year(dt).alias("year"),
        F.month(dt).alias("month"),
    )


def fill_missing_counts(staged_demographics: DataFrame) -> DataFrame:
    """Opt-in variant: missing male, female, veteran and foreign-born counts become 0."""
    return staged_demographics.na.fill(
        0, subset=["male_population", "female_population", "number_of_veterans", "foreign_born"]
    )


def strict_demographics(raw: DataFrame) -> DataFrame:
    """Typed demographics that fail the job on any bad number or missing count.

    The error names the offending column.  Valid inputs give the same rows as
    ``stage_demographics``.
    """
    from portolan.functions.casts import strict_text_to_number

    cols = []
    for name in DEMOGRAPHIC_COLUMNS:
        c = F.col(name)
        if name in ("city", "state"):
            c = F.upper(c)
        elif name in DEMOGRAPHIC_INT_COLUMNS:
            c = strict_text_to_number(c, name, "int", required=True)
        elif name in DEMOGRAPHIC_DOUBLE_COLUMNS:
            c = strict_text_to_number(c, name, "double", required=False)
        cols.append(c.alias(name))
    return raw.select(*cols)
