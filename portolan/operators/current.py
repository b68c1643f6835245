"""Current records: the newest version of each arrival record id.

Records are restated by correction files that land later.  The survivor of a
record id has the greatest ``received_at``, then the greatest
``source_file``; remaining ties are identical rows.  The choice is a
``max_by`` aggregate, which combines partially before the shuffle, so a
record id with many versions never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
    "i94bir", "i94visa", "matflag", "gender", "insnum", "airline", "admnum", "fltno", "visatype", "dtaddto",
    "source_file", "received_at",
]


def newest_versions(rows: DataFrame, key: str = "cicid", columns: list[str] | None = None, bucket: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null ``key``: the version with the greatest (received_at, source_file).

    ``bucket`` names columns that follow from ``key``.  They are kept, and rows dealt out by them and ``key`` are not shuffled again.
    """
    columns = columns or [c for c in CURRENT_COLUMNS if c in rows.columns]
    others = [c for c in columns if c != key]
    order = F.struct("received_at", "source_file")
    picked = (
        rows.where(F.col(key).isNotNull())
        .groupBy(*bucket, key)
        .agg(F.max_by(F.struct(*others), order).alias("_row"))
    )
    return picked.select(*bucket, key, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_records(staged_with_landing: DataFrame) -> DataFrame:
    """Current arrival records from conformed rows that keep ``source_file`` and ``received_at``."""
    return newest_versions(staged_with_landing.select(*CURRENT_COLUMNS))


def merge_current(stored: DataFrame | None, incoming: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Merge incoming conformed rows into a stored current-records table.

    The result is the same whatever the order or batching of merges, and
    merging the same rows twice changes nothing, because the survivor rule is
    a total order on (received_at, source_file) over identical-on-ties rows.

    With ``bucket``, which has to follow from the record id, the result has a
    column of that name, and each task holds neighbouring buckets or a part of
    one, ready to be stored.  Rows are shuffled once for both, so stored and
    incoming rows should each have few versions of a record id.
    """
    rows = incoming.select(*CURRENT_COLUMNS)
    if stored is not None:
        rows = stored.select(*CURRENT_COLUMNS).unionByName(rows)
    if bucket is None:
        return newest_versions(rows)
    return newest_versions(rows.withColumn("bucket", bucket).repartitionByRange("bucket", "cicid"), bucket=("bucket",))
