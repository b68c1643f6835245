"""The raw inputs of a warehouse build, as landed tables.

A landing folder holds five tables, each stored as ``<folder>/<name>.parquet``:

* ``arrival_records``   - rows of the monthly arrival files, each naming its
  ``source_file`` and the time it was ``received_at``;
* ``arrival_files``     - a listing of the landing folder (path, size, time);
* ``city_demographics`` - the demographics CSV as text columns;
* ``city_temperatures`` - the temperature CSV files as text columns;
* ``label_files``       - code-list text files (path, modified_at, content).

``portolan.sources.files`` reads the same shapes from raw CSV, text and SAS
files, so every job runs unchanged on either kind of landing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.model import DRIFT_COLUMNS, LANDING_COLUMNS, RAW_ARRIVAL_COLUMNS

# Suffix of an arrival data file; partial uploads (.sas7bdat.tmp), notes and
# markers never match it.
DATA_FILE_SUFFIX = ".sas7bdat"


LANDING_TABLES = ("arrival_records", "arrival_files", "city_demographics", "city_temperatures", "label_files")


class Landing:
    """Handles to the five raw input tables, opened only when a job first uses them.

    ``from_folder`` reads ``<folder>/<name>.parquet``; ``from_frames`` takes
    frames built by other readers (for example those of
    ``portolan.sources.files``).  A job that needs only some inputs never
    touches the others, so they may be absent.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        unknown = set(loaders) - set(LANDING_TABLES)
        if unknown:
            raise ValueError(f"unknown landing tables: {sorted(unknown)}")
        self._loaders = loaders
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        root = folder.rstrip("/")

        def loader(name: str) -> Callable[[], DataFrame]:
            return lambda: spark.read.parquet(f"{root}/{name}.parquet")

        return cls({name: loader(name) for name in LANDING_TABLES})

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Landing":
        return cls({name: (lambda df=df: df) for name, df in frames.items()})

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._loaders:
                raise ValueError(f"this landing has no {name} table")
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    @property
    def arrival_records(self) -> DataFrame:
        return self._get("arrival_records")

    @property
    def arrival_files(self) -> DataFrame:
        return self._get("arrival_files")

    @property
    def city_demographics(self) -> DataFrame:
        return self._get("city_demographics")

    @property
    def city_temperatures(self) -> DataFrame:
        return self._get("city_temperatures")

    @property
    def label_files(self) -> DataFrame:
        return self._get("label_files")


def is_data_file(path: Column) -> Column:
    """True for arrival data files: the exact, case-sensitive suffix .sas7bdat."""
    return path.endswith(DATA_FILE_SUFFIX)


def file_manifest(listing: DataFrame) -> DataFrame:
    """Arrival data files of a folder listing, at any depth: ``path, size_bytes``."""
    return listing.where(is_data_file(F.col("path"))).select("path", "size_bytes")


def records_of_files(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Arrival records whose landing file is listed in ``manifest``.

    A left-semi join on the file path.  The manifest has one row per file, so
    adaptive execution broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    paths = manifest.select(F.col("path").alias("source_file"))
    return records.join(paths, "source_file", "left_semi")


def conform_raw_arrivals(records: DataFrame) -> DataFrame:
    """Bring arrival records to the declared raw layout by column name.

    Columns are matched by name, never by position, so files with extra
    columns conform like the others.  A drift column that a source lacks is
    added as NULL; a declared source column that is missing is an error.
    """
    present = set(records.columns)
    required = [name for name, _ in RAW_ARRIVAL_COLUMNS if name not in DRIFT_COLUMNS]
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"arrival records lack declared columns: {missing}")
    cols = [
        (F.col(name) if name in present else F.lit(None)).cast(kind).alias(name)
        for name, kind in RAW_ARRIVAL_COLUMNS
    ]
    cols += [
        (F.col(name) if name in present else F.lit(None)).cast(kind).alias(name)
        for name, kind in LANDING_COLUMNS
    ]
    return records.select(*cols)

