"""Lazy access to staged inputs, lookups and warehouse tables of one landing.

``Tables`` wires the operators together once; every attribute is a lazy
DataFrame, so a job only plans (and Spark only reads) what it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from portolan.operators import current, labels, staging, warehouse
from portolan.sources.landing import Landing, file_manifest


class Tables:
    """Staged and derived tables over one landing."""

    def __init__(self, landing: Landing):
        self.landing = landing

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(Landing.from_folder(spark, folder))

    # inputs -----------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return file_manifest(self.landing.arrival_files)

    @cached_property
    def arrivals(self) -> DataFrame:
        """Staged arrival rows of the listed data files (28 conformed columns)."""
        return staging.stage_arrivals(self.landing.arrival_records, self.landing.arrival_files)

    @cached_property
    def arrivals_with_landing(self) -> DataFrame:
        """Staged arrival rows plus ``source_file`` and ``received_at``."""
        return staging.stage_arrivals(
            self.landing.arrival_records, self.landing.arrival_files, keep_landing=True
        )

    @cached_property
    def demographics(self) -> DataFrame:
        return staging.stage_demographics(self.landing.city_demographics)

    @cached_property
    def temperatures(self) -> DataFrame:
        return staging.stage_temperatures(self.landing.city_temperatures)

    @cached_property
    def current(self) -> DataFrame:
        """Newest version of each arrival record id."""
        return current.current_records(self.arrivals_with_landing)

    def current_with(self, *columns: str) -> DataFrame:
        """Newest version of each arrival record id: ``cicid`` and ``columns``; the scan reads no others."""
        return current.newest_versions(self.arrivals_with_landing, columns=list(columns))

    # code lists -------------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        """Entries of the newest code-list edition."""
        return labels.extract_labels(labels.newest_edition(self.landing.label_files))

    @cached_property
    def countries(self) -> DataFrame:
        return labels.countries(self.labels)

    @cached_property
    def states(self) -> DataFrame:
        return labels.states(self.labels)

    @cached_property
    def ports(self) -> DataFrame:
        return labels.ports(self.labels)

    @cached_property
    def visas(self) -> DataFrame:
        return labels.visas(self.labels)

    @cached_property
    def modes(self) -> DataFrame:
        return labels.modes(self.labels)

    # warehouse --------------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_immigrations(self.arrivals)

    @cached_property
    def immigrants(self) -> DataFrame:
        return warehouse.dim_immigrants(self.arrivals)

    @cached_property
    def airports(self) -> DataFrame:
        return warehouse.dim_airports(self.arrivals)

    @cached_property
    def populations(self) -> DataFrame:
        return warehouse.dim_populations(self.demographics)

    @cached_property
    def population_statistics(self) -> DataFrame:
        return warehouse.dim_population_statistics(self.demographics)

    @cached_property
    def temperature_places(self) -> DataFrame:
        return warehouse.dim_temperatures(self.temperatures)

    @cached_property
    def readings(self) -> DataFrame:
        """Temperature statistics: every reading, repeats and NULL measures kept."""
        return warehouse.dim_temperature_statistics(self.temperatures)
