"""Declared schemas of the raw inputs and of the warehouse tables.

Each warehouse table is declared once here (columns, types, partitioning);
builders, writers, readers and the schema check all use these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType, _parse_datatype_string

# The 28 columns of a monthly arrival file with their conformed types, in the
# order of the source layout.
ARRIVAL_COLUMNS = [
    ("cicid", "int"),
    ("i94yr", "int"),
    ("i94mon", "int"),
    ("i94cit", "int"),
    ("i94res", "int"),
    ("i94port", "string"),
    ("arrdate", "double"),
    ("i94mode", "int"),
    ("i94addr", "string"),
    ("depdate", "double"),
    ("i94bir", "int"),
    ("i94visa", "int"),
    ("count", "int"),
    ("dtadfile", "string"),
    ("visapost", "string"),
    ("occup", "string"),
    ("entdepa", "string"),
    ("entdepd", "string"),
    ("entdepu", "string"),
    ("matflag", "string"),
    ("biryear", "int"),
    ("dtaddto", "string"),
    ("gender", "string"),
    ("insnum", "string"),
    ("airline", "string"),
    ("admnum", "decimal(18,0)"),
    ("fltno", "string"),
    ("visatype", "string"),
]

# Extra columns that some monthly files carry; they are dropped on staging.
DRIFT_COLUMNS = ["validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa", "delete_recdup"]

# Landing metadata carried next to each arrival record.
LANDING_COLUMNS = [("source_file", "string"), ("received_at", "timestamp")]

# Raw types as the source format stores them: numbers are doubles.
RAW_ARRIVAL_COLUMNS = [
    (name, "string" if kind == "string" else "double") for name, kind in ARRIVAL_COLUMNS
] + [(name, "double") for name in DRIFT_COLUMNS]

DEMOGRAPHIC_COLUMNS = [
    "city", "state", "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count",
]
DEMOGRAPHIC_INT_COLUMNS = [
    "male_population", "female_population", "total_population", "number_of_veterans", "foreign_born",
]
DEMOGRAPHIC_DOUBLE_COLUMNS = ["median_age", "average_household_size"]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def schema_of(columns: list[tuple[str, str]]) -> StructType:
    return _parse_datatype_string(ddl(columns))


@dataclass(frozen=True)
class TableSpec:
    """A stored warehouse table: its columns, whether rows are distinct, its key and partitioning."""

    name: str
    columns: tuple[tuple[str, str], ...]
    distinct: bool
    key: str | None = None
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return schema_of(list(self.columns))

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]


IMMIGRATIONS = TableSpec(
    "immigrations",
    (
        ("cic_id", "int"), ("year", "int"), ("month", "int"), ("state_code", "string"),
        ("port_code", "string"), ("mode_code", "int"), ("visa_code", "int"), ("arrival_date", "date"),
        ("departure_date", "date"), ("match_flag", "string"), ("immigration_id", "bigint"),
    ),
    distinct=True, key="immigration_id", partition_by=("state_code",),
)
IMMIGRANTS = TableSpec(
    "immigrants",
    (
        ("cic_id", "int"), ("citizen_country", "int"), ("residence_country", "int"), ("age", "int"),
        ("gender", "string"), ("ins_num", "string"), ("immigrants_id", "bigint"),
    ),
    distinct=True, key="immigrants_id",
)
AIRPORTS = TableSpec(
    "airports",
    (
        ("cic_id", "int"), ("airline", "string"), ("flight_number", "string"),
        ("admin_number", "decimal(18,0)"), ("visa_type", "string"), ("airports_id", "bigint"),
    ),
    distinct=True, key="airports_id",
)
POPULATIONS = TableSpec(
    "populations",
    (
        ("city", "string"), ("state", "string"), ("state_code", "string"), ("male_population", "int"),
        ("female_population", "int"), ("total_population", "int"), ("num_of_veterans", "int"),
        ("foreign_born", "int"), ("race", "string"), ("population_id", "bigint"),
    ),
    distinct=True, key="population_id", partition_by=("state",),
)
POPULATION_STATISTICS = TableSpec(
    "population_statistics",
    (
        ("city", "string"), ("state", "string"), ("state_code", "string"), ("median_age", "double"),
        ("avg_household_size", "double"), ("pop_statistics_id", "bigint"),
    ),
    distinct=True, key="pop_statistics_id", partition_by=("state",),
)
TEMPERATURES = TableSpec(
    "temperatures",
    (
        ("date", "date"), ("year", "int"), ("month", "int"), ("country", "string"), ("city", "string"),
        ("latitude", "string"), ("longitude", "string"),
    ),
    distinct=True,
)
TEMPERATURE_STATISTICS = TableSpec(
    "temperature_statistics",
    (
        ("date", "date"), ("year", "int"), ("month", "int"), ("country", "string"), ("city", "string"),
        ("avg_temp", "double"), ("avg_temp_uncertainty", "double"),
    ),
    distinct=False,
)
COUNTRIES = TableSpec("countries", (("code", "int"), ("country", "string")), distinct=False)
STATES = TableSpec("states", (("state_code", "string"), ("state", "string")), distinct=False)
PORTS = TableSpec("ports", (("port_code", "string"), ("port_city", "string")), distinct=False)
VISAS = TableSpec("visas", (("visa_code", "int"), ("visa", "string")), distinct=False)
MODES = TableSpec("modes", (("mode_code", "int"), ("mode", "string")), distinct=False)

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    IMMIGRATIONS, IMMIGRANTS, AIRPORTS, POPULATIONS, POPULATION_STATISTICS, TEMPERATURES,
    TEMPERATURE_STATISTICS, COUNTRIES, STATES, PORTS, VISAS, MODES,
)
