"""Reference SQL (DuckDB dialect) for the staged inputs and warehouse tables.

These common table expressions restate, independently of the Spark code, what
the staged tables hold; the reference SQL of each job is built from them and
tests compare the job's output with DuckDB's answer over the same landing
tables (registered as views under their table names).
"""

from __future__ import annotations

# Lenient parsing of text numbers: a plain decimal number, else NULL.
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def text_double(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({expr}), '{_NUM}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"


def text_int(expr: str) -> str:
    return f"TRY_CAST(trunc({text_double(expr)}) AS INTEGER)"


def double_int(expr: str) -> str:
    return f"TRY_CAST(trunc({expr}) AS INTEGER)"


def sas_date(expr: str) -> str:
    return (f"(CASE WHEN {expr} IS NOT NULL AND NOT isnan({expr}) AND abs({expr}) < 2900000 "
            f"THEN DATE '1960-01-01' + CAST(floor({expr}) AS INTEGER) END)")


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


_INT_COLS = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "count", "biryear"]
_ARRIVAL_ORDER = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
    "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
    "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
]


def _arrival_select() -> str:
    cols = []
    for c in _ARRIVAL_ORDER:
        if c in _INT_COLS:
            cols.append(f"{double_int(c)} AS {c}")
        elif c == "admnum":
            cols.append("TRY_CAST(admnum AS DECIMAL(18,0)) AS admnum")
        else:
            cols.append(c)
    return ", ".join(cols)


STAGED_ARRIVALS = f"""
manifest AS (
  SELECT path, size_bytes FROM arrival_files WHERE suffix(path, '.sas7bdat')
),
staged_landing AS (
  SELECT {_arrival_select()}, source_file, received_at
  FROM arrival_records WHERE source_file IN (SELECT path FROM manifest)
),
staged AS (
  SELECT {", ".join(_ARRIVAL_ORDER)} FROM staged_landing
),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY received_at DESC, source_file DESC) AS rn
    FROM staged_landing WHERE cicid IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT cicid AS cic_id, i94yr AS year, i94mon AS month, i94addr AS state_code, i94port AS port_code,
         i94mode AS mode_code, i94visa AS visa_code, {sas_date("arrdate")} AS arrival_date,
         {sas_date("depdate")} AS departure_date, matflag AS match_flag
  FROM (SELECT DISTINCT cicid, i94yr, i94mon, i94addr, i94port, i94mode, i94visa, arrdate, depdate, matflag
        FROM staged)
),
immigrants AS (
  SELECT DISTINCT cicid AS cic_id, i94cit AS citizen_country, i94res AS residence_country, i94bir AS age,
         gender, insnum AS ins_num FROM staged
),
airports AS (
  SELECT DISTINCT cicid AS cic_id, airline, fltno AS flight_number, admnum AS admin_number,
         visatype AS visa_type FROM staged
)"""

# Every landed arrival record, conformed, whatever file it came from.
LANDED = f"""WITH landed AS (
  SELECT {_arrival_select()}, source_file, received_at FROM arrival_records
)
"""

STAGED_CLIMATE = f"""
staged_temps AS (
  SELECT CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(dt AS DATE) END AS dt,
         {text_double("AverageTemperature")} AS AverageTemperature,
         {text_double("AverageTemperatureUncertainty")} AS AverageTemperatureUncertainty,
         upper(City) AS City, upper(Country) AS Country, Latitude, Longitude
  FROM city_temperatures
),
readings AS (
  SELECT dt AS date, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
         Country AS country, City AS city, AverageTemperature AS avg_temp,
         AverageTemperatureUncertainty AS avg_temp_uncertainty
  FROM staged_temps
)"""

STAGED_DEMOGRAPHICS = f"""
demographics AS (
  SELECT upper(city) AS city, upper(state) AS state, {text_double("median_age")} AS median_age,
         {text_int("male_population")} AS male_population, {text_int("female_population")} AS female_population,
         {text_int("total_population")} AS total_population,
         {text_int("number_of_veterans")} AS number_of_veterans, {text_int("foreign_born")} AS foreign_born,
         {text_double("average_household_size")} AS average_household_size, state_code, race, count
  FROM city_demographics
)"""

_BLOCK = r"(?m)^[ \t]*value[ \t]+(\S+)((?:'[^']*'|[^';])*);"
_ENTRY = r"(?:'((?:[^']|'')*)'|([^\s'=;]+))\s*=\s*'((?:[^']|'')*)'"
_VISA = r"/\*\s*(I94VISA)((?:[^*]|\*[^/])*)\*/"
_VISA_LINE = r"(?m)^[ \t]*([0-9]+)[ \t]*=[ \t]*([^\r\n]*)\r?$"


def _lit(pattern: str) -> str:
    """A SQL string literal holding ``pattern``."""
    return "'" + pattern.replace("'", "''") + "'"


B, E, V, VL = _lit(_BLOCK), _lit(_ENTRY), _lit(_VISA), _lit(_VISA_LINE)


def _clean(expr: str) -> str:
    return strip(f"replace({expr}, '''''', '''')")


LABELS = f"""
label_blocks AS (
  SELECT path AS file, modified_at, unnest(regexp_extract_all(content, {B}, 0)) AS block
  FROM label_files
),
label_bodies AS (
  SELECT file, modified_at, regexp_extract(block, {B}, 1) AS format,
         regexp_extract(block, {B}, 2) AS body
  FROM label_blocks
),
label_raw AS (
  SELECT file, modified_at, format,
         unnest(regexp_extract_all(body, {E}, 1)) AS quoted,
         unnest(regexp_extract_all(body, {E}, 2)) AS bare,
         unnest(regexp_extract_all(body, {E}, 3)) AS text
  FROM label_bodies
),
visa_bodies AS (
  SELECT path AS file, modified_at, unnest(regexp_extract_all(content, {V}, 2)) AS body FROM label_files
),
visa_raw AS (
  SELECT file, modified_at, unnest(regexp_extract_all(body, {VL}, 1)) AS code,
         unnest(regexp_extract_all(body, {VL}, 2)) AS label
  FROM visa_bodies
),
all_labels AS (
  SELECT file, modified_at, format, {_clean("CASE WHEN coalesce(bare, '') = '' THEN quoted ELSE bare END")} AS code,
         {_clean("text")} AS label
  FROM label_raw
  UNION ALL
  SELECT file, modified_at, 'I94VISA' AS format, {strip("code")} AS code, {strip("label")} AS label
  FROM visa_raw
),
labels AS (
  SELECT format, code, label FROM all_labels
  WHERE modified_at = (SELECT max(modified_at) FROM label_files)
),
countries AS (SELECT TRY_CAST(code AS INTEGER) AS code, label AS country FROM labels WHERE format = 'i94cntyl'),
states AS (SELECT code AS state_code, label AS state FROM labels WHERE format = 'i94addrl'),
ports AS (
  SELECT code AS port_code, {strip("split_part(label, ',', 1)")} AS port_city
  FROM labels WHERE format = '$i94prtl'
),
visas AS (SELECT TRY_CAST(code AS INTEGER) AS visa_code, label AS visa FROM labels WHERE format = 'I94VISA'),
modes AS (SELECT TRY_CAST(code AS INTEGER) AS mode_code, label AS mode FROM labels WHERE format = 'i94model')"""


def with_ctes(*parts: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


ALL_CTES = with_ctes(STAGED_ARRIVALS, STAGED_CLIMATE, STAGED_DEMOGRAPHICS, LABELS)
