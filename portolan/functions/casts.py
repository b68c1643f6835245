"""Column expressions for lenient and strict type conversion.

Raw inputs are dirty: SAS numbers arrive as doubles (NaN included) and CSV
values as text with ``n/a``, thousands separators and blanks.  The lenient
forms return NULL for anything that is not a clean value, independent of the
session's ANSI setting, so the result never depends on how a cluster is
configured.  All are native expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point, and an
# optional exponent.  No thousands separators, no type suffix, no hex.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed run of digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# The text layout of an ISO calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

SAS_EPOCH = "1960-01-01"
# The day number of 9999-12-31, the last date that SQL can write.
_MAX_SAS_DAYS = 2_936_549


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_to_int(c: Column | str) -> Column:
    """Truncate a double toward zero; NULL, NaN, infinities and out-of-range values give NULL."""
    return _col(c).try_cast("int")


def double_to_decimal(c: Column | str, precision: int = 18, scale: int = 0) -> Column:
    """Round a double half away from zero to a decimal; NaN or overflow gives NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def text_to_double(c: Column | str) -> Column:
    """Parse a plain decimal number (surrounding white space allowed); anything else, or one too large, gives NULL."""
    t = F.trim(_col(c))
    number = t.try_cast("double")
    return F.when(t.rlike(PLAIN_NUMBER) & (F.abs(number) < float("inf")), number)


def text_to_int(c: Column | str) -> Column:
    """Parse a plain decimal number and truncate it toward zero ('12345.0' gives 12345)."""
    return double_to_int(text_to_double(c))


def text_to_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse an ISO date; malformed text or an impossible date gives NULL."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, fmt))


def text_to_date_mdy(c: Column | str) -> Column:
    """Parse an eight-digit MMddyyyy date such as an admitted-until text; other text gives NULL."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "MMddyyyy"))


def sas_date(c: Column | str) -> Column:
    """Turn a SAS day number (days since 1960-01-01) into a date: epoch plus floor(days).

    NULL and NaN give NULL, as do values too far from the epoch to be a date.
    """
    d = _col(c)
    days = F.floor(d).try_cast("int")
    ok = d.isNotNull() & ~F.isnan(d) & (F.floor(F.abs(d)) <= F.lit(_MAX_SAS_DAYS))
    return F.when(ok, F.date_add(F.lit(SAS_EPOCH).cast("date"), days))


def strict_text_to_number(c: Column | str, name: str, kind: str, required: bool) -> Column:
    """Parse text as ``kind`` ('int' or 'double') and fail the job on bad input.

    Non-null text that is no plain number raises an error naming the column;
    with ``required`` a NULL also raises.  Valid values parse as the lenient
    forms do.
    """
    t = _col(c)
    parsed = text_to_int(t) if kind == "int" else text_to_double(t)
    bad_text = t.isNotNull() & parsed.isNull()
    checked = F.when(
        bad_text,
        F.raise_error(F.concat(F.lit(f"column {name}: not a number: "), t)),
    )
    if required:
        checked = checked.when(
            t.isNull(), F.raise_error(F.lit(f"column {name}: missing value"))
        )
    return checked.otherwise(parsed).cast(kind)
