"""Text column expressions: trimming, splitting and fixed-width printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any white space (spaces, tabs, line ends) at either end of a value.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space of every kind (tabs and line ends too) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def unquote_sas(c: Column | str) -> Column:
    """Turn the body of a single-quoted SAS literal into its value: '' becomes '."""
    return F.replace(_col(c), F.lit("''"), F.lit("'"))


def first_token(c: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``, trimmed; the whole trimmed text when there is none."""
    return strip_space(F.substring_index(_col(c), sep, 1))


def fixed_width(c: Column | str, width: int = 18) -> Column:
    """Print a whole number right-aligned in ``width`` characters; longer values are not cut."""
    v = _col(c)
    return F.when(v.isNotNull(), F.format_string(f"%{width}s", v.cast("string")))
