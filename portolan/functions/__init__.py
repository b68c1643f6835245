"""Column expressions used by the operators; all are native Spark expressions."""

from portolan.functions.casts import (
    double_to_decimal,
    double_to_int,
    sas_date,
    strict_text_to_number,
    text_to_date,
    text_to_date_mdy,
    text_to_double,
    text_to_int,
)
from portolan.functions.text import first_token, fixed_width, strip_space, unquote_sas

__all__ = [
    "double_to_decimal",
    "double_to_int",
    "sas_date",
    "strict_text_to_number",
    "text_to_date",
    "text_to_date_mdy",
    "text_to_double",
    "text_to_int",
    "first_token",
    "fixed_width",
    "strip_space",
    "unquote_sas",
]
