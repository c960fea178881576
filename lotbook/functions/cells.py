"""Strict parsers for manually entered worksheet cells.

Spark's casts are too permissive for a ledger (``12d``, ``NaN``, a seconds value of 60), so each
cell is validated against a regex before casting. Every parser returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, trim, when

_TRADE_TIME = (
    r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
    r" ((?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]) *\z"
)
_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_blank(cell: Column) -> Column:
    """Check whether the cell is null, empty or only spaces."""
    return cell.isNull() | (trim(cell) == "")


def parse_text(cell: Column) -> Column:
    """Return the text unchanged, or null if it is blank."""
    return when(~is_blank(cell), cell)


def parse_trade_time(cell: Column) -> Column:
    """Parse ``month/day/year hour:minute:second`` as ``timestamp_ntz``; padding is optional."""
    iso = regexp_replace(cell, _TRADE_TIME, "$3-$1-$2 $4")
    return when(cell.rlike(_TRADE_TIME), iso.try_cast("timestamp_ntz"))


def parse_number(cell: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = cell.try_cast("double")
    return when(cell.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
