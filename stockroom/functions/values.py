"""Turning typed form text into column values; unreadable text becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_long(value: Column) -> Column:
    """An optional sign and digits, after trimming spaces, as a 64-bit integer; else null."""
    t = F.trim(value)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(value: Column) -> Column:
    """An optional sign and digits, after trimming spaces, as a 32-bit integer; else null."""
    t = F.trim(value)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_double(value: Column) -> Column:
    """A decimal number written with '.', after trimming spaces, as a double; else null.

    '2,5', 'abc' and exponents are not read.
    """
    t = F.trim(value)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))

