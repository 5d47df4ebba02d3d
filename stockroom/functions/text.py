"""Tidying typed text before it is compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def capitalize_label(c: Column) -> Column:
    """First character upper case, every other lower case ('в ПРОЦЕССЕ' becomes 'В процессе').

    This is not title case: only the very first character is raised, even if it is a space.
    """
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def partner_name(c: Column) -> Column:
    """A typed partner name with every single quote turned into a double quote."""
    return F.translate(c, "'", '"')


def is_supplied(c: Column) -> Column:
    """A form value counts as supplied when it is not null and not empty after trimming spaces."""
    return c.isNotNull() & (F.trim(c) != F.lit(""))
