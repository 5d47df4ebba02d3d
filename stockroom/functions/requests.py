"""Reading form fields out of change requests.

A request carries `conditions` and `assignments`, arrays of (field, value) pairs in form order.
Values are raw text; a blank value means the field was not supplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import is_supplied


def first_value(pairs: Column | str, field: str) -> Column:
    """Value of the first pair named `field`, or null when there is none."""
    arr = F.col(pairs) if isinstance(pairs, str) else pairs
    return F.get(F.filter(arr, lambda p: p["field"] == F.lit(field)), 0)["value"]


def supplied_pairs(pairs: Column | str) -> Column:
    """The pairs whose value is not null and not empty after trimming spaces, in form order."""
    arr = F.col(pairs) if isinstance(pairs, str) else pairs
    return F.filter(arr, lambda p: is_supplied(p["value"]))


def first_supplied_value(pairs: Column | str, field: str) -> Column:
    """Value of the first pair named `field` when it is supplied, else null."""
    v = first_value(pairs, field)
    return F.when(is_supplied(v), v)


def requests_of(requests: DataFrame, action: str, target: str) -> DataFrame:
    """Requests of one action on one target table or view."""
    return requests.filter((F.col("action") == F.lit(action)) & (F.col("target") == F.lit(target)))


def pair_fields(pairs: Column | str) -> Column:
    arr = F.col(pairs) if isinstance(pairs, str) else pairs
    return F.transform(arr, lambda p: p["field"])
