"""Search by example: the search forms of parts, notes, staff and partners.

A form maps field names to values. Blank fields (None or '') are skipped and the rest are ANDed
as exact equality tests, built as one Column predicate so Catalyst can push it to the scans.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import schema as S
from stockroom.functions.datetime import on_calendar_day, parse_datetime
from stockroom.functions.text import capitalize_label, partner_name
from stockroom.operators.views import NOTE_VIEW_COLUMNS, Db, invoice_details_view, warehouse_details_view

Test = Callable[[Any], Column]


def _is_blank(v: Any) -> bool:
    return v is None or (isinstance(v, str) and v == "")


def example_predicate(
    df: DataFrame, where: Mapping[str, Any], tests: Mapping[str, Test] | None = None
) -> Column:
    """AND of the tests of the non-blank form fields; raises when every field is blank."""
    given = {k: v for k, v in where.items() if not _is_blank(v)}
    if not given:
        raise ValueError("every search field is blank")
    tests = tests or {}
    preds = []
    for name, value in given.items():
        if name in tests:
            preds.append(tests[name](value))
        else:
            if name not in df.columns:
                raise ValueError(f"unknown search field: {name}")
            dtype = df.schema[name].dataType
            preds.append(F.col(name) == F.lit(value).cast(dtype))
    return functools.reduce(operator.and_, preds)


def filter_by_example(
    df: DataFrame, where: Mapping[str, Any] | None, tests: Mapping[str, Test] | None = None
) -> DataFrame:
    """Rows equal on every non-blank form field; `where=None` returns the whole table."""
    if where is None:
        return df
    return df.filter(example_predicate(df, where, tests))


def search_parts(db: Db, where: Mapping[str, Any] | None) -> DataFrame:
    """Parts with their location, by location numbers, id, type and weight (exact equality)."""
    return filter_by_example(warehouse_details_view(db), where)


def label_test(label_column: str, flag_column: str, field: str) -> Test:
    """Equality on a display label, written on the stored flag so it reaches the Parquet scan."""
    true_label = S.TYPE_LABEL_TRUE if field == "type" else S.STATUS_LABEL_TRUE
    false_label = S.TYPE_LABEL_FALSE if field == "type" else S.STATUS_LABEL_FALSE

    def test(value: Any) -> Column:
        text = capitalize_label(F.lit(str(value)))
        flag = F.col(flag_column)
        return (
            F.when(text == F.lit(true_label), flag.eqNullSafe(F.lit(True)))
            .when(text == F.lit(false_label), ~flag.eqNullSafe(F.lit(True)))
            .otherwise(F.lit(False))
        )

    return test


def invoice_form_tests() -> dict[str, Test]:
    """How the note search form reads its fields: labels capitalised, dates by calendar day."""

    def day_test(value: Any) -> Column:
        start = F.date_trunc("day", parse_datetime(F.lit(str(value)))).cast("timestamp_ntz")
        return F.coalesce(on_calendar_day(F.col("date_time"), start), F.lit(False))

    return {
        "type_invoice_text": label_test("type_invoice_text", "type_invoice_bool", "type"),
        "status_text": label_test("status_text", "status_bool", "status"),
        "date_time": day_test,
        "counteragent_name": lambda v: F.col("counteragent_name") == partner_name(F.lit(str(v))),
    }


def search_invoices(db: Db, where: Mapping[str, Any] | None) -> DataFrame:
    """Notes through the note view, as the search form finds them; the first ten view columns."""
    view = invoice_details_view(db)
    return filter_by_example(view, where, invoice_form_tests()).select(*NOTE_VIEW_COLUMNS[:10])


def search_employees(db: Db, where: Mapping[str, Any] | None) -> DataFrame:
    """Staff by id, role and the three names (exact equality, blank fields skipped)."""
    return filter_by_example(db["employee"], where)


def search_counteragents(db: Db, where: Mapping[str, Any] | None) -> DataFrame:
    """Partners by id, name, contact, phone and address; a typed ' in the name is read as "."""
    tests = {"counteragent_name": lambda v: F.col("counteragent_name") == partner_name(F.lit(str(v)))}
    return filter_by_example(db["counteragent"], where, tests)
