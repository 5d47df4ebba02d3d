"""Full note edits by ids: tables, audit and refusals on made-up rows."""

import datetime as dt

from stockroom import schema as S
from stockroom.operators.notes import full_edits_by_id

DAY = dt.datetime(2024, 5, 1)


def test_tables_audit_and_rejects(spark):
    # made-up rows
    stored = {
        "counteragent": [(1, "a", "b", 1, "c"), (2, "a", "b", 1, "c")],
        "details": [(1, 1, 1.0, "x"), (2, 1, 1.0, "y")],
        "employee": [(1, "r", "l", "f", "p"), (2, "r", "l", "f", "p")],
        "invoice": [(1, 1, DAY, True, True), (2, 1, DAY, True, True), (3, 1, DAY, True, True)],
        "invoice_detail": [(1, 1, 5), (1, 1, 5), (1, 2, 7), (2, 1, 1), (3, 9, 1)],
        "invoice_employee": [(1, 1, 1, DAY), (2, 2, 2, DAY), (3, 1, 1, DAY)],
    }
    db = {t: spark.createDataFrame(rows, S.TABLES[t].schema) for t, rows in stored.items()}
    edits = [
        (1, 1, 2, DAY, False, False, 1, 4, 1, 2, DAY),
        (2, 1, 2, DAY, False, True, 2, 8, 2, 1, DAY),
        (3, 1, None, DAY, False, True, 2, 9, 2, 1, DAY),
        (4, 2, 3, DAY, False, True, 2, 9, 2, 1, DAY),
        (5, 3, 1, DAY, False, True, 2, 9, 2, 1, DAY),  # its only line names no known part
        (6, 4, 1, DAY, False, True, 2, 9, 2, 1, DAY),
    ]
    res = full_edits_by_id(db, spark.createDataFrame(edits, S.NOTE_EDITS_SCHEMA), 10, DAY)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(res["tables"]["invoice"]) == [(1, 2, DAY, False, True), (2, 1, DAY, True, True), (3, 1, DAY, True, True)]
    assert rows(res["tables"]["invoice_detail"]) == [(1, 2, 8), (2, 1, 1), (3, 9, 1)]
    assert rows(res["tables"]["invoice_employee"]) == [(1, 2, 1, DAY), (2, 2, 2, DAY), (3, 1, 1, DAY)]
    assert rows(res["rejects"]) == [(3, 1, "missing_required"), (4, 2, "unknown_reference"), (5, 3, "unmatched"), (6, 4, "unmatched")]
    assert rows(res["audit"].select("log_id", "table_name", "action_type", "record_id")) == [
        (11, "invoice", "UPDATE", 1),
        (12, "invoice_detail", "UPDATE", 1),
        (13, "invoice_detail", "DELETE", 1),
        (14, "invoice_detail", "DELETE", 1),
        (15, "invoice_employee", "UPDATE", 1),
    ]
