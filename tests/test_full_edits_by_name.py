"""Full note edits by names: matched through the note view, with audit and refusals, on made-up rows."""

import datetime as dt

from stockroom import schema as S
from stockroom.operators.notes import full_edits

DAY = dt.datetime(2024, 5, 1)
ASKED = dt.datetime(2024, 6, 1)


def test_tables_audit_and_rejects(spark):
    # made-up rows
    stored = {
        "counteragent": [(1, "a", "b", 1, "c"), (2, "z", "b", 1, "c")],
        "details": [(1, 1, 1.0, "x"), (2, 1, 1.0, "y")],
        "employee": [(1, "r", "l", "f", "p"), (2, "r", "m", "f", "p")],
        "invoice": [(1, 1, DAY, True, True), (2, 1, DAY, True, True)],
        "invoice_detail": [(1, 1, 5), (1, 1, 5), (1, 2, 7), (2, 1, 1)],
        "invoice_employee": [(1, 1, 1, DAY), (1, 2, 2, DAY), (2, 2, 2, DAY)],
    }
    db = {t: spark.createDataFrame(rows, S.TABLES[t].schema) for t, rows in stored.items()}
    asked = [
        ({"invoice_id": "1", "type_detail": "x"}, {"quantity": "8", "status_text": "В процессе"}),
        ({"invoice_id": "2", "type_detail": "y"}, {"status_text": "В процессе"}),  # note 2 has no such line
        ({"invoice_id": "1"}, {"counteragent_name": "z"}),
        ({"invoice_id": "2"}, {"counteragent_name": "nobody"}),
        ({}, {"quantity": "3"}),
        ({"invoice_id": "1"}, {"responsible_last_name": "m", "responsible_first_name": "f", "responsible_patronymic": "p"}),
        ({"type_detail": "y"}, {"quantity": "9"}),
    ]
    pairs = lambda d: [{"field": k, "value": v} for k, v in d.items()]
    requests = spark.createDataFrame(
        [
            {"seq": i, "ts": ASKED, "login": "manager", "action": "update", "target": "invoice_details_view", "conditions": pairs(c), "assignments": pairs(a)}
            for i, (c, a) in enumerate(asked, 1)
        ],
        S.CHANGE_REQUESTS_SCHEMA,
    )
    res = full_edits(db, requests, 0)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(res["tables"]["invoice"]) == [(1, 2, DAY, True, False), (2, 1, DAY, True, True)]
    assert rows(res["tables"]["invoice_detail"]) == [(1, 1, 8), (1, 1, 8), (1, 2, 9), (2, 1, 1)]
    assert rows(res["tables"]["invoice_employee"]) == [(1, 2, 2, ASKED), (2, 2, 2, DAY)]
    assert rows(res["rejects"]) == [(2, "unmatched"), (4, "unknown_reference"), (5, "missing_required")]
    assert rows(res["audit"].select("log_id", "table_name", "action_type", "record_id")) == [
        (1, "invoice_detail", "UPDATE", 1),
        (2, "invoice_detail", "UPDATE", 1),
        (3, "invoice", "UPDATE", 1),
        (4, "invoice_employee", "UPDATE", 1),
        (5, "invoice_employee", "DELETE", 1),
        (6, "invoice_detail", "UPDATE", 1),
    ]
