"""Writes on made-up rows that repeat ids or whole rows, read back with their audit rows."""

import datetime as dt
import json

from stockroom import schema as S
from stockroom.operators import  notes
from tests.oracle import spark_rows

TS = dt.datetime(2025, 3, 1, 9, 30)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, S.TABLES[name].schema)


def _requests(spark, *rows):
    pairs = lambda d: [{"field": f, "value": v} for f, v in d.items()]
    return spark.createDataFrame(
        [(n, "owner", TS, "", "", pairs(c), pairs(a)) for n, (c, a) in enumerate(rows, 1)], S.CHANGE_REQUESTS_SCHEMA
    )


def test_note_insert_logs_every_stored_line_with_its_own_quantity(spark):
    db = {
        "counteragent": _table(spark, "counteragent", [(1, 'ООО "Альфа"', "Анна", 79000000001, "ул. 1")]),
        "details": _table(spark, "details", [(1, 1, 1.0, "Болт")]),
        "employee": _table(spark, "employee", [(1, "Кладовщик", "Иванов", "Олег", "Петрович")]),
        "invoice": _table(spark, "invoice", [(5, 1, TS, True, False)]),
        "invoice_detail": _table(spark, "invoice_detail", [(5, 1, 3), (5, 1, 4), (5, 1, 4)]),
        "invoice_employee": _table(spark, "invoice_employee", [(5, 1, 1, TS)]),
    }
    typed = {
        "invoice_id": "5", "counteragent_name": "ООО 'Альфа'", "date_time": "2025-03-01 09:30:00", "type_detail": "Болт", "quantity": "10",
        "responsible_last_name": "Иванов", "responsible_first_name": "Олег", "responsible_patronymic": "Петрович",
    }
    done = notes.insert_notes(db, _requests(spark, ({}, typed)), 0)
    assert sorted(r[2] for r in spark_rows(done["tables"]["invoice_detail"])) == [13, 14, 14]
    lines = done["audit"].filter("table_name = 'invoice_detail'").collect()
    steps = sorted((json.loads(r["old_values"])["quantity"], json.loads(r["new_values"])["quantity"]) for r in lines)
    assert steps == [(3, 13), (4, 14), (4, 14)]
