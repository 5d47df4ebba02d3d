"""Audit-log jobs and JSON row images, checked against reference SQL or a brute-force reading."""

import datetime as dt
import json

import pytest

from stockroom.plans import forms
from tests.oracle import duck_rows, spark_rows


def _log(data_dir, folder):
    return duck_rows(f"{data_dir}/{folder}", "SELECT DISTINCT * FROM log_table")


def _changed(old, new):
    o = json.loads(old) if old is not None else {}
    n = json.loads(new) if new is not None else {}
    out = []
    for k in set(o) | set(n):
        if (k in o) != (k in n) or o.get(k) != n.get(k):
            out.append(k)
    return tuple(sorted(out))


def _ts(v):
    return None if v is None else dt.datetime.fromisoformat(v)


def test_row_to_json_round_trip(spark, sf001):
    got = spark_rows(forms.row_to_json(spark, sf001))
    rows = {r[0]: r for r in duck_rows(sf001, "SELECT * FROM invoice")}
    assert len(got) == len(rows)
    for invoice_id, image in got:
        o = json.loads(image)
        assert set(o) == {"invoice_id", "counteragentid", "date_time", "type_invoice", "status"}
        src = rows[invoice_id]
        assert (o["invoice_id"], o["counteragentid"], o["type_invoice"], o["status"]) == (src[0], src[1], src[3], src[4])
        assert _ts(o["date_time"]) == src[2]
        if src[2].microsecond == 0:
            assert "." not in o["date_time"]
