"""The part of the note view that requests can match, against the whole view. All requests are made up for the test."""

import pytest
from stockroom.operators.notes import requested_view
from stockroom.operators.views import invoice_details_view
from stockroom.plans.reads import NOTE_TABLES
from stockroom.sources.tables import load_db


@pytest.fixture(scope="module")
def db(spark, odd_dir):
    return load_db(spark, odd_dir, NOTE_TABLES)


def _tests(view):
    rows = [r.asDict() for r in view.orderBy("invoice_id", "type_detail").limit(40).collect()]
    fields = [
        ["invoice_id"], ["counteragent_name", "status_text"], ["type_detail", "quantity"], ["responsible_last_name"],
        ["invoice_id", "type_detail", "responsible_id"], ["date_time"], ["counteragent_name", "quantity"],
    ]
    found = [{f: str(r[f]) for f in fields[n % len(fields)] if r[f] is not None} for n, r in enumerate(rows)]
    return found + [{"invoice_id": "-1"}, {"no_such_field": "x"}, {}, {"type_detail": "no such part", "status_text": "x"}]


def test_no_requests_need_no_rows(spark, db):
    assert requested_view(db, spark.createDataFrame([], "seq long, conds map<string,string>")).count() == 0
