"""Requests that share their conditions: the notes these match are looked for once. All rows are made up for the test."""

import datetime as dt

import pytest

from stockroom import schema as S
from stockroom.operators import notes

DAY = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def db(spark):
    stored = {
        "counteragent": [(1, "a", "b", 1, "c")],
        "details": [(1, 1, 1.0, "x"), (2, 1, 1.0, "y")],
        "employee": [(1, "r", "l", "f", "p")],
        "invoice": [(1, 1, DAY, True, False), (2, 1, DAY, True, True), (3, 1, DAY, True, None)],
        "invoice_detail": [(1, 1, 5), (2, 1, 5), (2, 1, 6), (3, 2, 7)],
        "invoice_employee": [(1, 1, 1, DAY), (2, 1, 1, DAY), (3, 1, 1, DAY)],
    }
    return {t: spark.createDataFrame(rows, S.TABLES[t].schema) for t, rows in stored.items()}


def requests_for(spark, action, asked):
    pairs = lambda d: [{"field": k, "value": v} for k, v in d.items()]
    rows = [
        {"seq": i, "ts": DAY, "login": login, "action": action, "target": "invoice_details_view", "conditions": pairs(c), "assignments": pairs(a)}
        for i, (login, c, a) in enumerate(asked, 1)
    ]
    return spark.createDataFrame(rows, S.CHANGE_REQUESTS_SCHEMA)


@pytest.fixture
def matches(monkeypatch):
    """How many (row, request) pairs were made so far, as a list of one number per search."""
    made, plain = [], notes.match_rows

    def counted(*args, **kwargs):
        found = plain(*args, **kwargs)
        made.append(found.count())
        return found

    monkeypatch.setattr(notes, "match_rows", counted)
    return made


def test_edits_judged_by_role(spark, db, matches):
    done, open_, x = {"status_text": "Завершено"}, {"status_text": "В процессе"}, {"type_detail": "x"}
    asked = [("clerk", x, done), ("manager", x, done), ("clerk", {"invoice_id": "1"}, done), ("clerk", {"invoice_id": "2"}, open_),
             ("clerk", {"type_detail": "y"}, done), ("clerk", {"invoice_id": "1"}, open_), ("owner", x, done), ("clerk", {"invoice_id": "9"}, done)]
    judged = notes.judge_edits_by_role(db, requests_for(spark, "update", asked))
    expected = [(1, False, 0), (2, True, 2), (3, True, 1), (4, True, 1), (5, False, 0), (6, False, 0), (7, False, 0), (8, True, 0)]
    assert sorted(map(tuple, judged.collect())) == expected
    matches.clear()
    notes.judge_edits_by_role(db, requests_for(spark, "update", [("manager", x, done)] * 20))
    assert matches[-1] == 3


@pytest.mark.parametrize("purge", [False, True])
def test_deletes(spark, db, matches, purge):
    asked = [("manager", {"type_detail": "x"}, {})] * 20 + [("manager", {"invoice_id": "1"}, {})]
    res = notes.delete_notes(db, requests_for(spark, "delete", asked), 0, purge_parts=purge)
    assert matches[-1] == 4
    first = (1, "deleted", 2, 1) if purge else (1, "deleted", 2, 3, 2)
    assert sorted(map(tuple, res["outcomes"].collect())) == [first] + [(i, "deleted", *[0] * (len(first) - 2)) for i in range(2, 22)]
    assert [r["invoice_id"] for r in res["tables"]["invoice"].collect()] == [3]


def test_full_edits(spark, db, matches):
    x = {"type_detail": "x"}
    asked = [("manager", x, {"quantity": str(n), "status_text": "Завершено" if n % 2 else "В процессе"}) for n in range(20)]
    asked += [("manager", {"invoice_id": "1"}, {"quantity": "50"}), ("manager", x, {"type_invoice_text": "Отгрузка"})]
    res = notes.full_edits(db, requests_for(spark, "update", asked), 0)
    assert matches[-1] == 4
    rows = lambda t: sorted(tuple(r) for r in res["tables"][t].collect())
    assert [r[0] for r in rows("invoice") if r[4]] == [1, 2]  # the last status set is that of request 20
    assert [r[0] for r in rows("invoice") if not r[3]] == [1, 2]
    assert rows("invoice_detail") == [(1, 1, 50), (2, 1, 19), (2, 1, 19), (3, 2, 7)]
    assert res["rejects"].count() == 0
