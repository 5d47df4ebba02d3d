"""Goods-note writes against one-by-one reference implementations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.functions.requests import requests_of
from stockroom.operators import notes as operators
from stockroom.plans import forms
from stockroom.sources.tables import load_db
from tests import brute
from tests.oracle import spark_rows


@pytest.fixture(autouse=True, scope="module")
def typed_dates(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        read = spark_rows(forms.normalize_datetime(spark, f"{data_dir}/{folder}"))
        brute.DATES.update({typed: date and dt.datetime.fromisoformat(date) for typed, date in read})


def test_label_edits_log_each_note_once_with_ids_of_its_own(spark, data_dir):
    db = load_db(spark, f"{data_dir}/odd", ["invoice", "invoice_detail", "details", "invoice_employee", "employee", "counteragent", "label_requests"])
    result = operators.flag_edits(db, requests_of(db["label_requests"], "update", "invoice_details_view"), 500)
    audit = result["audit"].select("log_id", "record_id")
    n, ids, low, high = audit.agg(F.count("*"), F.count_distinct("log_id"), F.min("log_id"), F.max("log_id")).first()
    assert (ids, low, high) == (n, 501, 500 + n)
    assert result["outcomes"].agg(F.sum("matched")).first()[0] >= n > result["outcomes"].count()
