"""Jobs for name and location lookups, hierarchy walks, new ids and stock balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.requests import requests_of
from stockroom.operators import hierarchy, ids, lookups, stock
from stockroom.sources.tables import load_db, read_table


def _note_inserts(spark: SparkSession, root: str) -> DataFrame:
    return requests_of(read_table(spark, root, "change_requests"), "insert", "invoice_details_view")


def resolve_counteragent(spark: SparkSession, root: str) -> DataFrame:
    """Partner names typed in note insert requests, resolved to the lowest partner id."""
    return lookups.resolve_counteragent(load_db(spark, root, ["counteragent"]), _note_inserts(spark, root))


def resolve_part(spark: SparkSession, root: str) -> DataFrame:
    """Part types typed in note insert requests, resolved to the lowest part id of that type."""
    return lookups.resolve_part(load_db(spark, root, ["details"]), _note_inserts(spark, root))


def resolve_employee(spark: SparkSession, root: str) -> DataFrame:
    """Responsible staff names typed in note insert requests, resolved to an employee id."""
    return lookups.resolve_employee(load_db(spark, root, ["employee"]), _note_inserts(spark, root))


def resolve_location(spark: SparkSession, root: str) -> DataFrame:
    """Location numbers of part insert requests, resolved level by level within the parent."""
    db = load_db(spark, root, ["warehouse", "room", "rack", "shelf"])
    req = requests_of(read_table(spark, root, "change_requests"), "insert", "warehouse_details_view")
    return lookups.resolve_location(db, req)


def ambiguous_names(spark: SparkSession, root: str) -> DataFrame:
    return lookups.ambiguous_names(load_db(spark, root, ["counteragent", "details", "employee"]))


def part_ancestors(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.part_ancestors(load_db(spark, root, ["details", "shelf", "rack", "room"]))


def warehouse_descendants(spark: SparkSession, root: str) -> DataFrame:
    """Everything inside sites 1 and 2."""
    db = load_db(spark, root, ["warehouse", "room", "rack", "shelf", "details"])
    return hierarchy.warehouse_descendants(db, [1, 2])


def empty_locations(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.empty_locations(load_db(spark, root, ["warehouse", "room", "rack", "shelf", "details"]))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New employee ids for staff insert requests, above every id in use, in seq order."""
    employee = read_table(spark, root, "employee")
    req = requests_of(read_table(spark, root, "change_requests"), "insert", "employee").select("seq")
    return ids.assign_ids(req, ids.high_water(employee, "employee_id"), "seq", "employee_id")


def upsert_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line replayed as an insert into an empty line table: quantities add up per pair."""
    return stock.merge_line_quantities(read_table(spark, root, "invoice_detail"))


def stock_balance(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_balance(load_db(spark, root, ["details", "invoice_detail", "invoice"]))


def stock_balance_with_location(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root, ["warehouse", "room", "rack", "shelf", "details", "invoice_detail", "invoice"])
    return stock.stock_balance_with_location(db)


def invoices_hidden_from_view(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root, ["invoice", "invoice_detail", "details", "invoice_employee", "employee", "counteragent"])
    return stock.invoices_hidden_from_view(db)


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_ledger(load_db(spark, root, ["invoice", "invoice_detail"]))


def allocate_open_shipments(spark: SparkSession, root: str) -> DataFrame:
    return stock.allocate_open_shipments(load_db(spark, root, ["invoice", "invoice_detail"]))
