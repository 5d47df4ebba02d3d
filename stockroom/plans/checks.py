"""Jobs that check integrity rules and role rules over the stock tables and change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schema as S
from stockroom.functions.requests import requests_of
from stockroom.functions.values import parse_long
from stockroom.operators import access, constraints
from stockroom.sources.tables import load_db, read_table


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_columns(load_db(spark, root, list(S.BUSINESS_TABLES)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_unique(load_db(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_foreign_keys(load_db(spark, root, list(S.BUSINESS_TABLES)))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return constraints.integrity_report(load_db(spark, root, list(S.BUSINESS_TABLES)))


def check_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Part ids named by part delete requests, and whether note lines still hold them."""
    req = requests_of(read_table(spark, root, "change_requests"), "delete", "warehouse_details_view")
    keys = (
        req.select(F.explode("conditions").alias("p"))
        .filter(F.col("p.field") == "detail_id")
        .select(parse_long(F.col("p.value")).alias("detail_id"))
        .filter(F.col("detail_id").isNotNull())
    )
    return constraints.check_delete_restrict(keys, read_table(spark, root, "invoice_detail"), "detail_id", "detailid")


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Staff insert requests with their first failed rule (denied, missing_required, too_long)."""
    req = requests_of(read_table(spark, root, "change_requests"), "insert", "employee")
    reason = constraints.first_failed_rule(constraints.staff_insert_rules(check_login=True))
    return req.select("seq", reason.alias("reason")).withColumn("passed", F.col("reason").isNull())


def authorize_commands(spark: SparkSession, root: str) -> DataFrame:
    req = read_table(spark, root, "change_requests")
    return access.authorize_commands(req, access.members_frame(spark), access.grants_frame(spark))


def restrict_invoice_edits(spark: SparkSession, root: str) -> DataFrame:
    req = requests_of(read_table(spark, root, "change_requests"), "update", "invoice_details_view")
    return access.restrict_invoice_edits(req, access.members_frame(spark))
