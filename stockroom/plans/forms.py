"""Jobs that read typed form values out of the change requests and tidy or convert them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import flags, images
from stockroom.functions.datetime import filter_calendar_day as day_filter
from stockroom.functions.datetime import normalize_datetime as normalize_dt
from stockroom.functions.requests import first_value, requests_of
from stockroom.functions.text import capitalize_label, is_supplied, partner_name
from stockroom.functions.values import parse_long
from stockroom.sources.tables import read_table

LABEL_FIELDS = ["type_invoice_text", "status_text"]


def all_pairs(requests: DataFrame, which: tuple[str, ...] = ("conditions", "assignments")) -> DataFrame:
    """Every (field, value) pair of the requests, with the request's seq."""
    out = None
    for w in which:
        part = requests.select("seq", F.explode(w).alias("p")).select("seq", "p.field", "p.value")
        out = part if out is None else out.unionByName(part)
    return out


def text_to_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct typed label and how the forms read it as a flag."""
    pairs = all_pairs(read_table(spark, root, "change_requests"), ("assignments",))
    labels = pairs.filter(F.col("field").isin(LABEL_FIELDS)).select("field", "value").distinct()
    return labels.select("field", "value", flags.text_to_boolean_by_field(F.col("value"), F.col("field")).alias("flag"))


def label_to_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct typed label and its strict older reading."""
    pairs = all_pairs(read_table(spark, root, "change_requests"), ("assignments",))
    labels = pairs.filter(F.col("field").isin(LABEL_FIELDS)).select("field", "value").distinct()
    return labels.select("field", "value", flags.label_to_boolean_by_field(F.col("value"), F.col("field")).alias("flag"))


def normalize_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct typed date_time value and its standard form, or null."""
    pairs = all_pairs(read_table(spark, root, "change_requests"))
    values = pairs.filter(F.col("field") == "date_time").select("value").distinct()
    return values.select("value", normalize_dt(F.col("value")).alias("normalized"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Typed labels capitalised and typed partner names with ' made ", per distinct (field, value)."""
    pairs = all_pairs(read_table(spark, root, "change_requests"))
    wanted = pairs.filter(F.col("field").isin([*LABEL_FIELDS, "counteragent_name"]) & F.col("value").isNotNull())
    distinct = wanted.select("field", "value").distinct()
    norm = F.when(F.col("field") == "counteragent_name", partner_name(F.col("value"))).otherwise(
        capitalize_label(F.col("value"))
    )
    return distinct.select("field", "value", norm.alias("normalized"))


PARTNER_FIELDS = ["counteragent_name", "contact_person", "phone_number", "address"]


def coerce_partner_requests(requests: DataFrame) -> DataFrame:
    """Typed values of partner insert requests, with a reason when a value is unreadable or missing."""
    raw = {f: first_value("assignments", f) for f in PARTNER_FIELDS}
    given = {f: is_supplied(v) for f, v in raw.items()}
    phone = parse_long(raw["phone_number"])
    bad = given["phone_number"] & phone.isNull()
    missing = None
    for g in given.values():
        missing = ~g if missing is None else missing | ~g
    reason = F.when(bad, F.lit("bad_value")).when(missing, F.lit("missing_required"))
    return requests.select(
        "seq",
        F.when(given["counteragent_name"], raw["counteragent_name"]).alias("counteragent_name"),
        F.when(given["contact_person"], raw["contact_person"]).alias("contact_person"),
        F.when(given["phone_number"], phone).alias("phone_number"),
        F.when(given["address"], raw["address"]).alias("address"),
        reason.alias("reason"),
    )


def coerce_form_values(spark: SparkSession, root: str) -> DataFrame:
    """Partner insert requests turned into typed column values, flagging what cannot be read."""
    req = requests_of(read_table(spark, root, "change_requests"), "insert", "counteragent")
    return coerce_partner_requests(req)


def resolve_note_flags(requests: DataFrame, blank_is_trimmed: bool = False) -> DataFrame:
    """seq with the type and status flags of note insert requests: label, else boolean, else false."""
    a = "assignments"
    return requests.select(
        "seq",
        flags.resolve_flag(
            first_value(a, "type_invoice_text"), first_value(a, "type_invoice_bool"), "type", blank_is_trimmed
        ).alias("type_invoice"),
        flags.resolve_flag(
            first_value(a, "status_text"), first_value(a, "status_bool"), "status", blank_is_trimmed
        ).alias("status"),
    )


def resolve_flags(spark: SparkSession, root: str) -> DataFrame:
    req = requests_of(read_table(spark, root, "change_requests"), "insert", "invoice_details_view")
    return resolve_note_flags(req)


def flag_label(spark: SparkSession, root: str) -> DataFrame:
    """Each note's type and status flags as their display labels."""
    inv = read_table(spark, root, "invoice")
    return inv.select(
        "invoice_id",
        flags.flag_label("type_invoice", "type").alias("type_invoice_text"),
        flags.flag_label("status", "status").alias("status_text"),
    )


def row_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each note as a flat JSON row image, as the audit stores it."""
    inv = read_table(spark, root, "invoice")
    return inv.select("invoice_id", images.table_image("invoice").alias("image"))


def filter_calendar_day(spark: SparkSession, root: str) -> DataFrame:
    """Notes dated on 15 March 2024."""
    return day_filter(read_table(spark, root, "invoice"), "date_time", "2024-03-15")


# Reference SQL (DuckDB, one view per table) stating what each job above returns.

_LABEL_PAIRS_SQL = """
SELECT DISTINCT p.field AS field, p.value AS value
FROM (SELECT unnest(assignments) AS p FROM change_requests) u
WHERE p.field IN ('type_invoice_text', 'status_text')
"""

LOOSE_LABEL_FLAGS_SQL = f"""
SELECT field, value,
       CASE WHEN value IS NULL THEN NULL
            ELSE lower(trim(value, ' ')) IN ('true', '1', 'да', 'yes', 'y')
              OR (field = 'type_invoice_text' AND lower(trim(value, ' ')) IN ('выгрузка', 'выгрузить', 'отправка'))
              OR (field = 'status_text' AND lower(trim(value, ' ')) IN ('завершено', 'готово', 'выполнено', 'done'))
       END AS flag
FROM ({_LABEL_PAIRS_SQL}) p
"""

_TRIMMED_SQL = "lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g'))"

STRICT_LABEL_FLAGS_SQL = f"""
SELECT field, value,
       CASE WHEN field = 'type_invoice_text' AND value = 'выгрузка' THEN true
            WHEN field = 'type_invoice_text' AND value = 'отгрузка' THEN false
            WHEN field = 'status_text' AND value = 'завершено' THEN true
            WHEN field = 'status_text' AND value = 'в процессе' THEN false
            WHEN {_TRIMMED_SQL} IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN {_TRIMMED_SQL} IN ('f', 'false', 'n', 'no', '0') THEN false
       END AS flag
FROM ({_LABEL_PAIRS_SQL}) p
"""

TIDIED_TEXT_SQL = """
SELECT field, value,
       CASE WHEN field = 'counteragent_name' THEN replace(value, '''', '"')
            ELSE upper(substr(value, 1, 1)) || lower(substr(value, 2)) END AS normalized
FROM (SELECT DISTINCT p.field AS field, p.value AS value
      FROM (SELECT unnest(conditions) AS p FROM change_requests
            UNION ALL SELECT unnest(assignments) AS p FROM change_requests) u
      WHERE p.field IN ('type_invoice_text', 'status_text', 'counteragent_name') AND p.value IS NOT NULL) d
"""

PARTNER_INSERT_VALUES_SQL = """
WITH r AS (
  SELECT seq,
         list_filter(assignments, lambda p: p.field = 'counteragent_name')[1].value AS n,
         list_filter(assignments, lambda p: p.field = 'contact_person')[1].value AS c,
         list_filter(assignments, lambda p: p.field = 'phone_number')[1].value AS ph,
         list_filter(assignments, lambda p: p.field = 'address')[1].value AS a
  FROM change_requests WHERE action = 'insert' AND target = 'counteragent'),
s AS (
  SELECT seq,
         CASE WHEN trim(n, ' ') <> '' THEN n END AS n,
         CASE WHEN trim(c, ' ') <> '' THEN c END AS c,
         CASE WHEN trim(ph, ' ') <> '' THEN ph END AS ph,
         CASE WHEN trim(a, ' ') <> '' THEN a END AS a
  FROM r),
t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(ph, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(ph, ' ') AS BIGINT) END AS phone
  FROM s)
SELECT seq, n AS counteragent_name, c AS contact_person, phone AS phone_number, a AS address,
       CASE WHEN ph IS NOT NULL AND phone IS NULL THEN 'bad_value'
            WHEN n IS NULL OR c IS NULL OR ph IS NULL OR a IS NULL THEN 'missing_required' END AS reason
FROM t
"""

NOTE_INSERT_FLAGS_SQL = """
WITH r AS (
  SELECT seq,
         list_filter(assignments, lambda p: p.field = 'type_invoice_text')[1].value AS tt,
         list_filter(assignments, lambda p: p.field = 'type_invoice_bool')[1].value AS tb,
         list_filter(assignments, lambda p: p.field = 'status_text')[1].value AS st,
         list_filter(assignments, lambda p: p.field = 'status_bool')[1].value AS sb
  FROM change_requests WHERE action = 'insert' AND target = 'invoice_details_view')
SELECT seq,
       CASE WHEN tt IS NOT NULL AND tt <> ''
              THEN lower(trim(tt, ' ')) IN ('true', '1', 'да', 'yes', 'y', 'выгрузка', 'выгрузить', 'отправка')
            WHEN lower(regexp_replace(tb, '^\\s+|\\s+$', '', 'g')) IN ('t', 'true', 'y', 'yes', '1') THEN true
            ELSE false END AS type_invoice,
       CASE WHEN st IS NOT NULL AND st <> ''
              THEN lower(trim(st, ' ')) IN ('true', '1', 'да', 'yes', 'y', 'завершено', 'готово', 'выполнено', 'done')
            WHEN lower(regexp_replace(sb, '^\\s+|\\s+$', '', 'g')) IN ('t', 'true', 'y', 'yes', '1') THEN true
            ELSE false END AS status
FROM r
"""

NOTE_FLAG_LABELS_SQL = """
SELECT invoice_id,
       CASE WHEN type_invoice THEN 'Выгрузка' ELSE 'Отгрузка' END AS type_invoice_text,
       CASE WHEN status THEN 'Завершено' ELSE 'В процессе' END AS status_text
FROM invoice
"""

NOTES_DATED_2024_03_15_SQL = """
SELECT * FROM invoice
WHERE date_time >= TIMESTAMP '2024-03-15 00:00:00' AND date_time < TIMESTAMP '2024-03-16 00:00:00'
"""
