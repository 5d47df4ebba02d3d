"""Read-only jobs over a data folder: views, searches and table scans.

Each job takes a SparkSession and the folder holding the stock tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import search, views
from stockroom.sources.tables import load_db, scan_table

PARTS_TABLES = ["warehouse", "room", "rack", "shelf", "details"]
NOTE_TABLES = ["invoice", "invoice_detail", "details", "invoice_employee", "employee", "counteragent"]


def flagship_invoice_search(spark: SparkSession, root: str) -> DataFrame:
    """Completed incoming notes for the part type 'Термостат M-182', as the search form shows them."""
    db = load_db(spark, root, NOTE_TABLES)
    form = {"type_invoice_text": "Выгрузка", "status_text": "Завершено", "type_detail": "Термостат M-182"}
    return search.search_invoices(db, form)


def invoice_details_view(spark: SparkSession, root: str) -> DataFrame:
    return views.invoice_details_view(load_db(spark, root, NOTE_TABLES))


def warehouse_details_view(spark: SparkSession, root: str) -> DataFrame:
    return views.warehouse_details_view(load_db(spark, root, PARTS_TABLES))


def invoice_view_variant(spark: SparkSession, root: str) -> DataFrame:
    """The oldest note view: raw ids and flags, no partner join."""
    db = load_db(spark, root, ["invoice", "invoice_detail", "details", "invoice_employee", "employee"])
    return views.invoice_view_variant(db, "ids")


def scan_counteragent_names(spark: SparkSession, root: str) -> DataFrame:
    """Scan of the partner table keeping its id and name columns."""
    return scan_table(load_db(spark, root, ["counteragent"]), "counteragent", ["counteragent_id", "counteragent_name"])


def filter_clerks(spark: SparkSession, root: str) -> DataFrame:
    """Staff form with role 'Кладовщик' and blank names: every clerk, exact role spelling only."""
    db = load_db(spark, root, ["employee"])
    return search.filter_by_example(db["employee"], {"employee_role": "Кладовщик", "first_name": "", "last_name": None})


def search_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts on sites numbered 101 of type 'Термостат M-182'."""
    db = load_db(spark, root, PARTS_TABLES)
    return search.search_parts(db, {"warehouse_number": 101, "type_detail": "Термостат M-182"})


def search_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Notes in progress dated 15 March 2024, with the label and date typed loosely."""
    db = load_db(spark, root, NOTE_TABLES)
    return search.search_invoices(db, {"status_text": "в ПРОЦЕССЕ", "date_time": "15.03.2024"})


def search_employees(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse managers named 'Олег'."""
    db = load_db(spark, root, ["employee"])
    form = {"employee_role": "Менеджер склада", "first_name": "Олег", "last_name": "", "patronymic": ""}
    return search.search_employees(db, form)


def search_counteragents(spark: SparkSession, root: str) -> DataFrame:
    """Partners named ООО "ВекторСервис", typed with single quotes."""
    db = load_db(spark, root, ["counteragent"])
    form = {"counteragent_name": "ООО 'ВекторСервис'", "contact_person": "", "address": ""}
    return search.search_counteragents(db, form)


# Reference SQL (DuckDB, one view per table) stating what each job above returns.

NOTE_VIEW_SQL = """
SELECT i.invoice_id, c.counteragent_name, i.date_time,
       CASE WHEN i.type_invoice THEN 'Выгрузка' ELSE 'Отгрузка' END AS type_invoice_text,
       CASE WHEN i.status THEN 'Завершено' ELSE 'В процессе' END AS status_text,
       d.type_detail, l.quantity,
       e.last_name AS responsible_last_name, e.first_name AS responsible_first_name,
       e.patronymic AS responsible_patronymic, e.employee_id AS responsible_id,
       i.status AS status_bool, i.type_invoice AS type_invoice_bool
FROM invoice i
JOIN counteragent c ON i.counteragentid = c.counteragent_id
JOIN invoice_detail l ON l.invoiceid = i.invoice_id
JOIN details d ON d.detail_id = l.detailid
JOIN invoice_employee a ON a.invoiceid = i.invoice_id
JOIN employee e ON e.employee_id = a.responsible
"""

NOTE_SEARCH_COLUMNS_SQL = """invoice_id, counteragent_name, date_time, type_invoice_text, status_text,
       type_detail, quantity, responsible_last_name, responsible_first_name, responsible_patronymic"""

COMPLETED_INCOMING_THERMOSTAT_NOTES_SQL = f"""
SELECT {NOTE_SEARCH_COLUMNS_SQL} FROM ({NOTE_VIEW_SQL}) v
WHERE type_invoice_text = 'Выгрузка' AND status_text = 'Завершено' AND type_detail = 'Термостат M-182'
"""

NOTES_IN_PROGRESS_ON_DAY_SQL = f"""
SELECT {NOTE_SEARCH_COLUMNS_SQL} FROM ({NOTE_VIEW_SQL}) v
WHERE status_text = 'В процессе'
  AND date_time >= TIMESTAMP '2024-03-15 00:00:00' AND date_time < TIMESTAMP '2024-03-16 00:00:00'
"""

PARTS_VIEW_SQL = """
SELECT w.warehouse_number, r.room_number, k.rack_number, s.shelf_number, d.type_detail, d.weight, d.detail_id
FROM details d
JOIN shelf s ON s.shelf_id = d.shelfid
JOIN rack k ON k.rack_id = s.rackid
JOIN room r ON r.room_id = k.roomid
JOIN warehouse w ON w.warehouse_id = r.warehouseid
"""

THERMOSTATS_ON_SITE_101_SQL = f"""
SELECT * FROM ({PARTS_VIEW_SQL}) v WHERE warehouse_number = 101 AND type_detail = 'Термостат M-182'
"""

OLDEST_NOTE_VIEW_SQL = """
SELECT i.invoice_id, i.counteragentid, i.date_time, i.type_invoice, i.status, l.detailid, l.quantity,
       e.last_name AS responsible_last_name, e.first_name AS responsible_first_name,
       e.patronymic AS responsible_patronymic
FROM invoice i
JOIN invoice_detail l ON l.invoiceid = i.invoice_id
JOIN details d ON d.detail_id = l.detailid
JOIN invoice_employee a ON a.invoiceid = i.invoice_id
JOIN employee e ON e.employee_id = a.responsible
"""

PARTNER_ID_NAME_SCAN_SQL = "SELECT counteragent_id, counteragent_name FROM counteragent"

CLERKS_SQL = "SELECT * FROM employee WHERE employee_role = 'Кладовщик'"

MANAGERS_NAMED_OLEG_SQL = "SELECT * FROM employee WHERE employee_role = 'Менеджер склада' AND first_name = 'Олег'"

VEKTORSERVIS_PARTNERS_SQL = """SELECT * FROM counteragent WHERE counteragent_name = 'ООО "ВекторСервис"'"""
