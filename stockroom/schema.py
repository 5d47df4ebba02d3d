"""Declared metadata of the stock tables: schemas, keys, foreign keys and text limits.

Everything that checks, audits or writes a table reads this module, so each rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    # Columns that may be null; every other column is required.
    nullable: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def id_column(self) -> str:
        """First column: the serial id, or the invoice id for line and assignment tables."""
        return self.schema.fields[0].name

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


WAREHOUSE = Table(
    "warehouse",
    _struct(("warehouse_id", LONG), ("warehouse_number", INT), ("address", STRING)),
    ("warehouse_id",),
)
ROOM = Table(
    "room",
    _struct(("room_id", LONG), ("warehouseid", LONG), ("room_number", INT)),
    ("room_id",),
    (ForeignKey("warehouseid", "warehouse", "warehouse_id"),),
)
RACK = Table(
    "rack",
    _struct(("rack_id", LONG), ("roomid", LONG), ("rack_number", INT)),
    ("rack_id",),
    (ForeignKey("roomid", "room", "room_id"),),
)
SHELF = Table(
    "shelf",
    _struct(("shelf_id", LONG), ("rackid", LONG), ("shelf_number", INT)),
    ("shelf_id",),
    (ForeignKey("rackid", "rack", "rack_id"),),
)
DETAILS = Table(
    "details",
    _struct(("detail_id", LONG), ("shelfid", LONG), ("weight", DOUBLE), ("type_detail", STRING)),
    ("detail_id",),
    (ForeignKey("shelfid", "shelf", "shelf_id"),),
)
COUNTERAGENT = Table(
    "counteragent",
    _struct(
        ("counteragent_id", LONG),
        ("counteragent_name", STRING),
        ("contact_person", STRING),
        ("phone_number", LONG),
        ("address", STRING),
    ),
    ("counteragent_id",),
    (),
    {"counteragent_name": 128, "contact_person": 128},
)
EMPLOYEE = Table(
    "employee",
    _struct(
        ("employee_id", LONG),
        ("employee_role", STRING),
        ("last_name", STRING),
        ("first_name", STRING),
        ("patronymic", STRING),
    ),
    ("employee_id",),
    (),
    {"employee_role": 25, "last_name": 35, "first_name": 35, "patronymic": 35},
)
INVOICE = Table(
    "invoice",
    _struct(
        ("invoice_id", LONG),
        ("counteragentid", LONG),
        ("date_time", TS),
        ("type_invoice", BOOL),
        ("status", BOOL),
    ),
    ("invoice_id",),
    (ForeignKey("counteragentid", "counteragent", "counteragent_id"),),
)
INVOICE_DETAIL = Table(
    "invoice_detail",
    _struct(("invoiceid", LONG), ("detailid", LONG), ("quantity", INT)),
    ("invoiceid", "detailid"),
    (
        ForeignKey("invoiceid", "invoice", "invoice_id"),
        ForeignKey("detailid", "details", "detail_id"),
    ),
)
INVOICE_EMPLOYEE = Table(
    "invoice_employee",
    _struct(
        ("invoiceid", LONG),
        ("responsible", LONG),
        ("granted_access", LONG),
        ("when_granted", TS),
    ),
    ("invoiceid", "responsible"),
    (
        ForeignKey("invoiceid", "invoice", "invoice_id"),
        ForeignKey("responsible", "employee", "employee_id"),
        ForeignKey("granted_access", "employee", "employee_id"),
    ),
)
LOG_TABLE = Table(
    "log_table",
    _struct(
        ("log_id", LONG),
        ("table_name", STRING),
        ("action_type", STRING),
        ("record_id", LONG),
        ("action_time", TS),
        ("old_values", STRING),
        ("new_values", STRING),
    ),
    ("log_id",),
    (),
    {},
    ("record_id", "action_time", "old_values", "new_values"),
)

CONDITION_PAIR = T.StructType(
    [T.StructField("field", STRING, True), T.StructField("value", STRING, True)]
)
CHANGE_REQUESTS_SCHEMA = _struct(
    ("seq", LONG),
    ("login", STRING),
    ("ts", TS),
    ("action", STRING),
    ("target", STRING),
    ("conditions", T.ArrayType(CONDITION_PAIR, True)),
    ("assignments", T.ArrayType(CONDITION_PAIR, True)),
)

BUSINESS_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        WAREHOUSE,
        ROOM,
        RACK,
        SHELF,
        DETAILS,
        COUNTERAGENT,
        EMPLOYEE,
        INVOICE,
        INVOICE_DETAIL,
        INVOICE_EMPLOYEE,
    )
}
TABLES: dict[str, Table] = {**BUSINESS_TABLES, LOG_TABLE.name: LOG_TABLE}

# Flat rows of ids and values that each rewrite one note.
NOTE_EDITS_SCHEMA = _struct(
    ("edit_id", LONG),
    ("invoice_id", LONG),
    ("counteragentid", LONG),
    ("date_time", TS),
    ("type_invoice", BOOL),
    ("status", BOOL),
    ("detailid", LONG),
    ("quantity", INT),
    ("responsible", LONG),
    ("granted_access", LONG),
    ("when_granted", TS),
)

# The location hierarchy from the top down: table, id column, parent-id column, number column.
LOCATION_LEVELS = (
    ("warehouse", "warehouse_id", None, "warehouse_number"),
    ("room", "room_id", "warehouseid", "room_number"),
    ("rack", "rack_id", "roomid", "rack_number"),
    ("shelf", "shelf_id", "rackid", "shelf_number"),
)

# Display labels of the two invoice flags, as the note view shows them.
TYPE_LABEL_TRUE = "Выгрузка"
TYPE_LABEL_FALSE = "Отгрузка"
STATUS_LABEL_TRUE = "Завершено"
STATUS_LABEL_FALSE = "В процессе"

# Staff roles as stored in employee.employee_role, and the logins that hold them.
ROLE_CLERK = "Кладовщик"
ROLE_MANAGER = "Менеджер склада"
ROLE_OWNER = "Владелец"
