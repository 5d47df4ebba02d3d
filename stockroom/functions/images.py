"""Row images: whole rows as flat JSON objects, as the audit log stores them, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import schema as S


def timestamp_text(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', with '.ffffff' only when the fraction of a second is not zero."""
    fraction = F.date_format(c, "SSSSSS")
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(fraction == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), fraction))


def row_image(columns: list[tuple[str, T.DataType]]) -> Column:
    """A JSON object with one key per column; null columns keep their key with a JSON null."""
    fields = []
    for name, dtype in columns:
        c = F.col(name)
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            c = timestamp_text(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def table_image(table: str) -> Column:
    """Row image of a stock table row, keyed by its declared columns."""
    t = S.TABLES[table]
    return row_image([(f.name, f.dataType) for f in t.schema.fields])


def decode_image(image: Column | str, table: str) -> Column:
    """Parse a stored row image into a struct with the table's declared types.

    A missing key or JSON null gives null; whole numbers read as doubles where the column is one.
    """
    c = F.col(image) if isinstance(image, str) else image
    return F.from_json(c, S.TABLES[table].schema)
