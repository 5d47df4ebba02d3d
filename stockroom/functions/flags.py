"""Reading typed labels as the two invoice flags, and showing the flags as labels.

All functions return native Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom import schema as S
from stockroom.functions.text import trim_whitespace

# Words read as true by the note forms, after trimming spaces and lower-casing.
TRUE_WORDS_BOTH = ["true", "1", "да", "yes", "y"]
TRUE_WORDS_TYPE = ["выгрузка", "выгрузить", "отправка"]
TRUE_WORDS_STATUS = ["завершено", "готово", "выполнено", "done"]

# Spellings of a plain boolean, read case-insensitively after trimming white space.
BOOLEAN_TRUE = ["t", "true", "y", "yes", "1"]
BOOLEAN_FALSE = ["f", "false", "n", "no", "0"]

# The strict older labels: only these exact lower-case texts convert.
STRICT_TYPE_TRUE, STRICT_TYPE_FALSE = "выгрузка", "отгрузка"
STRICT_STATUS_TRUE, STRICT_STATUS_FALSE = "завершено", "в процессе"


def _is_type_field(field: str) -> bool:
    return field in ("type", "type_invoice", "type_invoice_text")


def text_to_boolean(value: Column | str, field: str = "status") -> Column:
    """Loose reading of a typed label: true for the word lists, false for other text, null for null.

    `field` is 'type' (or a type column name) for the note type; anything else uses the status list.
    """
    c = F.col(value) if isinstance(value, str) else value
    words = TRUE_WORDS_BOTH + (TRUE_WORDS_TYPE if _is_type_field(field) else TRUE_WORDS_STATUS)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(F.trim(c)).isin(words))


def text_to_boolean_by_field(value: Column, field: Column) -> Column:
    """As text_to_boolean, with the field name taken per row ('type_invoice_text' picks the type list)."""
    return F.when(field == F.lit("type_invoice_text"), text_to_boolean(value, "type")).otherwise(
        text_to_boolean(value, "status")
    )


def parse_boolean(value: Column | str) -> Column:
    """A plain boolean spelling (t/true/y/yes/1, f/false/n/no/0, any case, trimmed), else null."""
    c = F.col(value) if isinstance(value, str) else value
    w = F.lower(trim_whitespace(c))
    return F.when(w.isin(BOOLEAN_TRUE), F.lit(True)).when(w.isin(BOOLEAN_FALSE), F.lit(False))


def label_to_boolean(value: Column | str, field: str) -> Column:
    """Strict reading: only the exact lower-case labels convert; other text is read as a boolean."""
    c = F.col(value) if isinstance(value, str) else value
    if _is_type_field(field):
        yes, no = STRICT_TYPE_TRUE, STRICT_TYPE_FALSE
    else:
        yes, no = STRICT_STATUS_TRUE, STRICT_STATUS_FALSE
    return F.when(c == F.lit(yes), F.lit(True)).when(c == F.lit(no), F.lit(False)).otherwise(parse_boolean(c))


def label_to_boolean_by_field(value: Column, field: Column) -> Column:
    return F.when(field == F.lit("type_invoice_text"), label_to_boolean(value, "type")).otherwise(
        label_to_boolean(value, "status")
    )


def flag_label(flag: Column | str, field: str) -> Column:
    """Display label of a flag; a null status shows as in progress."""
    c = F.col(flag) if isinstance(flag, str) else flag
    if _is_type_field(field):
        return F.when(c, F.lit(S.TYPE_LABEL_TRUE)).otherwise(F.lit(S.TYPE_LABEL_FALSE))
    return F.when(c, F.lit(S.STATUS_LABEL_TRUE)).otherwise(F.lit(S.STATUS_LABEL_FALSE))


def resolve_flag(label: Column, flag_text: Column, field: str, blank_is_trimmed: bool = False) -> Column:
    """Use the label if given, else the typed boolean, else false."""
    given = label.isNotNull() & ((F.trim(label) if blank_is_trimmed else label) != F.lit(""))
    return F.when(given, text_to_boolean(label, field)).otherwise(
        F.coalesce(parse_boolean(flag_text), F.lit(False))
    )
