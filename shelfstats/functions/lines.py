"""Column expressions for delivered comma-delimited lines.

Delivered files have no quoting convention.  A line may start with a
byte-order mark and end in a carriage return; both are dropped once before
a line is judged.  Counts are 32-bit signed integers written as an
optional minus sign and ASCII digits, with ``\\N`` for a missing count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"
NULL_MARK = "\\N"


def strip_line(value: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(value.startswith(BOM), value.substr(F.lit(2), F.length(value))) \
        .otherwise(value)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)) \
        .otherwise(no_bom)


def fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty fields kept."""
    return F.split(line, ",", -1)


def int32_or_null(text: Column) -> Column:
    """``text`` as a 32-bit integer when it is ``-?[0-9]+`` and in range."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def is_int32_text(text: Column) -> Column:
    """True when ``text`` is an optional minus and digits within 32 bits."""
    return text.rlike(r"^-?[0-9]+\z") & text.try_cast("int").isNotNull()


def file_kind(file: Column) -> Column:
    """``menu``, ``cons`` or ``other`` from a delivered file's name."""
    return (F.when(file.startswith("menu_"), F.lit("menu"))
            .when(file.startswith("cons_"), F.lit("cons"))
            .otherwise(F.lit("other")))


def file_date(file: Column) -> Column:
    """The date in a file's name, the third part between ``_``; NULL if it is none."""
    text = F.get(F.split(file, "_", -1), 2)
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(text, F.lit("yyyyMMdd"))).cast("date")


def file_source(file: Column) -> Column:
    """The source letter: text between the first and second ``_``."""
    return F.substring_index(F.substring_index(file, "_", 2), "_", -1)
