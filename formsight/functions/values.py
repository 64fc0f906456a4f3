"""Value rules: reading delivered integers and judging password requests.

All rules are plain Column expressions, so they stay inside whole-stage code
generation and can be pushed into scans where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The flat stats schema, in the order the loader binds columns by position.
FLAT_COLUMNS = (
    "name", "variation", "type1", "type2", "total",
    "hp", "attack", "defense", "specialatk", "specialdef", "speed",
)
# The six component stats.
STAT_COLUMNS = ("hp", "attack", "defense", "specialatk", "specialdef", "speed")
# Columns stored as 32-bit integers.
INT_COLUMNS = ("total",) + STAT_COLUMNS
# Column order of the laid-out table: stats, then types, partition column last.
LAYOUT_COLUMNS = (
    "name", "variation", "hp", "attack", "defense", "specialatk", "specialdef",
    "speed", "type1", "type2", "total",
)

# An optional sign followed by ASCII digits, after spaces are trimmed.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_int(text: Column | str) -> Column:
    """Read delivered text as a 32-bit integer, or NULL.

    Spaces around the value are ignored.  Anything other than an optional sign
    and digits (words, decimals such as ``512.0``, empty text) is NULL, and so
    is a value outside the 32-bit range.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def as_int(col: Column, data_type: str) -> Column:
    """Conform a column of any delivered type to a 32-bit integer."""
    if data_type == "int":
        return col
    if data_type in ("tinyint", "smallint"):
        return col.cast("int")
    if data_type == "string":
        return strict_int(col)
    return strict_int(col.cast("string"))


def password_status(new_password: Column | str, confirmation: Column | str) -> Column:
    """``blank`` for a NULL or empty new password, ``ok`` when the confirmation
    matches it exactly, otherwise ``mismatch`` (a NULL confirmation included)."""
    new = F.col(new_password) if isinstance(new_password, str) else new_password
    conf = F.col(confirmation) if isinstance(confirmation, str) else confirmation
    return (
        F.when(new.isNull() | (new == F.lit("")), F.lit("blank"))
        .when(new == conf, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
