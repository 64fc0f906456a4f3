"""Column rules shared by the jobs."""

from formsight.functions.values import (
    FLAT_COLUMNS,
    INT_COLUMNS,
    LAYOUT_COLUMNS,
    STAT_COLUMNS,
    as_int,
    password_status,
    strict_int,
)

__all__ = [
    "FLAT_COLUMNS",
    "INT_COLUMNS",
    "LAYOUT_COLUMNS",
    "STAT_COLUMNS",
    "as_int",
    "password_status",
    "strict_int",
]
