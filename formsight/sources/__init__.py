"""Readers and writers for the delivered tables, CSV files and JDBC databases."""
from formsight.sources.jdbc import read_jdbc, write_jdbc
from formsight.sources.tables import conform_forms, read_forms, read_table

__all__ = [
    "conform_forms",
    "read_forms",
    "read_jdbc",
    "read_table",
    "write_jdbc",
]
