"""The named jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame."""
