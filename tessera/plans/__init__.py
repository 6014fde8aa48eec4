"""Runnable jobs. Each takes ``(spark, folder)``, reads named tables from ``folder`` and
returns a DataFrame; jobs with a written result also write it under the shared folder.

Where a job's result can be stated exactly in SQL, the SQL sits beside it as a
constant named for what it computes, written for DuckDB over the same tables.
"""
