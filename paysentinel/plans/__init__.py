"""Batch jobs over a folder of monitor tables, one function per report.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables
as ``<name>.parquet`` and returns a lazy DataFrame.
"""
