"""Metric tables in a warehouse, appended to by micro-batches that may be replayed.

A stream hands its rows to a write function ``write(table, rows)``.  Every row carries ``writer``
(the id of the stream's checkpoint) and ``batch_id``, which together name the
micro-batch it came from: a replay can be told from new rows, and a stream
started anew on an empty checkpoint, which counts its batches from 0 again, is another writer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

WriteRows = Callable[[str, DataFrame], None]
BATCH = ["writer", "batch_id"]


def catalog_tables(database: str, file_format: str = "parquet") -> WriteRows:
    """Write to tables of the session's catalog, created when first written to.

    Tables are partitioned by micro-batch and a replay overwrites exactly its own partition.
    """

    def write(table: str, rows: DataFrame) -> None:
        spark, name = rows.sparkSession, f"{database}.{table}"
        columns = [c for c in rows.columns if c not in BATCH] + BATCH
        if not spark.catalog.tableExists(name):
            empty = rows.select(*columns).limit(0)
            empty.write.format(file_format).partitionBy(*BATCH).option("partitionOverwriteMode", "dynamic").saveAsTable(name)
        rows.select(*columns).write.insertInto(name, overwrite=True)

    return write


def append_only(append: WriteRows, read: Callable[[SparkSession, str], DataFrame | None], key: list[str]) -> WriteRows:
    """Write through ``append`` to a warehouse that cannot overwrite.

    Rows of the same micro-batch that an earlier try has already written are left
    out; ``read`` returns a table as it stands, or None before its first row.
    ``key`` names the columns that tell the rows of one micro-batch apart; a column that a table lacks is ignored.
    """

    def write(table: str, rows: DataFrame) -> None:
        existing = read(rows.sparkSession, table)
        if existing is not None:
            same_row = [*BATCH, *[c for c in key if c in rows.columns]]
            match = None
            there = existing.select(*[existing[c].alias(f"_{c}") for c in same_row])
            for c in same_row:
                equal = rows[c].eqNullSafe(there[f"_{c}"])
                match = equal if match is None else match & equal
            rows = rows.join(there, match, "left_anti")
        append(table, rows)

    return write
