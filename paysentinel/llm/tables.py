"""Readers and staging of the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.session import materialize
from paysentinel.sources.tables import read_table


def configure_batches(spark: SparkSession) -> None:
    """Send texts to Python tasks in batches of bounded size, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table."""
    configure_batches(spark)
    return read_table(spark, folder, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a table in the shared checkpoint folder, so later steps neither recompute nor lose it."""
    return materialize(df, name)


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
