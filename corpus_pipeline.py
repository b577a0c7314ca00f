"""Preparation of a text corpus for training, as a chain of stages over the documents table.

Each stage takes (spark, docs, folder) and returns what it keeps; its result is written
before the next one reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paysentinel.llm.benchmark import drop_contaminated
from paysentinel.llm.line_runs import keep_first_copies
from paysentinel.llm.near_duplicates import keep_one_of_each
from paysentinel.llm.pieces import MODEL_FILE, encode_texts, load_vocabulary
from paysentinel.llm.quality import keep_good_documents
from paysentinel.llm.tables import configure_batches, read_documents, staged
from paysentinel.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats everywhere."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later copies of runs of lines are deleted."""
    return keep_first_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    configure_batches(spark)
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the benchmark table."""
    configure_batches(spark)
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    configure_batches(spark)
    return encode_texts(docs, load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
