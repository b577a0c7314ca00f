"""Line deduplication: repeated runs of lines, found by prefix doubling over line ids.

Every position of every document starts a suffix of line ids.  Prefix doubling
names the first 1, 2, 4, ... lines of each suffix, combining the name at a
position with the one where it ends; suffixes with equal names share that
prefix.  After each round only names that occur more than once go on, so a line found
nowhere else leaves the work at once.  The suffixes that share
``min_lines`` lines, or fewer with ``min_words`` words, form an interval; its first
member is the original and the lines of all others are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentinel.llm.tables import read_documents, staged

MIN_LINES = 3
#: A run of fewer lines counts when it has this many words, so long paragraphs on a line or two are found.
MIN_WORDS = 50

#: Lines of a text that are not blank, with their numbers.
_FILLED = "filter(transform(split(text, '\\n', -1), (x, i) -> struct(i as line, trim(x) as words)), x -> x.words rlike '[^ \\t\\x0B\\f\\r]')"


def _shared(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose name another one has too."""
    names = suffixes.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name")
    return staged(suffixes.join(names, "name"), "line_suffixes")


def _longer(suffixes: DataFrame, lines: int) -> DataFrame:
    """The suffixes named by ``lines`` more lines, where the name that many lines on is shared as well."""
    in_document = Window.partitionBy("doc_id").orderBy("at")
    then = F.lead(F.struct("at", "name", "upto"), lines).over(in_document)
    ahead = suffixes.withColumn("then", then).filter(F.col("then.at") == F.col("at") + lines)
    return ahead.select("doc_id", "at", F.xxhash64("name", "then.name").alias("name"), "before", "then.upto")


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``repeated``: which of its filled lines, counted from 0, lie in a later copy of a run.

    A run is consecutive lines, blank ones not counted, equal but for spaces at
    their ends: at least ``min_lines`` of them, or fewer with at least ``min_words`` words.
    The copy with the smallest doc_id, then the earliest, stays.  Overlapping
    copies add up, so runs go at their full length.  Documents without repeated runs have no row.
    """
    marks = F.expr(f"transform({_FILLED}, x -> struct(xxhash64(x.words) as name, regexp_count(x.words, '[^ \\\\t\\\\x0B\\\\f\\\\r]+') as words))")
    lines = _shared(staged(docs.select("doc_id", F.posexplode(marks).alias("at", "mark")).select("doc_id", "at", "mark.*"), "line_ids"))
    # Words before and up to the end of a suffix; only shared lines are counted, and a shared run has no others.
    upto = F.sum("words").over(Window.partitionBy("doc_id").orderBy("at"))
    suffixes, size, runs = lines.select("doc_id", "at", "name", (upto - F.col("words")).alias("before"), upto.alias("upto")), 1, []
    wordy = F.col("upto") - F.col("before") >= min_words
    while size < min_lines:
        step = min(size, min_lines - size)
        runs.append(suffixes.filter(wordy).withColumn("size", F.lit(size)))
        runs += [_shared(_longer(suffixes, k).filter(wordy)).withColumn("size", F.lit(size + k)) for k in range(1, step)]
        suffixes = _shared(_longer(suffixes, step))
        size += step
    found = suffixes.withColumn("size", F.lit(size)).select("doc_id", "at", "name", "size")
    for run in runs:
        found = found.unionByName(run.select("doc_id", "at", "name", "size"))
    first = found.groupBy("size", "name").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    later = found.join(first, ["size", "name"]).filter(F.struct("doc_id", "at") != F.col("first"))
    return later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1)))).alias("repeated"))


def delete_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` with later copies of line runs deleted from ``text``, and ``n_lines`` and ``n_removed`` added.

    Other lines stay as they are, blank ones included.  A document that is a
    later copy as a whole is left with no filled line.  A null text stays null with 0 lines.
    """
    found = repeated_runs(docs.select("doc_id", F.col("text").cast("string").alias("text")), min_lines)
    removed = F.when(F.col("repeated").isNotNull(), F.expr(f"transform({_FILLED}, x -> x.line)"))
    left = F.expr("transform(array_except(sequence(0, size(_lines) - 1), transform(repeated, k -> _filled[k])), i -> _lines[i])")
    return (
        docs.drop("n_lines", "n_removed")
        .join(found, "doc_id", "left")
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.expr(f"size({_FILLED})")).cast("long"))
        .withColumn("n_removed", F.coalesce(F.array_size("repeated"), F.lit(0)).cast("long"))
        .withColumns({"_filled": removed, "_lines": F.when(F.col("repeated").isNotNull(), F.split("text", "\n", -1))})
        .withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .drop("repeated", "_filled", "_lines")
    )


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the later copies of line runs: doc_id, n_lines, n_removed, text."""
    return delete_repeated_runs(read_documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "text")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The documents without later copies of line runs, in the columns they came with; one left without words goes."""
    left = delete_repeated_runs(docs)
    return left.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines"))).select(*docs.columns)
