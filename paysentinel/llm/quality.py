"""Quality rules: text measures, and documents that are mostly lines repeated across their host.

Everything is a built-in column expression.  The host-wide part works on line
hashes: a line counts once per distinct document text, so exact copies of one
page do not make its lines look like boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm.tables import read_documents, staged, text_or_empty

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line found in more than this percentage of a host's distinct texts is boilerplate there, whatever the size of the host.
MAX_PERCENT_OF_HOST = 5
#: In a small host, a line in up to this many distinct texts is not boilerplate yet.
MAX_TEXTS_PER_HOST = 10
#: A document is depleted when less than this percentage of its words stands in other lines.
MIN_LEFT_PERCENT = 10

#: Characters between words.
SPACES = r" \t\n\x0B\f\r"


def words_of(text) -> F.Column:
    """The words of a text: runs without space, tab, newline, vertical tab, form feed or carriage return."""
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")


def _repeated_starts(windows: str) -> tuple[F.Column, F.Column]:
    """Sorted (hash, start) pairs of the windows, and the starts of windows found at least twice, in order.

    Sorted pairs put equal windows side by side; the starts of repeated
    windows, in order, then cover three words each less what the next one covers.
    """
    sorted_windows = F.sort_array(F.transform(F.col(windows), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.expr(
        "array_sort(transform(filter(pairs, (x, j) -> "
        "(j > 0 and pairs[greatest(j - 1, 0)].h = x.h) or (j < size(pairs) - 1 and pairs[least(j + 1, size(pairs) - 1)].h = x.h)), x -> x.i))"
    )
    return sorted_windows, starts


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document: word, symbol, repeated-line and repeated-word counts of the whole text; a null text has none.

    Returns ``docs`` with n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words added.  Existing columns of those names are replaced.
    """
    text = text_or_empty()
    words = docs.withColumn("_words", words_of(text))
    counted = words.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "_lines": F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{SPACES}]")),
            "_windows": F.expr("transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))"),
        }
    ).drop("_words")
    repeated = F.size("_windows") > F.size(F.array_distinct("_windows"))
    pairs, starts = _repeated_starts("_windows")
    return (
        counted.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("pairs", F.when(repeated, pairs))
        .drop("_lines", "_windows")
        .withColumn("_starts", F.when(F.col("pairs").isNotNull(), starts))
        .drop("pairs")
        .withColumn(
            "n_repeat_words",
            F.expr(
                "coalesce(aggregate(_starts, named_struct('n', 0L, 'end', 0), "
                "(a, s) -> named_struct('n', a.n + s + 3 - greatest(s, a.end), 'end', s + 3), a -> a.n), 0L)"
            ),
        )
        .drop("_starts")
    )


def failed_base(n_words="n_words", n_repeat_words="n_repeat_words") -> F.Column:
    return (F.col(n_words) < MIN_WORDS) | (100 * F.col(n_repeat_words) > MAX_REPEATED_PERCENT * F.col(n_words))


def line_marks(text) -> F.Column:
    """Of every line of a text, in order: the hash of its normalised form and its number of words; null for a blank line.

    Lines are compared in lower case, with every number written as 0 and runs
    of white space as one space, so dates and page numbers do not hide boilerplate.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    trimmed = F.transform(F.split(plain, "\n", -1), F.trim)
    return F.transform(
        trimmed,
        lambda x: F.when(
            x != "",
            F.struct(F.xxhash64(x).alias("line"), F.size(F.split(x, " ")).alias("words")),
        ),
    )


def marked_pages(docs: DataFrame, host: str) -> DataFrame:
    """``docs`` with host, copy and marks added: ``copy`` identifies the exact text, ``marks`` are those of its lines that are not blank."""
    text = text_or_empty()
    return docs.withColumns({"host": F.coalesce(F.col(host).cast("string"), F.lit("")), "copy": F.xxhash64(text), "marks": F.array_compact(line_marks(text))})


def host_boilerplate(pages: DataFrame, max_texts: int = MAX_TEXTS_PER_HOST) -> DataFrame:
    """``host`` and ``boilerplate``, the hashes of the lines above the host's limit, for hosts that have any.

    A line is above the limit when more than ``MAX_PERCENT_OF_HOST`` of the host's distinct texts have it, and more than ``max_texts``.
    Exact copies of a text count once.  Versions of one page that differ anywhere are
    different texts, so a page kept in that many versions is boilerplate of its host just as a template is.
    Counting goes through partial aggregates keyed by (host, line, text), so neither a host
    with a third of all documents nor one very common line gathers in a task.
    """
    lines = pages.select("host", "copy", F.explode("marks.line").alias("line")).distinct().groupBy("host", "line").agg(F.count("*").alias("texts")).filter(F.col("texts") > max_texts)
    sizes = pages.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("all"))
    found = lines.join(sizes, "host").filter(100 * F.col("texts") > MAX_PERCENT_OF_HOST * F.col("all"))
    # At most 100 / MAX_PERCENT_OF_HOST times the lines of an average text are that frequent.
    return staged(found.groupBy("host").agg(F.collect_set("line").alias("boilerplate")), "host_boilerplate")


def boilerplate_lines(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS_PER_HOST) -> DataFrame:
    """Every line of a document that is above its host's limit: doc_id, line, words."""
    pages = staged(marked_pages(docs, host).select("doc_id", "host", "copy", "marks"), "host_pages")
    found = F.expr("filter(marks, x -> array_contains(boilerplate, x.line))")
    return pages.join(host_boilerplate(pages, max_texts), "host").select("doc_id", F.inline(found)).select("doc_id", "line", "words")


def _verdicts(docs: DataFrame, host: str, max_texts: int) -> DataFrame:
    """``quality_verdicts`` with host and copy, which tell rows apart whose doc_id is null or not unique."""
    # A table, since a filter on the verdict would else be pushed into the measures and compute them for every word.
    texts = docs.select("doc_id", F.col(host).alias("host"), F.col("text").cast("string").alias("text"))
    pages = staged(text_measures(marked_pages(texts, "host")).drop("text"), "text_measures")
    found = F.expr("filter(marks, x -> array_contains(boilerplate, x.line))")
    return (
        pages.join(host_boilerplate(pages, max_texts), "host", "left")
        .withColumn("marks", F.coalesce(found, F.array()))
        .withColumn("base_failed", failed_base())
        .withColumn("boilerplate_words", F.aggregate("marks", F.lit(0), lambda n, x: n + x["words"]).cast("long"))
        .withColumn("boilerplate", F.when(F.size("marks") > 0, F.array_distinct("marks.line")))
        .withColumn("kept", ~F.col("base_failed") & (100 * (F.col("n_words") - F.col("boilerplate_words")) >= MIN_LEFT_PERCENT * F.col("n_words")))
        .drop("marks")
    )


def quality_verdicts(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS_PER_HOST) -> DataFrame:
    """``doc_id``, the text measures, base_failed, boilerplate_words, boilerplate (line hashes) and kept, one row per document.

    A document is kept unless it fails the base rules (too short, or mostly
    repeated phrases) or is depleted: what is left without the host's
    boilerplate lines is under ``MIN_LEFT_PERCENT`` of its words.  A null or
    empty text fails as too short; documents without a host share one.
    """
    return _verdicts(docs, host, max_texts).drop("host", "copy")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of every document, without the texts."""
    return quality_verdicts(read_documents(spark, folder)).drop("boilerplate")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their hosts' boilerplate lines, in the columns they came with."""
    key = ["_id", "_host", "_copy"]
    verdicts = _verdicts(docs, "source", MAX_TEXTS_PER_HOST).filter("kept").select(*[F.col(k).alias(f"_{k}") for k in ("host", "copy", "boilerplate")], F.col("doc_id").alias("_id")).dropDuplicates(key)
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.coalesce(docs["source"].cast("string"), F.lit("")) == F.col("_host")) & (F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit(""))) == F.col("_copy"))
    marked = docs.join(verdicts, same).withColumn("_marks", F.when(F.col("_boilerplate").isNotNull(), line_marks(F.col("text"))))
    left = F.expr("array_join(filter(split(text, '\\n', -1), (x, i) -> not coalesce(array_contains(_boilerplate, _marks[i].line), false)), '\\n')")
    return marked.withColumn("text", F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(left)).select(*docs.columns)
