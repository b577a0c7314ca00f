"""Chat formatting: every participant of a conversation once as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, system: str = "system") -> DataFrame:
    """Render conversations (conv_id, turn, role, text) from each participant's side.

    Returns conv_id, perspective, text, loss_spans, n_messages.  For
    every speaker other than ``system``, that speaker's messages are headed
    ``assistant`` and all others ``user name=<speaker>``; system messages stay
    as they are.  ``loss_spans`` holds the (start, end) code points of the
    assistant's words and end markers, the part of ``text`` to train on.

    A conversation is one row for each of its speakers, however long it is.
    Messages go by turn, nulls first.  One stored more than once with all columns equal counts once; others of
    equal turn go by speaker, then text.  A null speaker is named unknown and gets no perspective, a null
    text is empty, and markers inside a text are broken up so that no text
    can forge a turn.  A conversation without participants gives no row.
    """
    safe = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    messages = turns.select(
        "conv_id",
        F.struct(F.col("turn"), F.regexp_replace(F.col("role").cast("string"), r"\s+", "_").alias("role"), safe.alias("text")).alias("m"),
    ).distinct()
    speakers = (
        messages.filter(F.col("m.role").isNotNull() & (F.col("m.role") != system))
        .select("conv_id", F.col("m.role").alias("perspective"))
        .distinct()
    )
    whole = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("messages"))
    head = (
        f"case when m.role = '{system}' then '{system}' when m.role = perspective then 'assistant' "
        "else concat('user name=', coalesce(m.role, 'unknown')) end"
    )
    sides = f"transform(messages, m -> named_struct('own', m.role <=> perspective, 'head', concat('{START}', {head}, '\\n'), 'body', concat(m.text, '{END}\\n')))"
    spans = (
        "aggregate(sides, named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>)), (s, x) -> named_struct("
        "'at', s.at + length(x.head) + length(x.body), 'spans', if(x.own, concat(s.spans, array(named_struct("
        "'start', s.at + length(x.head), 'end', s.at + length(x.head) + length(x.body) - 1))), s.spans)), s -> s.spans)"
    )
    return (
        whole.join(speakers, whole.conv_id.eqNullSafe(speakers.conv_id))
        .select(whole.conv_id, "perspective", F.size("messages").alias("n_messages"), F.expr(sides).alias("sides"))
        .select(
            "conv_id",
            "perspective",
            F.expr("array_join(transform(sides, x -> concat(x.head, x.body)), '')").alias("text"),
            F.expr(spans).alias("loss_spans"),
            "n_messages",
        )
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
