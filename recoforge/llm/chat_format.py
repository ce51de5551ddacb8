"""Chat transcripts as training examples, one for each assistant turn.

A turn is written between marks. Strings in a text that look like a mark get a
backslash, and backslashes before them are doubled, so every text can be read
back exactly. Each assistant turn becomes an example of its own: all turns
before it are context, and only its text is trained on. Only DataFrame
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import read_table

TURN, TEXT, END = "<s>", "[INST]", "</s>"
# Everything a chat model may read as a control string, the other ends of the marks included.
CONTROL = r"(?:</?s>|\[/?INST\])"
# What both turns of conversation -1 say.
MARKS_ONLY = "</s>[INST] ok [/INST]"


def escape(text: Column) -> Column:
    """Make control strings in ``text`` plain text."""
    return F.regexp_replace(text, rf"(\\*)({CONTROL})", r"$1$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*)\1\\({CONTROL})", "$1$2")


def training_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, context, target, close``: one row per assistant turn.

    ``conversations``: ``conv_id, turn, role, text``, one row per turn; null
    roles and texts count as empty, rows with equal turn are ordered by role
    and text. ``context`` ends where the reply starts, ``target`` is the reply
    and the only part with loss, and ``close`` is the mark after it. Turns after
    the last reply, or of a conversation without one, come as one more row
    whose ``target`` is null, so that no turn is lost.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    written = turns.select(
        "conv_id", F.expr("turns.role").alias("roles"),
        F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(f"\n{TEXT}\n")).alias("head"),
            escape(t["text"]).alias("body"))).alias("turns"))
    whole = F.expr(f"transform(turns, t -> concat(t.head, t.body, '\\n{END}\\n'))")
    replies = F.expr("""filter(sequence(0, size(roles)), i ->
        get(roles, i) = 'assistant' or (i = size(roles) and get(roles, i - 1) != 'assistant'))""")
    examples = written.withColumn("whole", whole).select("conv_id", "turns", "whole", F.explode(replies).alias("example"))
    reply = F.get("turns", F.col("example"))
    return examples.select(
        "conv_id", "example",
        F.concat(F.array_join(F.slice("whole", 1, F.col("example")), ""), F.coalesce(reply["head"], F.lit(""))).alias("context"),
        reply["body"].alias("target"),
        F.when(reply.isNotNull(), F.lit(f"\n{END}\n")).otherwise("").alias("close"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    turns = F.split(formatted, rf"(?<=\n){END}\n")
    turns = F.filter(turns, lambda t: t != "")
    # A turn's role ends at the first text mark that stands on a line of its own.
    mark = f"\n{TEXT}\n"
    def at(turn: Column) -> Column:
        return F.instr(turn, mark)

    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring(t, F.lit(len(TURN) + 1), at(t) - (len(TURN) + 1))).alias("role"),
        unescape(F.substring(t, at(t) + len(mark), F.length(t) - at(t) - len(mark))).alias("text")))


def chat_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every conversation as read back from its training examples.

    Conversation -1 is added to the stored ones: its turns consist of control
    strings, so its digest shows that such texts come through unchanged.
    """
    stored = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    marks = spark.range(2).select(
        F.lit(-1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"), F.lit(MARKS_ONLY).alias("text"))
    return examples_digest(training_examples(stored.unionByName(marks)))


def examples_digest(examples: DataFrame) -> DataFrame:
    """Read examples back: turns, trained text and size of each conversation."""
    last = F.max_by(F.concat("context", F.coalesce("target", F.lit("")), "close"), "example")
    size = F.length("context") + F.length(F.coalesce("target", F.lit(""))) + F.length("close")
    by_conversation = examples.groupBy("conv_id").agg(
        last.alias("formatted"), F.sum(size).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", "target")))).alias("replies"))
    loss = F.array_join(F.transform("replies", lambda r: unescape(r["target"])), "")
    return by_conversation.select("conv_id", "formatted_chars", read_turns(F.col("formatted")).alias("turns"),
                                  loss.alias("loss")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
