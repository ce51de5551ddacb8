"""Removal of repeated runs of lines, from a suffix index over line identifiers.

A text is a sequence of line identifiers. Prefix doubling gives each suffix an
identifier for its first 1, 2, 4, ... lines, made from two identifiers half as
long. A run counts once it holds enough words, so each suffix is looked up by
its shortest such prefix; suffixes that agree on it form one interval of the
suffix array with a common prefix at least that long. A repeat may end a few
lines later, too few for a run of their own, so the longer prefixes are looked
up as well, up to where the next suffix takes over. The first suffix of an
interval keeps its lines and the others lose them; overlapping runs add up to
the maximal repeated run. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import read_table, stored


def _suffixes(documents: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, line, last, words, run``: the long-enough runs that are the shortest from their first or to their last line."""
    # Each line holds a word, so a run of min_words lines is always enough.
    levels = max(min_words - 1, 0).bit_length()
    step = documents.select("doc_id", F.expr(r"""
        filter(transform(split(text, '\n'), (l, i) -> struct(
            i as line, xxhash64(l) as id, size(filter(split(l, '[\\x20\\x09-\\x0D]+'), w -> w != '')) as words)),
            l -> l.words > 0)""").alias("lines"))
    step = step.select("doc_id", F.expr("lines.line").alias("line"), F.expr("lines.id").alias("id0"),
                       F.expr("lines.words").alias("words0"))
    for k in range(levels):
        step = step.withColumns({
            f"id{k + 1}": F.expr(f"transform(id{k}, (x, i) -> xxhash64(x, get(id{k}, i + {1 << k})))"),
            f"words{k + 1}": F.expr(f"transform(words{k}, (x, i) -> x + get(words{k}, i + {1 << k}))")})
    # Longest prefix that is still too short, by binary descent; one more line makes the run.
    step = step.withColumn("short", F.expr("transform(line, x -> struct(0 as lines, 0 as words))"))
    for k in reversed(range(levels + 1)):
        step = step.withColumn("short", F.expr(f"""
            transform(short, (s, i) -> if(s.words + get(words{k}, i + s.lines) < {min_words},
                struct(s.lines + {1 << k} as lines, s.words + get(words{k}, i + s.lines) as words), s))"""))
    halves = " ".join(
        f"when n >= {1 << k} then xxhash64(get(id{k}, i), get(id{k}, i + n - {1 << k}), n)"
        for k in reversed(range(levels + 1)))
    # Runs from line i that the next line's shortest run does not reach beyond.
    lengths = "sequence(s.lines + 1, greatest(s.lines, get(short, i + 1).lines) + 1)"
    return step.select("doc_id", F.explode(F.expr(f"""
        filter(flatten(transform(short, (s, i) -> transform({lengths}, n -> struct(
            get(line, i) as line, get(line, i + n - 1) as last, s.words as words, case {halves} end as run)))),
            s -> s.last is not null)""")).alias("suffix")).select("doc_id", "suffix.*")


def drop_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete runs of whole lines, ``min_words`` words or longer, that occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one. ``documents``: ``doc_id`` (unique) and ``text``; other columns pass
    through, but for ``removed_lines``, which is added (and replaced if present):
    how many lines the text lost. Null texts stay null. Lines without a word
    never count and stay, unless they lie inside a deleted run.
    """
    documents = documents.drop("removed_lines")
    suffixes = stored(_suffixes(documents.select("doc_id", "text").where("doc_id is not null"), min_words), "line_runs")
    key = ["run", "words"]
    intervals = suffixes.groupBy(*key).agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = suffixes.join(intervals, key).where("struct(doc_id, line) != first")
    runs = later.groupBy("doc_id").agg(F.collect_list(F.struct("line", "last")).alias("_runs"))
    gone = F.expr("array_distinct(flatten(transform(_runs, r -> sequence(r.line, r.last))))")
    lines = F.expr(r"split(text, '\n')")
    kept = F.expr("array_join(transform(array_except(sequence(0, size(_lines) - 1), _gone), i -> get(_lines, i)), '\\n')")
    joined = documents.join(runs, "doc_id", "left").withColumn("_gone", gone).withColumn(
        "_lines", F.when(F.col("_gone").isNotNull(), lines))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    order = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return joined.select(*order, F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document holds."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "removed_lines", "text")
