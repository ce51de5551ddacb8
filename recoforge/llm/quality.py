"""Quality rules for text: a table of thresholds compiled into one projection.

Each measure is a plain Spark expression over the whole text; each rule bounds
one ratio of measures. Everything runs inside the projection, without user
functions and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import read_table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words in a window that counts as repeated

# The commonest function words of some languages. Texts in other languages, or in
# an unknown one, are not judged by them.
STOP_WORDS = {
    "en": "the of and to a in is that it was for on are with as be by this from or an not".split(),
    "de": "der die und in den von zu das mit sich auf für ist im dem nicht ein eine als auch".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par au sur ne pas avec".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
}

# measure, divided by (None: nothing), smallest and largest value allowed (None:
# open), and the words a text needs before the rule applies to it.
RULES = [
    ("n_units", None, 10, None, 0),
    ("n_repeat_words", "n_words", None, 0.2, 0),
    ("n_symbols", "n_units", None, 0.2, 0),
    ("n_stop_words", "n_words", 0.06, None, 40),
    ("n_dup_lines", "n_lines", None, 0.5, 0),
    ("word_chars", "n_units", 2, 20, 0),
]


def measures(documents: DataFrame) -> DataFrame:
    """Add the measures that the rules use to ``documents`` (column ``text``).

    Words are runs of characters other than ASCII white space. A null text has
    no words, lines or symbols. ``n_stop_words`` is null, which breaks no rule,
    unless column ``lang`` names a language with a list of them. Columns of
    ``documents`` that have the name of a measure are replaced.

    ``n_units`` is the number of words too, except for texts whose characters mostly
    take three bytes, as in the scripts that are written without blanks. There it is
    half the number of characters, about the length of a word in them.
    """
    names = ["n_words", "n_units", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
             "n_repeat_words"]
    rest = [c for c in documents.columns if c.lower() not in names]
    text = F.coalesce(F.col("text"), F.lit(""))
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    listed = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin(*STOP_WORDS)  # 'en-GB' is 'en'
    step = documents.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), text.alias("text"), listed.alias("listed"))
    step = step.select(
        "row", "text", "listed",
        F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')").alias("words"),
        F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"))
    stop = ", ".join(f"'{w}'" for w in sorted({w for ws in STOP_WORDS.values() for w in ws}))
    step = step.select(
        "row", "text", "words", "lines",
        F.expr("transform(words, w -> xxhash64(w))").alias("hashes"),
        F.expr(f"if(listed, size(filter(words, w -> lower(w) in ({stop}))), null)").cast("long").alias("n_stop_words"))
    nth = ", ".join(f"get(hashes, i + {k})" for k in range(WINDOW))
    step = step.withColumn("windows", F.expr(
        f"if(size(hashes) < {WINDOW}, array(), transform(sequence(0, size(hashes) - {WINDOW}), "
        f"i -> xxhash64({nth})))")).drop("hashes")
    # Sorting plain numbers is cheap; only texts with a repeat sort places too.
    step = step.withColumn("ranked", F.expr(
        "if(size(array_distinct(windows)) = size(windows), null, "
        "array_sort(transform(windows, (h, i) -> struct(h as h, i as i))))")).drop("windows")
    step = step.withColumn("places", F.expr(
        "sort_array(transform(filter(ranked, (x, k) -> (k > 0 and x.h = get(ranked, k - 1).h) or "
        "(k < size(ranked) - 1 and x.h = get(ranked, k + 1).h)), x -> x.i))")).drop("ranked")
    covered = F.expr(
        f"aggregate(transform(places, (p, k) -> least({WINDOW}, coalesce(get(places, k + 1) - p, "
        f"{WINDOW}))), 0L, (a, x) -> a + x)")
    n_words, word_chars = F.size("words").cast("long"), F.length(F.translate("text", BLANKS, "")).cast("long")
    dense = F.octet_length("text") > 2.2 * F.length("text")
    return step.select(
        "row.*",
        n_words.alias("n_words"),
        F.when(dense, F.floor(word_chars / 2)).otherwise(n_words).alias("n_units"),
        word_chars.alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_stop_words",
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def verdict(rules: list[tuple] = RULES) -> Column:
    """Name of the first measure whose rule a row breaks, or null if it keeps them all.

    Bounds are compared as ``value < low * base`` and ``value > high * base``, so
    a text without words never divides by zero.
    """
    broken = []
    for measure, per, low, high, from_words in rules:
        base = F.col(per) if per else F.lit(1)
        outside = F.lit(False)
        if low is not None:
            outside = outside | (F.col(measure) < F.lit(low) * base)
        if high is not None:
            outside = outside | (F.col(measure) > F.lit(high) * base)
        broken.append(F.when(outside & (F.col("n_words") >= from_words), F.lit(measure)))
    return F.coalesce(*broken)


def keep_good(documents: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """The documents that keep every rule, with their own columns only."""
    tagged = documents.select(F.struct("*").alias("document"), "text", *[c for c in documents.columns if c == "lang"])
    # Not a filter: pushed below the projection, it would repeat every measure.
    return measures(tagged).select(F.inline(F.when(verdict(rules).isNull(), F.array("document"))))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    rated = measures(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & verdict().isNull()).alias("kept"),
        verdict().alias("broken_rule"), "n_lines", "n_stop_words")
