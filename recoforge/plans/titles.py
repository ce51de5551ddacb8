"""Jobs over stored title bodies: current titles, their history and the
catalog pages built on them (top, airing, moods, search, cards)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoforge.functions.display import tag_text
from recoforge.functions.text import strip
from recoforge.operators import catalog as cat
from recoforge.plans import common
from recoforge.session import fresh_dir
from recoforge.sources import payloads
from recoforge.sources.sinks import write_table
from recoforge.sources.tables import read_table

AIRING_YEAR = 2026
AIRING_SEASON = "fall"

# Request kinds whose typed text is answered by the title search.
SEARCH_KINDS = ["search", "community", "similar"]


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current title records (lazy; see :func:`parse_title_payloads`)."""
    versions, _ = payloads.parse_title_payloads(read_table(spark, data_dir, "title_payloads"))
    return payloads.current_titles(versions)


def stored_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current title records parsed once and stored, for jobs that read them
    several times (JSON bodies are the costly part to parse)."""
    return write_table(titles(spark, data_dir), fresh_dir(spark, "titles"))


def parse_title_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse title bodies; store the quarantine and the current titles table."""
    versions, quarantine = payloads.parse_title_payloads(
        read_table(spark, data_dir, "title_payloads"))
    write_table(quarantine, fresh_dir(spark, "title_payloads_quarantine"))
    return write_table(payloads.current_titles(versions), fresh_dir(spark, "titles"))


def complete_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog export completed from current API titles; stored as a table."""
    versions, _ = payloads.parse_title_payloads(read_table(spark, data_dir, "title_payloads"))
    records = payloads.current_records(
        versions, ["mal_id", "title", "type", "episodes", "score", "members", "genres"])
    return write_table(cat.complete_catalog(read_table(spark, data_dir, "anime"), records),
                       fresh_dir(spark, "complete_catalog"))


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of every title with its validity interval.

    One window per title does both steps: versions are sorted by fetch
    time, payload id and list position, a title listed twice in one body
    keeps its first occurrence, and each version is valid until the next.
    """
    versions, _ = payloads.parse_title_payloads(read_table(spark, data_dir, "title_payloads"))
    order = Window.partitionBy("mal_id").orderBy("fetched_at", "payload_id", "pos")
    once = (versions.withColumn("_prev", F.lag("payload_id").over(order))
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("payload_id"))))
    history = Window.partitionBy("mal_id").orderBy("fetched_at", "payload_id")
    return once.select("mal_id", "payload_id", F.col("fetched_at").alias("valid_from"),
                       F.lead("fetched_at").over(history).alias("valid_to"),
                       "score", "members")


def lookup_titles_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of each request's seed id; unknown ids give nothing."""
    log = read_table(spark, data_dir, "seed_requests")
    reqs = log.where(F.col("seed_id").isNotNull()).select("request_id", "seed_id").distinct()
    return (reqs.join(titles(spark, data_dir), F.col("seed_id") == F.col("mal_id"))
            .select("request_id", "mal_id", "title", "year", "score"))


def title_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card display fields of every current title, with the card defaults."""
    return cat.title_cards(titles(spark, data_dir))


def title_tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag document of each current title."""
    return titles(spark, data_dir).select(
        "mal_id", tag_text(F.col("genres"), F.col("themes")).alias("tag_text"))


def top_rated(spark: SparkSession, data_dir: str, n: int = cat.TOP_N) -> DataFrame:
    """The ``n`` best-scored current titles (all-time ranking)."""
    return cat.top_rated(titles(spark, data_dir), n)


def airing_now(spark: SparkSession, data_dir: str, year: int = AIRING_YEAR,
               season: str = AIRING_SEASON, n: int = cat.AIRING_N) -> DataFrame:
    """The season's ``n`` most popular titles, shown by score."""
    return cat.airing_now(titles(spark, data_dir), year, season, n)


def browse_by_mood(spark: SparkSession, data_dir: str, n: int = cat.MOOD_N) -> DataFrame:
    """The ``n`` best-scored safe titles of every mood's genre."""
    return cat.browse_by_mood(titles(spark, data_dir), read_table(spark, data_dir, "moods"), n)


def search_titles(spark: SparkSession, data_dir: str, n: int = cat.SEARCH_N) -> DataFrame:
    """Answer every typed search of the request log."""
    reqs = common.requests(spark, data_dir, SEARCH_KINDS, "query_text")
    return cat.search_titles(reqs, stored_titles(spark, data_dir), n)


def search_option_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-list options of every non-empty search's results."""
    current = stored_titles(spark, data_dir)
    reqs = common.requests(spark, data_dir, SEARCH_KINDS, "query_text")
    typed = reqs.where(F.length(strip(F.col("query_text"))) > 0)
    results = cat.search_titles(typed, current).join(
        current.select("mal_id", "year"), "mal_id")
    return cat.option_labels(results)


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search texts that find no title: how often and when they were asked.

    Case and outer white space are ignored. ``n_unsafe`` counts the adult
    titles that match: above 0, the search failed only because they are hidden.
    """
    current = stored_titles(spark, data_dir)
    text = F.lower(strip(F.col("query_text")))
    asked = (common.requests(spark, data_dir, SEARCH_KINDS, "query_text", "requested_at")
             .withColumn("q", text).where(F.length("q") > 0)
             .groupBy("q").agg(F.count_distinct("request_id").alias("n_requests"),
                               F.min("requested_at").alias("first_at"),
                               F.max("requested_at").alias("last_at")))
    found = cat.titles_containing(asked, current).join(
        current.select("mal_id", "sfw"), "mal_id").groupBy("q").agg(
        F.count_if("sfw").alias("n_safe"), F.count_if(~F.col("sfw")).alias("n_unsafe"))
    return (asked.join(found, "q", "left").where(F.coalesce("n_safe", F.lit(0)) == 0)
            .select(F.col("q").alias("search_text"), "n_requests", "first_at", "last_at",
                    F.coalesce("n_unsafe", F.lit(0)).cast("long").alias("n_unsafe")))
