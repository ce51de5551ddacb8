"""Inputs shared by the jobs: cleaned tables and request lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.operators import clean
from recoforge.sources.tables import read_table

# Results per recommendation when a request names no count.
DEFAULT_N_RECS = 10


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog."""
    return clean.clean_catalog(read_table(spark, data_dir, "anime"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ratings."""
    return clean.clean_ratings(read_table(spark, data_dir, "ratings"))


def joined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings with catalog columns attached."""
    return clean.join_ratings_catalog(ratings(spark, data_dir), catalog(spark, data_dir))


def requests(spark: SparkSession, data_dir: str, kinds: list[str], *cols: str) -> DataFrame:
    """One row per distinct request of the given kinds, with the named columns.

    Logged copies of a request share its id and all its values, so a
    distinct over the chosen columns keeps exactly one row per request.
    """
    log = read_table(spark, data_dir, "seed_requests")
    return (log.where(F.col("kind").isin(*kinds))
            .select("request_id", *cols).distinct())
