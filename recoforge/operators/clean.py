"""Cleaning and validation of the catalog and ratings exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["anime_id", "name", "genre", "type", "episodes", "rating", "members"]
RATINGS_COLUMNS = ["user_id", "anime_id", "rating", "updated_at"]

# The ratings export marks "watched but not rated" with this value.
UNRATED_MARK = -1
RATING_MIN, RATING_MAX = 1, 10


def clean_catalog(anime: DataFrame) -> DataFrame:
    """Drop catalog rows with a null in any column, then collapse exact repeats.

    Text such as ``Unknown`` episodes is a value, and names and genres are
    kept exactly as exported.
    """
    return anime.select(*CATALOG_COLUMNS).na.drop(how="any").distinct()


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Collapse identical rating rows and turn the -1 mark into null.

    Rows of one user and title that differ in rating or time all stay;
    0 and 11 are kept as they are (see :func:`validate_ratings`).
    """
    return (ratings.select(*RATINGS_COLUMNS).distinct()
            .withColumn("rating", F.nullif(F.col("rating"), F.lit(UNRATED_MARK))))


def latest_ratings(rows: DataFrame) -> DataFrame:
    """Winning row per user and title: the newer update; at equal times the
    greater rating, null lowest (struct order puts nulls first)."""
    packed = rows.groupBy("user_id", "anime_id").agg(
        F.max_by(F.struct("rating", "updated_at"), F.struct("updated_at", "rating")).alias("_r"))
    return packed.select("user_id", "anime_id", "_r.rating", "_r.updated_at")


def is_rated(rating_col) -> F.Column:
    """True where a rating is a real score in 1..10."""
    return rating_col.between(RATING_MIN, RATING_MAX)


def join_ratings_catalog(ratings_clean: DataFrame, catalog_clean: DataFrame) -> DataFrame:
    """Attach catalog columns to each cleaned rating (inner match on ``anime_id``).

    The user's rating becomes ``rating_user``; ``rating`` is the catalog's
    community mean. Ratings of titles missing from the cleaned catalog vanish.
    The catalog is the small side; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold.
    """
    rated = ratings_clean.withColumnRenamed("rating", "rating_user")
    return rated.join(catalog_clean, "anime_id", "inner").select(
        "user_id", "anime_id", "rating_user", "updated_at", "name", "genre", "type",
        "episodes", "rating", "members")


def validate_ratings(ratings: DataFrame, anime: DataFrame) -> DataFrame:
    """Every raw rating row with a ``reason``: null when the row is valid.

    Checks run in order and the first failure names the reason:
    ``null_rating``, ``bad_rating`` (neither -1 nor 1..10), ``unknown_title``
    (no raw catalog row has the id). The known-id lookup is a left join
    against the distinct catalog ids, so the ratings side is never collected.
    """
    known = anime.select(F.col("anime_id").alias("_known_id")).where(
        F.col("_known_id").isNotNull()).distinct()
    checked = ratings.select(*RATINGS_COLUMNS).join(
        known, F.col("anime_id") == F.col("_known_id"), "left")
    reason = (F.when(F.col("rating").isNull(), F.lit("null_rating"))
              .when(~(is_rated(F.col("rating")) | (F.col("rating") == UNRATED_MARK)),
                    F.lit("bad_rating"))
              .when(F.col("_known_id").isNull(), F.lit("unknown_title")))
    return checked.select(*RATINGS_COLUMNS, reason.alias("reason"))
