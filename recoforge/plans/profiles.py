"""Cleaning, validation, profiling and statistics jobs over the catalog and
ratings exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.operators import clean, effects, profile, stats
from recoforge.operators.collaborative import metric_rows
from recoforge.operators.spread import spread
from recoforge.plans import common
from recoforge.plans.titles import titles
from recoforge.session import fresh_dir
from recoforge.sources.sinks import read_csv_export, write_sorted_csv, write_table
from recoforge.sources.tables import read_table

SAMPLE_ROWS = 500
WEEKLY_CHART = 10


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalog export and store it as a table."""
    return write_table(common.catalog(spark, data_dir), fresh_dir(spark, "clean_catalog"))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ratings export and store it as a table."""
    return write_table(common.ratings(spark, data_dir), fresh_dir(spark, "clean_ratings"))


def join_ratings_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings with the cleaned catalog's columns (inner match)."""
    return common.joined_ratings(spark, data_dir)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid ratings and quarantined ones separately; return the quarantine."""
    checked = clean.validate_ratings(read_table(spark, data_dir, "ratings"),
                                     read_table(spark, data_dir, "anime"))
    checked = write_table(checked, fresh_dir(spark, "ratings_checked"))
    write_table(checked.where(F.col("reason").isNull()).drop("reason"),
                fresh_dir(spark, "ratings_valid"))
    return write_table(checked.where(F.col("reason").isNotNull()),
                       fresh_dir(spark, "ratings_quarantine"))


def export_catalog_sample(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                          n: int = SAMPLE_ROWS) -> DataFrame:
    """Export the first ``n`` cleaned catalog rows by id as one CSV file."""
    sample = common.catalog(spark, data_dir).orderBy("anime_id").limit(n)
    write_sorted_csv(sample, csv_path or fresh_dir(spark, "catalog_sample_csv"),
                     order=["anime_id"], single_file=True)
    return sample


def type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalog titles per type, most frequent first."""
    return profile.value_counts(common.catalog(spark, data_dir), "type")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users who rated, and distinct whole genre strings of the catalog."""
    users = read_table(spark, data_dir, "ratings").agg(
        F.count_distinct("user_id").alias("users"))
    genres = common.catalog(spark, data_dir).agg(
        F.count_distinct("genre").alias("genre_strings"))
    return metric_rows(users, ["users"]).unionByName(metric_rows(genres, ["genre_strings"]))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and null profile of every column of the raw catalog and ratings."""
    return profile.union_all([
        profile.column_profile(read_table(spark, data_dir, "anime"), "anime"),
        profile.column_profile(read_table(spark, data_dir, "ratings"), "ratings")])


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier identical row, per raw table."""
    return profile.union_all([profile.duplicate_count(read_table(spark, data_dir, t), t)
                              for t in ("anime", "ratings", "seed_requests")])


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of every raw rating value, the -1 mark and nulls included."""
    return profile.value_distribution(read_table(spark, data_dir, "ratings"), "rating")


def title_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, raters, unrated watches and rating spread per title."""
    return stats.title_rating_stats(common.ratings(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, titles, real ratings, mean and active period per user."""
    return stats.user_activity_stats(common.ratings(spark, data_dir))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, members, community score and user ratings per genre tag."""
    return stats.genre_popularity(common.catalog(spark, data_dir),
                                  common.joined_ratings(spark, data_dir))


def ratings_of_unknown_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated titles missing from the cleaned catalog, and where they exist."""
    return stats.ratings_of_unknown_titles(
        common.ratings(spark, data_dir), common.catalog(spark, data_dir),
        read_table(spark, data_dir, "anime"), titles(spark, data_dir))


def reconcile_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog against current API titles: presence, name match, score drift."""
    return stats.reconcile_catalog_titles(common.catalog(spark, data_dir),
                                          titles(spark, data_dir))


def catalog_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several cleaned catalog titles."""
    return stats.name_collisions(common.catalog(spark, data_dir))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre tag: ratings given, mean rating and lift over the user's mean."""
    return stats.user_genre_affinity(common.joined_ratings(spark, data_dir),
                                     read_table(spark, data_dir, "ratings").count())


def weekly_popular_titles(spark: SparkSession, data_dir: str, n: int = WEEKLY_CHART) -> DataFrame:
    """The weekly chart of titles that most users updated in their lists."""
    return stats.weekly_popular_titles(read_table(spark, data_dir, "ratings"), n)


def catalog_sample_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned catalog as CSV, read it back and count what changed, per column.

    Changed, missing and extra rows are stored as a report table.
    """
    catalog = common.catalog(spark, data_dir)
    path = fresh_dir(spark, "catalog_csv")
    write_sorted_csv(catalog, path, order=["anime_id"])
    compared = write_table(profile.compare_rows(
        catalog, read_csv_export(spark, path, catalog.schema), "anime_id"),
        fresh_dir(spark, "catalog_csv_compared"))
    write_table(compared.where("written is null or read is null or exists(changed, c -> c)"),
                fresh_dir(spark, "catalog_csv_changes"))
    return profile.changes_per_column(compared, catalog.columns)


def adjusted_title_scores(spark: SparkSession, data_dir: str, strength: float = 10.0) -> DataFrame:
    """Each title's score from current real ratings, corrected for harsh and generous raters."""
    raw = read_table(spark, data_dir, "ratings")
    current = clean.latest_ratings(spread(raw, raw.count(), "user_id"))
    return effects.adjusted_title_scores(current.where(F.col("rating").between(1, 10)), strength)
