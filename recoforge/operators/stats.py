"""Per-title, per-user and per-genre statistics over ratings and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoforge.functions.text import decode_basic_entities
from recoforge.operators.clean import is_rated
from recoforge.operators.spread import spread


def _rated_value():
    return F.when(is_rated(F.col("rating")), F.col("rating"))


def title_rating_stats(ratings_clean: DataFrame) -> DataFrame:
    """Volume, raters, unrated watches and the spread of real ratings per title."""
    rated = _rated_value()
    return ratings_clean.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(F.col("rating").isNull()).alias("n_unrated"),
        F.count(rated).alias("n_rated"),
        F.avg(rated).alias("mean_rating"),
        F.min(rated).alias("min_rating"),
        F.max(rated).alias("max_rating"),
    ).select("anime_id", *[F.col(c).cast("long").alias(c)
                           for c in ("n_rows", "n_users", "n_unrated", "n_rated")],
             "mean_rating", "min_rating", "max_rating")


def user_activity_stats(ratings_clean: DataFrame) -> DataFrame:
    """Rows, titles, real ratings, mean rating and active period per user."""
    rated = _rated_value()
    return ratings_clean.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("anime_id").cast("long").alias("n_titles"),
        F.count(rated).cast("long").alias("n_rated"),
        F.avg(rated).alias("mean_rating"),
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"))


def genre_tags(genre: F.Column) -> F.Column:
    """Distinct comma-separated tags of a genre string, stripped of outer
    white space, case kept."""
    pieces = F.transform(F.split(genre, ","),
                         lambda p: F.regexp_replace(p, r"^[ \t\n\r\f]+|[ \t\n\r\f]+$", ""))
    return F.array_distinct(F.filter(pieces, lambda p: F.length(p) > 0))


def genre_popularity(catalog_clean: DataFrame, joined: DataFrame) -> DataFrame:
    """Titles, members, community score and user ratings per genre tag.

    User ratings are first reduced to one row per title (count and sum of
    real ratings), so the ratings table is never multiplied by tags.
    """
    per_title = (joined.where(is_rated(F.col("rating_user")))
                 .groupBy("anime_id").agg(F.count(F.lit(1)).alias("_nr"),
                                          F.sum("rating_user").alias("_sr")))
    tagged = catalog_clean.select("anime_id", "members", "rating",
                                  F.explode(genre_tags(F.col("genre"))).alias("genre"))
    rows = tagged.join(per_title, "anime_id", "left")
    agg = rows.groupBy("genre").agg(
        F.count(F.lit(1)).cast("long").alias("n_titles"),
        F.sum("members").cast("long").alias("total_members"),
        F.avg("rating").alias("mean_catalog_rating"),
        F.coalesce(F.sum("_nr"), F.lit(0)).cast("long").alias("n_user_ratings"),
        F.sum("_sr").alias("_sum"))
    return agg.select("genre", "n_titles", "total_members", "mean_catalog_rating",
                      "n_user_ratings",
                      F.when(F.col("n_user_ratings") > 0,
                             F.col("_sum") / F.col("n_user_ratings")).alias("mean_user_rating"))


def ratings_of_unknown_titles(ratings_clean: DataFrame, catalog_clean: DataFrame,
                              catalog_raw: DataFrame, titles: DataFrame) -> DataFrame:
    """Rated titles missing from the cleaned catalog, and where they do exist.

    Ratings are counted per title before any join, so the joins see one row
    per title.
    """
    per_title = ratings_clean.groupBy("anime_id").agg(F.count(F.lit(1)).cast("long")
                                                      .alias("n_rows"))
    missing = per_title.join(catalog_clean.select("anime_id"), "anime_id", "left_anti")
    raw_ids = catalog_raw.select("anime_id", F.lit(True).alias("in_raw_catalog")).distinct()
    api_ids = titles.select(F.col("mal_id").alias("anime_id"), F.lit(True).alias("in_titles"))
    return (missing.join(raw_ids, "anime_id", "left").join(api_ids, "anime_id", "left")
            .select("anime_id", "n_rows",
                    F.coalesce(F.col("in_raw_catalog"), F.lit(False)).alias("in_raw_catalog"),
                    F.coalesce(F.col("in_titles"), F.lit(False)).alias("in_titles")))


def reconcile_catalog_titles(catalog_clean: DataFrame, titles: DataFrame) -> DataFrame:
    """Match catalog and API titles by id: presence, name agreement, score drift."""
    cat = catalog_clean.select(F.col("anime_id").alias("mal_id"), "name", "rating",
                               F.lit(True).alias("_in_cat"))
    api = titles.select("mal_id", "title", "score", F.lit(True).alias("_in_api"))
    both = cat.join(api, "mal_id", "full")
    status = (F.when(F.col("_in_cat") & F.col("_in_api"), F.lit("both"))
              .when(F.col("_in_cat"), F.lit("catalog_only")).otherwise(F.lit("api_only")))
    return both.select(
        "mal_id", status.alias("status"),
        F.when(F.col("_in_cat") & F.col("_in_api"),
               F.coalesce(decode_basic_entities(F.col("name")) == F.col("title"), F.lit(False)))
        .alias("name_match"),
        (F.col("score") - F.col("rating")).alias("score_diff"))


def name_collisions(catalog_clean: DataFrame) -> DataFrame:
    """Names held by two or more distinct catalog ids, with the ids ascending."""
    grouped = catalog_clean.groupBy("name").agg(
        F.count_distinct("anime_id").cast("long").alias("n_ids"),
        F.array_sort(F.collect_set("anime_id")).alias("anime_ids"))
    return grouped.where(F.col("n_ids") >= 2).select("name", "n_ids", "anime_ids")


def user_genre_affinity(joined: DataFrame, n_rows: int) -> DataFrame:
    """Per user and genre tag: real ratings given, their mean, and the lift
    of that mean over the user's own mean rating.

    ``n_rows`` is about the number of ratings. They are dealt by user to tasks of
    bounded size before each is repeated for the title's distinct tags.
    """
    rated = spread(joined.where(is_rated(F.col("rating_user"))).select("user_id", "rating_user", "genre"),
                   n_rows, "user_id")
    user_mean = rated.groupBy("user_id").agg(F.avg("rating_user").alias("_user_mean"))
    tagged = rated.select("user_id", "rating_user", F.explode(genre_tags(F.col("genre"))).alias("genre"))
    per_tag = tagged.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).cast("long").alias("n_rated"),
        F.avg("rating_user").alias("mean_rating"))
    return per_tag.join(user_mean, "user_id").select(
        "user_id", "genre", "n_rated", "mean_rating",
        (F.col("mean_rating") - F.col("_user_mean")).alias("lift"))


def weekly_popular_titles(ratings: DataFrame, n: int) -> DataFrame:
    """The ``n`` titles most users updated in each week, with last week's rank.

    Weeks start on Monday 00:00 UTC. All titles of a week are ranked by
    distinct users, ties by id, so ``previous_rank`` may exceed ``n``.
    """
    day = F.floor(F.unix_micros("updated_at") / F.lit(86_400_000_000)).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))
    updates = ratings.select(monday.alias("week_start"), "anime_id", "user_id")
    users = (spread(updates, ratings.count(), "week_start", "anime_id", "user_id").distinct()
             .groupBy("week_start", "anime_id").agg(F.count("user_id").alias("n_users")))
    by_users = Window.partitionBy("week_start").orderBy(F.desc("n_users"), "anime_id")
    ranked = users.withColumn("rank", F.row_number().over(by_users))
    before = ranked.select(F.date_add("week_start", 7).alias("week_start"), "anime_id",
                           F.col("rank").alias("previous_rank"))
    return (ranked.where(F.col("rank") <= n).join(before, ["week_start", "anime_id"], "left")
            .select("week_start", "rank", "anime_id", "n_users", "previous_rank"))
