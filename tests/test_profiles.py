"""Cleaning, profiling and statistics jobs against SQL over the same tables."""

import os

import pytest
from helpers import assert_same_rows, data_root, duckdb_rows

from recoforge.plans import profiles as pp
from recoforge.plans import reference_sql as ref

CASES = [
    ("clean_catalog", ref.CLEAN_CATALOG_SQL, pp.clean_catalog),
    ("clean_ratings", ref.CLEAN_RATINGS_SQL, pp.clean_ratings),
    ("join_ratings_catalog", ref.JOIN_RATINGS_CATALOG_SQL, pp.join_ratings_catalog),
    ("validate_ratings", ref.VALIDATE_RATINGS_SQL, pp.validate_ratings),
    ("type_value_counts", ref.TYPE_VALUE_COUNTS_SQL, pp.type_value_counts),
    ("distinct_counts", ref.DISTINCT_COUNTS_SQL, pp.distinct_counts),
    ("profile_columns", ref.PROFILE_COLUMNS_SQL, pp.profile_columns),
    ("count_duplicate_rows", ref.COUNT_DUPLICATE_ROWS_SQL, pp.count_duplicate_rows),
    ("rating_distribution", ref.RATING_DISTRIBUTION_SQL, pp.rating_distribution),
    ("title_rating_stats", ref.TITLE_RATING_STATS_SQL, pp.title_rating_stats),
    ("user_activity_stats", ref.USER_ACTIVITY_STATS_SQL, pp.user_activity_stats),
    ("genre_popularity", ref.GENRE_POPULARITY_SQL, pp.genre_popularity),
    ("user_genre_affinity", ref.USER_GENRE_AFFINITY_SQL, pp.user_genre_affinity),
    ("catalog_name_collisions", ref.CATALOG_NAME_COLLISIONS_SQL, pp.catalog_name_collisions),
    ("export_catalog_sample", ref.EXPORT_CATALOG_SAMPLE_SQL, pp.export_catalog_sample),
    ("ratings_of_unknown_titles", ref.RATINGS_OF_UNKNOWN_TITLES_SQL, pp.ratings_of_unknown_titles),
    ("reconcile_catalog_titles", ref.RECONCILE_CATALOG_TITLES_SQL, pp.reconcile_catalog_titles),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_profile_jobs_match_sql(spark, folder, name, sql, job):
    data_dir = os.path.join(data_root(), folder)
    cols, rows = duckdb_rows(data_dir, sql)
    assert_same_rows(job(spark, data_dir), rows, columns=cols)


def test_validation_splits_every_row(spark, sf01):
    from recoforge.operators import clean
    from recoforge.sources.tables import read_table

    raw = read_table(spark, sf01, "ratings")
    checked = clean.validate_ratings(raw, read_table(spark, sf01, "anime"))
    assert checked.count() == raw.count()
    valid = checked.where("reason IS NULL")
    assert valid.where("rating IS NULL OR NOT (rating = -1 OR rating BETWEEN 1 AND 10)").count() == 0
