"""Large groupings: rows are dealt to tasks of bounded size first."""

import pytest
from pyspark.sql import functions as F

from recoforge.operators import sketches, stats
from recoforge.operators.spread import ROWS_PER_TASK, spread


def test_tasks_grow_with_the_rows(spark):
    rows = spark.range(1000).selectExpr("id % 50 as user_id", "id")
    dealt = spread(rows, 40 * ROWS_PER_TASK, "user_id")
    assert dealt.rdd.getNumPartitions() == 40
    places = dealt.selectExpr("user_id", "spark_partition_id() as p").distinct()
    assert places.count() == 50


def test_titles_of_any_size_get_the_same_estimate(spark):
    rows = spark.sql("select if(id < 9000, 1, 2) as anime_id, id as user_id from range(12000) "
                     "union all select null, 5 union all select 3, null")
    plain = rows.groupBy("anime_id").agg(F.approx_count_distinct("user_id", sketches.DISTINCT_RSD)).collect()
    got = sketches.approx_distinct_per_key(rows, "anime_id", "user_id", large_key=5000).collect()
    assert dict(got) == dict(plain)
    assert len(got) == 4


def _distinct_users(ratings):
    return sketches.approx_distinct_per_key(ratings, "anime_id", "user_id")


def _affinity(ratings):
    joined = ratings.selectExpr("user_id", "5 as rating_user", "'Action, Drama' as genre")
    return stats.user_genre_affinity(joined, joined.count())
