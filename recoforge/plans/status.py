"""Outcome of every seeded request: unknown seed, known but empty, or answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.operators import catalog as cat
from recoforge.operators import collaborative as cf
from recoforge.plans import collaborative, common, content, picks, similar
from recoforge.plans.titles import stored_titles

SEEDED_KINDS = ["collaborative", "content", "similar", "community"]


def seed_status(spark: SparkSession, data_dir: str,
                max_user_id: int | None = cf.DEFAULT_MAX_USER_ID) -> DataFrame:
    """``request_id, kind, status, n_results`` for every seeded request.

    A seed is known when its name is in the collaborative model
    (collaborative), resolves to a catalog title (content), or is a current
    title (similar, community). The first three recommenders rank every other
    title they know, so the number of their answers follows from the size of
    the model, the catalog and the pool; nothing is fitted or ranked. Only
    community picks are looked up, since picks without a title aren't shown.
    """
    reqs = common.requests(spark, data_dir, SEEDED_KINDS, "kind", "seed_id", "seed_name", "n_recs")
    names = (collaborative.user_title_mean_ratings(spark, data_dir, max_user_id)
             .select(F.col("name").alias("seed_name")).distinct())
    catalog = common.catalog(spark, data_dir)
    current = stored_titles(spark, data_dir)
    pool = cat.top_rated(current, similar.POOL_SIZE).select(F.col("mal_id").alias("seed_id"))
    pool_size = pool.count()

    asked = F.greatest(F.coalesce("n_recs", F.lit(common.DEFAULT_N_RECS)), F.lit(0))
    in_pool = F.coalesce(F.col("in_pool"), F.lit(0))
    shown = picks.recommend_community(spark, data_dir, current=current).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_shown"))
    current_ids = current.select(F.col("mal_id").alias("seed_id"))

    def answered(kind: str, known: DataFrame, on: str, n) -> DataFrame:
        """Requests of one kind; ``n`` answers where the seed is in ``known``."""
        return (reqs.where(F.col("kind") == kind).join(known.withColumn("known", F.lit(True)), on, "left")
                .join(pool.withColumn("in_pool", F.lit(1)), "seed_id", "left")
                .join(shown, "request_id", "left")
                .select("request_id", "kind", "known", F.when(F.col("known"), n).alias("n")))

    rows = (answered("collaborative", names, "seed_name",
                     F.lit(min(collaborative.NEIGHBOURS, names.count() - 1)))
            .unionByName(answered("content", catalog.select(F.col("name").alias("seed_name")).distinct(), "seed_name",
                                  F.lit(min(content.NEIGHBOURS, catalog.count() - 1))))
            .unionByName(answered("similar", current_ids, "seed_id", F.least(asked, F.lit(pool_size) - in_pool)))
            .unionByName(answered("community", current_ids, "seed_id", F.coalesce("n_shown", F.lit(0)))))
    return rows.select(
        "request_id", "kind", F.when(F.col("known").isNull(), F.lit("not_found"))
        .when(F.col("n") == 0, F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_results"))
