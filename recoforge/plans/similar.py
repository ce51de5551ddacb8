"""Similar-titles jobs: seeds scored against the top-rated pool by tag text,
with TF-IDF fitted per pool, and the summary shown under each answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.functions.display import tag_text, whole_percent
from recoforge.operators import catalog as cat
from recoforge.operators.content import token_counts
from recoforge.operators.pool import pool_similarity
from recoforge.operators.ranking import rank_neighbours
from recoforge.plans import common
from recoforge.plans.titles import stored_titles
from recoforge.session import fresh_dir
from recoforge.sources.sinks import write_table

POOL_SIZE = cat.TOP_N


def recommend_similar_pool(spark: SparkSession, data_dir: str, pool_n: int = POOL_SIZE,
                           current: DataFrame | None = None) -> DataFrame:
    """Answer every similar request whose seed is a current title.

    The pool is the top-rated list; the seed joins it first when absent.
    Each distinct seed is ranked once against the whole pool (by rounded
    score, then pool position) and requests keep their first ``n_recs``
    (10 when missing). ``current`` is a stored current-titles table, if
    one was made earlier in the run.
    """
    if current is None:
        current = stored_titles(spark, data_dir)
    docs = current.select("mal_id", "title",
                          tag_text(F.col("genres"), F.col("themes")).alias("tag_text"))
    reqs = (common.requests(spark, data_dir, ["similar"], "seed_id", "n_recs")
            .join(current.select(F.col("mal_id").alias("seed_id")), "seed_id", "left_semi"))

    pool = write_table(cat.top_rated(current, pool_n).select("rank", "mal_id").join(docs, "mal_id"),
                       fresh_dir(spark, "similar_pool"))
    pool_size = pool.count()
    pool_counts = token_counts(pool, "rank", "tag_text").withColumnRenamed("rank", "dst")

    seeds = (reqs.select(F.col("seed_id").alias("src")).distinct()
             .join(pool.select(F.col("mal_id").alias("src"), F.col("rank").alias("self")),
                   "src", "left")
             .withColumn("in_pool", F.col("self").isNotNull()))
    seeds = write_table(seeds, fresh_dir(spark, "similar_seeds"))
    seed_docs = seeds.join(docs.select(F.col("mal_id").alias("src"), "tag_text"), "src")
    seed_counts = token_counts(seed_docs, "src", "tag_text").join(
        seeds.select("src", "in_pool"), "src")

    # Ranking reads seeds and scores several times: stored, they are not computed again
    # inside each of its tasks.
    edges = write_table(pool_similarity(seed_counts, pool_counts, pool_size), fresh_dir(spark, "similar_scores"))
    universe = pool.select(F.col("rank").alias("key"))
    # Pool ranks are 1..n without gaps, so a key's ordinal is its rank - 1.
    index = pool.select(F.col("rank").alias("key"), (F.col("rank") - 1).cast("long")
                        .alias("ordinal"))
    ranked = rank_neighbours(seeds.select("src", "self"), edges, universe, pool_size, index)
    k = F.coalesce(F.col("n_recs"), F.lit(common.DEFAULT_N_RECS))
    named = pool.select(F.col("rank").alias("dst"), "mal_id", "title")
    return (reqs.join(ranked, reqs["seed_id"] == ranked["src"])
            .where(F.col("rank") <= k)
            .join(named, "dst")
            .select("request_id", "rank", "mal_id", "title", "similarity"))


def similar_pool_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average match, top match and its title, and result count per answer."""
    results = recommend_similar_pool(spark, data_dir)
    summary = results.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("results_found"),
        F.avg("similarity").alias("avg_similarity"),
        F.min_by("similarity", "rank").alias("top_similarity"),
        F.min_by("title", "rank").alias("top_title"))
    return summary.select(
        "request_id", F.col("results_found").cast("long").alias("results_found"),
        "avg_similarity", whole_percent(F.col("avg_similarity")).alias("avg_text"),
        "top_similarity", whole_percent(F.col("top_similarity")).alias("top_text"),
        "top_title")
