"""TF-IDF similarity inside a small candidate pool, fitted per seed.

The similar-titles page scores a seed against a fixed pool (the top-rated
titles) with TF-IDF fitted on the pool *plus the seed*, so document
frequencies and ``N`` depend on the seed. Refitting the pool for every
seed would pair every seed with every pool document. Instead:

* a seed inside the pool sees the pool's own fit, computed once;
* a seed outside it adds one document: ``N`` grows by one and only the
  seed's own tokens gain one document frequency. A pool document's norm
  under that fit is its norm with ``N + 1`` plus a correction over the
  tokens it shares with the seed.

Both the dot product and the correction need only the (seed, pool
document) pairs that share a token, which one join on the token yields.
Pairs that share nothing score 0 and are filled by the ranker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _idf(n: Column, df: Column) -> Column:
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + df)) + F.lit(1.0)


def pool_similarity(seed_counts: DataFrame, pool_counts: DataFrame, pool_size: int) -> DataFrame:
    """``src, dst, similarity`` for seeds and pool documents sharing a token.

    ``seed_counts``: ``src, in_pool, token, count`` (a seed's own tokens).
    ``pool_counts``: ``dst, token, count`` for the ``pool_size`` pool
    documents (documents without tokens still count in ``pool_size``).
    """
    n = F.lit(float(pool_size))
    dfs = pool_counts.groupBy("token").agg(F.count(F.lit(1)).cast("double").alias("_df"))
    pool = pool_counts.join(dfs, "token").select(
        "dst", "token", F.col("count").alias("_cd"), "_df",
        _idf(n, F.col("_df")).alias("_idf_in"),
        _idf(n + 1, F.col("_df")).alias("_idf_out"),
        _idf(n + 1, F.col("_df") + 1).alias("_idf_out_seed"))
    norms = pool.groupBy("dst").agg(
        F.sum((F.col("_cd") * F.col("_idf_in")) ** 2).alias("_n2_in"),
        F.sum((F.col("_cd") * F.col("_idf_out")) ** 2).alias("_n2_out"))

    # The seed's idf for each of its tokens under its own fit.
    seed = (seed_counts.join(dfs, "token", "left")
            .withColumn("_df", F.coalesce(F.col("_df"), F.lit(0.0)))
            .withColumn("_idf_s", F.when(F.col("in_pool"), _idf(n, F.col("_df")))
                        .otherwise(_idf(n + 1, F.col("_df") + 1))))
    seed_norm = seed.groupBy("src").agg(
        F.sqrt(F.sum((F.col("count") * F.col("_idf_s")) ** 2)).alias("_ns"))

    shared = seed.select("src", "in_pool", "token", F.col("count").alias("_cs"), "_idf_s").join(
        pool.select("dst", "token", "_cd", "_idf_out", "_idf_out_seed"), "token")
    per_pair = shared.groupBy("src", "in_pool", "dst").agg(
        F.sum(F.col("_cs") * F.col("_cd") * F.col("_idf_s") * F.col("_idf_s")).alias("_dot"),
        F.sum(F.col("_cd") ** 2 * (F.col("_idf_out_seed") ** 2 - F.col("_idf_out") ** 2))
        .alias("_corr"))
    scored = per_pair.join(norms, "dst").join(seed_norm, "src")
    doc_norm = F.sqrt(F.when(F.col("in_pool"), F.col("_n2_in"))
                      .otherwise(F.col("_n2_out") + F.col("_corr")))
    return scored.select("src", "dst", (F.col("_dot") / (F.col("_ns") * doc_norm))
                         .alias("similarity"))
