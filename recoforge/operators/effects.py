"""Title scores corrected for who rated: offsets of users and titles fitted together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoforge.session import fresh_dir, shared_dir
from recoforge.sources.sinks import write_table

TOLERANCE = 1e-8  # remaining residual at which the offsets count as solved
BLOCK_RATINGS = 4_000_000

_BLOCK = "block int, titles binary, at binary, sizes binary, sums binary"


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block of users: its titles, and the users' ratings as positions among them."""
    rows = rows.sort_values("user_id")
    titles, at = np.unique(rows["anime_id"].to_numpy("int64"), return_inverse=True)
    _, starts, sizes = np.unique(rows["user_id"].to_numpy(), return_index=True, return_counts=True)
    sums = np.add.reduceat(rows["rating"].to_numpy(), starts)
    return pd.DataFrame({"block": rows["block"].iloc[:1].to_numpy(), "titles": [titles.tobytes()],
                         "at": [at.astype("int32").tobytes()], "sizes": [sizes.tobytes()], "sums": [sums.tobytes()]})


def _user_blocks(cells: DataFrame, n_ratings: int) -> DataFrame:
    """All ratings in blocks of whole users, one row each, dealt by block."""
    blocks = max(cells.sparkSession.sparkContext.defaultParallelism, -(-n_ratings // BLOCK_RATINGS))
    dealt = cells.dropna(subset=["user_id", "anime_id"]).withColumn(
        "block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int"))
    return dealt.repartition(blocks, "block").groupBy("block").applyInPandas(_pack, _BLOCK).repartition(blocks, "block")


def _shares(block: pd.Series, per_user, strength: float) -> pd.DataFrame:
    """Per title of a block, the sum over its raters of what their own sums explain.

    ``per_user`` makes the users' sums from the block's titles, positions, sizes and rating sums.
    """
    titles, at, sizes, sums = (np.frombuffer(block[name], kind) for name, kind in (
        ("titles", "int64"), ("at", "int32"), ("sizes", "int64"), ("sums", "float64")))
    explained = per_user(titles, at, sizes, sums) / (sizes + strength)
    return pd.DataFrame({"anime_id": titles, "share": np.bincount(at, np.repeat(explained, sizes), len(titles))})


def adjusted_title_scores(ratings: DataFrame, strength: float = 10.0) -> DataFrame:
    """``anime_id, n_ratings, mean_rating, adjusted_score`` from real ratings.

    ``ratings``: ``user_id, anime_id, rating``, one row per user and title. Each
    rating is taken as overall mean + user offset + title offset; the offsets
    minimise the squared error plus ``strength`` times their own squares, which
    pulls titles with few ratings to the mean. The score is mean + title offset.

    The user offsets are eliminated, which leaves one linear system over titles.
    Conjugate gradients solve it. The ratings stay in blocks of users: a step sends each
    block one number for each of its titles and gets one back. Only single numbers
    reach the driver. Each step's vectors are checkpointed.
    """
    spark = ratings.sparkSession
    shared_dir(spark)  # sets the checkpoint folder where it is unset
    cells = write_table(ratings.select("user_id", "anime_id", F.col("rating").cast("double").alias("rating")),
                        fresh_dir(spark, "rated_cells"))
    n_ratings, mean = cells.agg(F.count(F.lit(1)), F.avg("rating")).first()
    mean = mean or 0.0
    weight = F.col("n_ratings") + F.lit(strength)
    totals = cells.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.sum(F.col("rating") - F.lit(mean)).alias("_off"))
    # Kept as they are dealt, the blocks need not move again in any step.
    blocks = _user_blocks(cells, n_ratings).persist(StorageLevel.DISK_ONLY)

    def first_shares(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, block in part.iterrows():
                yield _shares(block, lambda titles, at, sizes, sums: sums - mean * sizes, strength).assign(
                    block=block["block"])

    def next_shares(block: pd.DataFrame, ways: pd.DataFrame) -> pd.DataFrame:
        def moved_by(titles, at, sizes, sums):
            way = np.empty(len(titles))
            way[np.searchsorted(titles, ways["anime_id"].to_numpy())] = ways["way"].to_numpy()
            return np.add.reduceat(way[at], np.cumsum(sizes) - sizes)
        return _shares(block.iloc[0], moved_by, strength)

    try:
        shares = blocks.mapInPandas(first_shares, "anime_id long, share double, block int").groupBy("anime_id").agg(
            F.sum("share").alias("_share"), F.collect_list("block").alias("blocks"))
        state = totals.join(shares, "anime_id").select(
            "anime_id", "n_ratings", "mean_rating", "blocks", F.lit(0.0).alias("offset"),
            (F.col("_off") - F.col("_share")).alias("rest")).withColumn("way", F.col("rest") / weight).checkpoint()
        size = state.agg(F.sum(F.col("rest") * F.col("way"))).first()[0] or 0.0
        while size > TOLERANCE ** 2:
            ways = state.select("anime_id", "way", F.explode("blocks").alias("block"))
            shares = blocks.groupBy("block").cogroup(ways.groupBy("block")).applyInPandas(
                next_shares, "anime_id long, share double").groupBy("anime_id").agg(F.sum("share").alias("_share"))
            moved = state.join(shares, "anime_id").withColumn(
                "_image", weight * F.col("way") - F.col("_share")).checkpoint()
            step = size / moved.agg(F.sum(F.col("way") * F.col("_image"))).first()[0]
            state = moved.select("anime_id", "n_ratings", "mean_rating", "blocks", "way",
                                 (F.col("offset") + step * F.col("way")).alias("offset"),
                                 (F.col("rest") - step * F.col("_image")).alias("rest"))
            left = state.agg(F.sum(F.col("rest") * F.col("rest") / weight)).first()[0]
            state = state.withColumn("way", F.col("rest") / weight + (left / size) * F.col("way"))
            size = left
    finally:
        blocks.unpersist()
    return state.select("anime_id", "n_ratings", "mean_rating", (F.lit(mean) + F.col("offset")).alias("adjusted_score"))
