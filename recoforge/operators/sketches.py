"""Dashboard aggregates with bounded state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoforge.operators.spread import spread

# Relative standard deviation of the HyperLogLog++ distinct counts: 1%
# keeps the error of every title within a few standard deviations of 5%.
DISTINCT_RSD = 0.01

# Keys with more rows than this are combined in the tasks that read them.
LARGE_KEY = 16_384
SKETCH_ROWS = 50  # a sketch takes the room of so many rows: 10,000 sketches fill a task


def approx_distinct_per_key(df: DataFrame, key: str, col: str, rsd: float = DISTINCT_RSD,
                            large_key: int = LARGE_KEY) -> DataFrame:
    """``key, approx``: HyperLogLog++ estimate of distinct values of ``col`` per key.

    For keys with more than ``large_key`` rows each task keeps one fixed-size
    sketch per key and sketches are merged after the shuffle, so a key with a
    third of all rows costs the same state as any other. The rows of the many
    smaller keys are dealt to tasks by key first, so that no task keeps a
    sketch for every one of them.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = F.broadcast(sizes.where(F.col("_n") > large_key).select(key))
    room = sizes.agg(F.sum(F.greatest("_n", F.lit(SKETCH_ROWS)))).first()[0] or 0
    small = spread(df.join(large, key, "left_anti").select(key, col), room, key)

    def estimate(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.approx_count_distinct(col, rsd).cast("long").alias("approx"))

    return estimate(df.join(large, key, "left_semi")).unionByName(estimate(small))


def rank_quantiles(values: DataFrame, key: str, value: str,
                   quantiles: dict[str, float]) -> DataFrame:
    """Exact rank quantiles of a small discrete ``value`` domain per ``key``.

    The value at 1-based position ``ceil(q * n)`` of each key's sorted
    values, found from a per-key histogram: rows are counted per
    ``(key, value)`` (combined map-side), cumulative counts run over each
    key's few distinct values, and the first value whose cumulative count
    reaches the position is the answer. State per key is one row per
    distinct value, however many rows the key has.
    """
    hist = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    per_key = Window.partitionBy(key)
    running = Window.partitionBy(key).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(key, value, F.sum("_c").over(running).alias("_cum"),
                      F.sum("_c").over(per_key).alias("_n"))
    aggs = []
    for name, q in quantiles.items():
        target = F.ceil(F.lit(q) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(key).agg(*aggs)


def heavy_hitters(df: DataFrame, key: str, share: float, total_rows: int) -> DataFrame:
    """``key, approx_rows`` for keys holding at least ``share`` of ``total_rows``.

    Counts are combined per task before the shuffle, so only one partial
    count per key and task crosses the network; the counts are exact.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share * total_rows)).select(
        key, F.col("approx_rows").cast("long").alias("approx_rows"))
