"""Rows dealt to tasks of a bounded size before they are grouped."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows``, about ``n_rows`` of them, dealt by ``keys`` to tasks of ``ROWS_PER_TASK`` rows.

    A grouping by these keys then needs no combining before the shuffle, and a task's
    memory stays the same however many rows there are.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    return rows.repartition(tasks, *keys)
