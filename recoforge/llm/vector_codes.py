"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

All arithmetic is in integers, so codes and codebooks are the same on every
cluster. The search for the nearest entry follows LAESA: distances from every
part to a few fixed pivots are computed once and stored. In each round only the
entries' distances to the pivots are new; by the triangle inequality the
difference of two pivot distances is a lower bound of the distance itself. Each
part tries the entries in order of their bounds and stops at the first bound
above the best exact distance so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import read_table, stored

SCALE = 1024
ROUNDS = 4
PARTS = 4
ENTRIES = 256  # numbers of one byte
PIVOTS = 8  # for each part position
SLICE_ROWS = 2048

# Scaled components are held to this size, so that every sum fits 64 bits.
LIMIT = 1 << 26


@dataclass
class Codebooks:
    """``entries``: part position x entry x component. ``pivots``: likewise, fixed."""

    entries: np.ndarray
    pivots: np.ndarray


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every other one, in exact integers."""
    return np.stack([((points - other) ** 2).sum(axis=1) for other in others], axis=1)


def spread_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """``count`` entries far from each other: each next one is farthest from those before."""
    chosen = [0]
    nearest = _distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each point (ties: the lower index), its squared distance, and
    how many exact distances were computed.

    ``to_pivots`` holds the points' distances to ``pivots``.
    """
    from_pivots = np.sqrt(_distances(entries, pivots))
    bounds = np.zeros((len(points), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - from_pivots[None, :, k]), out=bounds)
    # Roots of integers are off by a last digit at most; the bound gives way by more.
    bounds = np.maximum(bounds - 1e-6 - 1e-12 * to_pivots.max(axis=1, initial=0)[:, None], 0) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    code = np.zeros(len(points), np.int64)
    open_rows, tried = np.arange(len(points)), 0
    for step in range(len(entries)):
        entry = order[open_rows, step]
        going = bounds[open_rows, entry] <= best[open_rows]
        open_rows, entry = open_rows[going], entry[going]
        if not len(open_rows):
            break
        exact = ((points[open_rows] - entries[entry]) ** 2).sum(axis=1)
        tried += len(open_rows)
        better = (exact < best[open_rows]) | ((exact == best[open_rows]) & (entry < code[open_rows]))
        best[open_rows[better]], code[open_rows[better]] = exact[better], entry[better]
    return code, best, tried


def _integers(lists: pa.Array, width: int) -> np.ndarray:
    """List column as a matrix (all lists have ``width`` components)."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _assign(batch: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts (row x position x component), codes and squared distances (row x position)."""
    parts, _, width = books.entries.shape
    points = _integers(batch.column("components"), parts * width).reshape(-1, parts, width)
    to_pivots = _integers(batch.column("to_pivots"), parts * books.pivots.shape[1]).reshape(
        len(points), parts, -1)
    found = [nearest_entries(points[:, p], to_pivots[:, p], books.entries[p], books.pivots[p])
             for p in range(parts)]
    return points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, components``: scaled vectors without null or non-finite components."""
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(
        F.greatest(F.lit(-2.0 * LIMIT), F.least(F.lit(2.0 * LIMIT), v.cast("double") * SCALE))))).cast("long"))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & whole).select("vec_id", "label", scaled.alias("components"))


@dataclass
class Encoded:
    """``codes``: ``vec_id, label, codes, errors`` (one of each for every part position)."""

    codes: DataFrame
    codebooks: np.ndarray


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Encoded:
    """Fit codebooks on all ``vectors`` (``vec_id, embedding, label``) and encode each of them.

    A component x counts as floor(1024 x). Each position's codebook starts as that part
    of the ``entries`` smallest ids. A round replaces every entry by the floored mean of
    the parts nearest to it; an entry without parts stays.

    Vectors that are null, empty, or hold null or non-finite components are left out,
    and so are those of another length than the smallest id's. A length that ``parts``
    doesn't divide is filled up with zeros. Scaled components beyond 2^26 count as 2^26.
    Repeated rows are encoded each. Without vectors there are no codebooks and no codes.
    Other columns are left out.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    first = rows.orderBy("vec_id", "components").limit(entries).select("components").collect()
    schema = "vec_id long, label {}, codes array<long>, errors array<long>".format(
        vectors.schema["label"].dataType.simpleString())
    if not first:
        return Encoded(spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64))
    length = len(first[0]["components"])
    width = -(-length // parts)
    start = np.array([r["components"] + [0] * (parts * width - length) for r in first
                      if len(r["components"]) == length], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    books = Codebooks(start, np.stack([spread_pivots(e) for e in start]))

    def measure(batches: Iterator[pa.RecordBatch], pivots=books.pivots) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            points = _integers(batch.column("components"), parts * width).reshape(-1, parts, width)
            far = np.stack([np.sqrt(_distances(points[:, p], pivots[p])) for p in range(parts)], axis=1)
            yield pa.record_batch([*batch.columns, pa.array(list(far.reshape(len(far), -1)), pa.list_(pa.float64()))],
                                  [*batch.schema.names, "to_pivots"])

    filled = F.concat("components", F.array_repeat(F.lit(0).cast("long"), parts * width - length))
    rows = rows.where(F.size("components") == length).withColumn("components", filled)
    measured = stored(rows.mapInArrow(measure, f"{_ddl(rows)}, to_pivots array<double>"), "vector_parts")
    for _ in range(rounds):
        books = Codebooks(_next_entries(measured, books), books.pivots)

    def code(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, codes, errors = _assign(batch, books)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"),
                                   pa.array(list(codes), pa.list_(pa.int64())), pa.array(list(errors), pa.list_(pa.int64()))],
                                  ["vec_id", "label", "codes", "errors"])
    return Encoded(measured.mapInArrow(code, schema), books.entries)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _next_entries(measured: DataFrame, books: Codebooks) -> np.ndarray:
    """Floored means of the parts nearest to each entry.

    Every task adds up its own parts first, so at most one row for each entry
    leaves it; the driver receives one row for each entry.
    """
    parts, size, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * size, width + 1), np.int64)  # the last column counts
        for batch in _slices(batches):
            points, codes, _ = _assign(batch, books)
            for p in range(parts):
                np.add.at(sums, p * size + codes[:, p], np.pad(points[:, p], ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([pa.array(used), *[pa.array(column) for column in sums[used].T]],
                              ["entry", *[f"s{k}" for k in range(width + 1)]])

    columns = [f"s{k}" for k in range(width + 1)]
    totals = measured.mapInArrow(add_up, ", ".join(f"{c} long" for c in ["entry", *columns])).groupBy("entry").agg(
        *[F.sum(c).alias(c) for c in columns])
    entries = books.entries.reshape(-1, width).copy()
    for row in totals.collect():
        entries[row[0]] = np.array(row[1:-1]) // row[-1]
    return entries.reshape(books.entries.shape)


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and error, the error of its label, and a digest of the codebooks."""
    encoded = encode(read_table(spark, data_dir, "embeddings"))
    hexed = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = stored(encoded.codes.select("vec_id", "label", hexed.alias("code"), F.aggregate(
        "errors", F.lit(0).cast("long"), lambda a, e: a + e).alias("error")), "vector_codes")
    by_label = stored(rows.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    digest = F.sha2(F.lit(",".join(map(str, encoded.codebooks.reshape(-1).tolist()))), 256)
    return (rows.alias("r").join(by_label.alias("l"), F.col("r.label").eqNullSafe(F.col("l.label")))
            .select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256")))
