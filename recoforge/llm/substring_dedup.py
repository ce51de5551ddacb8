"""Exact removal of repeated byte strings, by refining suffix buckets.

Suffixes are grouped into buckets that share their first bytes. A bucket
identifier for twice the depth comes from the identifiers of a suffix and of
the suffix a depth later, so identifiers are refined recursively from 8-byte
grams until they stand for whole windows of the wanted length, and each
refined identifier is reused at once by the next refinement. Identifiers are
64-bit names of the content instead of ranks, which lets every task refine its
own texts; only the final buckets have to meet.

Three facts keep the shuffles small:

* Equal windows have the same smallest 32-byte gram. Windows in a row that
  share it travel as one row: gram (the bucket), content of the whole run (the
  refined bucket), place and length.
* A run whose refined bucket holds an earlier run repeats it entirely. Only
  the first runs of a bucket with several refined buckets can overlap in part;
  those alone are refined window by window.
* Windows that repeat within the texts of one slice of a task are settled
  there, so a large group of copies sends few rows to its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoforge.llm.common import combine, read_table, stored, text_bytes, text_slices

GRAM = 8  # bytes of the initial buckets
MIN_LENGTH = 3 * GRAM

RUNS = "bucket long, refined long, doc_id long, start long, windows int, seen boolean"
WINDOWS = "bucket long, refined long, doc_id long, start long"


def _refine(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all ``length``-byte windows, and the smallest gram in each."""
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    names = np.ndarray((len(data) - GRAM + 1,), "<u8", padded.tobytes(), strides=(1,))
    names = combine(names, names >> np.uint64(7))
    depth, grams, gram = GRAM, names, GRAM
    while 2 * depth <= length:
        names = combine(names[:-depth], names[depth:])
        depth *= 2
        if 3 * depth <= length:
            grams, gram = names, depth
    if depth < length:
        rest = length - depth
        names = combine(names[:-rest], names[rest:])
    smallest, width, span = grams, 1, length - gram + 1
    while 2 * width <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if width < span:
        smallest = np.minimum(smallest[:-(span - width)], smallest[span - width:])
    return names, smallest


def _inside(offsets: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` window starts keep their window inside one text."""
    change = np.zeros(count + 1, np.int32)
    first, last = offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])
    np.add.at(change, np.minimum(first, count), 1)
    np.add.at(change, np.minimum(last, count), -1)
    return np.cumsum(change[:-1]) > 0


def _later_copies(names: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Windows that equal an earlier one of the same slice."""
    ordered = np.sort(names[inside])
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    later = np.zeros(len(names), bool)
    if len(repeated):
        repeated = repeated[np.concatenate([[True], repeated[1:] != repeated[:-1]])]
        at = np.minimum(np.searchsorted(repeated, names), len(repeated) - 1)
        places = np.flatnonzero(inside & (repeated[at] == names))
        order = places[np.argsort(names[places], kind="stable")]
        later[order[1:][names[order[1:]] == names[order[:-1]]]] = True
    return later


def _runs(length: int):
    """Arrow function: texts to runs of windows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.take(pa.compute.sort_indices(batch.column("doc_id")))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column("text"))
            if len(data) < length:
                continue
            names, smallest = _refine(data, length)
            inside = _inside(offsets, length, len(names))
            later = _later_copies(names, inside)
            # A run ends where the text, the smallest gram or the kind changes.
            cut = np.ones(len(names), bool)
            cut[1:] = (~inside[:-1]) | (later[1:] != later[:-1]) | (
                (smallest[1:] != smallest[:-1]) & ~later[1:])
            begin = np.flatnonzero(cut & inside)
            stop = np.concatenate([np.flatnonzero(cut | ~inside), [len(names)]])
            size = stop[np.searchsorted(stop, begin, side="right")] - begin
            # Runs longer than a window are cut, so that two names cover a run.
            seen = later[begin]
            pieces = np.where(seen, 1, -(-size // length))
            first = np.repeat(np.cumsum(pieces) - pieces, pieces)
            part = np.arange(len(first)) - first
            begin, size, seen = np.repeat(begin, pieces), np.repeat(size, pieces), np.repeat(seen, pieces)
            begin = begin + part * length
            size = np.where(seen, size, np.minimum(size - part * length, length))
            refined = combine(names[begin], names[begin + np.where(seen, 0, size - 1)] + size.astype(np.uint64))
            owner = np.searchsorted(offsets, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(seen, refined, smallest[begin]).view(np.int64)),
                pa.array(refined.view(np.int64)), pa.array(ids[owner].astype(np.int64)),
                pa.array(begin - offsets[owner]), pa.array(size.astype(np.int32)), pa.array(seen)],
                names=["bucket", "refined", "doc_id", "start", "windows", "seen"])
    return rows


def _windows(length: int):
    """Arrow function: texts with chosen runs to one row per window of those runs."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            names, smallest = _refine(data, length)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            runs = batch.column("runs")
            owner = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(runs).to_numpy(zero_copy_only=False))
            begin = runs.flatten().field("start").to_numpy(zero_copy_only=False)
            size = runs.flatten().field("windows").to_numpy(zero_copy_only=False)
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            start, owner = np.repeat(begin, size) + step, np.repeat(owner, size)
            at = start + offsets[owner]
            yield pa.RecordBatch.from_arrays([
                pa.array(smallest[at].view(np.int64)), pa.array(names[at].view(np.int64)),
                pa.array(ids[owner]), pa.array(start)], names=["bucket", "refined", "doc_id", "start"])
    return rows


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, start, end``: byte spans covered by strings that start earlier.

    A string of ``length`` bytes counts as repeated if an equal one starts in a
    text with a smaller ``doc_id``, or earlier in the same text. Spans may
    overlap. Needs ``doc_id`` (unique long) and ``text``; rows without an id
    are left out, null and shorter texts have no spans.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    texts = _texts(documents)
    runs = texts.mapInArrow(_runs(length), RUNS).repartition("bucket")
    in_bucket = Window.partitionBy("bucket")
    in_order = in_bucket.orderBy("refined", "doc_id", "start")
    judged = (runs
              .withColumn("repeats", F.col("seen") | F.coalesce(F.lag("refined").over(in_order)
                                                                == F.col("refined"), F.lit(False)))
              .withColumn("mixed", F.min("refined").over(in_bucket) != F.max("refined").over(in_bucket))
              .where("repeats or mixed")
              .select("doc_id", "start", "windows", "repeats"))
    judged = stored(judged, "repeated_runs")
    whole = judged.where("repeats").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    partial = judged.where("not repeats").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))
    windows = texts.join(partial, "doc_id").mapInArrow(_windows(length), WINDOWS)
    first = Window.partitionBy("bucket", "refined").orderBy("doc_id", "start")
    single = (windows.withColumn("n", F.row_number().over(first)).where("n > 1")
              .select("doc_id", "start", (F.col("start") + length).alias("end")))
    return whole.unionByName(single)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id is not null")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        out = []
        for i, (doc, spans) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("spans"))):
            text = data[offsets[i]:offsets[i + 1]]
            removed, n_spans = 0, 0
            if spans.is_valid and len(spans.values):
                start = spans.values.field("start").to_numpy(zero_copy_only=False)
                end = spans.values.field("end").to_numpy(zero_copy_only=False)
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, start, 1)
                np.add.at(change, end, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = int(gone.sum())
                n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                text = text[~gone]
            out.append((doc, int(offsets[i + 1] - offsets[i]), removed, n_spans, text.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Delete every repeated string of ``length`` bytes but its first copy.

    Returns per document ``doc_id, n_bytes, n_removed, n_spans`` (separate
    stretches removed) and ``kept``, the remaining bytes. Cuts may fall inside
    a character, so ``kept`` is binary. See :func:`repeated_spans`.
    """
    spans = repeated_spans(documents, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    return _texts(documents).join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings does to each document, with a digest of the rest."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
