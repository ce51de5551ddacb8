"""Helpers shared by the training-data operators: tables, stored steps, Arrow text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from recoforge.session import data_path, fresh_dir

# Text worked on at once inside a task; bounds the size of the numpy arrays.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table of ``data_dir``, with the schema its files have."""
    return spark.read.parquet(data_path(data_dir, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Cuts the lineage of a step that several later steps read, in a form
    that survives the loss of executors.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``limit`` text bytes.

    A row is never cut, so one longer text makes a slice of its own.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        edges = np.flatnonzero(np.diff(group)) + 1
        for lo, hi in zip([0, *edges], [*edges, batch.num_rows]):
            yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row (null: empty), and each text's offsets."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, as ``(text index, word code, distinct words)``.

    Null texts have no words; ``lower`` folds the letters A-Z only.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    parts = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    coded = parts.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    if lower:  # on the distinct words, as ascii_lower misreads sliced arrays
        folded = pc.ascii_lower(words).dictionary_encode()
        codes, words = folded.indices.to_numpy(zero_copy_only=False)[codes], folded.dictionary
    blank = pc.index(words, pa.scalar("", words.type)).as_py()
    if blank >= 0:  # white space at either end leaves an empty part
        keep = codes != blank
        owner, codes = owner[keep], codes[keep]
    return owner, codes, words


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task and run."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit identifier for an ordered pair of identifiers."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right
    both ^= both >> np.uint64(32)
    both *= np.uint64(0xD6E8FEB86659FD93)
    return both ^ (both >> np.uint64(29))


def seeds(count: int, salt: int = 0) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit numbers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(salt))
