"""Packing token sequences by cutting-stock column generation.

Documents are cut into full sequences and a rest. The lengths of all pieces,
in steps of a few tokens, form a histogram of bounded size. A linear program
over patterns (which lengths share a sequence) covers it; new patterns come
from a knapsack priced with the program's duals. The rounded patterns are
turned into a small table of slots, and pieces take the slots by their rank
within their length. Only the histogram reaches Spark's driver.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoforge.llm.common import read_table, split_words, stored, text_slices

STEP = 8  # tokens between two classes of lengths
TOLERANCE = 1e-4  # share by which a new pattern must improve the program
RANK_GROUPS = 64  # groups that number the pieces of one length in parallel


PLAIN = "^[a-z]+$"  # words that need no normalising and no splitting
FULL_STOP = "([a-z])[.,]$"  # a mark that is always a token of its own


@functools.lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer, one without the steps that plain words don't need, and the ids of ``.`` and ``,``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(definition)
    bare = Tokenizer.from_str(json.dumps(json.loads(definition) | {
        "normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
    return whole, bare, [whole.encode(mark, add_special_tokens=False).ids[0] for mark in ".,"]


def encode(texts: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and each text's offsets.

    ``tokenizer``: from :func:`load_tokenizer`, of the kind that folds case, drops
    white space and keeps letters apart from marks. Each distinct word of the
    slice is encoded once, without a full stop or comma behind it.
    """
    whole, bare, marks = tokenizer
    # Control strings are told apart by case, so their texts are not folded here.
    fold = not pc.any(pc.match_substring(texts, "<|")).as_py()
    owner, codes, words = split_words(texts, lower=fold)
    coded = pc.replace_substring_regex(words, FULL_STOP, r"\1").dictionary_encode()
    stem, stems = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    tail = pc.binary_length(words).to_numpy(zero_copy_only=False) > pc.binary_length(stems).to_numpy(
        zero_copy_only=False)[stem]
    comma = pc.ends_with(words, ",").to_numpy(zero_copy_only=False)
    plain = pc.match_substring_regex(stems, PLAIN)
    encoded = [e.ids for part, encoder in ((plain, bare), (pc.invert(plain), whole))
               for e in encoder.encode_batch(stems.filter(part).to_pylist(), add_special_tokens=False)]
    flat = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
    order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
    stem_size, first = np.zeros(len(stems), np.int64), np.zeros(len(stems), np.int64)
    stem_size[order] = np.fromiter(map(len, encoded), np.int64, len(encoded))
    first[order] = np.cumsum(stem_size[order]) - stem_size[order]
    size = (stem_size[stem] + tail)[codes]
    ends = np.cumsum(size)
    flat = np.append(flat, np.uint32(0))
    ids = flat[np.minimum(np.arange(size.sum()) + np.repeat(first[stem][codes] - (ends - size), size), len(flat) - 1)]
    marked = tail[codes]
    ids[ends[marked] - 1] = np.where(comma[codes[marked]], marks[1], marks[0])
    offsets = np.zeros(len(texts) + 1, np.int64)
    offsets[1:] = np.cumsum(np.bincount(owner, size, len(texts)).astype(np.int64))
    return ids, offsets


def _pieces(definition, end_id: int, capacity: int, keep_ids: bool):
    """Arrow function: documents to pieces of at most ``capacity`` tokens."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for batch in text_slices(batches, limit=32 << 20):
            ids, offsets = encode(batch.column("text"), tokenizer)
            out = []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                tokens = np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id))
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start:start + capacity]
                    out.append((doc, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()),
                                len(tokens), *([piece.astype(np.int32)] if keep_ids else [])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 5 + [pa.list_(pa.int32())])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(out[0])])
    return rows


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """Knapsack by dynamic programming: the pattern of the highest total value."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fits:
            total = best[room - sizes[:fits]] + values[:fits]
            item = int(np.argmax(total))
            if total[item] > best[room]:
                best[room], last[room] = total[item], item
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern, float(best[capacity])


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every size is covered exactly.

    ``sizes``: ascending, at most ``capacity``. ``demand``: pieces of each size.
    The program is solved by adding the pattern that the current duals price
    highest; fractions are rounded down, and the few pieces left are packed
    first-fit, largest first.
    """
    most = capacity // sizes
    patterns, inverse, used = np.diag(most).astype(float), np.diag(1 / most), demand / most
    while True:
        column, value = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + TOLERANCE:
            break
        direction = inverse @ column
        ratio = np.full(len(sizes), np.inf)
        np.divide(used, direction, out=ratio, where=direction > 1e-9)
        leaves = int(np.argmin(ratio))
        step = max(ratio[leaves], 0.0)
        used = np.maximum(used - step * direction, 0)
        used[leaves] = step
        patterns[:, leaves] = column
        pivot = inverse[leaves] / direction[leaves]
        inverse = inverse - np.outer(direction, pivot)
        inverse[leaves] = pivot
    left, plan = demand.astype(np.int64).copy(), []
    for k in np.argsort(-used):
        pattern = patterns[:, k].astype(np.int64)
        times = min(int(used[k] + 1e-6), *(left[pattern > 0] // pattern[pattern > 0]))
        if times:
            plan.append((pattern, int(times)))
            left -= times * pattern
    bins: list[list] = []
    for i in np.flatnonzero(left)[::-1]:
        for _ in range(left[i]):
            home = next((b for b in bins if b[0] >= sizes[i]), None)
            if home is None:
                bins.append(home := [capacity, np.zeros(len(sizes), np.int64)])
            home[0] -= sizes[i]
            home[1][i] += 1
    return plan + [(pattern, 1) for _, pattern in bins]


def _slots(classes: list[int], plan: list[tuple[np.ndarray, int]]) -> list[tuple]:
    """Rows ``class, from_rank, to_rank, each, first_sequence, slot`` of the slot table."""
    taken, sequence, rows = dict.fromkeys(classes, 0), 0, []
    for pattern, times in plan:
        for i in np.flatnonzero(pattern):
            each, size = int(pattern[i]), classes[i]
            rows.append((size, taken[size], taken[size] + each * times, each, sequence, int(i)))
            taken[size] += each * times
        sequence += times
    return rows


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and place them in sequences of ``capacity`` tokens.

    ``documents``: ``doc_id`` (unique long) and ``text`` (null: empty). Each
    document's tokens end with ``end_id``. ``tokenizer_file`` is a definition
    for the ``tokenizers`` library that drops white space. Returns per piece
    ``doc_id, start, length, ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens, sequence_id, offset`` and, with ``keep_ids``,
    ``ids``. An empty table gives no pieces.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(definition, end_id, capacity, keep_ids), schema + ", ids array<int>" * keep_ids)
    pieces = stored(pieces.withColumn("class", F.ceil(F.col("length") / STEP).cast("int"))
                    .withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS))),
                    "token_pieces")
    counts = pieces.groupBy("class", "group").agg(F.count("*").alias("n"))
    # At most capacity / STEP classes times RANK_GROUPS rows.
    counts = counts.toPandas().sort_values(["class", "group"])
    counts["before"] = counts.groupby("class")["n"].cumsum() - counts["n"]
    demand = counts.groupby("class")["n"].sum()
    classes = [int(c) for c in demand.index]
    plan = cutting_patterns(np.array(classes), demand.to_numpy(), -(-capacity // STEP)) if classes else []
    slots = spark.createDataFrame(
        _slots(classes, plan), "class int, from_rank long, to_rank long, each long, first_sequence long, slot int")
    before = spark.createDataFrame(
        [tuple(map(int, r)) for r in counts[["class", "group", "before"]].to_numpy()],
        "class int, group long, before long")
    in_group = Window.partitionBy("class", "group").orderBy("doc_id", "start")
    ranked = (pieces.withColumn("rank", F.row_number().over(in_group) - 1)
              .join(F.broadcast(before), ["class", "group"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    placed = ranked.join(F.broadcast(slots), "class").where(
        "rank >= from_rank and rank < to_rank").withColumn(
        "sequence_id", F.expr("first_sequence + (rank - from_rank) div each"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    placed = placed.withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         "offset", *["ids"] * keep_ids)


def word_tokenizer_file(folder: str | None = None) -> str:
    """Path of the word tokenizer in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when all documents are packed for training."""
    return pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer_file(), keep_ids=False)
