"""Finding benchmark items in documents, edits included.

Edit distance is hard to search by, so texts are embedded by a random walk: a
pointer moves along the words, and a random bit for each step and word decides
whether it advances or the word is written again. Two texts that differ by few
edits fall into step again after each one, and so agree in many places of the
walk. Sampling a few places gives a hash on which near texts collide; it is
repeated with other places and other walks until enough near texts do.

Walking from every word of a large corpus would cost too much. Documents are
therefore walked from every few words only, and items from each of theirs, so
that some walk through a copy always starts where one through the item does. A
collision tells where the copy begins: the window there, as long as the item, is
confirmed by the exact edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import combine, hash_words, mix, read_table, seeds, split_words, text_slices

WALKS, HASHES = 4, 8  # walks from each start, hashes taken from each walk
FILTER_BITS = 20  # size of the table that rules out most hashes
CHUNK = 1 << 15  # walks taken at once, so that their places stay in the processor's cache
ITEM_BYTES = 1 << 20  # benchmark text that every task holds at once


class Search(NamedTuple):
    """How items of ``shortest`` to ``longest`` words are searched for."""

    shortest: int
    longest: int
    stride: int  # words between the starts of walks through documents
    steps: int  # places of a walk
    places: int  # places in a hash
    agreeing: int  # places of the walk that must agree with the item's
    in_all: int  # places of all walks that must agree before texts are compared


SEARCHES = [Search(3, 11, 1, 6, 2, 3, 8), Search(12, 1 << 40, 4, 20, 4, 8, 24)]


def _places(search: Search, walk: int) -> np.ndarray:
    """The places of each hash, one drawn from each equal part of the walk."""
    part = search.steps // search.places
    draws = seeds(HASHES * search.places, 200 + walk).reshape(HASHES, search.places) % np.uint64(part)
    return draws.astype(np.int64) + part * np.arange(search.places)


def _walk(words: np.ndarray, at: np.ndarray, steps: int) -> np.ndarray:
    """Words met at each step from the positions ``at`` on; a 0 ends a text and holds the pointer."""
    met = np.empty((steps, len(at)), np.uint64)
    for step in range(steps):
        met[step] = words[at]
        at = at + ((met[step] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return met


def _sampled(met: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash of the words met at ``places``."""
    total = met[places[0]].copy()
    for factor, place in enumerate(places[1:], 1):
        total += met[place] * np.uint64(2 * factor + 1)
    return total


class _Words:
    """The words of many texts in one row, with a gap after each text."""

    def __init__(self, texts: pa.Array):
        self.owner, self.codes, self.words = split_words(texts)
        self.count = np.bincount(self.owner, minlength=len(texts))
        self.first = np.cumsum(self.count) - self.count
        self.hashes = hash_words(self.words)
        self.at = np.arange(len(self.owner)) + self.owner  # position of each word, gaps included

    def spelled(self, walk: int) -> np.ndarray:
        """Random 64 bits for each word, 0 in the gaps; other bits for each walk."""
        row = np.zeros(len(self.owner) + len(self.count) + 1, np.uint64)
        row[self.at] = (mix(self.hashes ^ seeds(1, 100 + walk)) | np.uint64(1 << 63))[self.codes]
        return row


class _Index:
    """Hashes of the items that one search looks for."""

    def __init__(self, items: _Words, search: Search):
        self.search = search
        size = items.count[items.owner]
        place = np.arange(len(items.owner)) - items.first[items.owner]
        # A copy meets a start of the documents' walks within ``stride`` words.
        use = (size >= search.shortest) & (size <= search.longest) & (
            size - place > np.minimum(size, search.shortest) - search.stride)
        self.item, self.place, at = items.owner[use], place[use], items.at[use]
        self.met, self.tables = [], []
        for walk in range(WALKS if len(at) else 0):
            met = _walk(items.spelled(walk), at, search.steps)
            self.met.append(met)
            for places in _places(search, walk):
                whole = np.flatnonzero(met[places[-1]])  # places behind the end tell nothing
                hashes = _sampled(met[:, whole], places)
                order = np.argsort(hashes)
                seen = np.zeros(1 << FILTER_BITS, bool)
                seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
                self.tables.append((places, seen, hashes[order], whole[order]))

    @staticmethod
    def _agreeing(met: np.ndarray, of_items: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((met == of_items[:, entry]) & (met > 0)).sum(axis=0)

    def collisions(self, texts: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words where a walk starts, and the item starts that it collides with."""
        starts = np.arange(0, len(texts.owner), self.search.stride)
        spelled = [texts.spelled(walk) for walk in range(len(self.met))]
        for walk, (words, of_items) in enumerate(zip(spelled, self.met)):
            for low in range(0, len(starts), CHUNK):
                some = starts[low:low + CHUNK]
                met = _walk(words, texts.at[some], self.search.steps)
                for places, seen, hashes, entries in self.tables[walk * HASHES:(walk + 1) * HASHES]:
                    sampled = _sampled(met, places)
                    maybe = np.flatnonzero(seen[sampled >> np.uint64(64 - FILTER_BITS)])
                    left, right = (np.searchsorted(hashes, sampled[maybe], side) for side in ("left", "right"))
                    n = right - left
                    start = np.repeat(maybe, n)
                    entry = entries[np.repeat(left - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                    same = self._agreeing(met[:, start], of_items, entry)
                    near = same >= self.search.agreeing
                    start, entry = some[start[near]], entry[near]
                    same = sum(self._agreeing(_walk(row, texts.at[start], self.search.steps), met, entry)
                               for row, met in zip(spelled, self.met))
                    yield start[same >= self.search.in_all], entry[same >= self.search.in_all]


class _Items:
    """Benchmark items as tasks search for them."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = np.array(ids, np.int64)
        self.texts = np.array([" ".join(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts], object)
        words = _Words(pa.array(texts, pa.large_string()))
        self.size = words.count
        self.indexes = [_Index(words, search) for search in SEARCHES]
        self.short = {}  # the hashes of one or two words: their items
        for item in np.flatnonzero((self.size > 0) & (self.size < SEARCHES[0].shortest)):
            at = words.first[item]
            self.short.setdefault(_run(words, self.size[item])[at], []).append(item)

    def windows(self, texts: _Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of each window worth comparing."""
        starts, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for index in self.indexes:
            for start, entry in index.collisions(texts):
                starts.append(np.maximum(start - index.place[entry], texts.first[texts.owner[start]]))
                items.append(index.item[entry])
        for size in range(1, SEARCHES[0].shortest) if self.short else ():
            runs = _run(texts, size)
            for at in np.flatnonzero(np.isin(runs, np.array(list(self.short), np.uint64))):
                same = [item for item in self.short[runs[at]] if self.size[item] == size]
                starts.append(np.full(len(same), at))
                items.append(np.array(same, np.int64))
        start, item = np.concatenate(starts), np.concatenate(items)
        _, one = np.unique(combine(start.astype(np.uint64), item.astype(np.uint64)), return_index=True)
        return start[one], item[one]


def _run(texts: _Words, size: int) -> np.ndarray:
    """Hash of the ``size`` (1 or 2) words from each word on; 0 where the text ends before."""
    hashes = mix(texts.hashes)[texts.codes] | np.uint64(1)
    if size == 1:
        return hashes
    inside = np.append(texts.owner[1:] == texts.owner[:-1], False)[:len(hashes)]
    return np.where(inside, combine(hashes, np.roll(hashes, -1)), np.uint64(0))


def _candidates(shared):
    """Arrow function: texts to windows that collide with an item."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(*shared.value)
        for batch in text_slices(batches):
            texts = _Words(batch.column("text"))
            start, item = items.windows(texts)
            if not len(start):
                continue
            text = texts.owner[start]
            end = np.minimum(start + items.size[item], (texts.first + texts.count)[text])
            sizes = end - start
            edges = np.concatenate([[0], np.cumsum(sizes)])
            inside = np.repeat(start - edges[:-1], sizes) + np.arange(edges[-1])
            spelled = texts.words.take(pa.array(texts.codes[inside])).cast(pa.string())
            lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), spelled)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(text)), pa.array(items.ids[item]),
                pa.array(start - texts.first[text]), pa.array(sizes),
                pa.compute.binary_join(lists, " "), pa.array(items.texts[item], pa.string())],
                names=["doc_id", "item_id", "first_word", "n_words", "found", "item"])
    return rows


def contaminated(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.25) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, edits``: benchmark items found in documents.

    ``documents``: ``doc_id, text``; ``benchmark``: ``item_id, text``. A window of
    a document matches if its characters are at most ``max_edits`` times the
    item's length away from the item; letters A-Z are compared in lower case and
    white space as one blank. The nearest window of each document and item is
    returned. Items of one or two words are found where these stand word for word;
    null and blank items are never found. Benchmarks of any size are searched for
    in blocks of ``ITEM_BYTES``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                                    "abcdefghijklmnopqrstuvwxyz").alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // ITEM_BYTES)
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))
        part = texts.mapInArrow(_candidates(shared), (
            "doc_id long, item_id long, first_word long, n_words long, found string, item string"))
        found = part if found is None else found.unionByName(part)
    edits = F.levenshtein("found", "item")
    near = found.withColumn("edits", edits.cast("long")).where(F.col("edits") <= max_edits * F.length("item"))
    best = F.min_by(F.struct("first_word", "n_words", "edits"), F.struct("edits", "first_word")).alias("best")
    return near.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.25,
                      min_words: int = 3) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns.

    Items of fewer than ``min_words`` words also stand in texts that never saw the
    benchmark, and reject no document.
    """
    told = benchmark.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= min_words)
    found = contaminated(documents, told, max_edits).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, where, and how many edits apart."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
