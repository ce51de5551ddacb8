"""Near-duplicate documents by MinHash with tensored table keys.

A document is the set of its word shingles. Two small collections of short
MinHash tuples are computed; the key of table ``(i, j)`` joins tuple ``i`` of
the first collection with tuple ``j`` of the second, so 2 x ``TUPLES`` tuples
give ``TUPLES`` squared tables. Documents that share a key are candidates, and
every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import combine, hash_words, mix, read_table, seeds, split_words, stored, text_slices
from recoforge.operators.graph import connected_components

SHINGLE = 5
TUPLES = 10  # tuples in each of the two collections
WIDTH = 2  # MinHash values in a tuple
SIZE_BAND = 1.05  # ratio between the largest and smallest set sizes compared as one band


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``SHINGLE``-word shingles, and each text's offsets, repeats included.

    A text with fewer words has one shingle, all of its words.
    """
    owner, codes, words = split_words(texts)
    count = np.bincount(owner, minlength=len(texts))
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    word = np.append(mix(hash_words(words))[codes], np.zeros(SHINGLE, np.uint64))
    ends = np.repeat(np.cumsum(count), count)
    total, at = np.zeros(len(codes), np.uint64), np.arange(len(codes))
    for k, factor in enumerate(seeds(SHINGLE) | np.uint64(1)):
        inside = at + k < ends
        total += np.where(inside, word[k:len(codes) + k], np.uint64(k + 1)) * factor
    full = at + SHINGLE <= ends
    keep = full | ((at == ends - count[owner]) & (count[owner] < SHINGLE))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(texts)))])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = (seeds(2 * TUPLES * WIDTH, 7) | np.uint64(1)).reshape(2, TUPLES, WIDTH)
    for batch in text_slices(batches):
        hashes, offsets = shingle_hashes(batch.column("text"))
        filled = np.flatnonzero(np.diff(offsets))
        starts = offsets[:-1][filled]
        size, digest = np.zeros(len(offsets) - 1, np.int64), np.zeros((2, len(offsets) - 1), np.uint64)
        for i in filled:
            distinct = np.unique(hashes[offsets[i]:offsets[i + 1]])
            size[i], digest[0, i], digest[1, i] = len(distinct), distinct.sum(), mix(distinct ^ np.uint64(5)).sum()
        halves = []
        for half in range(2):
            tuples = np.zeros((len(offsets) - 1, TUPLES), np.uint64)
            for i in range(TUPLES):
                key = np.full(len(filled), i + 1, np.uint64)
                for factor in factors[half, i]:
                    if len(filled):
                        key = combine(key, np.minimum.reduceat(mix_once(hashes, factor), starts))
                tuples[filled, i] = key
            halves.append(pa.FixedSizeListArray.from_arrays(pa.array(tuples.view(np.int64).ravel()), TUPLES)
                          .cast(pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size), *(pa.array(d.view(np.int64)) for d in digest), *halves],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "left", "right"])


def mix_once(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Reorder hashes: a cheap random permutation of well-mixed values."""
    turned = hashes * factor
    return turned ^ (turned >> np.uint64(32))


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, offsets = shingle_hashes(batch.column("text"))
        sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add to pairs ``a, b`` the sizes of both full sets, what they share and whether it is enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"), F.size("shingles").alias("n_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"), F.size("shingles").alias("n_b"))
    return pairs.join(left, "a").join(right, "b").withColumn(
        "shared", F.size(F.array_intersect("set_a", "set_b"))).withColumn("similar", F.expr(f"100 * shared >= {percent} * (n_a + n_b - shared)"))


def _pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` from different components that can be similar enough to link.

    With every set ordered by how few documents hold a shingle, two sets that are
    similar enough share a shingle near the start of both: a set can miss only so
    many shingles of the other. Texts that have much of their own, or only a common
    passage in common, so meet in no pair.
    """
    rows = sets.select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")).where(
        "holders > 1").select("shingle", "holders", (F.col("low") < F.col("high")).alias("across"))
    # A document's own shingles come first in its order, so their number is enough.
    ordered = rows.join(held, "shingle").groupBy("doc_id", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle", "across"))).alias("common"))
    entries = ordered.select("doc_id", "component", "n", F.posexplode("common").alias("at", "entry"),
                             (F.col("n") - F.size("common")).alias("own")).where("entry.across").select(
        "doc_id", "component", "n", "entry.shingle", (F.col("own") + F.col("at")).alias("before"))
    # How many shingles may be missing depends on both sizes, so sizes meet band by band.
    band = lambda size: F.floor(F.log(size) / math.log(SIZE_BAND)).cast("int")
    early = entries.where(f"100 * (n - before) >= {percent} * n").withColumn("band", band(F.col("n"))).withColumn(
        "other_band", F.explode(F.sequence(band(F.greatest(F.lit(1), F.floor(F.col("n") * percent / 100))),
                                           band(F.ceil(F.col("n") * 100 / percent))))).where(
        (100 + percent) * (F.col("n") - F.col("before"))
        >= percent * (F.col("n") + F.floor(F.pow(F.lit(SIZE_BAND), F.col("other_band")))))
    other = early.select("shingle", F.col("band").alias("other_band"), F.col("other_band").alias("band"),
                         *[F.col(c).alias(f"_{c}") for c in ("doc_id", "component", "n", "before")])
    return early.join(other, ["shingle", "band", "other_band"]).where(
        f"""doc_id < _doc_id and component != _component
            and {100 + percent} * least(n - before, _n - _before) >= {percent} * (n + _n)""").select(
        F.col("doc_id").alias("a"), F.col("_doc_id").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id``: which documents are linked by similarity.

    Two documents are linked if the intersection of their shingle sets holds at
    least ``percent`` percent of the union. ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document's own included. Null texts and
    texts without words have no shingles and no links. Rows without ``doc_id``
    (unique long) are left out.

    Equal sets are linked at once and go on as one. In each bucket all members
    are first compared with one leader, the member met most often, which in a
    group of copies is the text nearest to all. So a large group needs one pair
    per member. Members that this leaves in different components are compared
    wherever a rare shingle in common shows that they can be similar enough.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signatures = stored(texts.mapInArrow(_signatures, (
        "doc_id long, n_shingles long, digest_a long, digest_b long, left array<long>, right array<long>")),
        "minhash_signatures")
    same_set = ["digest_a", "digest_b", "n_shingles"]
    distinct = signatures.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    first = signatures.join(distinct.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    # Without a tuple shared in both collections a document has no key in common with any other.
    halves = first.select("doc_id", F.explode(F.expr("""
        concat(transform(left, (x, i) -> struct(0 as side, xxhash64(0, i, x) as tuple)),
               transform(right, (x, i) -> struct(1 as side, xxhash64(1, i, x) as tuple)))""")).alias("half")).select(
        "doc_id", "half.*")
    shared = halves.groupBy("side", "tuple").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    likely = halves.join(shared, ["side", "tuple"]).groupBy("doc_id").agg(
        F.min("side").alias("least"), F.max("side").alias("most")).where("least < most").select("doc_id")
    keys = first.join(likely, "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode(F.expr(
        "flatten(transform(left, (x, i) -> transform(right, (y, j) -> xxhash64(x, y, i, j))))")).alias("key"))
    keys = stored(keys, "minhash_keys")
    buckets = keys.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
    members = stored(keys.join(buckets, "key"), "minhash_buckets")
    known = members.groupBy("doc_id").agg(F.sum("met").alias("known"))
    nodes = known.select(F.col("doc_id").alias("node"))
    leaders = members.join(known, "doc_id").groupBy("key").agg(
        F.max_by("doc_id", F.struct("known", -F.col("doc_id"))).alias("leader"))
    led = members.join(leaders, "key").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).where(
        "a != b").distinct()
    sets = stored(texts.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi").mapInArrow(
        _shingle_sets, "doc_id long, shingles array<long>"), "shingle_sets")
    led = stored(_compare(led, sets, percent).select("a", "b", "similar"), "compared_leaders")
    links = led.where("similar").select("a", "b")
    groups = stored(connected_components(nodes, links), "leader_components")

    component = groups.select(F.col("node").alias("b"), "component")
    unsettled = led.join(component, "b")
    several = unsettled.groupBy("a").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("a")
    unsettled = unsettled.join(several, "a", "left_semi").select(F.col("b").alias("doc_id"), "component").distinct()
    across = _pairs_by_rare_shingles(sets.join(unsettled, "doc_id"), percent)
    more = _compare(across, sets, percent).where("similar").select("a", "b")
    groups = connected_components(nodes, links.unionByName(more))

    by_set = distinct.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        *same_set, F.coalesce("component", "first").alias("component_id"))
    return signatures.join(by_set, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; one document of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
