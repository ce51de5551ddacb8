"""Groups of nearly equal vectors, found by counting collisions of projections.

Two close unit vectors have close values on every random line. On each of many
lines a vector's window reaches a fixed way to both sides of its own value; a
pair's collisions are the lines on which one lies in the other's window. Pairs
with enough of them are compared exactly.

A single window of the sorted values holds a fixed share of all vectors, so
windows alone would pair everything with everything. Vectors therefore meet only
where their values share a stretch on each of several further lines at once. The
number of lines grows with the logarithm of the table, so that a meeting place
holds few unrelated vectors at any size, and the number of such places follows from
the share of close pairs to be found. A crowded place is cut into blocks that meet
two by two, each in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import mix, read_table, seeds, stored
from recoforge.operators.graph import connected_components

SIMILARITY = 0.98
RECALL = 0.9999  # of the pairs just similar enough; closer pairs are missed less often
COUNTED = 64  # lines on which collisions are counted
BLOCK = 512  # vectors of a crowded place that are compared at once
SLICE_ROWS = 2048
PAIRS = 1 << 17  # pairs held in memory at once


def same_stretch(width: float, distance: float) -> float:
    """Chance that two points this far apart fall in one stretch of a random line."""
    c = width / distance
    return math.erf(c / math.sqrt(2)) - math.sqrt(2 / math.pi) / c * (1 - math.exp(-c * c / 2))


@dataclass(frozen=True)
class Search:
    """How pairs meet and how many collisions they need."""

    lines: int  # on which two vectors share a stretch where they meet
    places: int  # in which every vector stands
    stretch: float
    window: float
    needed: int

    @classmethod
    def plan(cls, rows: int, similarity: float = SIMILARITY, recall: float = RECALL) -> Search:
        """Find ``recall`` of the pairs at ``similarity`` among ``rows`` vectors."""
        near = math.sqrt(2 - 2 * similarity)
        stretch, window = 10 * near, 2 * near
        lines = max(4, math.ceil(math.log(max(rows, 2)) / -math.log(same_stretch(stretch, math.sqrt(2)))))
        miss = (1 - recall) / 2  # one half for the meeting, one for the count
        places = math.ceil(math.log(miss) / math.log(1 - same_stretch(stretch, near) ** lines))
        hit, tail, needed = math.erf(window / near / math.sqrt(2)), 0.0, -1
        while tail <= miss:  # chance of fewer collisions than needed
            needed += 1
            tail += math.comb(COUNTED, needed) * hit ** needed * (1 - hit) ** (COUNTED - needed)
        return cls(lines, places, stretch, window, needed)

    def directions(self, length: int) -> np.ndarray:
        """Random lines: those counted first, then those of every meeting place."""
        return np.random.default_rng(length).normal(size=(length, COUNTED + self.lines * self.places))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as a matrix of unit vectors."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of vectors of one length."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(at, SLICE_ROWS)
            lengths = pc.list_value_length(rows.column("embedding"))
            for length in pc.unique(lengths):
                yield rows.filter(pc.equal(lengths, length))


def _places(search: Search):
    """Add to each vector the numbers of its meeting places and its values on the counted lines."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _by_length(batches):
            unit = _matrix(part.column("embedding"))
            values = unit @ search.directions(unit.shape[1])
            shift = np.random.default_rng(1).uniform(0, search.stretch, search.lines * search.places)
            steps = np.floor((values[:, COUNTED:] + shift) / search.stretch).astype(np.int64).astype(np.uint64)
            mixed = steps.reshape(len(unit), search.places, search.lines) * seeds(search.lines)
            places = mix(mix(mixed).sum(axis=2, dtype=np.uint64) + seeds(search.places, unit.shape[1]))
            yield pa.record_batch(
                [*part.columns, pa.array(list(places.view(np.int64)), pa.list_(pa.int64())),
                 pa.array(list(values[:, :COUNTED].astype(np.float32)), pa.list_(pa.float32()))],
                [*part.schema.names, "places", "line_values"])
    return place


def _whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs of equal keys, and the row behind each row's run."""
    rest = None
    for batch in chain(batches, [None]):
        table = rest if batch is None else pa.concat_tables([*([rest] if rest else []), pa.Table.from_batches([batch])])
        if table is None or not table.num_rows:
            continue
        table = table.combine_chunks()
        change = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            column = table[key]
            change |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False).astype(bool)
        edges = np.flatnonzero(change) + 1
        if batch is not None:  # the last run may go on in the next batch
            whole = int(edges[-1]) if len(edges) else 0
            table, rest = table.slice(0, whole), table.slice(whole)
            edges = edges[:-1]
        if table.num_rows:
            bounds = np.concatenate([[0], edges, [table.num_rows]])
            yield table, np.repeat(bounds[1:], np.diff(bounds))


def _compare(search: Search, similarity: float):
    """Links between the vectors that meet: each vector's number of them, and the smallest
    id that it reaches inside its block."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, stops in _whole_runs(batches, ["label", "place", "low", "high"]):
            block = table["block"].to_numpy()
            across = table["low"].to_numpy() != table["high"].to_numpy()
            at = table["nth"].to_numpy()
            lists = {c: table[c].combine_chunks() for c in ("places", "line_values", "embedding")}
            places = lists["places"].flatten().to_numpy().reshape(table.num_rows, -1)
            lines = lists["line_values"].flatten().to_numpy().reshape(table.num_rows, -1)
            begins = lists["embedding"].offsets.to_numpy()
            flat = lists["embedding"].values.to_numpy().astype(np.float64)
            found = []
            partners = stops - np.arange(table.num_rows) - 1
            for rows in np.split(np.arange(table.num_rows), np.flatnonzero(np.diff(np.cumsum(partners) // PAIRS)) + 1):
                one = np.repeat(rows, partners[rows])
                two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(partners[rows]) - partners[rows], partners[rows])
                keep = ~across[one] | (block[one] != block[two])
                one, two = one[keep], two[keep]
                hits = (np.abs(lines[one] - lines[two]) <= search.window).sum(axis=1)
                one, two = one[hits >= search.needed], two[hits >= search.needed]
                # A pair that meets in several places counts in the first of them.
                first = (places[one] == places[two]).argmax(axis=1) == at[one]
                one, two = one[first], two[first]
                if len(one):
                    close = _cosines(flat, begins, one, two) >= similarity
                    found.append((one[close], two[close]))
            if not found:
                continue
            one, two = (np.concatenate(side) for side in zip(*found))
            copies, ids = table["copies"].to_numpy(), table["vec_id"].to_numpy()
            links = np.zeros(table.num_rows, np.int64)
            np.add.at(links, one, copies[two])
            np.add.at(links, two, copies[one])
            root, before = ids.copy(), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, one, before[two])
                np.minimum.at(root, two, before[one])
            linked = np.flatnonzero(links)
            yield pa.record_batch([pa.array(table["row"].to_numpy()[linked]), pa.array(ids[linked]),
                                   pa.array(links[linked]), pa.array(root[linked])], ["row", "vec_id", "links", "reached"])
    return compare


def _cosines(flat: np.ndarray, begins: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact cosines of pairs of vectors of one length (those that meet have one length)."""
    out = np.zeros(len(one))
    lengths = np.diff(begins)[one]
    for length in np.unique(lengths):
        own = lengths == length
        a, b = (flat[begins[side[own]][:, None] + np.arange(length)] for side in (one, two))
        a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
        out[own] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return out


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors with the same label, not null, are linked if their cosine is at least
    ``similarity``; ``recall`` is the share of links found at exactly that cosine.
    ``n_links`` counts the other rows linked directly and ``component_id`` is the smallest
    id reachable by links. Vectors that are null, empty, zero or hold null or non-finite
    components have no links, nor have vectors of different lengths. Equal vectors are
    compared with others once. Every row counts, repeated ones too; an id that comes with
    several vectors joins their groups. Other columns are left out.
    """
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    usable = F.coalesce(F.col("label").isNotNull() & whole, F.lit(False))
    digest = F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), x.cast("array<string>")), 256))
    ids = stored(vectors.select("vec_id", digest.alias("digest")), "vector_ids")
    distinct = stored(
        vectors.where(usable).select("vec_id", "label", "embedding", digest.alias("digest"))
        .groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
                               F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("row", F.monotonically_increasing_id()), "distinct_vectors")
    search = Search.plan(distinct.count(), similarity, recall)
    slim = distinct.select("row", "vec_id", "copies", "label", "embedding")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.schema)
    placed = stored(slim.mapInArrow(_places(search), f"{ddl}, places array<long>, line_values array<float>"), "placed_vectors")

    standing = placed.select("row", "label", F.posexplode("places").alias("nth", "place"))
    crowds = stored(standing.groupBy("label", "place").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "crowded_places")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    meeting = (standing.join(crowds, ["label", "place"])
               .withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("row"), blocks).cast("int")})
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("row", "place", "nth", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")))
    keys = ["label", "place", "low", "high"]
    linked = stored(
        meeting.join(placed, "row").repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(_compare(search, similarity), "row long, vec_id long, links long, reached long"), "vector_links")

    same = distinct.where("copies > 1").select("row", F.lit(0).cast("long").alias("links"))
    links = linked.select("row", "links").unionByName(same).groupBy("row").agg(F.sum("links").alias("links"))
    edges = linked.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")).unionByName(
        ids.join(distinct.where("copies > 1").select("digest", F.col("vec_id").alias("b")), "digest")
        .select(F.col("vec_id").alias("a"), "b")).where("a != b").distinct()
    edges = stored(edges, "vector_edges")
    groups = connected_components(edges.select(F.explode(F.array("a", "b")).alias("node")), edges)
    found = distinct.join(links, "row").select("digest", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return (ids.join(stored(found, "vector_link_counts"), "digest", "left")
            .join(stored(groups, "vector_groups").select(F.col("node").alias("vec_id"), "component"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def vector_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links and group; the smallest id of a group is kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
