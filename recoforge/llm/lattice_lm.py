"""Language-model scores from a subword lattice.

A vocabulary of subword pieces with unigram scores gives every word a lattice
of segmentations. The word's probability is the sum over all of them, from a
forward recursion in log space, and a text's is the product over its words.
The pieces come from an existing tokenizer; their scores are expected piece
counts over the words of the training corpus, from the same recursion run both
ways. Each training word is a piece of its own as well, with its count as score;
what absolute discounting takes from those counts is the weight of all other
segmentations.

Training texts may come in groups, such as languages, each with word counts of its
own. A text's probability is then the sum over all groups, so nothing but the text
decides it. Every distinct word runs through the lattice once; texts only add up
the scores of their words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import combine, read_table, split_words, stored, text_bytes, text_slices
from recoforge.llm.packing import word_tokenizer_file

COMMON_WORDS = 200_000  # words whose counts every task holds; all others are joined
ROUNDS = 3  # re-estimations of the piece scores
DISCOUNT = 0.75  # taken from each word's count in favour of shorter pieces
MAX_GROUPS = 16  # groups with word counts of their own; smaller ones share one
PREFIX_BITS = 22
WORD_END = "</w>"


def vocabulary_pieces(tokenizer_file: str) -> list[bytes]:
    """The pieces of a byte-level word vocabulary, most frequent first.

    Pieces that end a word end with a blank. Every single byte is a piece, alone
    and as a word end, so that any word has a segmentation.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    alphabet = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}
    with open(tokenizer_file, encoding="utf-8") as file:
        ranked = json.load(file)["model"]["vocab"]
    pieces = {}
    for piece in sorted(ranked, key=ranked.get):
        body, end = piece.removesuffix(WORD_END), piece.endswith(WORD_END)
        if all(c in alphabet for c in body):
            pieces[bytes(alphabet[c] for c in body) + b" " * end] = None
    for byte in range(256):
        pieces.setdefault(bytes([byte]))
        pieces.setdefault(bytes([byte]) + b" ")
    pieces.pop(b" ", None)
    return list(pieces)


@dataclass
class Lattice:
    """Piece scores in the form in which tasks match them: hashes of pieces and prefixes."""

    hashes: np.ndarray  # ascending
    pieces: np.ndarray  # piece number of each hash
    prefixes: np.ndarray  # marks the top bits of every prefix's hash
    longest: int
    log_probs: np.ndarray  # natural logarithm, by piece number

    @classmethod
    def build(cls, pieces: list[bytes], log_probs: np.ndarray) -> Lattice:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        size = np.array([len(p) for p in pieces])
        first = np.cumsum(size) - size
        state = np.zeros(len(pieces), np.uint64)
        prefixes = np.zeros(1 << PREFIX_BITS, bool)
        for k in range(size.max()):
            longer = np.flatnonzero(size > k)
            state[longer] = combine(state[longer], data[first[longer] + k].astype(np.uint64) + np.uint64(1))
            prefixes[state[longer] >> np.uint64(64 - PREFIX_BITS)] = True
        order = np.argsort(state)
        return cls(state[order], order, prefixes, int(size.max()), log_probs)

    def edges(self, data: np.ndarray, offsets: np.ndarray):
        """Every piece found in the words: start and end byte and piece, grouped for the recursion.

        Yields groups whose ends lie equally far into their words and whose
        pieces are equally long, so no two edges of a group share an end.
        """
        size = np.diff(offsets)
        end_of_word = np.repeat(offsets[1:], size)
        into = np.arange(len(data)) - np.repeat(offsets[:-1], size)
        at, state = np.arange(len(data)), np.zeros(len(data), np.uint64)
        found = []
        for k in range(self.longest):
            fits = at + k < end_of_word[at]
            at, state = at[fits], state[fits]
            state = combine(state, data[at + k].astype(np.uint64) + np.uint64(1))
            likely = self.prefixes[state >> np.uint64(64 - PREFIX_BITS)]
            at, state = at[likely], state[likely]
            if not len(at):
                break
            place = np.minimum(np.searchsorted(self.hashes, state), len(self.hashes) - 1)
            hit = self.hashes[place] == state
            found.append((at[hit], self.pieces[place[hit]], np.full(hit.sum(), k + 1)))
        start, piece, length = (np.concatenate(c) for c in zip(*found))
        depth = into[start] + length
        order = np.argsort(depth.astype(np.uint16 if depth.max() < 65536 else np.int64), kind="stable")
        start, piece, length, depth = start[order], piece[order], length[order], depth[order]
        edge = np.flatnonzero(np.diff(depth) | np.diff(length)) + 1
        return start, start + length, piece, [*zip([0, *edge], [*edge, len(start)])]

    def forward(self, data: np.ndarray, offsets: np.ndarray):
        """Log probability of every word, with the recursion's states and edges.

        ``data`` holds the words with a blank after each. States lie between
        bytes; word ``i`` owns the states ``offsets[i] + i`` and on.
        """
        start, end, piece, groups = self.edges(data, offsets)
        shift = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        end, start = end + shift[start], start + shift[start]
        states = np.full(len(data) + len(offsets) - 1, -np.inf)
        states[offsets[:-1] + np.arange(len(offsets) - 1)] = 0
        for lo, hi in groups:
            to = end[lo:hi]
            states[to] = np.logaddexp(states[to], states[start[lo:hi]] + self.log_probs[piece[lo:hi]])
        return states[offsets[1:] + np.arange(len(offsets) - 1)], states, (start, end, piece, groups)

    def expected(self, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in words that occur ``counts`` times."""
        total, ahead, (start, end, piece, groups) = self.forward(data, offsets)
        word = np.repeat(np.arange(len(total)), np.diff(offsets) + 1)
        behind = np.full(len(ahead), -np.inf)
        behind[offsets[1:] + np.arange(len(total))] = 0
        for lo, hi in reversed(groups):
            # Edges of a group may not share a start either: same depth, same length.
            source = start[lo:hi]
            behind[source] = np.logaddexp(behind[source], behind[end[lo:hi]] + self.log_probs[piece[lo:hi]])
        share = np.exp(ahead[start] + self.log_probs[piece] + behind[end] - total[word[start]])
        return np.bincount(piece, share * counts[word[start]], len(self.log_probs))


def _with_blank(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(pc.binary_join_element_wise(words, pa.scalar("", words.type), pa.scalar(" ", words.type)))


def word_counts(texts: DataFrame, groups: int = 1) -> DataFrame:
    """``word, n, by_group``: how often each lower-cased word occurs in the training texts.

    ``texts``: ``text`` and ``group``, a number below ``groups``, or null for texts that
    aren't learned from; words that only they hold have the count 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, codes, words = split_words(batch.column("text"))
            group = pc.fill_null(batch.column("group"), groups).to_numpy()[owner].astype(np.int64)
            pair, n = np.unique(codes * np.int64(groups + 1) + group, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(pair // (groups + 1))).cast(pa.string()), pa.array(pair % (groups + 1)), pa.array(n)],
                names=["word", "group", "n"])

    def total(rows: Column) -> Column:
        return F.sum(F.when(rows, F.col("n")).otherwise(0))
    return texts.select("text", "group").mapInArrow(count, "word string, group long, n long").groupBy("word").agg(
        total(F.col("group") < groups).alias("n"),
        F.array(*[total(F.col("group") == g) for g in range(groups)]).alias("by_group"))


def fit_scores(counts: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> Lattice:
    """Unigram scores of ``pieces`` from the distinct words of a corpus (``word``).

    Starts from the vocabulary's order (a piece's chance falls with its rank)
    and re-estimates it from expected counts. Every word weighs the same, since
    the pieces have to spell new and rare words. Only one number per piece
    reaches Spark's driver.
    """
    weights = 1 / np.arange(1, len(pieces) + 1)
    lattice = Lattice.build(pieces, np.log(weights / weights.sum()))
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            uses = 0
            for batch in text_slices(batches, "word"):
                data, offsets = _with_blank(batch.column("word").cast(pa.large_string()))
                uses = uses + shared.value.expected(data, offsets, np.ones(batch.num_rows))
            if np.ndim(uses):
                used = np.flatnonzero(uses)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "uses"])
        uses = counts.select("word").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(
            F.sum("uses").alias("uses")).toPandas()
        weights = np.full(len(pieces), 1e-2)
        weights[uses["piece"]] += uses["uses"]
        lattice = Lattice.build(pieces, np.log(weights / weights.sum()))
    return lattice


def _word_scores(lattice, sizes: np.ndarray, spelled: np.ndarray):
    """Arrow function: words to their log10 probability in each group.

    ``sizes``: training words of each group. ``spelled``: log10 of the share left to
    other segmentations.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "word", limit=1 << 20):
            subword = lattice.value.forward(*_with_blank(batch.column("word").cast(pa.large_string())))[0] / np.log(10)
            counts = batch.column("by_group").flatten().to_numpy().reshape(batch.num_rows, -1)
            spelling = subword[:, None] + spelled
            with np.errstate(divide="ignore"):
                whole = np.log10(np.maximum(counts - DISCOUNT, 0) / sizes)
            chance = np.maximum(whole, spelling)
            chance = chance + np.log10(10 ** (whole - chance) + 10 ** (spelling - chance))
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(list(chance), pa.list_(pa.float64()))],
                                  ["word", "n", "chances"])
    return rows


def _add_up(common, groups: int):
    """Arrow function: texts to sums over their common words, with the rare ones left to join."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, chances = common.value
        for batch in text_slices(batches):
            owner, codes, words = split_words(batch.column("text"))
            n = batch.num_rows
            place = pc.fill_null(pc.index_in(words, known), -1).to_numpy(zero_copy_only=False)[codes]
            of, at = owner[place >= 0], place[place >= 0]
            scores = np.stack([np.bincount(of, chances[at, g], n) for g in range(groups)], axis=1)
            rare = place < 0
            pair, uses = np.unique(owner[rare] * np.int64(len(words)) + codes[rare], return_counts=True)
            text, word = np.divmod(pair, max(len(words), 1))
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([words.take(pa.array(word)).cast(pa.string()), pa.array(uses)], names=["word", "uses"]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"),
                pa.array(np.bincount(owner, minlength=n)), pa.array(np.bincount(of, counts[at] > 0, n).astype(np.int64)),
                pa.array(np.bincount(of, np.log10(counts[at] + 1), n)), pa.array(list(scores), pa.list_(pa.float64())), lists],
                names=["doc_id", "held_out", "n_words", "n_known", "base", "scores", "rare"])
    return rows


def score_texts(documents: DataFrame, held_out: Column, tokenizer_file: str,
                group: Column | None = None) -> DataFrame:
    """Score every text with a subword lattice model and a plain word-count model.

    ``documents``: ``doc_id``, ``text`` (null: empty). ``held_out``: Boolean expression;
    both models learn from the other rows alone. ``group``: what kind of text a training
    row holds, such as its language; the :data:`MAX_GROUPS` largest groups have word
    counts of their own and all others share one. Returns ``doc_id, held_out, n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens,
    base_score`` (add-one smoothed word counts) and ``score`` (the lattice model), both
    as log10 probability of the text. Repeated rows are scored, and learned from, each.
    """
    spark = documents.sparkSession
    group = (F.lit("") if group is None else F.coalesce(group, F.lit(""))).alias("name")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", group,
                             F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = texts.where("not held_out").groupBy("name").count()
    sizes = {r["name"]: r["count"] for r in learned.orderBy(F.desc("count"), "name").limit(MAX_GROUPS).collect()}
    n_train = learned.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    names = F.array(*[F.lit(n) for n in sizes]).cast("array<string>")
    number = F.when(~F.col("held_out"), F.array_position(names, F.col("name")).cast("long"))
    groups = len(sizes) + 1  # 0: all smaller groups
    counts = stored(word_counts(texts.withColumn("group", number), groups), "word_counts")
    seen = counts.where("n > 0")
    sums = seen.agg(F.count("*"), *[F.coalesce(F.sum(F.col("by_group")[g]), F.lit(0)) for g in range(groups)],
                    *[F.count_if(F.col("by_group")[g] > 0) for g in range(groups)]).first()
    n_words, n_distinct = np.array(sums[1:groups + 1]), np.array(sums[groups + 1:])
    train_tokens, distinct = int(n_words.sum()) + n_train, sums[0] + (n_train > 0)
    spelled = np.log10(np.where(n_words > 0, DISCOUNT * n_distinct / np.maximum(n_words, 1), 1.0))

    lattice = spark.sparkContext.broadcast(fit_scores(seen, vocabulary_pieces(tokenizer_file)))
    words = stored(counts.mapInArrow(_word_scores(lattice, np.maximum(n_words, 1), spelled),
                                     "word string, n long, chances array<double>"), "word_scores")
    top = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().combine_chunks()
    common = spark.sparkContext.broadcast((
        top["word"].combine_chunks().cast(pa.large_string()), top["n"].to_numpy(),
        top["chances"].combine_chunks().flatten().to_numpy().reshape(-1, groups)))
    scored = stored(texts.select("doc_id", "held_out", "text").mapInArrow(_add_up(common, groups), (
        "doc_id long, held_out boolean, n_words long, n_known long, base double, scores array<double>, "
        "rare array<struct<word: string, uses: long>>")).withColumn("row", F.monotonically_increasing_id()), "text_scores")

    uses = F.col("r.uses")
    rare = (scored.select("row", F.explode("rare").alias("r")).withColumn("word", F.col("r.word")).join(words, "word")
            .groupBy("row").agg(
                F.sum(F.when(F.col("n") > 0, uses).otherwise(0)).alias("rare_known"),
                F.sum(uses * F.log10(F.col("n") + 1)).alias("rare_base"),
                F.array(*[F.sum(uses * F.col("chances")[g]) for g in range(groups)]).alias("rare_scores")))
    # The end of a text is a token like any other; each token slot ends the text or holds a word.
    end = (n_train + 1) / (train_tokens + 2)
    of_groups = np.log10((np.array([n_train - sum(sizes.values()), *sizes.values()]) + 1) / (n_train + groups))
    by_group = F.zip_with(
        F.zip_with("scores", F.coalesce("rare_scores", F.array_repeat(F.lit(0.0), groups)), lambda a, b: a + b),
        F.array(*[F.lit(float(v)) for v in of_groups]), lambda a, b: a + b)
    highest = F.array_max("by_group")
    text_score = highest + F.log10(F.aggregate(
        "by_group", F.lit(0.0), lambda total, score: total + F.pow(F.lit(10.0), score - highest)))
    n_tokens = F.col("n_words") + 1
    return scored.join(rare, "row", "left").withColumn("by_group", by_group).select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(n_train > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(np.log10(n_train + 1))
         - n_tokens * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (text_score + F.col("n_words") * float(np.log10(1 - end)) + float(np.log10(end))).alias("score"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, a seventh of them unseen in training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), held_out, word_tokenizer_file(), F.col("lang"))
