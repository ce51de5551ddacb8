"""Fill-in-the-middle examples: texts cut at two unit ends and put in another order.

The bytes of many texts form one sequence of character classes, kept as a
wavelet matrix. A unit (a line, a sentence, a word) ends at a byte of certain
classes, so adding up the ranks of these classes counts the unit ends before any
place, and bisection on those ranks finds the place of the k-th one. All texts
of a slice are cut by the same few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import read_table, text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Character classes of single bytes. Every other byte is class 0.
CLASSES = {1: b"\n", 2: b" \t\r\x0b\x0c", 3: b".!?", 4: bytes(range(0x80, 0xC0))}
CONTINUATION = 4  # bytes that go on with a character begun before

# The classes that end a unit.
UNIT_ENDS = {"line": [1], "sentence": [1, 3], "word": [1, 2]}


class WaveletMatrix:
    """Counts of each class before any place of a sequence of classes.

    One bit of the class numbers is kept at each level, highest first; the
    entries with a 0 go before those with a 1 at the next level.
    """

    def __init__(self, classes: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for level in reversed(range(bits)):
            bit = (classes >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(classes) - int(self.ones[-1][-1]))
            classes = np.concatenate([classes[bit == 0], classes[bit == 1]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often class ``value`` occurs before each place of ``ends``."""
        start = np.zeros(len(ends), np.int64)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            if value >> level & 1:
                start, ends = zeros + ones[start], zeros + ones[ends]
            else:
                start, ends = start - ones[start], ends - ones[ends]
        return ends - start


def unit_cuts(raw: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray],
              ends: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units, and characters up to the first and the second cut, of each text.

    ``raw`` holds the UTF-8 bytes of all texts and ``offsets`` where each starts.
    A text of n units is cut after ``draw % (n + 1)`` units for each draw.
    """
    table = np.zeros(256, np.uint8)
    for value, members in CLASSES.items():
        table[list(members)] = value
    matrix = WaveletMatrix(table[raw], max(CLASSES).bit_length())

    def ended(places: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(value, places) for value in ends)

    starts, stops = offsets[:-1], offsets[1:]
    before = ended(starts)
    whole = ended(stops) - before
    last = np.isin(table[raw[np.maximum(stops, 1) - 1]], ends) if len(raw) else np.zeros(len(stops), bool)
    units = whole + ((stops > starts) & ~last)  # a rest without an end is a unit too
    cuts = []
    for after in np.sort([draw % (units + 1) for draw in draws], axis=0):
        low, high = starts.copy(), stops.copy()  # the first place with that many ends before it
        while (low < high).any():
            middle = (low + high) // 2
            enough = ended(middle) - before >= after
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        low = np.where(after > whole, stops, low)
        cuts.append((low - starts) - (matrix.rank(CONTINUATION, low) - matrix.rank(CONTINUATION, starts)))
    return units, *cuts


def _cut_texts(unit: str):
    ends = UNIT_ENDS[unit]

    @F.arrow_udf("struct<n_units: long, prefix_end: long, middle_end: long>")
    def cuts(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, one, two in columns:
            batch = pa.record_batch([text, one, two], ["text", "one", "two"])
            parts = [np.zeros((3, 0), np.int64)]
            for piece in text_slices(iter([batch])):
                draws = [piece.column(c).to_numpy(zero_copy_only=False) for c in ("one", "two")]
                parts.append(np.array(unit_cuts(*text_bytes(piece.column("text")), draws, ends)))
            yield pa.StructArray.from_arrays([pa.array(v) for v in np.concatenate(parts, axis=1)],
                                             ["n_units", "prefix_end", "middle_end"])
    return cuts


def fill_in_middle(documents: DataFrame, unit: str = "line", seed: int = 7, share: int = 100,
                   suffix_first: int = 50) -> DataFrame:
    """``doc_id, n_units, form, prefix_chars, middle_chars, output`` for every document.

    Both cuts fall on ends of ``unit`` (a key of :data:`UNIT_ENDS`) and are drawn
    from a hash of ``seed`` and the id, so repeated runs agree. ``share`` percent
    of the texts are put in another order, ``suffix_first`` percent of these as
    ``<S>``suffix``<P>``prefix``<M>``middle (form ``spm``), the others as
    ``<P>``prefix``<S>``suffix``<M>``middle (``psm``).

    Empty and null texts, and texts that hold one of the marks, stay as they are
    (``plain``, null lengths; a null text becomes empty). Rows with a null id share
    one draw; repeated rows each give the same row. Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            *[d.alias(f"draw{k}") for k, d in enumerate(draw)])
    rows = rows.withColumn("cut", _cut_texts(unit)("text", "draw0", "draw1"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.col("text").contains(mark)
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= share)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.prefix_end").cast("int"), F.col("cut.middle_end").cast("int")
    rows = rows.select(
        "doc_id", "text", F.col("cut.n_units").alias("n_units"), form.alias("form"),
        first.alias("first"), second.alias("second"))
    prefix, middle, suffix = (F.substring("text", F.lit(1), F.col("first")),
                              F.substring("text", F.col("first") + 1, F.col("second") - F.col("first")),
                              F.substring("text", F.col("second") + 1, F.length("text")))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", "n_units", "form", F.when(moved, F.col("first")).cast("long").alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).cast("long").alias("middle_chars"),
        output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(mark: str) -> tuple[Column, Column]:
        """What stands before and after ``mark``, without the mark in front of all."""
        before = F.substring(F.substring_index(head, mark, 1), F.lit(len(mark) + 1), F.length(head))
        return before, F.substring_index(head, mark, -1)

    (prefix, suffix), (suffix_first, prefix_second) = parts(SUFFIX), parts(PREFIX)
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(prefix_second, middle, suffix_first))
            .otherwise(F.concat(prefix, middle, suffix)))


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cuts, with digests of its example and of the text restored from it."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    return examples.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
