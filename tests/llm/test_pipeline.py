"""The whole chain of cleaning stages on small tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from recoforge.llm import packing

# Columns named like the stages' own ones.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, component_id string, removed_lines string, "
          "row string, n_words string, item_id string")


def sentence(chance, n):
    return " ".join("".join(chance.choices("abcdefghijklmnop", k=chance.randint(3, 9))) for _ in range(n))


@pytest.fixture
def tables(spark, tmp_path, chance):
    """Writes the documents and a benchmark of two items; returns the folder, the texts and the items."""
    items = [sentence(chance, 30) for _ in range(2)]
    clean = {i: "\n".join(sentence(chance, 12) for _ in range(8)) for i in range(10)}
    licence = "\n".join(sentence(chance, 12) for _ in range(6))  # a passage that two documents share
    words = clean[3].split(" ")
    texts = clean | {
        20: None, 21: "", 22: "too short", 23: "spam spam spam " * 40,
        30: clean[2], 31: " ".join([*words[:40], "changed", *words[41:]]).replace("\n", " \n"),
        40: f"{sentence(chance, 40)}\n{items[0]}\n{sentence(chance, 40)}",
        50: f"{sentence(chance, 60)}\n{licence}", 51: f"{sentence(chance, 60)}\n{licence}"}
    rows = [(i, t, None, None, len(t or ""), "x", "x", None, "x", None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(enumerate(items)) + [(9, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), texts, licence


def test_each_stage_does_its_part(spark, tables):
    folder, texts, licence = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert docs.columns == columns
    good = set(range(10))
    assert kept[0] == good | {30, 31, 40, 50, 51}
    assert kept[1] == good | {31, 40, 50, 51}  # 30 repeats 2 line by line
    assert kept[2] == good | {40, 50, 51}
    assert kept[3] == kept[4] == good | {50, 51}

    tokenizer = Tokenizer.from_file(packing.word_tokenizer_file())
    ids = {}
    for r in sorted(docs.collect(), key=lambda r: (r["doc_id"], r["start"])):
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    for i in good:
        assert ids[i] == tokenizer.encode(texts[i], add_special_tokens=False).ids + [1]
    read = {i: tokenizer.decode(t).replace(" ", "").replace("</w>", " ") for i, t in ids.items()}
    first = licence.split()[0]
    assert first in read[50] and first not in read[51]


def test_empty_documents(spark, tables):
    folder, *_ = tables
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name


def test_repeated_rows_leave_one(spark, tables):
    folder, *_ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = 1")
    twice = docs.union(docs.withColumn("doc_id", F.lit(7).cast("long")))
    assert [r["doc_id"] for r in corpus_pipeline.near_copies(spark, twice, folder).collect()] == [1]
