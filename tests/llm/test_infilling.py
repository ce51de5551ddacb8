"""Fill-in-the-middle examples against plain Python."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoforge.llm import infilling

# Made-up texts: line ends in every place, marks inside, several alphabets.
ODD = [(1, None), (2, ""), (3, "\n"), (4, "\n\n"), (5, "no end"), (6, "end\n"), (7, "a <P> b\n"), (8, "é\nüñ\n漢字\n🙂"),
       (9, "x" * 70_000 + "\ny"), (10, "<\n<S\n>\nP>\n"), (11, "\r\n\r\n"), (12, "a b\x0bc\n"), (13, "twice\nthe\nsame"),
       (13, "twice\nthe\nsame"), (None, "a\nb\nc\n")]


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    one, two = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:one], lines[one:two], lines[two:]))
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_round_trip(texts, chance):
    rows = ODD + [(100 + k, "".join(chance.choice(["a", "é ", "\n", "<", "S>", "🙂", "\n\n"]) for _ in range(chance.randint(1, 60))))
                  for k in range(300)]
    table = texts(rows).withColumns({"cut": F.lit(1), "draw0": F.lit("x"), "form": F.lit(None).cast("string")})
    made = infilling.fill_in_middle(table)
    got = made.withColumn("back", infilling.restore(F.col("output"), F.col("form"))).collect()
    def key(r):
        return r[0] is None, r[0] or 0, str(r)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((expected(*r) for r in rows), key=key)
    assert sorted((r["back"] for r in got)) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in got} == {"plain", "spm", "psm"}
    assert infilling.fill_in_middle(table.limit(0)).count() == 0


def test_sentences_and_shares(texts):
    table = texts([(k, "One. Two! Three?\nFour") for k in range(50)])
    for r in infilling.fill_in_middle(table, unit="sentence", suffix_first=0).collect():
        assert r["n_units"] == 5 and r["form"] == "psm"
        assert r["prefix_chars"] in (0, 4, 9, 16, 17, 21)
    assert {r["form"] for r in infilling.fill_in_middle(table, share=0).collect()} == {"plain"}


@pytest.mark.parametrize("size", [0, 1, 500])
def test_ranks_count_each_class(size):
    classes = np.random.default_rng(1).integers(0, 5, size).astype(np.uint8)
    matrix, places = infilling.WaveletMatrix(classes, 3), np.arange(size + 1)
    for value in range(5):
        assert list(matrix.rank(value, places)) == [int((classes[:p] == value).sum()) for p in places]
