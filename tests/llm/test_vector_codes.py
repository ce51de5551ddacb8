"""Vector codes against a plain, exhaustive computation in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from recoforge.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(rows, parts=4, entries=256, rounds=4):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v, _, _ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort()
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign(p):
        out = []
        for c in cut:
            far = [sum((a - b) ** 2 for a, b in zip(c[p], e)) for e in books[p]]
            out.append((far.index(min(far)), min(far)))
        return out
    for _ in range(rounds):
        for p in range(parts):
            code = [a for a, _ in assign(p)]
            for e in range(len(books[p])):
                own = [c[p] for c, a in zip(cut, code) if a == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    final = [assign(p) for p in range(parts)]
    return books, [(rows[k][0], [final[p][k][0] for p in range(parts)], [final[p][k][1] for p in range(parts)])
                   for k in range(len(rows))]


def test_codes_equal_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in np.float32(rng.normal(size=8))], int(k % 3), "x") for k in range(150)]
    rows += [(900, None, 1, None), (901, [], 1, None), (902, [1.0, None] * 4, 1, None), (903, [float("nan")] * 8, None, None),
             (904, [float("inf")] * 8, None, None), (905, [0.0] * 8, None, None), (10, rows[10][1], 1, "again"),
             (906, rows[20][1], None, None)]
    made = vector_codes.encode(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=16)
    books, want = plain(rows, entries=16)
    assert made.codebooks.tolist() == books
    assert sorted((r["vec_id"], r["codes"], r["errors"]) for r in made.codes.collect()) == sorted(want)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(5, [1.0, 2.0, 3.0], None, None), (6, [1.0, 2.0, 3.0], 1, None), (7, [1.0], 1, None)], SCHEMA)
    made = vector_codes.encode(few)
    assert sorted((r["vec_id"], r["codes"], r["errors"]) for r in made.codes.collect()) == [
        (5, [0, 0, 0, 0], [0, 0, 0, 0]), (6, [0, 0, 0, 0], [0, 0, 0, 0])]
    assert vector_codes.encode(few.limit(0)).codes.count() == 0


def test_report(spark, tmp_path):
    rows = [(k, [math.sin(k * j + 1.0) for j in range(8)], None if k % 2 else 1, None) for k in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r["vec_id"]: r for r in vector_codes.vector_code_report(spark, str(tmp_path)).collect()}
    rows = [(i, [float(np.float32(x)) for x in v], lab, c) for i, v, lab, c in rows]
    books, want = plain(rows)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    for vec_id, codes, errors in want:
        row = got[vec_id]
        assert (row["code"], row["error"], row["codebooks_sha256"]) == ("".join(f"{c:02x}" for c in codes), sum(errors), digest)
        assert row["label_error"] == sum(sum(e) for i, _, e in want if i % 2 == vec_id % 2)


@pytest.mark.parametrize("spread", [1, 50, 5000])
def test_pivots_save_exact_distances(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-20_000, 20_000, (64, 4))
    points = centres[rng.integers(0, 64, 500)] + rng.integers(-spread, spread + 1, (500, 4))
    pivots = vector_codes.spread_pivots(centres)
    to_pivots = np.sqrt(vector_codes._distances(points, pivots))
    code, best, tried = vector_codes.nearest_entries(points, to_pivots, centres, pivots)
    exact = vector_codes._distances(points, centres)
    assert list(code) == list(exact.argmin(axis=1)) and list(best) == list(exact.min(axis=1))
    assert tried < 0.5 * exact.size
