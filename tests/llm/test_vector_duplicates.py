"""Near-duplicate vectors against all exact cosines."""

from __future__ import annotations

import math

import numpy as np
import pytest

from recoforge.llm import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, row string, places int"


def brute_force(rows, similarity=0.98):
    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if usable(v, lab) else None for _, v, lab in rows]
    links, group = [0] * len(rows), {r[0]: r[0] for r in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if (unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j])
                    and unit[i] @ unit[j] >= similarity):
                links[i] += 1
                links[j] += 1
                a, b = sorted((top(rows[i][0]), top(rows[j][0])))
                group[b] = a
    return sorted((r[0], n, top(r[0])) for r, n in zip(rows, links))


def made(spark, rows):
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5)
    return sorted(tuple(r) for r in vector_duplicates.near_duplicate_vectors(table).collect())


def rounded(values):
    return [float(x) for x in np.float32(values)]


@pytest.mark.parametrize("block", [512, 7])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rng, rows = np.random.default_rng(5), []
    for group in range(25):  # chains and clusters, some just similar enough
        centre = rng.normal(size=32)
        for _ in range(rng.integers(1, 12) if group else 60):
            rows.append((len(rows) * 3 % 1009, rounded(centre + rng.normal(size=32) * rng.choice([0.01, 0.08, 0.1])), int(group % 4)))
    rows += [(2000 + k, rounded(rng.normal(size=32)), int(k % 4)) for k in range(100)]
    rows += [(3000, rows[5][1], rows[5][2]), (3001, rows[5][1], rows[5][2]), (3002, rows[5][1], None), (3003, rows[5][1], 9),
             (3004, rows[5][1][:8], rows[5][2])]
    got, want = made(spark, rows), brute_force(rows)
    wrong = [(g, w) for g, w in zip(got, want) if g != w]
    assert sum(abs(g[1] - w[1]) for g, w in wrong) <= 2e-3 * sum(w[1] for w in want), wrong[:5]
    assert [g[2] for g in got] == [w[2] for w in want]


def test_odd_vectors(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0, 0.0], 1), (4, [1.0, None, 3.0], 1), (5, [float("nan")] * 3, 1),
            (6, [float("inf"), 1.0, 1.0], 1), (9, v, 1), (8, v, 1), (7, [2.0, 4.0, 6.0], 1), (10, [-1.0, -2.0, -3.0], 1)]
    assert made(spark, rows) == brute_force(rows)
    assert made(spark, rows + rows[6:7]) == sorted([*((i, 0, i) for i in (1, 2, 3, 4, 5, 6, 10)), (7, 3, 7), (8, 3, 7), (9, 3, 7), (9, 3, 7)])
    assert made(spark, []) == []


def test_parameters_follow_the_table():
    small, large = vector_duplicates.Search.plan(1000), vector_duplicates.Search.plan(10 ** 9)
    assert large.lines > small.lines and large.places < 20 * small.places
    rng = np.random.default_rng(2)  # measured chance of sharing a stretch
    a, shift = rng.normal(size=20_000) * 0.2, rng.uniform(0, 2, 20_000)
    assert abs((np.floor(shift / 2) == np.floor((shift + a) / 2)).mean() - vector_duplicates.same_stretch(2, 0.2)) < 0.01
