"""Titles to fetch, suggestions for misspelt searches and adjusted scores, each
against a plain version over the same tables."""

import random

import numpy as np
import pytest

from recoforge.operators import effects
from recoforge.plans import  profiles, titles
from recoforge.sources.tables import read_table


def _edits(text, title):
    """The edit-distance table, row by row; a part of the title may start and end anywhere."""
    row = [0] * (len(title) + 1)
    for i, a in enumerate(text, 1):
        new = [i]
        for j, b in enumerate(title, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_adjusted_scores(spark, sf001):
    newest = {}
    for r in read_table(spark, sf001, "ratings").collect():
        key, value = (r.user_id, r.anime_id), (r.updated_at, -99 if r.rating is None else r.rating)
        newest[key] = max(newest.get(key, value), value)
    cells = [(u, t, rating) for (u, t), (_, rating) in newest.items() if 1 <= rating <= 10]
    users, shows = ({k: i for i, k in enumerate(sorted({c[n] for c in cells}))} for n in (0, 1))
    mean = np.mean([c[2] for c in cells])
    u, t = np.array([users[c[0]] for c in cells]), np.array([shows[c[1]] for c in cells])
    rest = np.array([c[2] for c in cells]) - mean
    by_user, by_title = np.zeros(len(users)), np.zeros(len(shows))
    for _ in range(3000):  # one side after the other, until neither moves
        by_user = np.bincount(u, rest - by_title[t]) / (np.bincount(u) + 10)
        by_title = np.bincount(t, rest - by_user[u]) / (np.bincount(t) + 10)
    got = {r.anime_id: r for r in profiles.adjusted_title_scores(spark, sf001).collect()}
    assert set(got) == set(shows)
    for title, at in shows.items():
        assert got[title].adjusted_score == pytest.approx(mean + by_title[at], abs=1e-7)
        assert got[title].n_ratings == (t == at).sum()


def test_adjusted_scores_of_equal_and_no_ratings(spark):
    rows = spark.createDataFrame([(u, t, 7) for u in range(4) for t in range(3)], "user_id long, anime_id long, rating int")
    assert {r.adjusted_score for r in effects.adjusted_title_scores(rows).collect()} == {7.0}
    assert effects.adjusted_title_scores(rows.limit(0)).count() == 0


def test_adjusted_scores_do_not_deal_ratings_again_in_each_step(spark, monkeypatch):
    rows = spark.createDataFrame([(u, t, 1 + u * t % 10) for u in range(40) for t in range(u % 7, 9)],
                                 "user_id long, anime_id long, rating int")
    plans, checkpoint = [], type(rows).checkpoint

    def noted(df, *args, **named):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **named)

    monkeypatch.setattr(type(rows), "checkpoint", noted)
    assert effects.adjusted_title_scores(rows).count() == 9
    assert len(plans) > 2 and not any("hashpartitioning(user_id" in plan for plan in plans)
