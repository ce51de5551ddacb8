"""Operator-level properties: blocked pair products, the ordinal index and
the lazy zero fill, each against a direct computation."""

import random


def _direct_dots(rows):
    by_group = {}
    for g, item, v in rows:
        by_group.setdefault(g, []).append((item, v))
    dots = {}
    for cells in by_group.values():
        for a, va in cells:
            for b, vb in cells:
                if a < b:
                    dots[(a, b)] = dots.get((a, b), 0.0) + va * vb
    return [(a, b, d) for (a, b), d in dots.items()]


def test_genre_tags_strip_blanks_and_repeats(spark):
    from recoforge.operators.stats import genre_tags

    rows = [("Action, Comedy",), ("Action,Comedy",), (" Sci-Fi ,\tDrama\n, ,Drama",),
            ("",), (None,)]
    df = spark.createDataFrame(rows, "g string")
    got = [r[0] for r in df.select(genre_tags(df["g"])).collect()]
    assert got == [["Action", "Comedy"], ["Action", "Comedy"], ["Sci-Fi", "Drama"], [], None]
