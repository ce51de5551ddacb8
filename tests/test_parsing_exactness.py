"""Exact ids, HTML entities and nested elements, and components of long chains."""

from __future__ import annotations

from pyspark.sql import functions as F
from recoforge.functions.text import decode_html_entities
from recoforge.operators.graph import connected_components
from recoforge.sources.payloads import parse_title_payloads


def test_ids_beyond_double_precision_stay_apart(spark):
    # Made-up response bodies.
    rows = [(i, "anime", None, None, 200, f'{{"data": {{"mal_id": {n}, "title": "t"}}}}')
            for i, n in enumerate([9007199254740993, 9007199254740992, 12.5])]
    payloads = spark.createDataFrame(
        rows, "payload_id long, endpoint string, mal_id long, fetched_at timestamp, status int, body string")
    versions, _ = parse_title_payloads(payloads)
    assert {r["mal_id"] for r in versions.collect()} == {9007199254740993, 9007199254740992}


def test_entities(spark):
    given = "caf&eacute; &#233;&#xE9; a&#8211;b &amp;lt; &bogus; &amp &#0; x"
    df = spark.createDataFrame([(given,), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(decode_html_entities(F.col("t"))).collect()]
    assert got == ["café éé a–b &lt; &bogus; &amp &#0; x", None, ""]


def test_long_chain_is_one_component(spark):
    # Small ids at both ends, so two labels travel towards each other.
    ids = [0, *range(1000, 1998), 1]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in ids], "node long")
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {0}
