"""CSV exports and readers keep quotes, commas, line breaks and blanks."""

import os
import tempfile

from helpers import assert_same_rows

from recoforge import schemas
from recoforge.plans import profiles
from recoforge.sources.sinks import read_csv_export, write_sorted_csv
from recoforge.sources.tables import read_catalog_csv, read_ratings_csv

# Made-up catalog rows with awkward text: commas, doubled quotes, a line
# break, outer blanks, non-ASCII letters, entities and a missing-value token.
TRICKY = [
    (1, 'Say "Hello", World', "Action, Comedy", "TV", "12", 8.5, 100),
    (2, "  Spaced  ", "Drama", "Movie", "Unknown", 7.25, 5),
    (3, "Line\nBreak", "Slice of Life", "OVA", "1", 6.0, 7),
    (4, "Café &amp; Ōkami &#039;", "Fantasy", "ONA", "3", None, 9),
]


def test_catalog_sample_round_trip(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="sample-"), "csv")
    sample = profiles.export_catalog_sample(spark, sf01, csv_path=out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    back = read_csv_export(spark, out, schemas.ANIME)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in sample.collect()]
    ids = [r.anime_id for r in back.collect()]
    assert ids == sorted(ids)


def test_tricky_text_round_trip(spark):
    df = spark.createDataFrame(TRICKY, schemas.ANIME)
    out = os.path.join(tempfile.mkdtemp(prefix="tricky-"), "csv")
    write_sorted_csv(df, out, order=["anime_id"], single_file=True)
    back = read_catalog_csv(spark, out)
    assert_same_rows(back, TRICKY)


def test_ratings_csv_reader_maps_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="ratings-csv-")
    with open(os.path.join(folder, "ratings.csv"), "w", encoding="utf-8") as fh:
        fh.write("user_id,anime_id,rating,updated_at\n")
        fh.write("1,10,8,2024-01-01 00:00:00\n")
        fh.write("1,11,-1,2024-01-02 00:00:00\n")
        fh.write("2,10,N/A,\n")
    rows = sorted(tuple(r)[:3] for r in read_ratings_csv(spark, folder).collect())
    assert rows == [(1, 10, 8), (1, 11, -1), (2, 10, None)]


def test_one_ratings_file_is_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(50_000).selectExpr("id AS user_id", "id % 9 AS anime_id", "8 AS rating", "now() AS updated_at")
    write_sorted_csv(rows, str(tmp_path / "csv"), order=["user_id"], single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        read = read_ratings_csv(spark, str(tmp_path / "csv"))
        assert read.rdd.getNumPartitions() > 5 and read.where("rating = 8").count() == 50_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
