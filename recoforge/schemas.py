"""Explicit schemas of every input table and of the stored JSON bodies."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ANIME = _struct(("anime_id", LongType()), ("name", StringType()), ("genre", StringType()),
                ("type", StringType()), ("episodes", StringType()), ("rating", DoubleType()),
                ("members", LongType()))

RATINGS = _struct(("user_id", LongType()), ("anime_id", LongType()), ("rating", IntegerType()),
                  ("updated_at", TimestampType()))

TITLE_PAYLOADS = _struct(("payload_id", LongType()), ("endpoint", StringType()),
                         ("mal_id", LongType()), ("fetched_at", TimestampType()),
                         ("status", IntegerType()), ("body", StringType()))

PICK_PAYLOADS = _struct(("payload_id", LongType()), ("mal_id", LongType()),
                        ("fetched_at", TimestampType()), ("status", IntegerType()),
                        ("body", StringType()))

RANKING_PAGES = _struct(("page_id", LongType()), ("page_offset", IntegerType()),
                        ("fetched_at", TimestampType()), ("html", StringType()))

SEED_REQUESTS = _struct(("request_id", LongType()), ("requested_at", TimestampType()),
                        ("kind", StringType()), ("query_text", StringType()),
                        ("seed_id", LongType()), ("seed_name", StringType()),
                        ("mood", StringType()), ("n_recs", IntegerType()))

MOODS = _struct(("mood", StringType()), ("genre_id", LongType()))

TABLES = {
    "anime": ANIME,
    "ratings": RATINGS,
    "title_payloads": TITLE_PAYLOADS,
    "pick_payloads": PICK_PAYLOADS,
    "ranking_pages": RANKING_PAGES,
    "seed_requests": SEED_REQUESTS,
    "moods": MOODS,
}

# A tag inside a title body: genres and themes keep only id and name.
TAG = _struct(("mal_id", LongType()), ("name", StringType()))

# Ids are read as decimals, which hold every 64-bit id exactly; a fractional or
# huge value is then rejected by the integral check instead of failing the parse.
EXACT_NUMBER = DecimalType(38, 10)

TITLE_OBJECT = _struct(
    ("mal_id", EXACT_NUMBER),
    ("url", StringType()),
    ("images", _struct(("jpg", _struct(("large_image_url", StringType()))))),
    ("title", StringType()),
    ("type", StringType()),
    ("episodes", DoubleType()),
    ("status", StringType()),
    ("rating", StringType()),
    ("score", DoubleType()),
    ("members", DoubleType()),
    ("season", StringType()),
    ("year", DoubleType()),
    ("genres", ArrayType(_struct(("mal_id", EXACT_NUMBER), ("name", StringType())))),
    ("themes", ArrayType(_struct(("mal_id", EXACT_NUMBER), ("name", StringType())))),
)

PICK_ENTRY = _struct(("entry", _struct(("mal_id", EXACT_NUMBER))), ("votes", DoubleType()))

# Output schema of the current-titles table.
TITLES = StructType([
    StructField("mal_id", LongType()), StructField("title", StringType()),
    StructField("year", IntegerType()), StructField("season", StringType()),
    StructField("score", DoubleType()), StructField("episodes", IntegerType()),
    StructField("members", LongType()), StructField("status", StringType()),
    StructField("url", StringType()), StructField("image_url", StringType()),
    StructField("genres", ArrayType(TAG)), StructField("themes", ArrayType(TAG)),
    StructField("sfw", BooleanType()), StructField("fetched_at", TimestampType()),
])

# Stored tables written by the streaming jobs.
PICK_LISTS = StructType([
    StructField("mal_id", LongType()), StructField("payload_id", LongType()),
    StructField("fetched_at", TimestampType()), StructField("entries", ArrayType(StringType())),
])
TITLE_VERSIONS = StructType(list(TITLES.fields) + [
    StructField("payload_id", LongType()), StructField("pos", IntegerType())])
DAILY_RATINGS = StructType([
    StructField("anime_id", LongType()), StructField("day", DateType()),
    StructField("n_rows", LongType()), StructField("n_rated", LongType()),
    StructField("rated_sum", LongType()),
])
SEARCH_ANSWERS = StructType([
    StructField("request_id", LongType()), StructField("rank", IntegerType()),
    StructField("mal_id", LongType()), StructField("title", StringType()),
])
SAVED_MODEL_ANSWERS = StructType([
    StructField("request_id", LongType()), StructField("rank", IntegerType()),
    StructField("name", StringType()), StructField("similarity", DoubleType()),
    StructField("anime_id", LongType()), StructField("type", StringType()),
    StructField("genre", StringType()),
])
RANKING_ROWS = StructType([
    StructField("page_id", LongType()), StructField("page_offset", IntegerType()),
    StructField("row_pos", IntegerType()), StructField("rank", StringType()),
    StructField("title", StringType()), StructField("information", StringType()),
    StructField("score", StringType()),
])
