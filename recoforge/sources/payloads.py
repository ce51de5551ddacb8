"""Stored API bodies: title records and community-pick lists.

Bodies are parsed on the executors with ``from_json`` and explicit
schemas. The envelope is read first with ``data`` kept as raw JSON text,
so one body shape (a single object, a list of objects, ``null``, missing,
an HTML error page, truncated text) never breaks the parse of another.
Rows that cannot be used go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from recoforge import schemas

_ENVELOPE = StructType([StructField("data", StringType()), StructField("_corrupt", StringType())])
_ENVELOPE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}

OK_STATUS = 200


def _envelope(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_env", F.from_json("body", _ENVELOPE, _ENVELOPE_OPTIONS))


def _is_text(payload_body: Column) -> Column:
    """True where ``data`` is JSON text, which may itself look like an object or a list.

    Only bodies with some text under a key of that name are looked at closely.
    """
    data = F.variant_get(F.try_parse_json(payload_body), "$.data", "variant")
    return F.when(F.regexp_like(payload_body, F.lit(r'"data"\s*:\s*"')),
                  F.coalesce(F.schema_of_variant(data) == "STRING", F.lit(False))).otherwise(False)


def _quarantine_reason(data_ok: Column) -> Column:
    return (F.when(F.col("status") != OK_STATUS, F.lit("bad_status"))
            .when(F.col("_env").isNull() | F.col("_env._corrupt").isNotNull(),
                  F.lit("malformed_json"))
            .when(F.col("_env.data").isNull(), F.lit("missing_data"))
            .when(~data_ok | _is_text(F.col("body")), F.lit("unexpected_data")))


def _is_object(text: Column) -> Column:
    return F.startswith(F.ltrim(text), F.lit("{"))


def _is_array(text: Column) -> Column:
    return F.startswith(F.ltrim(text), F.lit("["))


def integral(value: Column) -> Column:
    """The number as BIGINT when it is integral (and fits), else null."""
    return F.when(value == F.floor(value), value.try_cast("long"))


def _tags(arr: Column) -> Column:
    """Tag array as ``{mal_id, name}`` in body order; null or absent gives ``[]``."""
    tags = F.transform(arr, lambda t: F.struct(integral(t["mal_id"]).alias("mal_id"),
                                               t["name"].alias("name")))
    return F.coalesce(tags, F.array().cast(ArrayType(schemas.TAG)))


def parse_title_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split title bodies into title versions and quarantined rows.

    Returns ``(versions, quarantine)``. A version is one title object with
    an integral ``mal_id`` from a good body (HTTP 200, a JSON object whose
    ``data`` is an object or an array), stamped with its row's
    ``fetched_at`` and ``payload_id``; ``pos`` is its index in a list body.
    The quarantine holds ``payload_id, reason`` for every unusable row.
    """
    env = _envelope(payloads)
    data = F.col("_env.data")
    data_ok = _is_object(data) | _is_array(data)
    checked = env.withColumn("reason", _quarantine_reason(data_ok))
    quarantine = checked.where(F.col("reason").isNotNull()).select("payload_id", "reason")

    elements = F.when(_is_object(data), F.array(data)).otherwise(
        F.from_json(data, ArrayType(StringType())))
    good = checked.where(F.col("reason").isNull()).select(
        "payload_id", "fetched_at", F.posexplode(elements).alias("pos", "_text"))
    objects = good.where(_is_object(F.col("_text"))).withColumn(
        "_t", F.from_json("_text", schemas.TITLE_OBJECT))
    t = F.col("_t")
    synopsis = F.from_json("_text", "synopsis variant")["synopsis"]
    versions = objects.select(
        integral(t["mal_id"]).alias("mal_id"),
        t["title"].alias("title"),
        t["type"].alias("type"),
        F.when(F.schema_of_variant(synopsis) == "STRING", F.variant_get(synopsis, "$", "string"))
        .alias("synopsis"),
        t["year"].try_cast("int").alias("year"),
        t["season"].alias("season"),
        t["score"].alias("score"),
        t["episodes"].try_cast("int").alias("episodes"),
        t["members"].try_cast("long").alias("members"),
        t["status"].alias("status"),
        t["url"].alias("url"),
        t["images"]["jpg"]["large_image_url"].alias("image_url"),
        _tags(t["genres"]).alias("genres"),
        _tags(t["themes"]).alias("themes"),
        (~F.coalesce(F.startswith(t["rating"], F.lit("Rx")), F.lit(False))).alias("sfw"),
        "fetched_at", "payload_id", "pos",
    ).where(F.col("mal_id").isNotNull())
    return versions, quarantine


TITLE_COLUMNS = [f.name for f in schemas.TITLES.fields]


def latest_per_key(rows: DataFrame, key: str, value_cols: list[str],
                   order_cols: list[Column]) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_cols`` tuple.

    A ``max_by`` aggregation: partial maxima are combined before the
    shuffle, so a key fetched very many times costs no more than one
    small record per task.
    """
    packed = rows.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_row"))
    return packed.select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def current_titles(versions: DataFrame) -> DataFrame:
    """One current record per ``mal_id``: latest ``fetched_at``, then ``payload_id``.

    A title listed twice in one body keeps its first occurrence.
    """
    return current_records(versions, TITLE_COLUMNS)


def current_records(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Chosen ``columns`` of the current records (see :func:`current_titles`)."""
    return latest_per_key(
        versions, "mal_id", [c for c in columns if c != "mal_id"],
        [F.col("fetched_at"), F.col("payload_id"), -F.col("pos")]).select(*columns)


def parse_pick_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pick bodies into good lists and quarantined rows.

    Returns ``(lists, quarantine)``; ``lists`` has ``payload_id, mal_id,
    fetched_at, entries`` where ``entries`` is the ``data`` array as raw
    JSON element texts. A good row has HTTP 200 and a JSON object body
    whose ``data`` is an array.
    """
    env = _envelope(payloads)
    data = F.col("_env.data")
    checked = env.withColumn("reason", _quarantine_reason(_is_array(data)))
    quarantine = checked.where(F.col("reason").isNotNull()).select("payload_id", "reason")
    lists = checked.where(F.col("reason").isNull()).select(
        "payload_id", "mal_id", "fetched_at",
        F.from_json(data, ArrayType(StringType())).alias("entries"))
    return lists, quarantine


def current_pick_lists(lists: DataFrame) -> DataFrame:
    """The newest good list per title by ``(fetched_at, payload_id)``."""
    return latest_per_key(lists, "mal_id", ["payload_id", "fetched_at", "entries"],
                          [F.col("fetched_at"), F.col("payload_id")])


def pick_edges(lists: DataFrame) -> DataFrame:
    """``src_id, pos, dst_id, votes``: one row per element of each list.

    ``dst_id`` and ``votes`` are the integral ``entry.mal_id`` and
    ``votes`` of the element, else null.
    """
    rows = lists.select(F.col("mal_id").alias("src_id"),
                        F.posexplode("entries").alias("pos", "_text"))
    e = F.from_json(F.col("_text"), schemas.PICK_ENTRY)
    return rows.select("src_id", F.col("pos").cast("int").alias("pos"),
                       integral(e["entry"]["mal_id"]).alias("dst_id"),
                       integral(e["votes"]).alias("votes"))
