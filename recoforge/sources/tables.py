"""Readers of the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoforge import schemas
from recoforge.session import data_path

# Text that the catalog and ratings CSV exports use for a missing value.
CSV_NULL_TOKENS = ("", "N/A", "NA", "NaN", "nan", "null", "NULL")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(data_path(data_dir, name))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV export (header row, quoted fields, doubled quotes).

    Names may hold line breaks, so each file is read by one task.
    """
    return _read_csv(spark, path, schemas.ANIME, line_breaks=True)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings CSV export (``user_id, anime_id, rating[, updated_at]``).

    Its fields hold no line breaks, so a large file is split among many tasks.
    """
    return _read_csv(spark, path, schemas.RATINGS, line_breaks=False)


def _read_csv(spark: SparkSession, path: str, schema, line_breaks: bool) -> DataFrame:
    from pyspark.sql import functions as F

    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
           .option("mode", "PERMISSIVE").schema(
               schemas._struct(*[(f.name, schemas.StringType()) for f in schema.fields]))
           .csv(path))
    cols = []
    for field in schema.fields:
        text = F.col(field.name)
        text = F.when(text.isin(*CSV_NULL_TOKENS), F.lit(None)).otherwise(text)
        if field.dataType != schemas.StringType():
            text = text.try_cast(field.dataType)
        cols.append(text.alias(field.name))
    return raw.select(*cols)
