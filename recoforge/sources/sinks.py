"""Sinks: Parquet tables and CSV exports that read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CSV options that keep commas, doubled quotes, line breaks and outer
# blanks of text fields intact on a write and a later read.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Stands for an unquoted empty field, so that quoted empty text stays text.
    "nullValue": "\u0000",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the stored table.

    Reading the stored copy back cuts the lineage, so later stages of a job
    restart from the table rather than from the raw inputs.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted_csv(df: DataFrame, path: str, order: list, single_file: bool = False,
                     columns: list[str] | None = None) -> None:
    """Write ``df`` as UTF-8 CSV with a header, rows in ``order``.

    With ``single_file`` the export is one file (meant for bounded exports);
    otherwise the rows are range-partitioned and the part files, read in
    name order, hold the rows in order. ``columns`` picks the written
    columns after sorting, so sort keys need not be exported.
    """
    ordered = df.orderBy(*order)
    if columns is not None:
        ordered = ordered.select(*columns)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV written by :func:`write_sorted_csv` with its schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
