"""Tracker export files: as CSV files on storage, or as a table of their text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobpulse.functions.csv_text import TEXT_SCHEMA, CSV_OPTIONS, split_fields, strict_value
from jobpulse.schemas import EXPORT_COLUMNS


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files (header line skipped, blank lines ignored) with the fixed 30-column schema.

    Fields are read as text and typed with the same strict rules as the line
    parser, so a cell that is not a plain number becomes NULL rather than
    whatever a lenient number parser makes of it. ``file_name`` is the file a
    row came from.
    """
    text = spark.read.schema(TEXT_SCHEMA).options(header="true", **CSV_OPTIONS).csv(path)
    return text.select(F.input_file_name().alias("file_name"), *[
        strict_value(F.col(name), kind).alias(name) for name, kind in EXPORT_COLUMNS])


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but each file's header (line 1) and blank lines."""
    return lines.where((F.col("line_no") != F.lit(1)) & (F.col("line") != F.lit("")))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Export lines to typed rows keyed by (file_name, line_no), fields bound by position.

    The typed fields leave through a one-row generator, so a later filter on
    them (the upsert's key check) is not pushed down with a copy of the parse.
    """
    fields = data_lines(lines).select("file_name", "line_no", split_fields(F.col("line")).alias("_f"))
    typed = F.struct(*[strict_value(F.col("_f").getField(name), kind).alias(name) for name, kind in EXPORT_COLUMNS])
    return fields.select("file_name", "line_no", F.inline(F.array(typed)))

