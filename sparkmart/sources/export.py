"""Exporting query results as JSON records, one object per row, for HTTP clients and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.json_text import JSON_OPTIONS


def write_records(df: DataFrame, folder: str) -> None:
    """Write ``df`` as JSON lines: every field present, NULL as JSON null, ISO-8601 times."""
    writer = df.write.mode("errorifexists")
    for key, value in JSON_OPTIONS.items():
        writer = writer.option(key, value)
    writer.json(folder)


def read_records(spark: SparkSession, folder: str, key: str, key_type: str) -> DataFrame:
    """The exported records as text, one row per record, with the record's key alongside."""
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", f"$.{key}").cast(key_type).alias(key),
                        F.col("value").alias("record"))
