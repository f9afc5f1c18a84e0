"""Change records: validation, routing and stamping into replica rows.

A change record is ``(version, table_name, op, row_key, commit_ts, synced_at, before, after)``
with the row images as JSON text. ``after`` is the new row for inserts and updates; ``before`` is
the old key for deletes and key-changing updates, or the whole old row for tables that identify
rows by their full contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.spec import DELETED, SYNCED_AT, VERSION

OPS = ("I", "U", "D")
FEED_COLUMNS = ("version", "table_name", "op", "row_key", "commit_ts", "synced_at",
                "before", "after")


def needed_image() -> Column:
    """The image a record is applied from: ``before`` for deletes, ``after`` otherwise."""
    return F.when(F.col("op") == "D", F.col("before")).otherwise(F.col("after"))


def is_json_object(c: Column) -> Column:
    """True when the text parses as a JSON object (cut-short text, arrays and scalars do not)."""
    return F.coalesce(F.json_object_keys(c).isNotNull(), F.lit(False))


def is_valid() -> Column:
    """A record is valid when its op is known and the image it needs is a JSON object."""
    return F.col("op").isin(*OPS) & is_json_object(needed_image())


def invalid_reason() -> Column:
    """Why a record cannot be applied, or NULL when it can."""
    return (F.when(~F.coalesce(F.col("op").isin(*OPS), F.lit(False)), F.lit("unknown op"))
            .when(needed_image().isNull(), F.lit("missing image"))
            .when(~is_json_object(needed_image()), F.lit("image is not a JSON object")))


def image_fields(image: Column, fields: list[T.StructField]) -> list[Column]:
    """Fields of a JSON image typed as ``fields``; absent fields and JSON null give NULL.

    The image is parsed as text fields first so that a value of an unexpected shape becomes NULL
    in its own column instead of failing the record.
    """
    return typed_fields(parsed_image(image, fields), fields)


def parsed_image(image: Column, fields: list[T.StructField]) -> Column:
    """A JSON image as a struct of text fields."""
    return F.from_json(image, T.StructType([T.StructField(f.name, T.StringType()) for f in fields]))


def typed_fields(parsed: Column, fields: list[T.StructField]) -> list[Column]:
    """Fields of a parsed image, typed as ``fields``."""
    out = []
    for f in fields:
        raw = parsed.getField(f.name)
        typed = raw if isinstance(f.dataType, T.StringType) else raw.try_cast(f.dataType)
        out.append(typed.alias(f.name))
    return out


def stamp(records: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Replica rows from valid change records of one table.

    Values come from ``after`` (``before`` for deletes), restricted to ``fields``; the system
    columns are the record's version, a delete flag and its arrival time.
    """
    return records.select(*stamped_columns(fields))


def stamped_columns(fields: list[T.StructField]) -> list[Column]:
    """The columns of a replica row, from a change record."""
    return [*image_fields(needed_image(), fields), *system_columns()]


def system_columns() -> list[Column]:
    """Version, delete flag and arrival time of a change record, as replica system columns."""
    return [
        F.col("version").alias(VERSION),
        F.when(F.col("op") == "D", F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias(DELETED),
        F.col("synced_at").alias(SYNCED_AT),
    ]


def table_records(feed: DataFrame, source_table: str, valid_only: bool = True) -> DataFrame:
    """Records of one source table, valid ones only unless asked otherwise."""
    out = feed.where(F.col("table_name") == source_table)
    return out.where(is_valid()) if valid_only else out


def key_update_tombstones(records: DataFrame, key: str, key_type: T.DataType,
                          fields: list[T.StructField]) -> DataFrame:
    """Tombstones for the old keys of key-changing updates.

    An update whose ``before`` holds a key different (null-safely) from that of its ``after``
    yields a tombstone for the old key, with the record's version and arrival time.
    """
    old_key = F.get_json_object(F.col("before"), f"$.{key}").try_cast(key_type)
    new_key = F.get_json_object(F.col("after"), f"$.{key}").try_cast(key_type)
    moved = records.where((F.col("op") == "U") & F.col("before").isNotNull()
                          & ~old_key.eqNullSafe(new_key))
    cols = [(old_key if f.name == key else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in fields]
    return moved.select(*cols, F.col("version").alias(VERSION),
                        F.lit(1).cast("tinyint").alias(DELETED),
                        F.col("synced_at").alias(SYNCED_AT))


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Records counted once when equal in every column except the arrival time."""
    return feed.drop("synced_at").dropDuplicates()


def with_image_digest(feed: DataFrame) -> DataFrame:
    """Change records with one digest in place of both images: enough to tell copies, and short."""
    images = F.concat_ws("", *[part for c in ("before", "after") for part in (
        F.coalesce(F.length(c).cast("string"), F.lit("-")), F.lit(":"), F.col(c))])
    return feed.withColumn("images", F.unhex(F.sha2(images, 256))).drop("before", "after")


def snapshot_rows(source: DataFrame, fields: list[T.StructField], load_time: Column) -> DataFrame:
    """Replica rows of an initial snapshot: declared columns, version 0, not deleted, load time."""
    return source.select(
        *[F.col(f.name) for f in fields],
        F.lit(0).cast("bigint").alias(VERSION),
        F.lit(0).cast("tinyint").alias(DELETED),
        load_time.alias(SYNCED_AT),
    )
