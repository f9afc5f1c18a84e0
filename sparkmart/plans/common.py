"""Inputs shared by the replication jobs: declarations, mirror mappings, snapshots and logs."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.operators import changes
from sparkmart.sources.tables import read_table, spread
from sparkmart.spec import Declaration, read_declaration

# Load time stamped on the initial snapshots, as a UTC instant.
SNAPSHOT_LOAD_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def utc(text: str) -> datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS`` text."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def instant(value: datetime | str) -> Column:
    """A ``timestamp`` literal for a UTC instant."""
    value = utc(value) if isinstance(value, str) else value
    return F.lit(value).cast("timestamp")


def bare_name(table: str) -> str:
    """``public.app_users`` -> ``app_users``."""
    return table.rsplit(".", 1)[-1]


class Replication:
    """The replication setting of one data folder: feed, mappings, declarations and sources."""

    def __init__(self, spark: SparkSession, base_dir: str,
                 load_time: datetime = SNAPSHOT_LOAD_TIME):
        self.spark = spark
        self.base_dir = base_dir
        self.load_time = load_time
        self._fields: dict[str, list[T.StructField]] = {}
        self._declarations: dict[str, Declaration] = {}

    # -- configuration (metadata, read to the driver) ---------------------------------------
    @cached_property
    def declared_columns(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "declared_columns")

    @cached_property
    def mirror_table(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "mirror_tables")

    @cached_property
    def mappings(self) -> list:
        return sorted(self.mirror_table.collect(), key=lambda r: r.source_table)

    def mapping(self, destination: str):
        for m in self.mappings:
            if m.destination_table == destination:
                return m
        raise KeyError(f"no mirror mapping for {destination}")

    def declaration(self, destination: str) -> Declaration:
        if destination not in self._declarations:
            self._declarations[destination] = read_declaration(self.declared_columns, destination)
        return self._declarations[destination]

    def keys(self, destination: str) -> list[str]:
        return list(self.mapping(destination).key_columns or [])

    # -- sources ---------------------------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        """The change feed; its JSON images make stamping CPU-bound, so small scans are spread."""
        return spread(read_table(self.spark, self.base_dir, "change_feed"))

    def has_snapshot(self, destination: str) -> bool:
        return bool(self.mapping(destination).do_snapshot)

    def source_table(self, destination: str) -> DataFrame:
        return read_table(self.spark, self.base_dir,
                          bare_name(self.mapping(destination).source_table))

    def image_field_names(self, source_table: str) -> list[str]:
        """Field names over all images of a table that parse as JSON objects (a Spark job)."""
        recs = self.feed.where(F.col("table_name") == source_table)
        both = F.array_compact(F.array(F.json_object_keys("after"), F.json_object_keys("before")))
        names = recs.select(F.explode(F.flatten(both)).alias("k")).distinct().collect()
        return sorted(r.k for r in names)

    def source_columns(self, destination: str) -> list[str]:
        if self.has_snapshot(destination):
            return self.source_table(destination).columns
        return self.image_field_names(self.mapping(destination).source_table)

    def fields(self, destination: str) -> list[T.StructField]:
        """Declared columns the source has, in declared order, typed as the source types them.

        A table without a snapshot is typed by its declaration.
        """
        if destination in self._fields:
            return self._fields[destination]
        decl = self.declaration(destination)
        if self.has_snapshot(destination):
            fields = decl.present_in(self.source_table(destination).schema)
        else:
            present = set(self.source_columns(destination))
            fields = [T.StructField(c.name, c.spark_type) for c in decl.columns if c.name in present]
        self._fields[destination] = fields
        return fields

    # -- replica rows ----------------------------------------------------------------------
    def snapshot(self, destination: str) -> DataFrame:
        """Initial snapshot rows of a destination; only declared columns are read."""
        fields = self.fields(destination)
        source = self.source_table(destination).select(*[f.name for f in fields])
        return changes.snapshot_rows(source, fields, instant(self.load_time))

    def records(self, destination: str) -> DataFrame:
        """Valid change records of the destination's source table."""
        return changes.table_records(self.feed, self.mapping(destination).source_table)

    def log(self, destination: str, extra: list[str] | None = None) -> DataFrame:
        """Stamped replica rows of every valid record, repeats kept; ``extra`` feed columns too."""
        recs = self.records(destination)
        stamped = changes.stamp(recs, self.fields(destination))
        if not extra:
            return stamped
        fields = self.fields(destination)
        return recs.select(*changes.image_fields(changes.needed_image(), fields),
                           *changes.system_columns(), *[F.col(c) for c in extra])

    def candidates(self, destination: str, extra: list[str] | None = None) -> DataFrame:
        """Snapshot rows and stamped log rows together; ``extra`` columns are NULL on snapshots."""
        snap = self.snapshot(destination)
        if extra:
            types = {f.name: f.dataType for f in self.feed.schema.fields}
            snap = snap.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in extra])
        return snap.unionByName(self.log(destination, extra))

