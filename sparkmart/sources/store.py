"""A small table store on shared storage, with the write modes models and replicas need.

Every write goes to a new folder and only then is the catalog table pointed at it, so a failed
write leaves the previous contents readable and readers never see half a write. One writer per
table is assumed. Nothing is ever deleted: superseded folders stay until an operator prunes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkmart.session import work_root


class TableStore:
    """Named parquet tables in one catalog database whose data lives under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = (root or f"{work_root(spark)}/store-{uuid.uuid4().hex[:12]}").rstrip("/")
        self.database = database or f"sparkmart_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION '{self.root}/_catalog'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise KeyError(name)

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def _point(self, name: str, folder: str, df: DataFrame) -> None:
        """Point the catalog table at ``folder``; a changed schema re-registers the table."""
        qualified = f"{self.database}.{name}"
        if self.exists(name):
            if self.spark.table(self.qualified(name)).schema == df.schema:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
                self.spark.catalog.refreshTable(qualified)
                return
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.catalog.createTable(qualified, path=folder, source="parquet", schema=df.schema)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` (creating it if absent); returns the table.

        ``df`` may read the table itself: the new contents are written to a fresh folder first.
        """
        folder = self._new_folder(name)
        writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = writer_df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        if partition_by:
            if self.exists(name):
                self.spark.sql(f"DROP TABLE {self.qualified(name)}")
            self.spark.catalog.createTable(f"{self.database}.{name}", path=folder,
                                           source="parquet")
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")
        else:
            self._point(name, folder, self.spark.read.parquet(folder))
        return self.read(name)

    def create_if_absent(self, name: str, df: DataFrame) -> DataFrame:
        """Create the table from ``df`` unless it exists; an existing table is left unchanged."""
        if not self.exists(name):
            self.replace(name, df)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Insert ``df`` into an existing table, matching columns by name.

        Columns the table lacks are left out; a column the batch lacks, or a value that cannot be
        stored in the table's type, fails the call before anything is written. The insert itself
        is one job whose output is committed only when every task succeeded.
        """
        target = self.read(name)
        aligned = align_to(df, target.schema)
        aligned.write.insertInto(f"{self.database}.{name}", overwrite=False)
        return self.read(name)

    def truncate(self, name: str) -> None:
        """Empty the table by pointing it at a new, empty folder."""
        target = self.read(name)
        empty = self.spark.createDataFrame([], target.schema)
        self.replace(name, empty)

    def add_columns(self, name: str, fields: list) -> None:
        """Give the table further columns, NULL in the rows that it has; no file is rewritten."""
        if fields:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns})")

    def set_property(self, name: str, key: str, value: str) -> None:
        """Keep a note with the table, until the table is replaced with other columns or partitions."""
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def property(self, name: str, key: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('{key}')").first()["value"]

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions ``df`` has rows for; other partitions are left alone."""
        if not self.exists(name):
            return self.replace(name, df, partition_by=partition_by)
        target_cols = self.read(name).columns
        (df.select(*target_cols).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .insertInto(f"{self.database}.{name}"))
        return self.read(name)

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str,
                           values: list) -> DataFrame:
        """Give the partitions ``values`` of a partitioned table the rows of ``df``.

        ``df`` holds the complete new contents of exactly those partitions. They are written to
        a new folder first; then each partition is pointed at its new folder (or added), so a
        failure before a partition is repointed leaves that partition's old rows readable, and
        untouched partitions are never rewritten.
        """
        folder = self._new_folder(name)
        df.write.mode("errorifexists").partitionBy(partition_col).parquet(folder)
        if not self.exists(name):
            self.spark.catalog.createTable(f"{self.database}.{name}", path=folder, source="parquet")
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")
            return self.read(name)
        existing = {r[0].split("=", 1)[1]
                    for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()}
        present = set(_partition_values(self.spark, folder, partition_col))
        for v in values:
            spec = f"{partition_col}={v!r}" if isinstance(v, str) else f"{partition_col}={v}"
            location = f"{folder}/{partition_col}={v}"
            if str(v) in present:
                if str(v) in existing:
                    self.spark.sql(f"ALTER TABLE {self.qualified(name)} PARTITION ({spec}) "
                                   f"SET LOCATION '{location}'")
                else:
                    self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD PARTITION ({spec}) "
                                   f"LOCATION '{location}'")
            elif str(v) in existing:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP PARTITION ({spec})")
        return self.read(name)


def align_to(df: DataFrame, schema) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name, cast strictly to the target types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"batch lacks target columns: {', '.join(missing)}")
    source_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if source_types[f.name] == f.dataType:
            cols.append(df[f.name])
        else:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of the ``column=value`` sub-folders of a partitioned folder, by listing it."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(base)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]
