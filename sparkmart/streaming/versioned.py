"""State that is kept in buckets, of which each micro-batch or run rewrites only those it touches.

Batch ``n`` reads the newest version below ``n``, writes the touched buckets to a folder of its own
and then a manifest that names the folder of every bucket. A version counts once its manifest has
its final name, so a failed batch leaves the old state readable in full, and a replayed one writes
the same again. Folders that no manifest in use names can be pruned by an operator; none is
deleted here.

State with a ``resolve`` function may keep a bucket as several runs of rows, which reads resolve. A
batch then rewrites only the runs that are no larger than what it brings, so a row is rewritten a few
times in all, however many batches follow it, and a bucket has few runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.operators.resolve import BUCKET, key_bucket, null_safe_on


#: Runs of up to so many rows are always merged with the rows that a batch brings to their bucket.
SMALL_RUN = 100_000


class BucketedState:
    """Rows under ``root``, dealt into buckets by ``bucket``, an integer expression over them.

    ``resolve`` merges rows of a bucket. It must give the same whether rows are merged at once or in
    parts first, in any order.
    """

    def __init__(self, spark: SparkSession, root: str, bucket: Column,
                 resolve: Callable[[DataFrame], DataFrame] | None = None, small_run: int = SMALL_RUN):
        self.spark, self.root, self.bucket = spark, root.rstrip("/"), bucket
        self.resolve, self.small_run = resolve, small_run
        #: Kept in every manifest.
        self.settings: dict = {}

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def latest(self, below: int | None = None) -> int | None:
        """The newest committed version, or the newest one below a number."""
        folder, fs = self._path("manifests")
        if not fs.exists(folder):
            return None
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        found = [int(n) for n in names if n.isdigit() and (below is None or int(n) < below)]
        return max(found, default=None)

    def _manifest(self, version: int) -> dict:
        path, fs = self._path(f"manifests/{version:012d}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, version: int, manifest: dict) -> None:
        """Write the manifest under a name of its own, then give it its final one."""
        temporary, fs = self._path(f"manifests/.{uuid.uuid4().hex}")
        out = fs.create(temporary)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        final, _ = self._path(f"manifests/{version:012d}")
        if not fs.exists(final) and not fs.rename(temporary, final):
            raise OSError(f"cannot commit version {version} of {self.root}")

    def _stored(self, schema: T.StructType, runs: dict[str, list]) -> DataFrame:
        """The rows of some runs of each bucket, as they are stored."""
        paths = [f"{self.root}/{folder}/{BUCKET}={b}" for b, found in runs.items() for folder, _ in found]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """Rows of a version, by default the newest; with ``buckets`` those of these only."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        manifest = self._manifest(version)
        schema = T.StructType.fromJson(manifest["schema"])
        wanted = manifest["buckets"] if buckets is None else [str(b) for b in buckets]
        runs = {b: _runs(manifest, b) for b in wanted if b in manifest["buckets"]}
        whole = {b: found for b, found in runs.items() if len(found) == 1}
        if len(whole) == len(runs):
            return self._stored(schema, whole)
        resolved = self.resolve(self._stored(schema, {b: runs[b] for b in runs if b not in whole}))
        return resolved.unionByName(self._stored(schema, whole)) if whole else resolved

    def update(self, version: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame] | None = None,
               new_columns: bool = False, afresh: bool = False) -> None:
        """Commit ``version``: the touched buckets get ``merge`` of their old and new rows.

        Without ``merge``, ``resolve`` merges them, and larger runs of a bucket stay as they are. Rows are
        brought together by bucket before they are written, and only large buckets are split, so the number
        of files follows the stored size and not the tasks. Only bucket numbers and their counts of new rows
        are read to the driver. With ``new_columns`` the state takes the columns of ``rows``; old rows have
        null in those that they lack. ``afresh`` leaves all old rows out.
        """
        base = None if afresh else self.latest(below=version)
        manifest = self._manifest(base) if base is not None else {"buckets": {}}
        old_schema = manifest.get("schema")
        if base is None or new_columns:
            manifest["schema"] = rows.schema.jsonValue()
        columns = [f["name"] for f in manifest["schema"]["fields"]]
        rows = rows.select(*columns)
        touched = {str(b): n for b, n in rows.select(self.bucket.alias(BUCKET)).groupBy(BUCKET).count().collect()}
        if touched:
            folder = f"data/{version:012d}-{uuid.uuid4().hex[:8]}"
            kept, merged = {}, {}
            for b, size in touched.items():
                kept[b], merged[b] = _runs(manifest, b), []
                while kept[b] and (merge or kept[b][-1][1] <= max(size, self.small_run)):
                    merged[b].append(kept[b].pop())
                    size += merged[b][-1][1]
                manifest["buckets"][b] = [*kept[b], [folder, size]]
            stored = rows
            if any(merged.values()):
                old = self._stored(T.StructType.fromJson(old_schema), merged)
                old = old.select(*[c for c in columns if c in old.columns])
                stored = old.unionByName(rows, allowMissingColumns=True).select(*columns)
            ((merge or self.resolve)(stored).withColumn(BUCKET, self.bucket).hint("rebalance", F.col(BUCKET))
             .write.partitionBy(BUCKET).parquet(f"{self.root}/{folder}"))
        self._commit(version, manifest | self.settings)


def _runs(manifest: dict, bucket: str) -> list:
    """A bucket's runs, oldest first: the folder of each and the most rows that it can have."""
    found = manifest["buckets"].get(bucket, [])
    return [[found, 0]] if isinstance(found, str) else list(found)


class KeyedState(BucketedState):
    """State in buckets by the hash of its keys.

    ``buckets`` counts for a new state only: what is stored keeps the number that it began with.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int,
                 resolve: Callable[[DataFrame], DataFrame] | None = None):
        super().__init__(spark, root, F.lit(0), resolve)
        stored = self.latest()
        self.settings = {"count": buckets} if stored is None else {
            k: v for k, v in self._manifest(stored).items() if k not in ("schema", "buckets")}
        self.keys, buckets = keys, self.settings["count"]
        self.bucket = key_bucket(keys, buckets)

    def rows_of(self, keys: DataFrame, version: int | None) -> DataFrame | None:
        """A version's rows with one of some keys; only the buckets of those are read."""
        if version is None:
            return None
        buckets = [r[0] for r in keys.select(self.bucket).distinct().collect()]
        rows, keys = self.read(version, buckets), keys.select(*self.keys).distinct()
        return rows.join(keys, null_safe_on(rows, keys, self.keys), "left_semi")
