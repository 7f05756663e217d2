"""Result tables that a running query keeps up to date, on plain Parquet files.

Every micro-batch writes its rows into a folder of its own, then names the folders that now
make up the table in a new version file. Readers go by the newest version file, so they see
a batch whole or not at all, and go on reading the version they started with. The file also
says which batch of which query it holds: a batch that runs again after a failure is left out.

In a table with a key, a changed row replaces the one before it. A batch only writes the rows
it changes; a reader takes each key's newest one. Whenever the newest folders hold half as
many rows as the one before them, they are merged with it, so there are never more than a few
folders, and a row is rewritten a few times however long the query runs. Rows lie in buckets
by key, so that looking up a key reads one bucket. Instead of replacing each other, rows of one
key can also be combined, for example counts added up; the query then needs no state for them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

_BUCKET, _VERSION = "_bucket", "_version"


class ResultTable:
    """A table of ``schema`` under ``path``, which one query at a time writes.

    ``keys`` name the columns of which no two rows are equal (null is a value of its own). Of
    two rows with one key the later written stays or, with ``newest`` columns, the one that is
    greater there, whenever it comes; nulls there are smallest. Without keys rows are only added.
    With ``combine`` the rows of a key become one: it names the function for each of the other
    columns, such as ``F.sum`` or ``F.min``, whose result must not depend on order or grouping.
    ``filed_by`` names one of the keys with few values, such as a day, to file the rows by; a
    filter on it reads those files only.
    """

    #: Versions back to which a reader may go on reading after a merge.
    KEPT_VERSIONS = 10

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, keys: Sequence[str] = (),
                 newest: Sequence[str] = (), buckets: int = 8,
                 combine: dict[str, Callable[[str], Column]] | None = None, filed_by: str | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema
        self.keys, self.newest, self.buckets = list(keys), list(newest), buckets
        self.combine = combine or {}
        self.folders_by = [filed_by, _BUCKET] if filed_by else [_BUCKET]
        self._written: set[str] = set()  # folders that this object made
        self._replaced: list[tuple[int, str]] = []  # those of them that a version left out, and which

    # --- reading ---

    def read(self) -> DataFrame:
        """The rows of the newest version; none before the first batch."""
        return self._current(self._state()["folders"])

    def lookup(self, *key) -> DataFrame:
        """The row of one key, read from its bucket alone."""
        same = [F.col(k).eqNullSafe(F.lit(v).cast(self.schema[k].dataType)) for k, v in zip(self.keys, key, strict=True)]
        values = [F.lit(v).cast(self.schema[k].dataType) for k, v in zip(self.keys, key)]
        return self._current(self._state()["folders"], [F.col(_BUCKET) == self._bucket_of(values), *same])

    def version(self) -> int:
        """Number of the newest version; 0 before the first batch."""
        return self._state()["version"]

    # --- writing ---

    def upsert(self, rows: DataFrame, batch: int, writer: str = "") -> None:
        """Adds rows, or puts them in the place of those with their key."""
        self._write(rows, batch, writer, replace=False)

    def replace(self, rows: DataFrame, batch: int, writer: str = "") -> None:
        """Makes these rows the whole table."""
        self._write(rows, batch, writer, replace=True)

    def attach(self, stream: DataFrame, checkpoint: str, output_mode: str = "update",
               then: Callable[[], None] | None = None) -> DataStreamWriter:
        """A writer that keeps this table up to date with ``stream``, checkpointed at ``checkpoint``.

        In ``complete`` mode each batch is the whole table. ``then`` is called after each batch.
        """
        writer = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

        def write(rows: DataFrame, batch: int) -> None:
            self._write(rows, batch, writer, replace=output_mode == "complete")
            if then:
                then()

        return (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                .foreachBatch(write))

    def _write(self, rows: DataFrame, batch: int, writer: str, replace: bool) -> None:
        state = self._state()
        if state["batches"].get(writer, -1) >= batch:
            return
        version = state["version"] + 1
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).withColumn(_VERSION, F.lit(version).cast("long"))
        folders = [f for f in [*([] if replace else state["folders"]), self._store(rows)] if f["rows"]]
        merged = self._merged(folders) if self.keys else folders
        self._publish({"version": version, "batches": {**state["batches"], writer: batch}, "folders": merged})
        left = {f["path"] for f in [*state["folders"], *folders]} - {f["path"] for f in merged}
        self._remove_old(version, left)

    def _bucket_of(self, keys: Sequence[Column]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int") if keys else F.lit(0)

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        """One row for each key; combined before the shuffle, so a busy key is no load of its own."""
        if not self.keys:
            return rows
        if self.combine:
            return rows.groupBy(*self.keys).agg(*[how(c).alias(c) for c, how in {**self.combine, _VERSION: F.max}.items()])
        others = [c for c in rows.columns if c not in (*self.keys, _BUCKET)]
        order = F.struct(*self.newest, _VERSION, *[c for c in others if c not in (*self.newest, _VERSION)])
        return rows.groupBy(*self.keys).agg(F.max(order).alias("_row")).select(*self.keys, *[F.col("_row")[c].alias(c) for c in others])

    def _store(self, rows: DataFrame) -> dict:
        """Writes rows into a new folder."""
        folder = f"{self.path}/rows-{uuid.uuid4().hex}"
        placed = self._newest_rows(rows).withColumn(_BUCKET, self._bucket_of([F.col(k) for k in self.keys]))
        self._written.add(folder)
        placed.hint("rebalance", *self.folders_by).write.partitionBy(*self.folders_by).parquet(folder)
        return {"path": folder, "rows": self._stored([folder]).count()}

    def _stored(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(_VERSION, T.LongType()), T.StructField(_BUCKET, T.IntegerType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        parts = [self.spark.read.schema(schema).parquet(folder) for folder in folders]
        while len(parts) > 1:
            parts = [a.union(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
        return parts[0]

    def _current(self, folders: list[dict], wanted: Sequence[Column] = ()) -> DataFrame:
        rows = self._stored([f["path"] for f in folders])
        for condition in wanted:
            rows = rows.where(condition)
        return self._newest_rows(rows).select(*self.schema.names)

    def _merged(self, folders: list[dict]) -> list[dict]:
        """Merges the newest folders with every one before them that has at most twice their rows."""
        if not folders:
            return []
        start, rows = len(folders) - 1, folders[-1]["rows"]
        while start and folders[start - 1]["rows"] <= 2 * rows:
            start -= 1
            rows += folders[start]["rows"]
        if start == len(folders) - 1:
            return folders
        return [*folders[:start], self._store(self._stored([f["path"] for f in folders[start:]]).drop(_BUCKET))]

    # --- version files ---

    def _files(self, path: str):
        """The file system that holds a path, and the path as it knows it."""
        there = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return there.getFileSystem(self.spark._jsc.hadoopConfiguration()), there

    def _state(self) -> dict:
        files, folder = self._files(f"{self.path}/versions")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        versions = sorted(n for n in names if n.endswith(".json") and not n.startswith((".", "_")))
        if not versions:
            return {"version": 0, "batches": {}, "folders": []}
        stream = files.open(self._files(f"{self.path}/versions/{versions[-1]}")[1])
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, state: dict) -> None:
        """Writes the version file under another name first: it is there whole or not at all."""
        files, target = self._files(f"{self.path}/versions/{state['version']:012d}.json")
        _, draft = self._files(f"{self.path}/versions/_{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another query wrote version {state['version']} of {self.path}")

    def _remove_old(self, version: int, left: set[str]) -> None:
        """Removes folders that this object wrote and that no recent version holds."""
        self._replaced += [(version, folder) for folder in left & self._written]
        while self._replaced and self._replaced[0][0] <= version - self.KEPT_VERSIONS:
            files, folder = self._files(self._replaced.pop(0)[1])
            files.delete(folder, True)
