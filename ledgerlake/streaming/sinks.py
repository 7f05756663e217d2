"""Sinks and runners for streaming queries.

:class:`FolderSink` writes every micro-batch into its own folder named by the
batch id, replacing that folder if the batch is run again after a failure.
Together with the query checkpoint this gives exactly-once output: a restarted
query re-runs at most the last unfinished batch, and its folder is rewritten,
not duplicated. Batch folders sit under a folder named after the query's
checkpoint, so only the query that wrote a folder ever replaces it. Readers
list the batch folders recursively.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class FolderSink:
    """One sub-folder per micro-batch under ``path``, in ``fmt`` with ``options``."""

    def __init__(self, path: str, fmt: str = "parquet", options: dict[str, str] | None = None):
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self._run = "run-unattached"

    def batch_path(self, batch_id: int | str) -> str:
        name = f"batch-{batch_id:012d}" if isinstance(batch_id, int) else f"batch-{batch_id}"
        return f"{self.path}/{self._run}/{name}"

    def write_batch(self, batch: DataFrame, batch_id: int | str) -> None:
        """Write (or rewrite) the folder of one batch."""
        batch.write.mode("overwrite").format(self.fmt).options(**self.options).save(self.batch_path(batch_id))

    def attach(self, stream: DataFrame, checkpoint: str, output_mode: str = "append",
               then: Callable[[], None] | None = None) -> DataStreamWriter:
        """A writer that sends ``stream`` to this sink, checkpointed at ``checkpoint``;
        ``then`` is called after each batch, before the next one looks for data."""
        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch, batch_id)
            if then:
                then()

        self._run = "run-" + hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()[:16]
        return (stream.writeStream.outputMode(output_mode)
                .option("checkpointLocation", checkpoint)
                .foreachBatch(write))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options).option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, then stop; raises if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
