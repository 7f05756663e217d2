"""Helpers for functions that Spark applies to Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes that a function handles at once; a batch of many long texts is cut.
SLICE_BYTES = 8 << 20


def in_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in batches of at most ``most`` bytes of text or a single row."""
    for batch in batches:
        start, held = 0, 0
        for row, length in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
            if held and held + (length or 0) > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length or 0
        yield batch.slice(start)


def appended(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with the columns added behind its own; those of the same name are replaced."""
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name not in columns}
    return pa.RecordBatch.from_arrays([*kept.values(), *columns.values()], [*kept, *columns])


def number_lists(rows: list[bytes]) -> pa.ListArray:
    """Lists of 32-bit numbers from their bytes."""
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def schema_with(df: DataFrame, columns: dict[str, T.DataType]) -> T.StructType:
    """The schema that :func:`appended` gives."""
    return T.StructType([f for f in df.schema if f.name not in columns] + [T.StructField(n, t) for n, t in columns.items()])
