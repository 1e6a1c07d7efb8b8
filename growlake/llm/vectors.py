"""Embedding columns as packed numbers for work on whole arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed_vectors(vectors: DataFrame, key: str, vector: str, form: Callable[[np.ndarray], np.ndarray | None]) -> DataFrame:
    """Return `key` (long) and `packed`, the bytes of what `form` makes of each vector.

    Vectors that are null, or hold null or non-finite components, and those
    for which `form` gives None have a null `packed`. Shorter vectors are
    padded with zeros to the longest one's length.
    """
    columns = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    length = columns.agg(F.max(F.size("vector"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in batch.column(1):
                found = None
                if row.is_valid and not row.values.null_count:
                    values = np.zeros(length)
                    values[: len(row.values)] = np.asarray(row.values)
                    found = form(values) if np.isfinite(values).all() else None
                packed.append(None if found is None else found.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["key", "packed"])

    return columns.mapInArrow(pack, "key long, packed binary")


def unpacked(packed: pa.Array | list[bytes], kind: str) -> np.ndarray:
    """Packed vectors as the rows of one array."""
    parts = packed.to_pylist() if isinstance(packed, (pa.Array, pa.ChunkedArray)) else list(packed)
    return np.frombuffer(b"".join(parts), kind).reshape(len(parts), -1)
