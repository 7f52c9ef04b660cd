"""Sums of long vectors over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Numbers that travel together; each run of them is summed by a task of its own.
CHUNK = 8192


def summed(rows: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """Add up what `total` makes of the Arrow batches of each task: a vector of a fixed length, or None.

    The vectors are cut into chunks that are shuffled as arrays and added in parallel, so that
    only the sum reaches the driver. Without any vector the result is None.
    """
    schema = pa.schema([("at", pa.int64()), ("v", pa.list_(pa.float64()))])

    def parts(sums: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for at, v in sums:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([v], schema.field("v").type)], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = total(batches)
        if vector is not None:
            yield from parts((at, vector[at:at + CHUNK]) for at in range(0, len(vector), CHUNK))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, v in zip(batch.column("at").to_pylist(), batch.column("v")):
                v = v.values.to_numpy()
                sums[at] = sums[at] + v if at in sums else v
        yield from parts(iter(sums.items()))

    kinds = "at long, v array<double>"
    chunks = rows.mapInArrow(cut, kinds).repartition("at").mapInArrow(add, kinds).toArrow().sort_by("at")
    return chunks["v"].combine_chunks().flatten().to_numpy() if len(chunks) else None
