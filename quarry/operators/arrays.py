"""NumPy over array columns, few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows that are worked on at once: a task's memory holds their copies, however many rows it has.
ROWS = 256


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An array column, whose arrays have one length, as a matrix with a row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def map_arrays(df: DataFrame, columns: list[str], out: str, fn: Callable[..., np.ndarray], drop: tuple[str, ...] = ()) -> DataFrame:
    """The rows of `df` without the columns in `drop`, and last `out`: the rows of the matrix that `fn` makes of
    the matrices in `columns`. The arrays of a column have one length."""
    keep = [f for f in df.schema.fields if f.name not in drop]
    names = [f.name for f in keep] + [out]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in keep) + f"`{out}` array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                made = np.asarray(fn(*[matrix(part.column(c)) for c in columns]), dtype=float)
                ends = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in keep], pa.ListArray.from_arrays(ends, made.ravel())], names)

    return df.mapInArrow(run, schema)
