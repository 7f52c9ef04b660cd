"""Token files: a tokenized corpus as Parquet lists, readable in part.

Documents lie in ascending id order over the files and inside them. Token ids are
dictionary-encoded lists; the columns about the document are delta-encoded and
lie apart, so sizes and positions can be read without any token. Small pages and
their indexes let a reader fetch single documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import WordTokenizer
from quarry.llm.words import frugal, slices

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "file", "file_start", "n_tokens")},
}


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> None:
    """Encode every text of `docs` (doc_id, text), end it with `end_id` and write all in id order.

    A null or empty text is the end id alone. Rows that repeat an id are all written, in the
    order of their texts' hashes; a null id comes first. Other columns are not written.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, file, start = WordTokenizer(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch.column("text"), n_bytes=1 << 23):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, offsets = tokenizer.encode(part.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(part.num_rows, file, np.int32)), pa.array(start + offsets[:-1]),
                     pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))],
                    ["doc_id", "file", "file_start", "n_tokens", "ids"])
                start += int(offsets[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(frugal(encode), "doc_id long, file int, file_start long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so one task orders them and they fit a broadcast.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(files), "file")
            .select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids"))


def list_crc32(ids: pa.ListArray) -> pa.Array:
    """The crc32 of each list's ids as little-endian 32-bit integers."""
    offsets = ids.offsets.to_numpy()
    values = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
    return pa.array([crc32(values[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())


def with_crc32(rows: DataFrame) -> DataFrame:
    """Replace the column `ids` by its checksum `ids_crc32`."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i = batch.schema.get_field_index("ids")
            yield batch.set_column(i, "ids_crc32", list_crc32(batch.column(i)))

    kinds = ", ".join(f"`{name}` {'long' if name == 'ids' else kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(frugal(checksums), kinds.replace("`ids` ", "`ids_crc32` "))
