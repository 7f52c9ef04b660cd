"""Best-fit packing: fill training sequences of a fixed length with whole documents.

Documents and the gaps left in sequences are sorted by size. From the longest
documents down, each takes the smallest gap that holds it; where several compete
for the same gaps, their rank decides, and the rest move on to the next larger
gaps or open new sequences. Then the gaps are updated and the next sweep follows.

Only the size of a document matters for this, so all documents of one length move
together: a sweep handles as many rows as there are lengths, at most the capacity,
whatever the corpus holds. Ranking documents and placing them is left to the cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.ranks import even, ranked
from quarry.llm.tokens import WordTokenizer
from quarry.llm.words import frugal, slices
from quarry.session import checkpoint_dir


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The token pieces of `docs` (doc_id, text): doc_id, piece, start, length, ids_crc32, ids.

    Each text is encoded whole and ended with `end_id`; only documents longer than `capacity`
    are cut. A null or empty text is the end id alone; rows that repeat an id are all kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary)
        for batch in batches:
            for rows in slices(batch.column("text"), n_bytes=1 << 23):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, offsets = tokenizer.encode(part.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                sizes = np.diff(offsets)
                n_pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[doc] - start)
                at = offsets[doc] + start
                raw = memoryview(ids.astype("<u4")).cast("B")
                checks = [crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(checks, pa.int64()), pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids, pa.int32()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        frugal(cut), "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where documents of each length go: (length, first rank, first sequence, documents per sequence,
    offset), by length and rank. `counts` has the number of documents by length."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # runs (first sequence, count) by size of their gap
    sizes: list[int] = []  # of the gaps, ascending
    placed, n_sequences = [], 0

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(sizes, length)
            if i == len(sizes):
                size, first, count = capacity, n_sequences, -(-left // (capacity // length))
                n_sequences += count
            else:
                size = sizes[i]
                first, count = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[i]
            each = size // length
            filled = min(count, left // each)
            for used, n in ((filled, each), (int(filled < count), left - filled * each)):
                if used and n:
                    placed.append((length, rank, first, n, capacity - size))
                    leave(size - n * length, first, used)
                    first, count, rank, left = first + used, count - used, rank + used * n, left - used * n
            leave(size, first, count)
    return sorted(placed)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` (doc_id, piece, length, ...) with sequence_id and offset, its place there.

    Sequences are gapless from 0 and hold at most `capacity` tokens. Lengths must lie between
    1 and `capacity`. Equal pieces are interchangeable. No pieces give no rows.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(best_fit(counts, capacity), np.int64).reshape(-1, 5)
    columns = pieces.columns
    rows = ranked(pieces.withColumn("_draw", even(F.xxhash64("doc_id", "piece"))).withColumn("_tie", F.xxhash64(*columns)),
                  ["length"], F.col("_draw"), ["_draw", "_tie"], sum(counts.values()), "_rank").select(*columns, "_rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            _, first_rank, first, each, offset = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            sequence, nth = np.divmod(rank - first_rank, each)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(first + sequence), pa.array(offset + nth * length)],
                                             [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return rows.mapInArrow(frugal(place), f"{kinds}, sequence_id long, offset long")
