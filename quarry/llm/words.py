"""Word boundaries and word hashes of whole Arrow string columns, without a loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)

# Bytes that belong to words, after A-Z became a-z. Bytes from 0x80 up occur only
# in non-ASCII characters, so both rules hold for whole characters too.
NOT_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
LETTERS_DIGITS = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def frugal(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """`function` over Arrow batches, giving memory back at the end of the task. Workers stay
    alive between tasks, and what an idle one holds is missing to the next stage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return run


def slices(texts: pa.Array, n_bytes: int = 1 << 21) -> Iterator[slice]:
    """Runs of rows with about `n_bytes` of text each, so that arrays over their bytes stay
    small; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // n_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def word_hashes(texts: pa.Array, word_bytes: np.ndarray, fold: bool = True, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of every text in order, and the offsets of the texts
    in them (one more than there are texts). A-Z count as a-z if `fold`; null has no words.
    With `first`, only so many bytes of a word are hashed."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    data = _LOWER[data] if fold else data
    offsets = offsets - offsets[0]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    inside = word_bytes[data]
    before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    if first:
        ends = np.minimum(ends, starts + first)
    up, down = _powers(max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every `n` consecutive words of each text, and the offsets of the texts in
    them. A text of fewer words, but not none, has one run: all of its words."""
    sizes = np.diff(offsets)
    counts = np.where(sizes >= n, sizes - n + 1, sizes > 0)
    ends = np.cumsum(counts)
    first = np.repeat(offsets[:-1] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
    length = np.repeat(np.minimum(sizes, n), counts)
    out = np.zeros(len(first), np.uint64)
    for i in range(n):
        step = mix(out + words[np.minimum(first + i, len(words) - 1)] + np.uint64(i + 1)) if len(first) else out
        out = np.where(i < length, step, out)
    return out, np.concatenate([[0], ends])


def map_texts(docs: DataFrame, fields: str, make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
              text: str = "text") -> DataFrame:
    """Each row of `docs` as a struct `row`, with new columns `fields` computed from its column
    or inner field `text`.

    `make` is called once a task; what it returns turns a column of whole texts into the
    new columns. The struct keeps the new names apart from those of `docs`.
    """
    kinds = T.StructType([T.StructField("row", docs.schema), *T._parse_datatype_string(fields).fields])
    names = kinds.fieldNames()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column("row")
            for name in text.split("."):
                texts = texts.field(name)
            for part in slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column("row")[part], *compute(texts[part])], names)

    return docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(frugal(rows), kinds)
