"""Skip-gram word vectors, trained by all tasks side by side.

A task trains on runs of whole texts and gives out the vectors of the terms in them;
a group-by averages what the runs found, weighted by occurrences. A term starts from the
same vector in every run, which keeps the runs in one space. So no process ever holds
the vectors of the whole vocabulary, only those of one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms of a run, about: they bound the memory of a task.
RUN_TERMS = 4_000_000
# Positions that are updated together, the noise terms that they share, and the weight of noise for each pair.
BATCH, NOISE, NOISE_WEIGHT = 2048, 64, 5.0
RATE = 0.05


def start_vectors(terms: pa.Array, size: int, seed: int) -> np.ndarray:
    """Small random vectors that depend on nothing but the term and the seed."""
    x = pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False)[:, None]
    x = x + np.arange(1 + seed * size, 1 + (seed + 1) * size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24) - np.float32(0.5)) / np.float32(size)


def _descend(vectors: np.ndarray, seen: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """Move each listed vector once along the sum of its slopes, by a step that shrinks with what it has moved (Adagrad)."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    rows, total = rows[first], np.add.reduceat(slopes[order], first, axis=0)
    seen[rows] += np.einsum("ij,ij->i", total, total) / total.shape[1]
    vectors[rows] += RATE * total / np.sqrt(seen[rows] + 1e-8)[:, None]


def _pull(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return (weight / (1 + np.exp(np.einsum("ij,ij->i", a, b))))[:, None]


def skip_gram(terms: np.ndarray, text: np.ndarray, vectors: np.ndarray, window: int, seed: int) -> np.ndarray:
    """Train `vectors` to tell the terms near each position from noise. `terms` are rows of `vectors`, `text` the text
    of each. Nearer terms weigh more, as with a window of random width."""
    rng = np.random.default_rng(seed)
    share = np.cumsum(np.bincount(terms, minlength=len(vectors)) ** 0.75)
    contexts = np.zeros_like(vectors)
    seen, contexts_seen = np.zeros(len(vectors), np.float32), np.zeros(len(vectors), np.float32)
    for start in range(0, len(terms), BATCH):
        # Pairs begin in the batch and may end after it.
        at, of = terms[start:start + BATCH + window], text[start:start + BATCH + window]
        v, c = vectors[at], contexts[at]
        to_v, to_c, pairs = np.zeros_like(v), np.zeros_like(c), np.zeros(len(at), np.float32)
        for d in range(1, window + 1):
            n = min(BATCH, len(at) - d)
            if n <= 0:
                break
            left, right = slice(0, n), slice(d, d + n)
            weight = (of[left] == of[right]) * np.float32((window + 1 - d) / window)
            for a, b in ((left, right), (right, left)):
                g = _pull(v[a], c[b], weight)
                to_v[a] += g * c[b]
                to_c[b] += g * v[a]
                pairs[a] += weight
        noise = np.searchsorted(share, rng.random(NOISE) * share[-1], side="right")
        far = contexts[noise]
        push = pairs[:, None] * np.float32(-NOISE_WEIGHT / NOISE) / (1 + np.exp(-(v @ far.T)))
        _descend(vectors, seen, at, to_v + push @ far)
        _descend(contexts, contexts_seen, np.concatenate([at, noise]), np.concatenate([to_c, push.T @ v]))
    return vectors


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ChunkedArray]:
    """Runs of whole texts with about `RUN_TERMS` terms; a longer text is a run of its own."""
    held, n = [], 0
    for batch in batches:
        texts = batch.column(0)
        ends = np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
        done = 0
        while done < len(texts):
            before = ends[done - 1] if done else 0
            upto = max(int(np.searchsorted(ends, before + RUN_TERMS - n, side="right")), done + (not held))
            if upto > done:
                held.append(texts[done:upto])
                n += int(ends[upto - 1] - before)
            if upto < len(texts):
                yield pa.chunked_array(held)
                held, n = [], 0
            done = upto
    if held:
        yield pa.chunked_array(held)


def word_vectors(texts: DataFrame, terms: str, size: int, window: int = 5, seed: int = 11) -> DataFrame:
    """Each distinct term of the array column `terms` with its occurrences `n` and its `vector`."""
    parts = [f"v{j}" for j in range(size)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            lengths = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in run.chunks])
            words = pa.chunked_array([c.flatten() for c in run.chunks]).combine_chunks().dictionary_encode()
            if not len(words):
                continue
            rows, known = words.indices.to_numpy(), words.dictionary
            found = skip_gram(rows, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), start_vectors(known, size, seed), window, seed)
            n = np.bincount(rows, minlength=len(known))
            for at in range(0, len(known), 10_000):
                some = slice(at, at + 10_000)
                yield pa.RecordBatch.from_arrays([known[some], pa.array(n[some], pa.int64()), *[pa.array(found[some, j]) for j in range(size)]],
                                                 ["term", "n", *parts])

    found = texts.select(terms).where(F.size(terms) > 0).mapInArrow(train, "term string, n long, " + ", ".join(f"{p} float" for p in parts))
    sums = found.groupBy("term").agg(F.sum("n").alias("n"), *[F.sum(F.col(p) * F.col("n").cast("double")).alias(p) for p in parts])
    return sums.select("term", "n", F.array(*[F.col(p) / F.col("n") for p in parts]).alias("vector"))
