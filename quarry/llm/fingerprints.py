"""Document fingerprints that add up: a multiset hash over paragraphs.

Every non-empty line is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors, each lane modulo a power of two. The order of
paragraphs doesn't matter, and a paragraph is inserted or deleted by adding or
subtracting its vector, without the rest of the text.

The first lanes are uniform and tell documents apart. The others count the
paragraph's three-word runs with random signs, so that the angle between two
fingerprints estimates how much text the documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import NOT_SPACE, frugal, mix, run_hashes, slices, word_hashes

EXACT_LANES = 8  # modulo 2**64
LIKENESS_LANES = 256  # modulo 2**16
_SALTS = mix(np.arange(1, EXACT_LANES + 1, dtype=np.uint64))
_LAYOUT = np.dtype([("exact", "<u8", EXACT_LANES), ("likeness", "<i2", LIKENESS_LANES)])
_NO_ID = -(1 << 63)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text; null and empty texts have the zero vector."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    paragraphs, ends = lines.flatten(), lines.offsets.to_numpy() - lines.offsets[0].as_py()
    out = np.zeros(len(texts), _LAYOUT)
    if not len(texts):
        return out
    exact, at = word_hashes(paragraphs, np.ones(256, bool), fold=False)
    for lane, salt in enumerate(_SALTS):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(exact ^ salt), dtype=np.uint64)])[at[ends]]
        out["exact"][:, lane] = np.diff(total)
    runs, at = run_hashes(*word_hashes(paragraphs, NOT_SPACE), 3)
    doc = np.repeat(np.arange(len(texts)), np.diff(at[ends]))
    cell = doc * LIKENESS_LANES + (runs >> np.uint64(1)).astype(np.int64) % LIKENESS_LANES
    signs = np.where(runs & np.uint64(1), 1.0, -1.0)
    counts = np.bincount(cell, signs, len(texts) * LIKENESS_LANES).astype(np.int64)
    out["likeness"] = counts.astype(np.int16).reshape(-1, LIKENESS_LANES)
    return out


def combined(one: np.ndarray, two: np.ndarray, sign: int = 1) -> np.ndarray:
    """The fingerprints of documents with the paragraphs of `two` inserted into `one` (sign 1) or deleted (-1)."""
    out = np.zeros(len(one), _LAYOUT)
    for part in _LAYOUT.names:
        out[part] = one[part] + two[part] if sign > 0 else one[part] - two[part]
    return out


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """0 to 1: the share of text that documents have in common, estimated from their fingerprints."""
    a, b = one["likeness"].astype(float), two["likeness"].astype(float)
    length = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    angle = np.clip((a * b).sum(axis=1) / np.where(length > 0, length, 1), 0, 1)
    return np.where((one["exact"] == two["exact"]).all(axis=1), 1.0, angle)


def as_text(prints: np.ndarray) -> list[str]:
    return [base64.b64encode(p.tobytes()).decode() for p in prints]


def in_falling_order(docs: DataFrame, n_ranges: int) -> DataFrame:
    """`docs` (doc_id, text) dealt into ranges of ids, each in falling order and followed by the first
    row of the next lower range, marked `follows`; the lowest range is followed by the very first row."""
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("_id"), F.xxhash64("text").alias("_tie"))
    points = keyed.select(F.col("_id").cast("double").alias("x")).approxQuantile("x", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges)
    splits = [-float("inf"), *sorted(set(points)), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="_x", outputCol="_range") if len(splits) > 2 else None
    keyed = keyed.withColumn("_x", F.col("_id").cast("double"))
    keyed = ranges.transform(keyed) if ranges else keyed.withColumn("_range", F.lit(0.0))
    # One row per range: the first of each, and the range above that it also follows.
    heads = sorted((r["_range"], *r["head"]) for r in keyed.groupBy("_range").agg(F.max(F.struct("_id", "_tie")).alias("head")).collect())
    above = [(i, tie, heads[(n + 1) % len(heads)][0]) for n, (_, i, tie) in enumerate(heads)]
    follows = F.broadcast(docs.sparkSession.createDataFrame(above, "_id long, _tie long, _above double"))
    places = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("follows")),
                     F.struct(F.col("_above").alias("range"), F.lit(True).alias("follows")))
    return (keyed.join(follows, ["_id", "_tie"], "left")
            .withColumn("_at", F.explode(F.filter(places, lambda p: p["range"].isNotNull())))
            .select("doc_id", "text", "_id", "_tie", "_at.*")
            .repartition(n_ranges, "range").sortWithinPartitions("range", "follows", F.desc("_id"), F.desc("_tie"))
            .select("doc_id", "text", "range", "follows"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How fingerprints of `docs` (doc_id, text) react to a large edit.

    The edit replaces the last half of a text's characters by the first as many of the next document
    (in falling order of ids; the first follows the last). Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, and the likeness of the fingerprint to the edited text's and to
    the next document's. A null text counts as empty, a null id as the lowest; rows that repeat an id
    follow each other in the order of their texts' hashes. A single row is its own next.
    """
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(rows: pa.Table) -> pa.RecordBatch:
        texts = pc.fill_null(rows.column("text").combine_chunks(), "")
        plain = texts.to_pylist()
        keep = ~rows.column("follows").to_numpy()[:-1]
        edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(plain, plain[1:])]
        own, changed = fingerprints(texts), fingerprints(pa.array(edited, pa.string()))
        columns = [rows.column("doc_id").combine_chunks()[:-1], pa.array(map(len, plain[:-1]), pa.int64()),
                   pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                   pa.array(as_text(own[:-1]), pa.string()), pa.array(as_text(changed), pa.string()),
                   pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        return pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = pa.Table.from_batches([batch.slice(part.start, part.stop - part.start)] if last is None
                                             else [last, batch.slice(part.start, part.stop - part.start)])
                last = rows.slice(rows.num_rows - 1).combine_chunks().to_batches()[0]
                if rows.num_rows > 1:
                    yield compare(rows)

    return in_falling_order(docs, n_ranges).mapInArrow(
        frugal(pairs), "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")
