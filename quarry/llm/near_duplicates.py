"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its word runs, and its signature holds the smallest hash
of the set under many hash functions. The forest sorts all signatures several
times, each time beginning with other functions. Similar documents then lie close
together in some order: the longer the common prefix, the closer. Each document
is compared with its neighbours there, first by signature; where a region is
crowded, neighbours share a longer prefix, so the depth of comparison follows the
density of the data. The most similar neighbours are confirmed on the full sets,
which joins most documents that belong together.

Where that leaves neighbours out, because there are too many, the documents form a
region. Within a region the full sets of all documents that are not joined yet are
compared, block by block, so that no link is lost however crowded it is.

Documents with equal sets are one node, however many they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import smallest_reachable
from quarry.llm.words import NOT_SPACE, frugal, map_texts, mix, run_hashes, word_hashes
from quarry.session import checkpoint_dir

N_HASHES = 96
N_TREES = 12
# Neighbours on each side that a document is compared with in each order, and the most
# similar ones of them that are confirmed on full sets; regions take care of the others.
NEIGHBOURS = 256
CONFIRMED = 8
# Documents, and members of their sets, in a block of a region.
BLOCK = 512
BLOCK_SIZE = 1 << 20
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NO_ID = -(1 << 63)


def _sets(texts: pa.Array, run: int) -> Iterator[np.ndarray]:
    hashes, offsets = run_hashes(*word_hashes(texts, NOT_SPACE), run)
    return (np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:]))


def _set_key(values: np.ndarray) -> bytes | None:
    return np.array([values.sum(), mix(values ^ np.uint64(1)).sum()]).tobytes() if len(values) else None


def _signature(values: np.ndarray) -> bytes | None:
    """One byte of the smallest hash by each function."""
    if not len(values):
        return None
    least = np.min([(values[i:i + 4096, None] * _FACTORS).min(axis=0) for i in range(0, len(values), 4096)], axis=0)
    return (mix(least) & np.uint64(255)).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, run: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key (equal for equal sets only) and signature of each row.

    Without words, set_key and signature are null.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = [(len(s), _set_key(s), _signature(s)) for s in _sets(texts, run)]
            return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
        return compute

    return map_texts(docs.select("doc_id", "text"), "n_shingles long, set_key binary, signature binary", make).select(
        "row.doc_id", F.xxhash64("row.text").alias("text_key"), "n_shingles", "set_key", "signature")


def _labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of `n` rows the smallest row that the pairs (i, j) lead to."""
    labels = np.arange(n)
    while True:
        before = labels.copy()
        np.minimum.at(labels, i, before[j])
        np.minimum.at(labels, j, before[i])
        labels = labels[labels]
        if (labels == before).all():
            return labels


def neighbours(rows: np.ndarray, sizes: np.ndarray, depth: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (i, j) of sorted signatures `rows` that are close in this order and may be similar enough.

    Only rows whose first `depth` values agree are compared. `similarity` is the bound for the full
    sets; signatures may fall short of it by four standard errors. If a row has more than `CONFIRMED`
    such neighbours, pairs are left out; the third result leads from both of their rows to the same
    row. The fourth tells which rows agree with too many others to be compared with all of them.
    """
    n = len(rows)
    least = similarity - 4 * (similarity * (1 - similarity) / N_HASHES) ** 0.5
    apart = np.append((rows[1:, :depth] != rows[:-1, :depth]).any(axis=1), True)
    ends = np.flatnonzero(apart)
    run = np.searchsorted(ends, np.arange(n))
    last, crowded = ends[run], (np.diff(ends, prepend=-1) > NEIGHBOURS)[run]
    active, found = np.arange(n), []
    for step in range(1, NEIGHBOURS + 1):
        active = active[active + step <= last[active]]
        if not len(active):
            break
        other = active + step
        fits = np.minimum(sizes[active], sizes[other]) >= similarity * np.maximum(sizes[active], sizes[other])
        i, j = active[fits], other[fits]
        share = (rows[i] == rows[j]).mean(axis=1)
        found.append(np.stack([i, j, share])[:, share >= least])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.arange(n), crowded
    i, j, share = np.concatenate(found, axis=1)
    i, j = i.astype(np.int64), j.astype(np.int64)
    one, two, share = np.concatenate([i, j]), np.concatenate([j, i]), np.tile(share, 2)
    cut = np.bincount(one, minlength=n) > CONFIRMED
    left_out = cut[i] & cut[j]
    order = np.lexsort((-share, one))
    one, two = one[order], two[order]
    best = np.arange(len(one)) - np.searchsorted(one, one) < CONFIRMED
    return one[best], two[best], _labels(n, i[left_out], j[left_out]), crowded


def candidate_pairs(nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of set keys of `nodes` (set_key, n_shingles, signature) that may be similar enough.

    Pairs with `region` are no candidates: they tie together documents of which some pairs were left
    out. There b may also be the beginning of an order, shared by all documents that have it.
    """
    # As many leading bytes as it takes to tell unrelated documents apart.
    depth = 1 + max(2, ceil(log(max(nodes.count(), 1), 256)))
    step = N_HASHES // N_TREES
    turned = F.concat(F.expr("unhex(lpad(hex(tree), 2, '0'))"), F.expr(f"substring(signature, tree * {step} + 1)"),
                      F.expr(f"substring(signature, 1, tree * {step})"))
    forest = (nodes.withColumn("tree", F.explode(F.expr(f"sequence(0, {N_TREES - 1})")))
              .select(turned.alias("order"), "set_key", "n_shingles")
              .repartitionByRange("order", "set_key").sortWithinPartitions("order", "set_key"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(a: pa.Array, b: pa.Array, region: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([a, b, pa.array(np.full(len(a), region))], ["a", "b", "region"])

        def tied(rows: pa.RecordBatch, which: np.ndarray) -> pa.RecordBatch:
            chosen = rows.filter(pa.array(which))
            return found(chosen.column("set_key"), pa.array([k[:depth] for k in chosen.column("order").to_pylist()], pa.binary()), True)

        rest = start = None
        for batch in batches:
            # The end of a batch is seen again with the next one, so no neighbours are cut apart.
            rows = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            rest = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
            keys = np.array(rows.column("order").to_pylist(), f"S{N_HASHES + 1}")
            values = np.frombuffer(keys.tobytes(), np.uint8).reshape(len(keys), -1)
            start = values[0, :depth] if start is None else start
            i, j, labels, crowded = neighbours(values, rows.column("n_shingles").to_numpy(), depth, similarity)
            key = rows.column("set_key")
            yield found(key.take(pa.array(i)), key.take(pa.array(j)), False)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            yield found(key.take(pa.array(moved)), key.take(pa.array(labels[moved])), True)
            # Neighbours of the first and last rows may be in another partition.
            yield tied(rows, crowded | (values[:, :depth] == start).all(axis=1))
        if rest is not None:
            begins = [k[:depth] for k in rest.column("order").to_pylist()]
            yield tied(rest, np.array([k == begins[-1] for k in begins]))

    return (forest.mapInArrow(frugal(pairs), "a binary, b binary, region boolean")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "region").distinct())


def _word_sets(docs: DataFrame, wanted: DataFrame, nodes: DataFrame, run: int) -> DataFrame:
    """set_key and shingles of the `nodes` that are in `wanted` (set_key)."""
    ids = nodes.join(wanted, "set_key", "left_semi").select(F.col("first_id").alias("_id")).distinct()

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = list(_sets(texts, run))
            return [pa.array(map(_set_key, rows), pa.binary()), pa.array([s.view(np.int64) for s in rows], pa.list_(pa.int64()))]
        return compute

    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("_id"), "text").join(ids, "_id", "left_semi")
    return map_texts(texts, "set_key binary, shingles array<long>", make).select("set_key", "shingles").dropDuplicates(["set_key"])


def confirmed_links(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, percent: int, run: int) -> DataFrame:
    """The `pairs` whose full sets have at least `percent` of their union in common."""
    sets = _word_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), nodes, run)
    both = (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("two")), "b"))
    common = F.size(F.array_intersect("one", "two"))
    return both.filter(100 * common >= percent * (F.size("one") + F.size("two") - common)).select("a", "b")


def common_counts(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many members each set of `one` has in common with each of `two`."""
    shared = np.intersect1d(np.concatenate(one), np.concatenate(two))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row, value = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.minimum(np.searchsorted(shared, value), max(len(shared) - 1, 0))
        known = shared[at] == value if len(shared) else np.zeros(len(value), bool)
        order = np.argsort(at[known], kind="stable")
        return row[known][order], at[known][order]

    counts, sides = np.zeros((len(one), len(two)), np.float32), [(len(x), *places(x)) for x in (one, two)]
    for start in range(0, len(shared), 4096):
        parts = []
        for n, row, at in sides:
            a, b = np.searchsorted(at, [start, start + 4096])
            part = np.zeros((n, 4096), np.float32)
            part[row[a:b], at[a:b] - start] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts.astype(np.int64)


def region_links(docs: DataFrame, ties: DataFrame, roots: DataFrame, nodes: DataFrame, percent: int, run: int) -> DataFrame:
    """Links (a, b) between documents that `ties` (a, b) put in one region and `roots` in different groups.

    The largest group of a region is not compared with itself. All documents of the region, in
    blocks, meet all those outside of that group, in blocks too; each two blocks are a task's work.
    """
    tied = smallest_reachable(ties)
    regions = tied.select(F.col("node").alias("set_key"), F.col("root").alias("region")).union(tied.select("root", "root").distinct())
    members = (regions.join(nodes.select("set_key", "n_shingles"), "set_key").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
               .select("set_key", "n_shingles", "region", F.coalesce("root", "set_key").alias("group")).checkpoint())
    groups = members.groupBy("region", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_SIZE)).cast("int")
    largest = F.max(F.struct("n", "size", "group"))
    open_regions = (groups.groupBy("region").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), largest.alias("top")).filter("n > top.n")
                    .select("region", F.col("top.group").alias("top"), blocks(F.col("n"), F.col("size")).alias("n_all"),
                            blocks(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size")).alias("n_rest")))
    placed = members.join(open_regions, "region").checkpoint()
    sets = _word_sets(docs, placed.select("set_key"), nodes, run)
    block = lambda n, salt: F.pmod(F.xxhash64("set_key", F.lit(salt)), F.col(n)).cast("int")
    every = F.transform(F.expr("sequence(0, n_rest - 1)"), lambda j: F.struct(F.lit(False).alias("rest"), block("n_all", 0).alias("i"), j.alias("j")))
    rest = F.transform(F.expr("sequence(0, n_all - 1)"), lambda i: F.struct(F.lit(True).alias("rest"), i.alias("i"), block("n_rest", 1).alias("j")))
    # Sets are joined before they are dealt to the pairs of blocks, so that each copy moves only once.
    dealt = (placed.join(sets, "set_key")
             .withColumn("cell", F.explode(F.when(F.col("group") != F.col("top"), F.concat(every, rest)).otherwise(every)))
             .select("set_key", "region", "group", "shingles", "cell.*"))

    def compare(rows: pa.Table) -> pa.Table:
        side = rows.column("rest").to_numpy()
        keys, of = np.array(rows.column("set_key").to_pylist(), object), np.array(rows.column("group").to_pylist(), object)
        sets = np.empty(len(side), object)
        sets[:] = [s.values.to_numpy() for s in rows.column("shingles")]
        if side.all() or not side.any():
            return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
        sizes = np.array([len(s) for s in sets])
        common = common_counts(list(sets[~side]), list(sets[side]))
        union = sizes[~side][:, None] + sizes[side][None, :] - common
        i, j = np.nonzero((100 * common >= percent * union) & (of[~side][:, None] != of[side][None, :]))
        return pa.table({"a": pa.array(keys[~side][i], pa.binary()), "b": pa.array(keys[side][j], pa.binary())})

    return dealt.groupBy("region", "i", "j").applyInArrow(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 80, run: int = 5) -> DataFrame:
    """Groups of near-duplicate rows of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept,
    and text_key, a hash of the text.

    Documents are linked if their sets of `run`-word runs have at least `percent` of their union in
    common; component_id is the smallest id that links reach, and kept marks the document that has
    it. A text of fewer words is one run; a null text or one without words is linked with nothing.
    Rows that repeat an id with the same text get equal results; a null id never names a component.
    """
    checkpoint_dir(docs.sparkSession)
    rows = signatures(docs, run).checkpoint()
    nodes = (rows.filter("n_shingles > 0").groupBy("set_key")
             .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
             .checkpoint())
    named = nodes.withColumn("first_id", F.coalesce("first_id", F.lit(_NO_ID)))
    pairs = candidate_pairs(nodes, percent / 100).checkpoint()
    roots = smallest_reachable(confirmed_links(docs, pairs.filter("not region"), named, percent, run))
    missed = region_links(docs, pairs.filter("region"), roots, named, percent, run).checkpoint()
    if not missed.isEmpty():
        roots = smallest_reachable(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(missed))
    grouped = (nodes.select("set_key", "first_id").join(roots, nodes.set_key == roots.node, "left")
               .select("set_key", "first_id", F.coalesce("root", "set_key").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "root").select("set_key", "component_id")
    found = rows.select("doc_id", "text_key", "n_shingles", "set_key").join(labels, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, percent: int = 80, run: int = 5) -> DataFrame:
    """One row of `docs` for each group of near-duplicates: that with the smallest id.

    A row without an id stays unless it resembles one that has an id; of rows without
    an id that have equal texts, and of fully repeated rows, one stays.
    """
    stay = (near_duplicates(docs, percent, run).filter("kept or component_id is null")
            .select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("_id"), F.col("text_key").alias("_text")).distinct())
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", F.lit(_NO_ID)).alias("_id"), F.xxhash64("text").alias("_text"))
    return rows.join(stay, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("row.*")
