"""Benchmark decontamination with suffix arrays over the training text.

Each run of documents gets a suffix array: the places in it where a benchmark
item could begin to match, sorted by the words that follow. Every suffix of every
item is looked up in it by binary search, which yields the verbatim matches and
where they lie. Text is read where it is stored; nothing of it is shuffled.

Only words of the benchmark can match, so words are numbered by the benchmark's
vocabulary, and a place followed by another word too soon is left out of the array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import LETTERS_DIGITS, map_texts, word_hashes
from quarry.session import checkpoint_dir

WINDOW = 13
FOUND = "hit array<int>, items array<string>, longest struct<n_words:long,at_word:long,item_id:string>"
LONGEST = pa.struct([("n_words", pa.int64()), ("at_word", pa.int64()), ("item_id", pa.string())])


class Suffixes:
    """The suffixes of a block of benchmark items, as windows of up to `window` words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words, offsets = word_hashes(pa.array([t for _, t in items], pa.string()), LETTERS_DIGITS)
        sizes = np.diff(offsets)
        self.window, self.items = window, np.array([i for i, _ in items], object)
        self.vocabulary, ids = np.unique(words, return_inverse=True)
        counts = np.where(sizes >= window, sizes - window + 1, sizes > 0)
        self.item = np.repeat(np.arange(len(items)), counts)
        self.at = np.arange(len(self.item)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.length = np.minimum(sizes, window)[self.item]
        self.shortest = self.length.min(initial=window)
        self.keys = suffix_keys(ids + 1, offsets[self.item] + self.at, self.length, window)

    def number(self, words: np.ndarray) -> np.ndarray:
        """Each word's number, from 1; 0 for words that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)


def suffix_keys(ids: np.ndarray, at: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
    """The `length` ids from each place on, filled up with 0, as strings that sort like them."""
    steps = np.arange(window)
    rows = np.where(steps < length[:, None], ids[np.minimum(at[:, None] + steps, max(len(ids) - 1, 0))], 0) if len(at) else np.zeros((0, window))
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * window}").ravel()


def find(suffixes: Suffixes, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All matches as (place, index of the item's suffix), and the texts' offsets in their words."""
    words, offsets = word_hashes(texts, LETTERS_DIGITS)
    none = np.zeros(0, np.int64)
    if not len(words) or not len(suffixes.keys):
        return none, none, offsets
    # A 0 behind each text, so that no match runs into the next one.
    ids = np.insert(suffixes.number(words), offsets[1:], 0)
    stops = np.flatnonzero(ids == 0)
    known = np.diff(stops, prepend=-1) - 1
    before = stops - known
    long = known >= suffixes.shortest
    starts = known[long] - suffixes.shortest + 1
    place = np.repeat(before[long] - np.cumsum(starts) + starts, starts) + np.arange(starts.sum())
    length = np.minimum(np.repeat(stops[long], starts) - place, suffixes.window)
    keys = suffix_keys(ids, place, length, suffixes.window)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    past = np.frombuffer(suffixes.keys.tobytes(), np.uint8).reshape(len(suffixes.keys), -1).copy()
    past[np.arange(past.shape[1]) >= 4 * suffixes.length[:, None]] = 255
    low = np.searchsorted(sorted_keys, suffixes.keys, "left")
    high = np.searchsorted(sorted_keys, past.view(suffixes.keys.dtype).ravel(), "right")
    counts = high - low
    at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    found = place[order[at]]
    return found - np.searchsorted(offsets[1:] + np.arange(len(offsets) - 1), found), np.repeat(np.arange(len(counts)), counts), offsets


def matches(suffixes: Suffixes, texts: pa.Array) -> list[pa.Array]:
    """Per text: n_words, the places of its hit words, the items found, and the longest match."""
    place, suffix, offsets = find(suffixes, texts)
    edge = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(edge, place, 1)
    np.add.at(edge, place + suffixes.length[suffix], -1)
    hits = np.flatnonzero(np.cumsum(edge) > 0)
    hit_offsets = np.searchsorted(hits, offsets)
    doc = np.searchsorted(offsets, place, "right") - 1
    # Matches of one item that follow each other on one diagonal are one longer match.
    item, diagonal = suffixes.item[suffix], place - suffixes.at[suffix]
    order = np.lexsort((place, diagonal, item, doc))
    doc, item, diagonal, place, size = doc[order], item[order], diagonal[order], place[order], suffixes.length[suffix][order]
    joined = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(diagonal) == 0) & (np.diff(place) == 1)
    first = np.flatnonzero(np.concatenate([[True], ~joined])[:len(doc)])
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    length = place[last] + size[last] - place[first]
    found: list[set[str]] = [set() for _ in range(len(texts))]
    longest: list[dict | None] = [None] * len(texts)
    for d, i, p, n in zip(doc[first].tolist(), item[first].tolist(), place[first].tolist(), length.tolist()):
        found[d].add(suffixes.items[i])
        if longest[d] is None or n > longest[d]["n_words"]:
            longest[d] = {"n_words": n, "at_word": p - int(offsets[d]), "item_id": suffixes.items[i]}
    inner = pa.array(hits - np.repeat(offsets[:-1], np.diff(hit_offsets)), pa.int32())
    return [pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(hit_offsets, pa.int32()), inner),
            pa.array([sorted(x) for x in found], pa.list_(pa.string())), pa.array(longest, LONGEST)]


def item_blocks(items: DataFrame, n_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items (item_id, text) in blocks of about `n_chars` characters; a missing id counts as ''."""
    block, size = [], 0
    for r in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        block.append((r[0], r[1]))
        size += len(r[1] or "")
        if size >= n_chars:
            yield block
            block, size = [], 0
    yield block


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_chars: int = 4_000_000) -> DataFrame:
    """Each row of `docs` as struct `row`, with what it has in common with benchmark `items` (item_id, text).

    n_words; hit, the places of its words inside any `window` consecutive words of an item (an item of
    fewer words must occur whole); items, the ids of these items as sorted strings; longest, the longest
    verbatim match. Null or empty texts have no words and no matches; rows that repeat are all kept.

    The benchmark goes to the tasks in blocks of `block_chars`, so its size is no limit; the rows
    are saved between blocks.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    state = docs.select(F.struct(*docs.columns).alias("row"), F.lit(0).cast("long").alias("n_words"),
                        *[F.lit(None).cast(kind).alias(name) for name, kind in (x.split(" ") for x in FOUND.split(", "))])
    for i, block in enumerate(item_blocks(items, block_chars)):
        suffixes = spark.sparkContext.broadcast(Suffixes(block, window))

        def make(suffixes=suffixes) -> Callable[[pa.Array], list[pa.Array]]:
            return lambda texts: matches(suffixes.value, texts)

        state = state.checkpoint() if i else state
        both = [F.array_union(c, F.coalesce(f"row.{c}", F.array())).alias(c) for c in ("hit", "items")]
        state = map_texts(state, f"n_words long, {FOUND}", make, text="row.text").select(
            "row.row", "n_words", both[0], F.array_sort(both[1]).alias("items"), F.greatest("longest", "row.longest").alias("longest"))
    return state


def contaminated(one_in: int = 20) -> Column:
    """Whether benchmark matches cover at least one in `one_in` of a document's words."""
    return (F.size("hit") > 0) & (one_in * F.size("hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of `docs` that are not contaminated by benchmark `items`."""
    return find_contamination(docs, items, window).filter(~contaminated()).select("row.*")
