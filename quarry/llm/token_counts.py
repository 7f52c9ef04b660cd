"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves of a few hundred characters where a word ends and white
space follows; the tokenizer never joins text across such a place, so the counts
of leaves add up. A segment tree over the leaves holds the sum of every subtree.
An edit re-encodes only the leaves it touches, with a neighbour where it removed
the white space between them, and updates the sums above these leaves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import WordTokenizer
from quarry.llm.words import frugal, slices

LEAF = 400
_END = re.compile(r"(?<=[^ \n\t])(?=[ \n\t])")
_GAPS = (" ", "\n", "\t")


class CountTree:
    """The leaves of a text and a segment tree of their token counts: node i sums nodes 2i and 2i + 1."""

    def __init__(self, text: str):
        self.leaves, start = [], 0
        while start < len(text):
            cut = _END.search(text, start + LEAF)
            end = cut.start() if cut else len(text)
            self.leaves.append(text[start:end])
            start = end
        self.leaves = self.leaves or [""]
        self.sums = [0] * (2 * len(self.leaves))

    @property
    def total(self) -> int:
        return self.sums[1]

    def fill(self, counts: list[int]) -> None:
        n = len(self.leaves)
        self.sums[n:] = counts
        for i in range(n - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def replace(self, at: int, removed: int, inserted: str) -> int:
        """Change the text and return the one leaf that must be counted again; emptied leaves count 0."""
        first = start = 0
        while first + 1 < len(self.leaves) and start + len(self.leaves[first]) <= at:
            start += len(self.leaves[first])
            first += 1
        last, end = first, start + len(self.leaves[first])
        while last + 1 < len(self.leaves) and end < at + removed:
            last += 1
            end += len(self.leaves[last])
        old = "".join(self.leaves[first:last + 1])
        new = old[:at - start] + inserted + old[at - start + removed:]
        # Where the edit took the white space that kept this leaf apart, its neighbours belong to it.
        while first and new[:1] not in _GAPS:
            first -= 1
            new = self.leaves[first] + new
        while last + 1 < len(self.leaves) and self.leaves[last + 1][:1] not in _GAPS:
            last += 1
            new += self.leaves[last]
        for i in range(first, last + 1):
            self.leaves[i] = ""
            self.count(i, 0)
        self.leaves[first] = new
        return first

    def count(self, leaf: int, tokens: int) -> None:
        """Set a leaf's count and correct the sums above it."""
        i = leaf + len(self.leaves)
        change = tokens - self.sums[i]
        while i and change:
            self.sums[i] += change
            i //= 2


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts of `docs` (doc_id, text, edits) before and after the edits.

    `edits` is an array of (at, removed, inserted), applied in order: from character `at` on, `removed`
    characters are replaced by the text `inserted`. Places beyond the end count as the end. Returns
    doc_id, n_tokens, edited_tokens, encoded_chars (characters encoded for the edits) and edited_chars
    (length of the edited text). A null text counts as empty, null edits as none; rows that repeat get
    equal results, and other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary)
        counts = lambda texts: np.diff(tokenizer.encode(pa.array(texts, pa.string()))[1]).tolist()
        for batch in batches:
            for part in slices(batch.column("text"), 1 << 23):
                trees = [CountTree(t or "") for t in batch.column("text")[part].to_pylist()]
                tokens = iter(counts([leaf for t in trees for leaf in t.leaves]))
                for t in trees:
                    t.fill([next(tokens) for _ in t.leaves])
                before, encoded = [t.total for t in trees], [0] * len(trees)
                edits = [e or [] for e in batch.column("edits")[part].to_pylist()]
                for turn in range(max(map(len, edits), default=0)):
                    touched = [(i, trees[i].replace(e[turn]["at"], e[turn]["removed"], e[turn]["inserted"] or ""))
                               for i, e in enumerate(edits) if turn < len(e)]
                    changed = [trees[i].leaves[leaf] for i, leaf in touched]
                    for (i, leaf), text, n in zip(touched, changed, counts(changed)):
                        trees[i].count(leaf, n)
                        encoded[i] += len(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], *(pa.array(x, pa.int64()) for x in (
                        before, [t.total for t in trees], encoded, [sum(map(len, t.leaves)) for t in trees]))],
                    ["doc_id", "n_tokens", "edited_tokens", "encoded_chars", "edited_chars"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "edits").mapInArrow(
        frugal(count), "doc_id long, n_tokens long, edited_tokens long, encoded_chars long, edited_chars long")
