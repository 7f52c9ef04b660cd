"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Words of these letters alone are the same before and after normalization and
# are never split, so only the byte-pair merges remain to be done for them.
PLAIN = "^[a-zß-öø-ÿ]+$"
# Marks cut off the end of a plain word; the tokenizer splits there too.
MARKS = ".,;:!?%&*$#"
WORD_FILE = "word_bpe_49k.json"


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file at `path` (default: `word_bpe_49k.json` in the folder named by
    TOKENIZER_DIR), to be sent to the tasks, so that only the driver needs the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as f:
        return f.read()


def _lists(rows: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = list(rows)
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter((i for r in rows for i in r), np.int32, sizes.sum()), sizes


def _strings(column: pa.Array) -> list[str]:
    """As `to_pylist`, several times faster."""
    return column.to_numpy(zero_copy_only=False).tolist()


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of `values` that begin at `starts`, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class WordTokenizer:
    """Encodes texts with a vocabulary that drops white space and keeps words apart.

    A text's ids are then those of its words one after another, which `encode` uses
    to run the tokenizer on the distinct words of a batch only.
    """

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_str(vocabulary)
        self.plain = Tokenizer(self.whole.model)
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        probe = "one two, three"
        if self._whole([probe])[0].tolist() != self._whole(probe.split())[0].tolist():
            raise ValueError("this vocabulary encodes white space; words can't be encoded one by one")

    def _whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _lists(e.ids for e in self.whole.encode_batch_fast(words, add_special_tokens=False))

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for i in range(0, len(words), 20_000):
            part = words[i:i + 20_000]
            e = self.plain.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(e.ids, np.int32))
            sizes.append(np.bincount(np.array(e.word_ids, np.int64), minlength=len(part)))
        return np.concatenate(ids or [np.zeros(0, np.int32)]), np.concatenate(sizes or [np.zeros(0, np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts as int32, and the texts' offsets in them. Null counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        lower = pc.ascii_lower(distinct)
        stems = pc.ascii_rtrim(lower, characters=MARKS)
        is_plain = pc.match_substring_regex(stems, PLAIN)
        plain = is_plain.to_numpy(zero_copy_only=False)
        stem_codes = stems.filter(is_plain).dictionary_encode()
        mark_codes = pc.replace_substring_regex(lower.filter(is_plain), PLAIN[:-1], "", max_replacements=1).dictionary_encode()
        # Pieces: plain stems, then their marks, then all other words whole; a last, empty one.
        parts = [self._plain(_strings(stem_codes.dictionary)), self._whole(_strings(mark_codes.dictionary)),
                 self._whole(_strings(distinct.filter(pc.invert(is_plain))))]
        ids = np.concatenate([p[0] for p in parts])
        sizes = np.concatenate([*(p[1] for p in parts), [0]])
        starts = np.cumsum(sizes) - sizes
        n_stems, n_marks = len(stem_codes.dictionary), len(mark_codes.dictionary)
        pieces = np.full((len(distinct), 2), len(sizes) - 1)
        pieces[plain, 0] = stem_codes.indices.to_numpy()
        pieces[plain, 1] = n_stems + mark_codes.indices.to_numpy()
        pieces[~plain, 0] = n_stems + n_marks + np.arange((~plain).sum())
        used = pieces[words.indices.to_numpy()].ravel()
        ends = np.concatenate([[0], np.cumsum(sizes[used])])
        word_offsets = split.offsets.to_numpy().astype(np.int64)
        return gather(ids, starts[used], sizes[used]), ends[2 * (word_offsets - word_offsets[0])]
