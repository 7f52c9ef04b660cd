import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import best_fit, cut_documents, pack
from quarry.llm.token_files import read_token_files, with_crc32, write_token_files
from quarry.llm.tokens import WordTokenizer, vocabulary_text
from tests.llm.rows import SCHEMA, documents, odd_texts


def texts():
    rnd = random.Random(3)
    parts = ["Hello", "WORLD,", "it's", "don't.", "İstanbul", "ﬁne", "é", "Å", "İ", "x!!", "…", "%%%", "3.14", "<|endoftext|>",
             "<|ENDOFTEXT|>", "naïve;", "ß", "ÿ?", " ", " ", "\x01", "日本語", "a-b", "ΣΑΣ", "'ll", "\r\n", "\x1c", "\x85"]
    return odd_texts() + ["".join(rnd.choice(parts) + rnd.choice([" ", "", "\n"]) for _ in range(60)) for _ in range(200)]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_text()


def plain_best_fit(lengths, capacity):
    """The gaps left when the longest documents go first, one at a time, each into the smallest gap."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append(min(fits, default=capacity) - n)
    return gaps


def whole_ids(vocabulary, end_id):
    tokenizer = Tokenizer.from_str(vocabulary)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts()]


def test_word_by_word_equals_whole_texts(vocabulary):
    ids, offsets = WordTokenizer(vocabulary).encode(pa.array(texts()))
    for i, expected in enumerate(whole_ids(vocabulary, 1)):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == expected[:-1], texts()[i][:80]


def test_token_files_round_trip(spark, vocabulary, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, texts()).repartition(5), path, vocabulary)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r["doc_id"])
    start = 0
    for r, ids in zip(got, whole_ids(vocabulary, 1), strict=True):
        assert (r["ids"], r["n_tokens"], r["start"]) == (ids, len(ids), start)
        start += len(ids)
    checks = {r["doc_id"]: r["ids_crc32"] for r in with_crc32(read_token_files(spark, path)).collect()}
    assert checks == {r["doc_id"]: crc32(np.array(r["ids"], "<u4").tobytes()) for r in got}


def test_token_files_of_no_rows(spark, vocabulary, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_keeps_all_tokens_in_few_sequences(spark, vocabulary):
    docs = documents(spark, texts())
    pieces = cut_documents(docs, vocabulary, 256)
    got = pack(pieces, 256).collect()
    ids, rooms = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes())
        ids[r["doc_id"]] += r["ids"]
        rooms[r["sequence_id"]].append((r["offset"], r["length"]))
    assert [ids[i] for i in range(len(ids))] == whole_ids(vocabulary, 0)
    for held in rooms.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert len(rooms) == len(plain_best_fit([r["length"] for r in got], 256))
    assert pack(pieces.limit(0), 256).count() == 0


def test_best_fit_equals_one_document_at_a_time():
    rnd = random.Random(8)
    for _ in range(50):
        capacity = rnd.randrange(5, 60)
        lengths = [rnd.randint(1, capacity) for _ in range(rnd.randrange(300))]
        plan = best_fit({n: lengths.count(n) for n in set(lengths)}, capacity)
        used = set()
        for i, (n, rank, first, each, offset) in enumerate(plan):
            last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == n else lengths.count(n)
            for r in range(last - rank):
                cells = {(first + r // each, offset + r % each * n + j) for j in range(n)}
                assert not cells & used and max(c[1] for c in cells) < capacity
                used |= cells
        assert len({c[0] for c in used}) == len(plain_best_fit(lengths, capacity)) and len(used) == sum(lengths)
