import hashlib
import random

import pyarrow as pa

from quarry.llm.fingerprints import as_text, combined, edited_fingerprints, fingerprints, likeness
from tests.llm.rows import SCHEMA, documents, odd_texts


def test_sums_of_paragraphs():
    one, two, both, turned, other = fingerprints(pa.array(["a b c d\ne f", "g h i j", "a b c d\ne f\ng h i j", "g h i j\n\ne f\na b c d", "A b c d\ne f"]))
    assert combined([one][0].reshape(1), two.reshape(1))[0] == both == turned
    assert combined(both.reshape(1), two.reshape(1), -1)[0] == one != other


def test_likeness_follows_shared_text():
    rnd = random.Random(1)
    line = lambda: " ".join(f"w{rnd.randrange(5000)}" for _ in range(20))
    base, new = [line() for _ in range(40)], [line() for _ in range(40)]
    mixed = fingerprints(pa.array(["\n".join(base[:40 - k] + new[:k]) for k in range(0, 41, 10)]))
    got = likeness(mixed[:1].repeat(5), mixed)
    assert got[0] == 1 and all(abs(g - e) < 0.2 for g, e in zip(got, [1, 0.75, 0.5, 0.25, 0]))


def test_edits_take_from_the_next_lower_document(spark):
    texts = odd_texts() + [f"text {i} " * (i % 7) for i in range(90)]
    got = {r["doc_id"]: r for r in edited_fingerprints(documents(spark, texts).repartition(4)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest()), i
        assert got[i]["fingerprint"] == as_text(fingerprints(pa.array([text])))[0]
        assert got[i]["near_next"] == likeness(*(fingerprints(pa.array([t])) for t in (text, after)))[0]


def test_repeated_rows_one_row_and_none(spark):
    rows = [(3, "a b c", None, None, None)] * 3 + [(None, None, None, None, None)]
    assert edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).count() == 4
    alone = edited_fingerprints(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert alone["edited_sha256"] == hashlib.sha256(b"a ba ").hexdigest()
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
