import random

from tokenizers import Tokenizer

from quarry.llm.token_counts import count_tokens
from quarry.llm.tokens import vocabulary_text
from tests.llm.rows import odd_texts


def test_counts_after_edits_equal_a_new_count(spark):
    rnd = random.Random(9)
    tokenizer = Tokenizer.from_str(vocabulary_text())
    size = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    rows, expected = [], []
    for i in range(150):
        text = rnd.choice(odd_texts()[3:]) if i % 9 == 0 else "".join(rnd.choice(["ab", "c", " ", " ", "\n", "it's ", "é", "!"]) for _ in range(rnd.randrange(3000)))
        edits, new = [], text
        for _ in range(rnd.randrange(5)):
            at, removed = rnd.randrange(len(new) + 5), rnd.choice([0, 1, 5, 900])
            inserted = rnd.choice(["", " ", "x", "new words ", "y" * 500, "a b " * 300])
            edits.append((at, removed, inserted))
            new = new[:at] + inserted + new[at + removed:]
        rows.append((i, text, edits))
        expected.append((size(text), size(new), len(new)))
    rows += [(900, None, [(0, 0, "one two")]), (901, "a b", None), (901, "a b", None)]
    expected += [(0, 2, 7), (2, 2, 3), (2, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    got = sorted(count_tokens(docs, vocabulary_text()).collect(), key=lambda r: r["doc_id"])
    assert [(r["n_tokens"], r["edited_tokens"], r["edited_chars"]) for r in got] == expected
    assert count_tokens(docs.limit(0), vocabulary_text()).count() == 0


def test_a_small_edit_encodes_little(spark):
    text = odd_texts()[-1]
    docs = spark.createDataFrame([(1, text, [(len(text) // 2, 3, "new")])], "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    assert count_tokens(docs, vocabulary_text()).first()["encoded_chars"] < 1500 < len(text)
