import random

from quarry.llm.spelling import latin_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(counts, ratio):
    near = {w: sorted((-counts[v], v) for v in counts if v != w and one_edit(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * n else None for w, n in counts.items()}
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None)
    return rows


def variants(spark, counts, **settings):
    words = spark.createDataFrame([(w, i) for w, n in counts.items() for i in range(n)], "word string, row long")
    got = spelling_variants(words, **settings).collect()
    assert len(got) == len({r["word"] for r in got})
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got}


def test_equals_comparing_all_words(spark):
    # Made-up words over few letters, so that many are one edit apart, runs of one letter among them.
    rnd = random.Random(3)
    words = {"".join(rnd.choice("abéß") for _ in range(rnd.randint(3, 7))) for _ in range(500)} | {"aaa", "aaaa", "aaaaa", "x" * 9}
    counts = {w: int(2 ** rnd.uniform(0, 7)) for w in sorted(words)}
    kept = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 3}
    assert variants(spark, counts, min_length=3, min_count=2, ratio=3) == expected(kept, 3)


def test_long_words_and_chains_of_forms(spark):
    rnd = random.Random(4)
    long = "".join(rnd.choice("acgt") for _ in range(3_000))
    edge = "".join(rnd.choice("acgt") for _ in range(40))
    counts = {long: 50, long[:-1]: 9, "t" + long[1:]: 8, "a" + long[1:]: 7, long[:1500] + long[1501:]: 1, long[:900] + "x" + long[902:]: 1,
              edge: 6, edge + "a": 1, edge[:-1]: 1, edge + "ac": 2,
              # Each of these is used five times as often as the one before it.
              "abcdefgh": 1, "abcdefghi": 5, "abcdefghij": 25, "abcdefghijk": 125}
    got = variants(spark, counts, min_count=1)
    assert got == expected(counts, 5)
    assert got["abcdefgh"][1] == "abcdefghijk"


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ÉCOLE ÉCOLE écoles-ab12cd\nABCDEFG"), (None, "zzzzzz zzzzzz")], "doc_id long, text string")
    assert sorted(r["word"] for r in latin_words(docs, 5).collect()) == ["abcdefg", "zzzzzz", "zzzzzz", "École", "École", "écoles"]
    assert spelling_variants(latin_words(docs)).count() == 0
    assert spelling_variants(latin_words(docs.limit(0))).count() == 0
