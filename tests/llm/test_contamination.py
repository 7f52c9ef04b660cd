import random
import re

from quarry.llm.contamination import contaminated, find_contamination, remove_contaminated
from tests.llm.rows import SCHEMA, documents, odd_texts


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute(text, items, window):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        for i in range(max(1, len(v) - window + 1) if v else 0):
            part = v[i:i + window]
            for at in range(len(w) - len(part) + 1):
                if w[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(w), sorted(hit), sorted(found)


def test_matches_equal_a_plain_search(spark):
    rnd = random.Random(4)
    pool = ["the", "Of", "and,", "x", "é", "7", "rare"]
    some = lambda n: " ".join(rnd.choice(pool) for _ in range(n))
    items = [(1, some(9)), (2, some(4)), (30, some(3)), (4, None), (5, "..."), (6, "unique phrase"), (1, some(12))]
    texts = [t if t is None or len(t) < 1000 else t[:2000] for t in odd_texts()]
    texts += [some(rnd.randrange(300)) for _ in range(40)] + [f"a {items[0][1]} b", items[0][1], f"{items[0][1]} {items[0][1]}", "Unique: PHRASE"]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (1 << 20, 20):
        got = {r["row"]["doc_id"]: r for r in find_contamination(documents(spark, texts), table, 5, block_chars).collect()}
        for i, text in enumerate(texts):
            assert (got[i]["n_words"], sorted(got[i]["hit"]), got[i]["items"]) == brute(text, items, 5), i
        assert tuple(got[len(texts) - 4]["longest"])[:2] == (9, 1)


def test_removal_keeps_clean_rows_whole(spark):
    item = " ".join(f"w{i}" for i in range(20))
    filler = " ".join(f"f{i}" for i in range(600))
    docs = documents(spark, [None, "", "clean", f"see {item}", f"{filler} {item}", "clean"]).selectExpr("*", "1 as hit", "2 as n_words")
    table = spark.createDataFrame([(None, item)], "item_id long, text string")
    kept = remove_contaminated(docs, table)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 4, 5]
    assert remove_contaminated(docs, table.limit(0)).count() == 6
    empty = spark.createDataFrame([], SCHEMA)
    assert find_contamination(empty, table).filter(contaminated()).count() == 0
