import random
import re

from quarry.llm.components import smallest_reachable
from quarry.llm.near_duplicates import near_duplicates
from tests.llm.rows import SCHEMA, documents, odd_texts


def brute(texts, percent):
    """Set sizes and the smallest id that links reach, by comparing all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [len(s) for s in sets], root


def edited(rnd, words, n):
    words = list(words)
    for _ in range(n):
        words[rnd.randrange(len(words))] = f"edit{rnd.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(2)
    texts = odd_texts()
    for group in range(25):
        words = [f"w{rnd.randrange(300)}" for _ in range(rnd.choice([6, 40, 150]))]
        texts += [edited(rnd, words, rnd.randrange(5)) for _ in range(rnd.randrange(1, 12))]
    # Made-up near copies of one text, most of them linked to the original only.
    words = [f"v{rnd.randrange(300)}" for _ in range(150)]
    texts += [edited(rnd, words, rnd.randrange(4)) for _ in range(300)]
    sizes, roots = brute(texts, 85)
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), 85).collect()}
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [got[i]["component_id"] for i in range(len(texts))] == roots
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def versions(rnd, n_words, rewritten, copies):
    """Made-up copies of two versions of a text, each with one changed word at its end."""
    words = [f"u{rnd.randrange(10**6)}" for _ in range(n_words)]
    other = [f"r{rnd.randrange(10**6)}" if i < rewritten else w for i, w in enumerate(words)]
    return [" ".join([*version[:-1], f"edit{rnd.randrange(10**6)}"]) for version in (words, other) for _ in range(copies)]


def test_versions_with_many_copies_are_one_group(spark):
    rnd = random.Random(3)
    texts = [t for _ in range(12) for t in versions(rnd, 204, 9, 15)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts), 85).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 85)[1] == [i // 30 * 30 for i in range(len(texts))]


def test_pairs_among_many_pages_of_one_template(spark):
    rnd = random.Random(6)
    template = [f"t{i}" for i in range(160)]
    own = lambda n: [f"p{rnd.randrange(10**9)}" for _ in range(n)]
    # Made-up pages, 0.8 alike; the last 40 share half of their own words with one of the first 40.
    pages = [own(16) for _ in range(700)]
    pages += [page[:10] + own(6) for page in pages[:40]]
    texts = [" ".join(template + page) for page in pages]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts), 85).collect()}
    assert [got[i] for i in range(len(texts))] == [*range(700), *range(40)] == brute(texts, 85)[1]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(7, "a b c d e f", None, None, None)] * 2 + [(None, "a b c d e f", None, None, None), (None, None, None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, False), (0, 7, False), (7, 7, True), (7, 7, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    rnd = random.Random(1)
    rnd.shuffle(links)
    got = {r["node"]: r["root"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)} | {201: 200, 202: 200}
    assert got == expected
