import hashlib
import random
from collections import defaultdict

from quarry.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs int"


def expected(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node, who in members.items():
        if node:
            children[node[:-1]] += 1
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1]) if node else 0
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
    ends = {n: ",".join(str(c) for c in sorted(who) if conversations[c] == n) for n, who in members.items()}
    return sorted((min(who), len(n), min(members[n[:-1]]) if n else -1, len(who), children[n], leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, who in members.items())


def trie(spark, rows, ids=None):
    ids = ids and spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(tuple(-1 if v is None else v for v in r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect())


def test_equals_comparing_all_prefixes(spark):
    # Made-up turns of few kinds, so that conversations share openings of all lengths; a tenth are copies of one.
    rnd = random.Random(8)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "größer"), ("user", "hello")]
    same = tuple(rnd.choices(turns, k=11))
    conversations = {i: same if i % 10 == 0 else same[:rnd.randint(0, 11)] + tuple(rnd.choices(turns[:2 + i % 3], k=rnd.randint(0, 9))) for i in range(400)}
    conversations |= {25_000: same, 12_345: same, 50_000: (), 60_000: ()}
    rows = [(c, 2 * t, role, text, 0) for c, ts in conversations.items() for t, (role, text) in enumerate(ts)]
    rnd.shuffle(rows)
    assert trie(spark, rows, list(conversations)) == expected(conversations)


def test_odd_rows(spark):
    # Made-up turns: nulls, turns without a number, repeated rows, no conversation at all.
    rows = [(1, None, None, "first", 0), (1, 0, "user", None, 0), (1, 0, "user", None, 0), (2, 5, "", "first", 0), (None, 1, "user", "lost", 0)]
    assert trie(spark, rows) == expected({1: (("", "first"), ("user", ""), ("user", "")), 2: (("", "first"),)})
    assert trie(spark, [], [7]) == expected({7: ()})
    assert trie(spark, []) == []
