from collections import Counter

from quarry.llm.shards import assign_shards


def test_shards_are_even_and_match_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}" if i % 5 else None, "clash", i) for i in range(1003)] + [(5, "hot", "clash", 5)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string, slot long").drop("shard", "slot")
    got = assign_shards(docs, 10).collect()
    assert sorted((r["doc_id"], r["source"] or "") for r in got) == sorted((r[0], r[1] or "") for r in rows)
    sizes = Counter(r["shard"] for r in got)
    assert len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) <= 1
    for s in range(10):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sizes[s]))
    for source, n in Counter(r[1] for r in rows).items():
        held = Counter(r["shard"] for r in got if r["source"] == source)
        assert max(abs(held[s] - n / 10) for s in range(10)) <= 3, source
    again = {(r["doc_id"], r["shard"], r["slot"]) for r in assign_shards(docs.repartition(3), 10).collect()}
    assert again == {(r["doc_id"], r["shard"], r["slot"]) for r in got}


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, source string")
    got = assign_shards(docs, 5).collect()
    assert len({r["shard"] for r in got}) == 2 and {r["slot"] for r in got} == {0}
    assert assign_shards(docs.limit(0), 5).count() == 0
