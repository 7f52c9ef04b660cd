import os
import random

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents


def test_stages_keep_clean_documents(spark, tmp_path):
    rnd = random.Random(4)
    text = lambda n: " ".join(f"w{rnd.randrange(3000)}" for _ in range(n))
    item, copied = text(20), text(80)
    # Made-up insults stand in for toxic words; the address is made up too.
    texts = [text(60) + " oaf lout" for _ in range(30)] + [text(60) for _ in range(60)]
    texts += [copied, copied + " more", copied, f"{text(30)} {item}", f"{text(40)} me@mail.example", None, ""]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(95, texts[95], None, None, None), (None, text(50), None, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i < 30)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = os.path.join(folder, name)
        stage(spark, docs, folder).write.parquet(out)
        after = spark.read.parquet(out)
        if name != "packing":
            assert after.columns == docs.columns
            kept.append(sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in after.collect()))
        docs = after
    clean = [i for i in range(30, 97)]
    assert kept[0] == sorted([-1, *clean, 95])
    assert kept[1] == [-1, *(i for i in clean if i not in (91, 92))]
    assert kept[2] == kept[3] == [i for i in kept[1] if i != 93]
    assert docs.select("doc_id").distinct().count() == len(kept[3])


def test_documents_four_fifths_alike_count_as_copies(spark):
    words = [f"w{i}" for i in range(104)]
    # 91 of 109 word runs in common.
    docs = documents(spark, [" ".join(words), " ".join([*words[:95], *(f"x{i}" for i in range(9))])])
    assert [r["doc_id"] for r in corpus_pipeline.drop_copies(spark, docs, "").collect()] == [0]


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path)
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0
