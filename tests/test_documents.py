from math import log

from quarry.plans.documents import term_counts, term_embeddings, text_features


def test_every_term_has_a_vector(spark, small_dir):
    got = {r["term"]: r["n"] for r in term_embeddings(spark, small_dir).collect()}
    assert got == {r["term"]: r["n"] for r in term_counts(spark, small_dir).groupBy("term").agg({"n": "sum"}).toDF("term", "n").collect()}


def test_term_weights_shuffle_the_terms_once(spark, tmp_path, capsys):
    docs = [(1, "Red fox, red hen"), (2, "red owl"), (3, None), (4, "hen HEN"), (4, "hen owl")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    weights = text_features(spark, str(tmp_path))
    got = {(r["doc_id"], r["term"]): (r["tf"], r["df"], round(r["tfidf"], 9)) for r in weights.collect()}
    tf = {(1, "red"): 2, (1, "hen"): 1, (2, "red"): 1, (2, "owl"): 1, (4, "hen"): 3, (4, "owl"): 1}
    assert got == {k: (n, 2, round(n * log(6 / 3), 9)) for k, n in tf.items()}
    weights.explain()
    assert "ReusedExchange" in capsys.readouterr().out
