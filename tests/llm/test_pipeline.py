"""The stages of the corpus pipeline on a small corpus."""

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "token_ids"]
    kept = {r.doc_id: len(r.token_ids) for r in out.collect()}
    assert 0.4 * docs.count() < len(kept) < docs.count() and min(kept.values()) > 0
    bad = [i for i, (q, t) in labels.items() if q == 0 or t == 1]
    assert sum(i in kept for i in bad) < 0.3 * len(bad)


def test_odd_rows_pass_every_stage(spark, sf001, tmp_path):
    schema = spark.read.parquet(f"{sf001}/documents.parquet").schema
    docs = spark.createDataFrame([(1, None, None, None, None), (None, "", "en", "s", 0), (3, "one two", "en", "s", 7), (3, "one two", "en", "s", 7)], schema)
    for _, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{stage.__name__}"
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
    assert {r.doc_id for r in docs.collect()} == {1, None, 3}


def test_repeated_ids_do_not_take_other_texts_along(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/documents.parquet").schema
    texts = [(1, "a b c d e f g"), (2, "a b c d e f g"), (2, "a text of its own"), (3, "twice the same row"), (3, "twice the same row"), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts], schema).coalesce(1)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, sf001)
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [
        (1, "a b c d e f g"), (2, "a text of its own"), (3, "twice the same row"), (4, "")]
