"""Held-out accuracy and shrinkage."""

from pyspark.sql import functions as F

from tidepool.llm import quality


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 0
    out = quality.classify(docs, labels.where(~held)).join(labels.where(held).withColumnRenamed("quality", "label"), "doc_id").select(
        "quality", "label", "toxic").collect()
    good = [r.quality > .5 for r in out if r.label == 1 and not r.toxic]
    bad = [r.quality > .5 for r in out if not (r.label == 1 and not r.toxic)]
    print(len(good), sum(good), len(bad), sum(bad))
    assert sum(good) >= .98 * len(good) and sum(bad) <= .05 * len(bad)


def test_sparse_sites_shrink(spark):
    rows = [(k, "big", 3.0) for k in range(900)] + [(k, f"s{k % 40}", -2.0 if k % 4 == 0 else 2.0) for k in range(400)] + [(9999, "tiny", -4.0), (9, None, 0.0)]
    df = spark.createDataFrame(rows, "doc_id int, source string, evidence double")
    got = {r.source: r for r in quality.posterior(df, F.col("source"), F.lit(None)).collect()}
    assert got["tiny"].site_rate > 0.3 and got["big"].site_rate > 0.9 and got[None].quality > 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (None, "", "s", "en")], "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, None, None)], "doc_id bigint, quality int, toxic int")
    assert [r.quality for r in quality.classify(docs, labels).collect()] == [0.5, 0.5]
    assert quality.classify(docs.limit(0), labels.limit(0)).count() == 0


def test_texts_are_not_stored_again(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(quality, "materialize", lambda df, path: stored.append(df.columns) or df)
    docs = spark.createDataFrame([(1, "a b", "s", "en")], "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    assert [r.text for r in quality.classify(docs, labels).collect()] == ["a b"]
    assert len(stored) == 2 and not any("text" in columns for columns in stored)
