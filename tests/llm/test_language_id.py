"""Held-out accuracy, and texts without a language."""

import random

from pyspark.sql import functions as F

from tidepool.llm import language_id


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.train(docs.where(~held))
    out = docs.where(held & F.col("lang").isNotNull()).withColumn("p", language_id.predict(F.col("text"), model, spark)).collect()
    right = sum(r.p.lang == r.lang for r in out)
    assert right >= 0.97 * len(out) and all(0 <= r.p.score <= 1 for r in out)


def test_odd_texts_and_batches(spark):
    rnd = random.Random(1)
    rows = [("x", "".join(rnd.choices("abc ", k=rnd.randint(1, 40)))) for _ in range(60)]
    rows += [("y", "".join(rnd.choices("cdeÉ ", k=rnd.randint(1, 40)))) for _ in range(60)] + [(None, "abc"), ("x", None)]
    df = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.train(df)
    assert model["langs"] == ["x", "y"]
    odd = [None, "", "123 !?", "aab", "eédée", "a" * 3_000_000]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(odd)], "k int, text string")
    together = frame.coalesce(1).select("k", language_id.predict(F.col("text"), model, spark).alias("p")).orderBy("k").collect()
    assert [r.p.lang for r in together] == ["und", "und", "und", "x", "y", "x"]
    for r in together:  # a text's score doesn't depend on its neighbours
        alone = frame.where(F.col("k") == r.k).select(language_id.predict(F.col("text"), model, spark).alias("p")).first()
        assert abs(alone.p.score - r.p.score) < 1e-6
    assert language_id.train(df.limit(0))["langs"] == []
    none = language_id.predict(F.col("text"), language_id.train(df.limit(0)), spark)
    assert {r.p.lang for r in frame.select(none.alias("p")).collect()} == {"und"}
