"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of up to ``per_language`` labelled texts of each
language; the matrix of log-probabilities has a fixed number of rows and goes
to all tasks. Scoring adds up, for each text, the rows of its n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text_arrays import text_chunks, utf8

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
MOST_LANGUAGES = 500
_PIECE = 1 << 19  # characters at a time, which bounds the temporary arrays


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case, and the offsets of the texts among them."""
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    upper = ((points >= 65) & (points <= 90)) | ((points >= 0xC0) & (points <= 0xDE) & (points != 0xD7))
    return points + np.where(upper, np.uint32(32), np.uint32(0)), heads[offsets]


def _features(points: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that begins at each character; those over the end are left out."""
    size = max(0, len(points) - order + 1)
    h = np.full(size, order * 0x9E3779B1 & 0xFFFFFFFF, np.uint32)
    for k in range(order):
        h = (h ^ points[k:size + k]) * np.uint32(0x85EBCA6B)
        h ^= h >> np.uint32(15)
    return h & np.uint32(BUCKETS - 1)


def _pieces(points: np.ndarray, offsets: np.ndarray):
    """(text, characters) of each text in pieces; neighbours share what an n-gram needs."""
    for k in range(len(offsets) - 1):
        for a in range(int(offsets[k]), int(offsets[k + 1]), _PIECE):
            yield k, points[a:min(a + _PIECE + max(ORDERS) - 1, int(offsets[k + 1]))]


def _count_ngrams(batches):
    """Map task: how often each bucket occurs in each language."""
    totals: dict[str, np.ndarray] = {}
    for chunk in text_chunks(batches, "text", 2 << 20):
        points, offsets = _characters(*utf8(chunk["text"]))
        langs = chunk["lang"].to_pylist()
        for k, piece in _pieces(points, offsets):
            if langs[k] not in totals:
                totals[langs[k]] = np.zeros(BUCKETS, np.int64)
            for order in ORDERS:
                totals[langs[k]] += np.bincount(_features(piece, order), minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                          pa.array(counts[used])], ["lang", "bucket", "n"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 20_000) -> dict:
    """Languages and their log-probabilities, an array of BUCKETS rows.

    Rows whose language or text is null are left out. Of a language with more than
    ``per_language`` texts, about that many are taken, chosen by the text's hash.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages: is {lang_col} the right column?")
    if not sizes:
        return {"langs": [], "logs": np.zeros((BUCKETS, 0), np.float32)}
    shares = spark.createDataFrame([(k, min(1.0, per_language / n)) for k, n in sizes.items()], "lang string, share double")
    taken = (rows.join(F.broadcast(shares), "lang")  # one row for each language
             .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "text"))
    counts = (taken.mapInArrow(_count_ngrams, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")))
    found = {r["lang"]: r["counts"] for r in counts.collect()}  # BUCKETS entries for a language at most
    langs = sorted(found)
    table = np.full((BUCKETS, len(langs)), 0.5)
    for k, lang in enumerate(langs):
        at, n = np.array([tuple(x) for x in found[lang]], np.int64).T
        table[at, k] += n
    return {"langs": langs, "logs": np.log(table / table.sum(0)).astype(np.float32)}


def predict(text: Column, model: dict, spark) -> Column:
    """Struct of ``lang`` and ``score``, the posterior probability with equal priors.

    A text without letters, or a null one, is ``und`` with score 0; so are all texts of a model without languages.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def classify(text: pa.Array) -> pa.Array:
        langs, logs = shared.value["langs"], shared.value["logs"]
        names, scores = [], []
        for chunk in text_chunks([pa.RecordBatch.from_arrays([text], ["text"])], "text", 2 << 20):
            points, offsets = _characters(*utf8(chunk["text"]))
            sums = np.zeros((chunk.num_rows, len(langs)))
            for order in ORDERS if langs else ():
                for a in range(0, len(points), _PIECE):
                    piece = points[a:a + _PIECE + order - 1]
                    rows = np.zeros((min(_PIECE, len(points) - a) + 1, len(langs)), np.float64)
                    found = logs[_features(piece, order)]
                    rows[1:len(found) + 1] = found
                    # n-grams that begin in the last order - 1 characters of a text run into the next one
                    ends = offsets[1:, None] - np.arange(1, order)[None, :] if order > 1 else np.zeros((0, 0), np.int64)
                    across = ends[(ends >= a) & (ends < a + len(rows) - 1) & (ends >= offsets[:-1, None])] if order > 1 else ends
                    rows[across.astype(np.int64).ravel() - a + 1] = 0
                    total = np.cumsum(rows, axis=0)
                    edge = np.clip(offsets - a, 0, len(rows) - 1)
                    sums += total[edge[1:]] - total[edge[:-1]]
            best = sums.argmax(1) if langs else None
            with np.errstate(over="ignore"):
                sure = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1) if langs else None
            for k, value in enumerate(chunk["text"].to_pylist()):
                known = bool(langs) and value is not None and (value[:64].isalpha() or any(map(str.isalpha, value)))
                names.append(langs[best[k]] if known else "und")
                scores.append(float(sure[k]) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return classify(text)
