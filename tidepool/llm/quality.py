"""Quality of documents by hierarchical empirical Bayes.

A naive Bayes classifier gives the evidence of a document's own text: words, marks
at word ends and the text's shape that are far more common in one kind of
labelled documents than chance allows. The mean
probability of each site, and of each section of a site, is shrunk towards the
level above it: the fewer documents it has, the more. A document's posterior
joins its evidence with how its section differs from the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text_arrays import SPACES, Words, split_words, text_chunks, utf8, windows
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize

WORD_BITS = 18
_MARKS = 1 << WORD_BITS
_SHAPES = _MARKS + (1 << 16)
_FEATURES = _SHAPES + 48
_CLIP = 12.0
_bytes = np.arange(256)
_UPPER, _LOWER = (_bytes >= 65) & (_bytes <= 90), (_bytes >= 97) & (_bytes <= 122)
_LETTER = _UPPER | _LOWER | (_bytes >= 128) | ((_bytes >= 48) & (_bytes <= 57))
_TEXT_BYTES = 1 << 20
_BROADCAST_ROWS = 200_000


def _shape(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[np.ndarray]:
    """Logarithmic steps of three shares: words that repeat the one before, upper-case letters, other marks."""
    text = words.text
    same = np.zeros(len(text), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    count = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])
    upper, lower, marks = count(_UPPER), count(_LOWER), count(~_LETTER & ~SPACES)
    shares = (np.bincount(text, same, len(offsets) - 1) / np.maximum(1, words.counts), upper / np.maximum(1, upper + lower),
              marks / np.maximum(1, np.diff(offsets)))
    return [16 * k + np.minimum(15, (np.log2(x * 256 + 1) * 2).astype(np.int64)) for k, x in enumerate(shares)]


def _features(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of all texts with words."""
    data, offsets = utf8(texts)
    words = split_words(data, offsets, lower=True)
    letters = np.where(_LETTER[data], data, np.uint8(32))
    plain = split_words(letters, offsets, lower=True)
    last = data[words.ends - 1].astype(np.int64)
    ahead = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0).astype(np.int64)
    ahead[_LETTER[ahead]] = 0
    marked = ~_LETTER[last]
    full = np.flatnonzero(words.counts)
    shape = _shape(data, offsets, words)
    text = np.concatenate([plain.text, words.text[marked], *[full] * len(shape)])
    names = np.concatenate([(plain.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                            _MARKS + (ahead << 8 | last)[marked], *(_SHAPES + x[full] for x in shape)])
    pairs = np.unique(text * _FEATURES + names)
    return pairs // _FEATURES, pairs % _FEATURES


def _sample_features(batches):
    for chunk in text_chunks(batches, "text", _TEXT_BYTES):
        text, feature = _features(chunk["text"])
        rows = np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, chunk.num_rows)))
        words = split_words(*utf8(chunk["text"]))
        runs, at = windows(words, 5)
        least = np.full(chunk.num_rows, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, words.text[at], runs)
        yield pa.RecordBatch.from_arrays([chunk["good"].combine_chunks(), pa.array([r.tobytes() for r in rows], pa.binary()),
                                          pa.array(least.view(np.int64))], ["good", "features", "sketch"])


def train(labelled: DataFrame, text_col: str = "text", good_col: str = "good", most_rows: int = 12_000,
          deviations: float = 4.0, odds: float = 3.0) -> dict:
    """Log-odds against a text for the features that speak against it, from a sample of about ``most_rows`` texts.

    A feature counts if bad texts have it more often than good ones by ``deviations`` standard errors and by ``odds`` in
    log-odds. Of texts that share their smallest 5-word hash, which are near copies, only one counts. Rows with a null
    label are left out. Without both labels in the sample, all evidence is 0.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(good_col).cast("boolean").alias("good")).where("good IS NOT NULL")
    table = rows.mapInArrow(_sample_features, "good boolean, features binary, sketch bigint").limit(2 * most_rows).toArrow()
    sketch = table["sketch"].to_numpy()
    _, first = np.unique(sketch, return_index=True)
    first = np.union1d(first, np.flatnonzero(sketch == -1))  # too short for a sketch
    good = table["good"].to_numpy(zero_copy_only=False).astype(np.float64)[first]
    weights = np.zeros(_FEATURES)
    n_good, n_bad = good.sum(), (1 - good).sum()
    if not n_good or not n_bad:
        return {"weights": weights.astype(np.float32), "scale": 0.0, "bias": 0.0}
    column = table["features"].to_pylist()
    found = [np.frombuffer(column[k], np.int32) for k in first]
    text, feature = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
    in_all = np.bincount(feature, minlength=_FEATURES)
    in_good = np.bincount(feature, good[text], _FEATURES)
    in_bad = in_all - in_good
    error = np.sqrt((in_all + 1) / len(good) * (1 / n_good + 1 / n_bad))
    against = np.log((in_bad + 0.5) / (n_bad + 1)) - np.log((in_good + 0.5) / (n_good + 1))
    telling = (in_bad / n_bad - in_good / n_good > deviations * error) & (against > odds)
    weights[telling] = against[telling]
    # One logistic fit of the labels on the summed log-odds, by Newton's method with a small ridge.
    x = np.stack([-np.bincount(text, weights[feature], len(good)), np.ones(len(good))], 1)
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (good - p) - 0.1 * fit
        fit += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return {"weights": weights.astype(np.float32), "scale": float(fit[0]), "bias": float(fit[1])}


def evidence(text: Column, model: dict, spark) -> Column:
    """Log-odds that a text is good by its own features; a text without words has none for either side (0)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        out = []
        for chunk in text_chunks([pa.RecordBatch.from_arrays([text], ["text"])], "text", _TEXT_BYTES):
            row, feature = _features(chunk["text"])
            model = shared.value
            sums = model["bias"] - model["scale"] * np.bincount(row, model["weights"][feature], chunk.num_rows)
            out.append(np.where(np.bincount(row, minlength=chunk.num_rows) > 0, np.clip(sums, -_CLIP, _CLIP), 0.0))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def _shrunk(level: DataFrame, above: str, name: str) -> DataFrame:
    """Add the posterior mean ``name`` of groups with ``n`` documents and a summed probability ``p``.

    The prior is a beta distribution around ``above``. Its strength comes from how much the groups differ beyond chance.
    """
    chance = F.col(above) * (1 - F.col(above))
    fit = level.agg(F.sum(F.col("n") * (F.col("p") / F.col("n") - F.col(above)) ** 2).alias("spread"), F.sum(chance).alias("chance"),
                    F.sum("n").alias("n"), F.sum(F.col("n") * chance).alias("whole")).first()
    between = max(1e-4, ((fit["spread"] or 0) - (fit["chance"] or 0)) / max(1, fit["n"] or 0))
    strength = max(1.0, (fit["whole"] or 0) / max(1, fit["n"] or 0) / between - 1)
    return level.withColumn(name, (F.col("p") + strength * F.col(above)) / (F.col("n") + strength))


def posterior(scored: DataFrame, site: Column, section: Column, evidence_col: str = "evidence", stored: DataFrame | None = None) -> DataFrame:
    """Add ``site_rate``, ``section_rate`` and ``quality``, the posterior probability that a document is good.

    Documents without a site, or without a section, form a group of their own. The rates come from ``stored``, the same
    documents in a table that needs no texts; without it ``scored`` is read more than once, and should be a stored table.
    """
    odds = lambda p: F.log(p / (1 - p))
    keys = {"_site": F.coalesce(site.cast("string"), F.lit("")), "_section": F.coalesce(section.cast("string"), F.lit(""))}
    sections = (scored if stored is None else stored).withColumns(keys).groupBy("_site", "_section").agg(
        F.sum(1 / (1 + F.exp(-F.col(evidence_col)))).alias("p"), F.count(F.lit(1)).alias("n"))
    whole = sections.agg(F.sum("p") / F.sum("n")).first()[0]
    mean = min(max(whole if whole is not None else 0.5, 1e-3), 1 - 1e-3)
    sites = _shrunk(sections.groupBy("_site").agg(F.sum("p").alias("p"), F.sum("n").alias("n")).withColumn("above", F.lit(mean)),
                    "above", "site_rate").select("_site", "site_rate")
    rates = _shrunk(sections.join(sites, "_site"), "site_rate", "section_rate").select("_site", "_section", "site_rate", "section_rate")
    rates = materialize(rates, new_work_dir(scored.sparkSession, "section-rates"))
    if rates.count() <= _BROADCAST_ROWS:  # so that texts don't move to a common site
        rates = F.broadcast(rates)
    return (scored.withColumns(keys).drop("site_rate", "section_rate").join(rates, ["_site", "_section"])
            .withColumn("quality", 1 / (1 + F.exp(-(F.col(evidence_col) + odds(F.col("section_rate")) - odds(F.lit(mean))))))
            .drop("_site", "_section"))


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_rows: int = 12_000,
             keep_text: bool = True) -> DataFrame:
    """Add ``evidence``, ``site_rate``, ``section_rate`` and ``quality`` to documents with ``source`` and ``lang``.

    A labelled document is good if its ``quality`` is 1 and its ``toxic`` is not. The site is the document's source and the
    section its language there. Columns of ``docs`` that have the name of a new column are replaced.
    With too few labels (some 90, say) no feature stands out from chance, and documents are not told apart by their text.
    The documents are stored with their evidence, but never their texts: with ``keep_text`` each text is scored a second
    time when the result is read, and without it the texts are left out. Of a document that is labelled twice, each label counts.
    """
    spark = docs.sparkSession
    known = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("_id"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    share = min(1.0, most_rows / max(1, known.count()))
    taken = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * most_rows)
    model = train(docs.join(F.broadcast(taken), docs[id_col] == F.col("_id")), text_col, "good", most_rows)  # most_rows ids, about
    scored = docs.withColumn("evidence", evidence(F.col(text_col), model, spark))
    stored = materialize(scored.drop(text_col), new_work_dir(spark, "document-evidence"))
    return posterior(scored if keep_text else stored, F.col("source"), F.col("lang"), stored=stored)
