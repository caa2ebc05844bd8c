"""Near-duplicate documents: a similarity join on word n-grams with Bayesian pruning.

Equal texts are one node. MinHash values of each text, in bands, bring similar
texts together; a pair is then compared value by value, in steps, and dropped as
soon as the posterior probability that its Jaccard similarity reaches the
threshold is below a tolerance. The n-grams of the remaining pairs are compared.

Pairs are tried in two goes. First each text meets only the first one of every
band bucket that it is in, which joins large groups of near copies with one link
for each text. Then all texts of a class are compared with each other, and so are
the texts of a bucket that are still in different classes. This is done in blocks
of bounded size; what leaves a task is one row for each linked text, with its
number of links there, and not the pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.text_arrays import Words, mix, split_words, text_chunks, utf8, windows
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize

BANDS, ROWS = 30, 5  # a pair at 0.8 shares no band with probability (1 - 0.8 ** 5) ** 30, about 7 in a million
_VALUES = BANDS * ROWS
_STEP = 25
_BLOCK_ROWS, _BLOCK_BYTES = 1000, 16 << 20
_random = np.random.default_rng(77)
_XOR = _random.integers(0, 1 << 32, _VALUES, dtype=np.uint32)
_FACTOR = _random.integers(0, 1 << 31, _VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SIGNED = "id bigint, one bigint, two bigint, signature binary, bands array<bigint>"


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of each run of n words, by text; a shorter text with words is one run."""
    hashes, at = windows(words, n)
    text = words.text
    found = [(hashes, text[at])]
    for k in range(1, n):
        if (words.counts == k).any():
            hashes, at = windows(words, k)
            own = words.counts[text[at]] == k
            found.append((hashes[own], text[at][own]))
    hashes, text = (np.concatenate(x) for x in zip(*found))
    if len(found) > 1:
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    return hashes, text


def _sign(n: int):
    """Map task: MinHash values and band keys of every text with words."""

    def run(batches):
        for chunk in text_chunks(batches, "text", 1 << 20):
            hashes, text = shingles(split_words(*utf8(chunk["text"])), n)
            begin = np.flatnonzero(np.diff(text, prepend=-1))
            low = np.empty((len(begin), _VALUES), np.uint32)
            x = (hashes >> np.uint64(32)).astype(np.uint32)
            for k in range(_VALUES if len(begin) else 0):
                y = (x ^ _XOR[k]) * _FACTOR[k]
                low[:, k] = np.minimum.reduceat(y ^ (y >> np.uint32(15)), begin)
            low = low.astype(np.uint16)
            keys = np.full((len(begin), BANDS), 0x51ED27, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, k::ROWS])
            table = chunk.take(pa.array(text[begin]))
            yield pa.RecordBatch.from_arrays(
                [*(table[c].combine_chunks() for c in ("id", "one", "two")),
                 pa.array([r.tobytes() for r in low], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(begin) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel()))],
                ["id", "one", "two", "signature", "bands"])

    return run


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the fewest matches at which the similarity may still reach the threshold.

    With a uniform prior, P(similarity >= t | m of n match) is the chance of at most m successes in n + 1 trials at t.
    """
    found = {}
    for n in range(_STEP, _VALUES + 1, _STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        found[n] = m
    return found


def _reaching(left: np.ndarray, right: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Indexes of the signature pairs that may still reach the threshold after each step of compared values."""
    alive, matches = np.arange(len(right)), np.zeros(len(right), np.int64)
    for n, least in needed.items():
        matches[alive] += (left[alive, n - _STEP:n] == right[alive, n - _STEP:n]).sum(1)
        alive = alive[matches[alive] >= least]
    return alive


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _VALUES)


def _shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    hashes, text = shingles(split_words(*utf8(texts)), n)
    return [np.unique(x) for x in np.split(hashes, np.searchsorted(text, np.arange(1, len(texts))))]


def _jaccard(x: np.ndarray, y: np.ndarray) -> float:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x) + len(y) - both)


def _in_common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many n-grams each of the sets ``left`` shares with each of the sets ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    owner, column = owner[shared], (np.cumsum(n > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)))
    for begin in range(0, int((n > 1).sum()), columns):
        own = slice(*np.searchsorted(column, [begin, begin + columns]))
        has = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - begin)), np.float32)
        has[owner[own], column[own] - begin] = 1
        total += has[left] @ has[right].T
    return total


def _lowest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each id the smallest one that links lead to."""
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        least = np.minimum(low[left], low[right])
        np.minimum.at(low, left, least)
        np.minimum.at(low, right, least)
    return low


def _may_reach(threshold: float, tolerance: float):
    needed = least_matches(threshold, tolerance)

    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), bool)
        out[_reaching(_signatures(a), _signatures(b), needed)] = True
        return pa.array(out)

    return check


def _similarity(n: int):
    @F.arrow_udf("double")
    def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(a), 200):
            out += map(_jaccard, _shingle_sets(a[k:k + 200], n), _shingle_sets(b[k:k + 200], n))
        return pa.array(out, pa.float64())

    return jaccard


def _runs(batches, key: str):
    """Tables of neighbouring rows with the same key."""
    held = []
    for batch in batches:
        keys = batch[key].to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else [0]
        for begin, end in zip(edges, edges[1:]):
            if held and held[-1][key][0].as_py() != keys[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _link_blocks(n: int, threshold: float, tolerance: float):
    """Map task over rows sorted by ``task`` and ``side``: the links of one block, or those between two.

    Texts with the same ``apart`` are not compared, and texts that share several bands in the first of them only.
    Each linked text gets the number of documents it is linked to, and the smallest id that the links lead to.
    """
    needed = least_matches(threshold, tolerance)

    def links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        signature, ids = _signatures(rows["signature"]), rows["id"].to_numpy()
        group, side, place = (rows[c].to_numpy() for c in ("apart", "side", "place"))
        ends = len(ids) if side[0] < 0 else int(np.searchsorted(side, side[0], "right"))  # of the texts on the left
        begins = 0 if side[0] < 0 else ends
        near = np.zeros((ends, len(ids) - begins), bool)
        for i in range(ends):
            first = max(i + 1, begins)
            others = first + np.flatnonzero(group[first:] != group[i])
            others = others[_reaching(np.broadcast_to(signature[i], (len(others), _VALUES)), signature[others], needed)]
            if place[i]:
                bands = (signature[others] == signature[i]).reshape(-1, BANDS, ROWS).all(2)
                others = others[~bands[:, :place[i]].any(1)]
            near[i, others - begins] = True
        left, right = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(left):
            return left, right
        used = np.union1d(left, right + begins)
        sets = _shingle_sets(rows["text"].take(pa.array(used)), n)
        size = np.array([len(x) for x in sets], np.float64)
        x, y = np.searchsorted(used, left), np.searchsorted(used, right + begins)
        both = _in_common(sets, x, y)
        both /= np.maximum(1, size[x][:, None] + size[y] - both)
        row, column = np.nonzero(near[np.ix_(left, right)] & (both >= threshold))
        left, right = left[row], right[column] + begins
        if len(np.unique(ids)) < len(ids):  # repeated rows of an id
            pairs = np.sort(np.stack([ids[left], ids[right]]), 0)
            once = np.unique(pairs, axis=1, return_index=True)[1]
            left, right = left[once], right[once]
        return left, right

    def run(batches):
        for rows in _runs(batches, "task"):
            left, right = links(rows)
            if len(left):
                ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
                count = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
                own = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own], pa.int64()), pa.array(_lowest_reachable(ids, left, right)[own], pa.int64()),
                     pa.array(count[own].astype(np.int64))], ["a", "b", "links"])

    return run


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                           n: int = 5, tolerance: float = 1e-6) -> DataFrame:
    """One row for each document: ``id``, ``class_id`` (the smallest id reachable by links), ``n_links``, ``kept``.

    Two texts are linked if the Jaccard similarity of their sets of n-word runs is at least ``threshold``; a text of
    fewer words is one run. ``n_links`` counts all other documents that a document's text is linked or equal to. A text
    that is null or has no words has no links. A row without id is its own class, with a null ``class_id``. Rows with the same id are one node.
    """
    spark = docs.sparkSession
    store = lambda df, what: materialize(df, new_work_dir(spark, f"near-{what}"))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("one"),
                       F.xxhash64(text_col, F.lit(1)).alias("two"), F.col(text_col).alias("text"))
    signed = store(rows.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(_sign(n), _SIGNED), "signatures")
    equal = store(signed.groupBy("one", "two").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "texts")
    nodes = signed.join(equal.select(F.col("node").alias("id"), "one", "two"), ["id", "one", "two"], "left_semi")
    bands = nodes.select("id", F.posexplode("bands").alias("place", "band"))
    buckets = bands.groupBy("band").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1")
    met = store(bands.join(buckets, "band").select("band", "place", "id", "centre"), "buckets")
    inside = met.select("id").distinct()
    signatures = store(nodes.select("id", "signature").join(inside, "id", "left_semi"), "pair-signatures")
    texts = store(rows.select("id", "text", "one", "two").join(
        equal.select(F.col("node").alias("id"), "one", "two", "copies").join(inside, "id", "left_semi"), ["id", "one", "two"])
        .select("id", "text", "copies", F.octet_length("text").alias("bytes")), "pair-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        for what, value, keep in ((signatures, "signature", _may_reach(threshold, tolerance)("value_a", "value_b")),
                                  (texts, "text", _similarity(n)("value_a", "value_b") >= threshold)):
            first, second = (what.select(F.col("id").alias(s), F.col(value).alias(f"value_{s}")) for s in ("a", "b"))
            pairs = pairs.join(first, "a").join(second, "b").where(keep).select("a", "b")
        return pairs

    stars = store(linked(met.where("centre < id").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()), "stars")
    groups = store(connected_components(stars), "groups")
    placed = met.join(groups, "id", "left").select("band", "place", "id", F.coalesce("component", "id").alias("class"))
    mixed = placed.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x < y").select("band")
    between = placed.join(mixed, "band", "left_semi").select("band", "place", "id", F.col("class").alias("apart"))
    within = groups.select(F.xxhash64("component", F.lit("class")).alias("band"), F.lit(0).alias("place"), "id", F.col("id").alias("apart"))
    open_ = store(between.union(within), "open")
    most = F.greatest(F.count(F.lit(1)) / _BLOCK_ROWS, F.sum("bytes") / _BLOCK_BYTES, F.lit(1))
    blocks = open_.join(texts.select("id", "bytes"), "id").groupBy("band").agg(F.ceil(most).alias("blocks"))
    own = open_.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    each = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    tasks = each.join(signatures, "id").join(texts, "id").select(
        F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "place", "id", "apart",
        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"), "signature", "text", "copies")
    links = store(tasks.repartition("task").sortWithinPartitions("task", "side").mapInArrow(
        _link_blocks(n, threshold, tolerance), "a bigint, b bigint, links bigint"), "links")
    classes = connected_components(stars.union(links.select("a", "b")))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = (equal.join(counts, "node", "left").join(classes.withColumnRenamed("id", "node"), "node", "left")
             .select("one", "two", F.coalesce("component", "node").alias("_class"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links")))
    out = rows.select("id", "one", "two").join(found, ["one", "two"], "left")
    class_id = F.when(F.col("id").isNotNull(), F.coalesce("_class", "id"))
    return out.select("id", class_id.alias("class_id"), F.when(F.col("id").isNull(), 0).otherwise(
        F.coalesce("_links", F.lit(0))).cast("bigint").alias("n_links"), (F.col("id").isNull() | (class_id == F.col("id"))).alias("kept"))
