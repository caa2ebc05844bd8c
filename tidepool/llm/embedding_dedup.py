"""Exact near-duplicate links between embeddings by PCA-ordered tiles.

Unit vectors are turned so that their leading coordinates carry the most
variance, sorted by the first one and cut into tiles. Only tiles whose first
coordinates are close enough are compared. A comparison adds up the leading
coordinates first; Cauchy-Schwarz bounds what the remaining ones can add by the
product of their norms, and pairs that can't reach the threshold are dropped.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.operators.ranking import global_position
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize

_SAMPLE = 20_000  # vectors that the axes are fitted on; they change the speed, not the links
_STEP = 16  # coordinates added between two bounds
_PARTS, _PART_TILES = 12, 64  # parts of the stored tiles: at least so many, of about so many tiles
_PAIRS = "id bigint, links bigint, root bigint"


def _unit(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes by falling variance, from a bounded sample chosen by the ids' hash."""
    share = min(1.0, _SAMPLE / max(1, vectors.count()))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").toArrow()
    if not sample.num_rows:
        return np.eye(size)
    x = _unit(sample["vector"], size)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def _turn(axes: np.ndarray):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                y = _unit(batch["vector"], len(axes)) @ axes
                yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], pa.array(y[:, 0]),
                                                  pa.array([r.tobytes() for r in y], pa.binary())], ["id", "copies", "lead", "turned"])

    return run


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the rows of a and b (unit vectors) with a product of at least ``threshold``."""
    size, done = a.shape[1], 0
    total = np.zeros((len(a), len(b)))
    while done < size:
        step = slice(done, done + _STEP)
        total += a[:, step] @ b[:, step].T
        done += _STEP
        rest = np.sqrt((a[:, done:] ** 2).sum(1)), np.sqrt((b[:, done:] ** 2).sum(1))
        slack = threshold - 1e-12 if done < size else threshold
        i, j = np.nonzero(total + rest[0][:, None] * rest[1][None, :] >= slack)
        if not len(i) or done >= size:
            return i, j
        if len(i) < total.size // 50:  # few are left: finish them one by one
            sums = total[i, j] + np.einsum("kd,kd->k", a[i, done:], b[j, done:])
            return i[sums >= threshold], j[sums >= threshold]
    return np.nonzero(total >= threshold)


def _pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """One row with all vectors of a tile."""
    lead = table["lead"].to_numpy()
    packed = [b"".join(table["turned"].to_pylist()), table["id"].to_numpy().tobytes(), table["copies"].to_numpy().tobytes()]
    return pa.table({"tile": [key[0].as_py()], "least": [lead.min()], "most": [lead.max()],
                     **{c: pa.array([v], pa.binary()) for c, v in zip(("turned", "ids", "copies"), packed)}})


def _linked(a: dict, b: dict, size: int, threshold: float) -> pa.RecordBatch:
    """For one pair of tiles: how many vectors each one links to, and the smallest id that its links lead to."""
    x, y = (np.frombuffer(t["turned"], np.float64).reshape(-1, size) for t in (a, b))
    i, j = linked_pairs(x, y, threshold)
    ids, copies = (np.frombuffer(a[c], np.int64) for c in ("ids", "copies"))
    if a["tile"] == b["tile"]:
        i, j = i[i < j], j[i < j]
    else:
        ids, copies = (np.concatenate([own, np.frombuffer(b[c], np.int64)]) for c, own in (("ids", ids), ("copies", copies)))
        j = j + len(x)
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = ids.copy()
    while len(i):
        low = np.minimum(root[i], root[j])
        if (low == root[i]).all() and (low == root[j]).all():
            break
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
    used = np.flatnonzero(links)
    return pa.RecordBatch.from_pydict({"id": ids[used], "links": links[used].astype(np.int64), "root": root[used]})


def _compare(size: int, threshold: float):
    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                pair = batch.slice(k, 1).to_pylist()[0]
                yield _linked(pair["a"], pair["b"], size, threshold)

    return run


def _links_of_length(vectors: DataFrame, size: int, threshold: float, tile_rows: int) -> DataFrame:
    """Links of each vector of ``size`` components, and the smallest id that they lead to, once for each pair of tiles.

    Tiles are stored once, and tasks read the pairs of them from there: no vector is shuffled for a comparison.
    """
    spark = vectors.sparkSession
    turned = vectors.select("id", "copies", "vector").mapInArrow(
        _turn(_axes(vectors, size)), "id bigint, copies bigint, lead double, turned binary")
    tiled = global_position(turned, [F.col("lead"), F.col("id"), F.col("turned")]).withColumn(
        "tile", F.floor((F.col("position") - 1) / tile_rows)).drop("position")
    packed = tiled.groupBy("tile").applyInArrow(_pack, "tile bigint, least double, most double, turned binary, ids binary, copies binary")
    # A task holds the tiles of one part while it goes through those of another.
    parts = max(_PARTS, -(-vectors.count() // (tile_rows * _PART_TILES)))
    tiles = materialize(packed.repartition(parts, "tile"), new_work_dir(spark, "vector-tiles"))
    # Unit vectors with this cosine differ by at most ``reach`` in any coordinate.
    reach = (2 - 2 * threshold) ** 0.5 + 1e-9
    a, b = (tiles.select("tile", "least", "most", F.struct("tile", "turned", "ids", "copies").alias(c)).alias(f"_{c}") for c in "ab")
    pairs = a.hint("shuffle_replicate_nl").join(b, F.expr(f"_a.tile <= _b.tile AND _b.least <= _a.most + {reach!r}D")).select("a", "b")
    return materialize(pairs.mapInArrow(_compare(size, threshold), _PAIRS), new_work_dir(spark, "vector-links"))


def link_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      threshold: float = 0.95, tile_rows: int = 1024) -> DataFrame:
    """Add ``n_links`` (other vectors with a cosine of at least ``threshold``), ``component_id`` (the smallest id
    reachable by links) and ``kept`` (the id is its component's).

    Equal vectors are compared once and counted as often as they occur. Vectors of each length are compared with
    each other. A vector that is null, zero or holds a null or non-finite component links with nothing; so does one with
    a null id. Columns with the name of a new one are replaced.
    Vectors with the same id count as one node of a component.
    """
    spark = vectors.sparkSession
    rows = vectors.withColumns({"_id": F.col(id_col).cast("bigint"), "_vector": F.col(vector_col).cast("array<double>")})
    good = (F.col("_id").isNotNull() & F.exists("_vector", lambda x: x != 0)
            & F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("_vector", F.when(good, F.col("_vector")))
    distinct = materialize(rows.where("_vector IS NOT NULL").groupBy("_vector").agg(
        F.min("_id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumnRenamed("_vector", "vector"),
        new_work_dir(spark, "vectors"))
    lengths = sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect())
    links = reduce(DataFrame.union, [_links_of_length(distinct.where(F.size("vector") == n), n, threshold, tile_rows) for n in lengths],
                   spark.createDataFrame([], _PAIRS))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (distinct.select("vector", "id", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups, "id", "left")
             .select(F.col("vector").alias("_match"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                     F.coalesce("component", "id").alias("_component")))
    out = rows.join(found, F.col("_vector") == F.col("_match"), "left")
    return (out.withColumns({"n_links": F.coalesce("_links", F.lit(0)).cast("bigint"), "component_id": F.coalesce("_component", "_id")})
            .withColumn("kept", F.coalesce(F.col("_id") == F.col("component_id"), F.lit(False)))
            .drop("_id", "_vector", "_match", "_links", "_component"))
