"""Segments of similar rows by k-means over columns brought to one scale."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize


def segment_rows(rows: DataFrame, columns: list[str], order_by: str, k: int = 4, starts: int = 5, name: str = "segment") -> DataFrame:
    """Add each row's segment, 1 to ``k``, numbered by the segments' mean of ``order_by``.

    Columns are divided by their standard deviation, so that each counts alike; one without any spread stays as it is.
    The best of several k-means runs from different starts is kept. A row with a null or non-finite value in
    ``columns`` has no segment and counts nowhere. With fewer than ``k`` different rows there are fewer segments.
    """
    finite = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in columns])
    spread = rows.where(finite).agg(*[F.stddev(c).alias(c) for c in columns]).first()
    scaled = F.array(*[F.col(c).cast("double") / F.lit(float(spread[c] or 1)) for c in columns])
    placed = materialize(rows.withColumn("_place", F.when(finite, scaled)), new_work_dir(rows.sparkSession, "segments"))
    points = placed.where("_place IS NOT NULL").withColumn("_point", array_to_vector("_place"))
    if points.isEmpty():
        return rows.withColumn(name, F.lit(None).cast("int"))
    points.persist()
    places = [r[0] for r in points.select("_place").distinct().limit(k + 1).collect()]
    if len(places) <= k:  # each place is a segment of its own
        found = points.withColumn("_cluster", F.coalesce(*[F.when(F.col("_place") == F.array(*map(F.lit, p)), F.lit(n)) for n, p in enumerate(places)]))
    else:
        runs = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, featuresCol="_point", predictionCol="_cluster").fit(points) for seed in range(starts)]
        found = min(runs, key=lambda m: m.summary.trainingCost).transform(points)
    means = sorted((r["mean"], r["_cluster"]) for r in found.groupBy("_cluster").agg(F.avg(order_by).alias("mean")).collect())
    points.unpersist()
    number = F.create_map(*[F.lit(x) for n, (_, cluster) in enumerate(means, 1) for x in (cluster, n)])
    return found.withColumn(name, number[F.col("_cluster")]).select(*rows.columns, name).unionByName(
        placed.where("_place IS NULL").select(*rows.columns, F.lit(None).cast("int").alias(name)))
