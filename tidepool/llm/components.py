"""Connected components of a link table, without collecting links or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (columns ``a`` and ``b``, integers).

    In each round every node joins the first of its neighbours and itself: by id in even rounds, which folds stars
    at once, and in a random order in odd rounds, which halves long chains. Rounds end when no link is left between
    different groups. Links with a null end are left out.
    """
    spark, turn = links.sparkSession, 0
    store = lambda df, what: materialize(df, new_work_dir(spark, f"components-{what}"))
    links = store(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").distinct(), "links")
    groups = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("group", F.col("id"))
    while not links.isEmpty():
        order = lambda c: F.struct((F.lit(0) if turn % 2 == 0 else F.xxhash64(c, F.lit(turn))).cast("bigint").alias("o"), F.col(c).alias("to"))
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), order("b").alias("next")),
                                              F.struct(F.col("b").alias("node"), order("a").alias("next")))).alias("x")).select("x.*")
        steps = store(both.groupBy("node").agg(F.min("next").alias("next"))
                      .select("node", F.least("next", order("node"))["to"].alias("to")), "steps")
        groups = store(groups.join(steps, groups["group"] == steps["node"], "left")
                       .select("id", F.coalesce("to", "group").alias("group")), "groups")
        first, second = (steps.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b"))
        moved = links.join(first, "a").join(second, "b")
        links = store(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                      .where("a < b").distinct(), "links")
        turn += 1
    lowest = groups.groupBy("group").agg(F.min("id").alias("component"))
    return groups.join(lowest, "group").select("id", "component")
