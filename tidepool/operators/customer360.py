"""Subscriber analytics: churn scoring, risk flags, offers, usage and billing views.

Every function takes the subscribers (or monthly usage) table and computes its
view for all subscribers at once with built-in column expressions. Thresholds
are parameters with the established defaults; the reference date ``as_of`` is
always an argument so that results do not depend on the wall clock.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import exact_mean, split_list
from tidepool.operators.governance import sized_broadcast
from tidepool.operators.ranking import global_position

DEFAULT_AS_OF = dt.date(2024, 7, 31)

# Retention playbook per churn band: the action and its three steps, in order.
PLAYBOOK = {
    "High": ("Immediate Action Required",
             ["Schedule immediate call with customer", "Review account for service issues",
              "Consider retention offers or discounts"]),
    "Medium": ("Monitor Closely",
               ["Proactive outreach recommended", "Review recent support tickets",
                "Consider service upgrades or promotions"]),
    "Low": ("Low Risk - Maintain Relationship",
            ["Continue excellent service", "Explore upsell opportunities", "Regular satisfaction surveys"]),
}


def _as_of(as_of: dt.date | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("date")


def churn_score_col(as_of: dt.date | None = None) -> Column:
    """Additive churn points; within a factor the first matching threshold wins."""
    tenure, sat = F.col("tenure_months"), F.col("satisfaction_score")
    tickets, overdue = F.col("support_tickets_6m"), F.col("overdue_amount")
    days = F.datediff(_as_of(as_of), F.col("last_payment_date"))
    points = [
        F.when(tenure < 6, 30).when(tenure < 12, 20).when(tenure < 24, 10).otherwise(0),
        F.when(sat < 2, 40).when(sat < 3, 25).when(sat < 4, 10).otherwise(0),
        F.when(tickets > 3, 25).when(tickets > 1, 15).otherwise(0),
        F.when(overdue > 0, 30).otherwise(0),
        F.when(days > 45, 20).otherwise(0),
    ]
    return reduce(lambda a, b: a + b, points).cast("int")


def churn_band(score: Column) -> Column:
    return F.when(score >= 60, "High").when(score >= 30, "Medium").otherwise("Low")


def with_churn(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Add ``churn_score`` and ``churn_risk`` to every subscriber row."""
    return (subscribers.withColumn("churn_score", churn_score_col(as_of))
            .withColumn("churn_risk", churn_band(F.col("churn_score"))))


def churn_risk(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    return with_churn(subscribers, as_of).select("customer_id", "churn_score", "churn_risk")


def risk_factors_col() -> Column:
    """Codes of the risk tests that hold, in a fixed order; a null input fails its test."""
    flags = [
        F.when(F.col("tenure_months") < 12, F.lit("new_customer")),
        F.when(F.col("satisfaction_score") < 3, F.lit("low_satisfaction")),
        F.when(F.col("support_tickets_6m") > 2, F.lit("high_support_activity")),
        F.when(F.col("overdue_amount") > 0, F.lit("overdue_payment")),
        F.when(F.col("nps_score") < 0, F.lit("negative_nps")),
    ]
    return F.array_compact(F.array(*flags))


def risk_factors(subscribers: DataFrame) -> DataFrame:
    return subscribers.select("customer_id", risk_factors_col().alias("risk_factors")).withColumn(
        "factor_count", F.size("risk_factors").cast("int"))


def retention_actions(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The playbook action and steps for each subscriber's churn band."""
    band = F.col("churn_risk")
    action = reduce(lambda acc, kv: acc.when(band == kv[0], F.lit(kv[1][0])),
                    list(PLAYBOOK.items())[1:],
                    F.when(band == "High", F.lit(PLAYBOOK["High"][0])))
    steps = reduce(lambda acc, kv: acc.when(band == kv[0], F.array(*[F.lit(s) for s in kv[1][1]])),
                   list(PLAYBOOK.items())[1:],
                   F.when(band == "High", F.array(*[F.lit(s) for s in PLAYBOOK["High"][1]])))
    return with_churn(subscribers, as_of).select("customer_id", "churn_risk", action.alias("action"),
                                                 steps.alias("steps"))


def owned_products_col() -> Column:
    return split_list(F.col("products_owned"))


def recommendations_col(owned: Column | None = None, limit: int = 3) -> Column:
    """First ``limit`` eligible offers in priority order."""
    owned = owned if owned is not None else owned_products_col()

    def has(p: str) -> Column:
        return F.array_contains(owned, p)

    offers = [
        F.when((F.col("data_gb_30d") > 15) & ~has("Unlimited Data"), F.lit("Unlimited Data Plan")),
        F.when(~has("International Roaming"), F.lit("International Package")),
        F.lit("Device Upgrade"),
        F.when(~has("Internet"), F.lit("Home Internet")),
        F.when(has("Internet") & ~has("TV Service"), F.lit("TV Bundle")),
        F.when(F.col("plan_type").isin("Premium", "Enterprise") & ~has("Home Security"),
               F.lit("Home Security System")),
    ]
    return F.slice(F.array_compact(F.array(*offers)), 1, limit)


def product_recommendations(subscribers: DataFrame) -> DataFrame:
    return subscribers.select("customer_id", recommendations_col().alias("recommended"))


def customer_profile(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    owned = owned_products_col()
    return with_churn(subscribers, as_of).select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "phone", "plan_type", "account_status", "tenure_months", "satisfaction_score",
        "nps_score", "voice_minutes_30d", "data_gb_30d", "sms_count_30d", "churn_risk",
        owned.alias("owned_products"),
        recommendations_col(owned).alias("recommended_products"),
    )


def risk_summary(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    band = churn_band(churn_score_col(as_of))
    agg = subscribers.agg(
        F.count_if(band == "High").alias("high"),
        F.count_if(band == "Medium").alias("medium"),
        F.count_if(band == "Low").alias("low"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.withColumn("high_risk_percent",
                          F.try_divide(F.col("high") * F.lit(100.0), F.nullif(F.col("total"), F.lit(0))))


def high_risk_worklist(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    high = subscribers.where(churn_band(churn_score_col(as_of)) == "High").select(
        "customer_id", "first_name", "last_name", "plan_type", "monthly_revenue",
        "satisfaction_score", "support_tickets_6m", "overdue_amount")
    ranked = global_position(high, [F.col("monthly_revenue").desc_nulls_last(), F.col("customer_id").asc()])
    return ranked.select("position", *high.columns).orderBy("position")


def customer_journey(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    events = subscribers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("Last Payment").alias("event"), F.col("last_payment_date").alias("event_date")),
        F.struct(F.lit("Last Support Contact").alias("event"), F.col("last_support_date").alias("event_date")),
    )).alias("e")).select("customer_id", "e.event", "e.event_date")
    return events.where(F.col("event_date").isNotNull()).withColumn(
        "days_ago", F.datediff(_as_of(as_of), F.col("event_date")))


RISK_VARIABLES = ["risk_score", "satisfaction_score", "support_tickets_6m", "tenure_months", "overdue_amount"]


def risk_corr_matrix(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Sample Pearson correlation of every ordered pair, over rows where both are present.

    One aggregation pass computes all pairs; a constant variable or fewer than
    two rows gives null instead of an error.
    """
    band = churn_band(churn_score_col(as_of))
    risk_score = F.when(band == "Low", 1).when(band == "Medium", 2).when(band == "High", 3)
    data = subscribers.select(risk_score.cast("double").alias("risk_score"),
                              *[F.col(c).cast("double").alias(c) for c in RISK_VARIABLES[1:]])
    aggs = []
    names = RISK_VARIABLES
    for i, a in enumerate(names):
        for b in names[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            cov = F.covar_samp(x, y)
            corr = F.try_divide(cov, F.stddev_samp(x) * F.stddev_samp(y))
            if a == b:
                corr = F.when(F.var_samp(x) > 0, F.lit(1.0))
            else:
                corr = F.when((F.stddev_samp(x) > 0) & (F.stddev_samp(y) > 0), corr)
            aggs.append(corr.alias(f"{a}__{b}"))
    wide = data.agg(*aggs)
    pairs = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            src = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(src).alias("corr")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.var_a", "p.var_b", "p.corr")


def box_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact quartiles (linear interpolation), 1.5 IQR whiskers and outliers per group.

    Works on the value frequency table per group, so a large group is reduced
    by partial aggregation before anything is sorted; only distinct values per
    group pass through the window.
    """
    freq = (df.where(F.col(value).isNotNull())
            .groupBy(group, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("f")))
    w = Window.partitionBy(group).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    freq = (freq.withColumn("cum_end", F.sum("f").over(w))
            .withColumn("n", F.sum("f").over(Window.partitionBy(group))))
    aggs = [F.first("n").alias("n")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("n") - 1) * F.lit(p)
        k_lo, k_hi = F.floor(pos), F.ceil(pos)
        aggs += [F.min(F.when(F.col("cum_end") > k_lo, F.col("v"))).alias(f"{name}_lo"),
                 F.min(F.when(F.col("cum_end") > k_hi, F.col("v"))).alias(f"{name}_hi"),
                 F.first(pos - k_lo).alias(f"{name}_frac")]
    stats = freq.groupBy(group).agg(*aggs)
    for name in ("q1", "median", "q3"):
        stats = stats.withColumn(name, F.col(f"{name}_lo") + F.col(f"{name}_frac") *
                                 (F.col(f"{name}_hi") - F.col(f"{name}_lo")))
    stats = stats.select(group, "n", "q1", "median", "q3").withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    fenced = freq.select(group, "v", "f").join(stats, group).groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((F.col("v") < lo_fence) | (F.col("v") > hi_fence), F.col("f"))),
                   F.lit(0)).cast("bigint").alias("outliers"),
    )
    return fenced.select(group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                         "lower_whisker", "upper_whisker", "outliers")


def satisfaction_box_by_risk(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    return box_summary(with_churn(subscribers, as_of), "churn_risk", "satisfaction_score")


def overview_kpis(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    band = churn_band(churn_score_col(as_of))
    return subscribers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("account_status") == "Active").alias("active_customers"),
        F.count_if(band == "High").alias("high_risk_customers"),
        exact_mean(F.sum("monthly_revenue"), F.count("monthly_revenue")).alias("avg_monthly_revenue"),
    )


def revenue_by_plan(subscribers: DataFrame) -> DataFrame:
    per_plan = subscribers.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monthly_revenue").alias("_total"),
        F.count("monthly_revenue").alias("_n"),
    )
    grand = subscribers.select(F.sum("monthly_revenue")).scalar()
    return per_plan.select(
        "plan_type", "customers",
        F.bround(exact_mean(F.col("_total"), F.col("_n")), 2).alias("mean_revenue"),
        F.bround(F.col("_total").cast("double"), 2).alias("total_revenue"),
        F.bround(F.try_divide(F.col("_total").cast("double") * 100.0, grand.cast("double")), 2)
         .alias("revenue_share_percent"),
    )


def usage_by_plan(subscribers: DataFrame) -> DataFrame:
    cols = {"mean_voice_minutes": "voice_minutes_30d", "mean_data_gb": "data_gb_30d", "mean_sms": "sms_count_30d"}
    agg = subscribers.rollup("plan_type").agg(
        F.grouping("plan_type").alias("_g"),
        *[F.bround(exact_mean(F.sum(c), F.count(c)), 2).alias(n) for n, c in cols.items()])
    return agg.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("plan_type")).alias("plan_type"),
                      *cols.keys())


def usage_vs_plan(subscribers: DataFrame) -> DataFrame:
    """Usage beside the plan mean; the per-plan frame is broadcast after a row-count check.

    A plan holding a large share of subscribers would make a shuffled join on
    plan type lopsided; the broadcast keeps the join map-side.
    """
    means = subscribers.groupBy(F.col("plan_type").alias("_plan")).agg(
        exact_mean(F.sum("voice_minutes_30d"), F.count("voice_minutes_30d")).alias("plan_voice_mean"),
        exact_mean(F.sum("data_gb_30d"), F.count("data_gb_30d")).alias("plan_data_mean"),
        exact_mean(F.sum("sms_count_30d"), F.count("sms_count_30d")).alias("plan_sms_mean"),
    )
    joined = subscribers.select("customer_id", "plan_type", "voice_minutes_30d", "data_gb_30d",
                                "sms_count_30d").join(sized_broadcast(means), F.col("plan_type").eqNullSafe(F.col("_plan"))) \
        .drop("_plan")
    data, voice = F.col("data_gb_30d").cast("double"), F.col("voice_minutes_30d").cast("double")
    return joined.select(
        "customer_id", "plan_type", "voice_minutes_30d", "data_gb_30d", "sms_count_30d",
        "plan_voice_mean", "plan_data_mean", "plan_sms_mean",
        (data > F.lit(1.5) * F.col("plan_data_mean")).alias("heavy_data"),
        (data < F.lit(0.5) * F.col("plan_data_mean")).alias("light_data"),
        (voice > F.lit(1.3) * F.col("plan_voice_mean")).alias("heavy_voice"),
        (F.col("sms_count_30d") > 100).alias("heavy_sms"),
    )


USAGE_FIELDS = ["month", "voice_minutes", "data_gb", "sms_count", "revenue"]


def usage_trend(usage: DataFrame) -> DataFrame:
    """Month-ordered series per subscriber; exact repeated rows count once.

    ``collect_set`` both removes exact repeats and aggregates partially on the
    map side, so there is one shuffle on the customer id.
    """
    series = F.sort_array(F.collect_set(F.struct(*[F.col(c) for c in USAGE_FIELDS])))
    return usage.groupBy("customer_id").agg(series.alias("series")).select(
        "customer_id", F.size("series").cast("int").alias("points"), "series")


def revenue_history(usage: DataFrame) -> DataFrame:
    distinct_rows = usage.select("customer_id", *USAGE_FIELDS).distinct()
    agg = distinct_rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("revenue").alias("total_revenue"))
    return agg.withColumn("mean_revenue", F.col("total_revenue") / F.col("months"))


def billing_status(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    return subscribers.select(
        "customer_id", "last_payment_date",
        F.datediff(_as_of(as_of), F.col("last_payment_date")).alias("days_since_payment"),
        "payment_method", "overdue_amount",
        F.coalesce(F.col("overdue_amount") > 0, F.lit(False)).alias("overdue"),
    )


def billing_kpis(subscribers: DataFrame) -> DataFrame:
    return subscribers.agg(
        F.sum("monthly_revenue").cast("decimal(18,2)").alias("total_revenue"),
        exact_mean(F.sum("monthly_revenue"), F.count("monthly_revenue")).alias("avg_revenue"),
        F.count_if(F.col("overdue_amount") > 0).alias("overdue_customers"),
        F.sum("overdue_amount").cast("decimal(18,2)").alias("total_overdue"),
    )


def subscriber_search(subscribers: DataFrame, pattern: str) -> DataFrame:
    """Subscribers whose id or names match a regex anywhere, ignoring case (Unicode aware)."""
    rx = "(?iu)" + pattern
    hit = reduce(lambda a, b: a | b,
                 [F.coalesce(F.col(c).rlike(rx), F.lit(False)) for c in ("customer_id", "first_name", "last_name")])
    return subscribers.where(hit).select("customer_id", "first_name", "last_name", "plan_type")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency table per column, largest first, ties by value."""
    parts = [df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
             .agg(F.count(F.lit(1)).alias("subscribers")).withColumn("column_name", F.lit(c))
             for c in columns]
    counts = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("column_name").orderBy(F.col("subscribers").desc(), F.col("value").asc())
    return counts.select("column_name", "value", "subscribers", F.row_number().over(w).cast("int").alias("rank"))


def subscriber_value_counts(subscribers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    return value_counts(with_churn(subscribers, as_of), ["plan_type", "payment_method", "churn_risk"])


def histograms(df: DataFrame, spec: dict[str, tuple[int, Column | None]]) -> DataFrame:
    """Equal-width histograms: per column, ``bins`` bins over [min, max], empty bins included.

    ``spec`` maps a column to (bins, optional row filter). One pass finds the
    bounds, a second counts bins over the unpivoted values.
    """
    long = reduce(DataFrame.unionByName, [
        df.where(F.col(c).isNotNull() & (cond if cond is not None else F.lit(True)))
          .select(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c, (_, cond) in spec.items()])
    bins_df = df.sparkSession.createDataFrame([(c, b) for c, (b, _) in spec.items()],
                                              "column_name string, bins int")
    # One row per histogram column: the bounds are broadcast, their size is fixed by ``spec``.
    bounds = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi")) \
        .join(F.broadcast(bins_df), "column_name")
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1
    binned = long.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.col("bins"))).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column_name", "lo", "hi", "bins",
                         F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.col("bins")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def subscriber_histograms(subscribers: DataFrame) -> DataFrame:
    return histograms(subscribers, {
        "satisfaction_score": (20, None),
        "data_gb_30d": (30, None),
        "voice_minutes_30d": (30, None),
        "monthly_revenue": (30, None),
        "overdue_amount": (20, F.col("overdue_amount") > 0),
    })
