"""Subscriber analytics jobs over a data folder, and their DuckDB statements.

Each job reads ``subscribers`` (or ``usage_months``) from the folder and
returns the view for every subscriber. ``build_customer_360`` is the nightly
build that writes all subscriber tables in one run.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import customer360 as c360
from tidepool.operators.segments import segment_rows
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize, read_table

AS_OF = c360.DEFAULT_AS_OF
SEARCH_PATTERN = "zoë"


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_months")


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.churn_risk(_subs(spark, data_dir), AS_OF)


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.risk_factors(_subs(spark, data_dir))


def retention_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.retention_actions(_subs(spark, data_dir), AS_OF)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.product_recommendations(_subs(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.customer_profile(_subs(spark, data_dir), AS_OF)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.risk_summary(_subs(spark, data_dir), AS_OF)


def high_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.high_risk_worklist(_subs(spark, data_dir), AS_OF)


def customer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.customer_journey(_subs(spark, data_dir), AS_OF)


def risk_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.risk_corr_matrix(_subs(spark, data_dir), AS_OF)


def satisfaction_box_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.satisfaction_box_by_risk(_subs(spark, data_dir), AS_OF)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.overview_kpis(_subs(spark, data_dir), AS_OF)


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.revenue_by_plan(_subs(spark, data_dir))


def usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.usage_by_plan(_subs(spark, data_dir))


def usage_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.usage_vs_plan(_subs(spark, data_dir))


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.usage_trend(_usage(spark, data_dir))


def revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.revenue_history(_usage(spark, data_dir))


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber in one of four segments of similar use of voice, data and text messages.

    Months that are stored twice count once.
    """
    means = read_table(spark, data_dir, "usage_months").distinct().groupBy("customer_id").agg(
        F.avg("voice_minutes").alias("mean_voice"), F.avg("data_gb").alias("mean_data"), F.avg("sms_count").alias("mean_sms"))
    return segment_rows(means, ["mean_voice", "mean_data", "mean_sms"], order_by="mean_data")


def usage_seasonally_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage per plan with the yearly swing taken out; revenue has none. Repeated rows count once."""
    usage = _usage(spark, data_dir).distinct().withColumn(
        "seasonal_factor", 1 + 0.1 * F.sin(2 * math.pi * F.substring("month", 6, 2).try_cast("int") / 12))
    rows = usage.join(_subs(spark, data_dir).select("customer_id", "plan_type"), "customer_id", "left")
    # One row per customer first, so that distinct customers are counted without a second pass.
    each = rows.groupBy("plan_type", "month", "seasonal_factor", "customer_id").agg(
        *[F.sum(c).alias(c) for c in ("voice_minutes", "data_gb", "sms_count", "revenue")])
    return each.groupBy("plan_type", "month", "seasonal_factor").agg(
        F.count(F.lit(1)).alias("subscribers"),
        *[(F.sum(c) / F.col("seasonal_factor")).alias(c) for c in ("voice_minutes", "data_gb", "sms_count")], F.sum("revenue").alias("revenue"))


USAGE_SEASONALLY_ADJUSTED_SQL = """
WITH usage AS (SELECT DISTINCT * FROM usage_months),
factors AS (SELECT *, 1 + 0.1 * sin(2 * pi() * CAST(substr(month, 6, 2) AS INT) / 12) AS f FROM usage)
SELECT s.plan_type, u.month, u.f AS seasonal_factor, count(DISTINCT u.customer_id) AS subscribers, sum(u.voice_minutes / f) AS voice_minutes,
       sum(u.data_gb / f) AS data_gb, sum(u.sms_count / f) AS sms_count, sum(u.revenue) AS revenue
FROM factors u LEFT JOIN subscribers s USING (customer_id) GROUP BY ALL
"""


def billing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.billing_status(_subs(spark, data_dir), AS_OF)


def billing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.billing_kpis(_subs(spark, data_dir))


def subscriber_search(spark: SparkSession, data_dir: str, pattern: str = SEARCH_PATTERN) -> DataFrame:
    return c360.subscriber_search(_subs(spark, data_dir), pattern)


def subscriber_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.subscriber_value_counts(_subs(spark, data_dir), AS_OF)


def subscriber_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return c360.subscriber_histograms(_subs(spark, data_dir))


def build_customer_360(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Nightly build: scored profiles, usage trend, risk summary and worklist tables.

    The scored subscriber table is written once and every other table is
    derived from the stored copy, so the scoring runs a single time.
    Returns the profile joined with revenue history, churn score and factor count.
    """
    out = out_dir or new_work_dir(spark, "customer_360")
    subs = _subs(spark, data_dir)
    scored = c360.with_churn(subs, as_of).withColumn("risk_factors", c360.risk_factors_col())
    scored = materialize(scored, f"{out}/scored_subscribers")
    profile = c360.customer_profile(scored, as_of).join(
        scored.select("customer_id", "churn_score", F.size("risk_factors").cast("int").alias("factor_count"),
                      "risk_factors"), "customer_id")
    profile = materialize(profile, f"{out}/profiles")
    c360.usage_trend(_usage(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/usage_trend")
    history = materialize(c360.revenue_history(_usage(spark, data_dir)), f"{out}/revenue_history")
    c360.risk_summary(scored, as_of).write.mode("overwrite").parquet(f"{out}/risk_summary")
    c360.high_risk_worklist(scored, as_of).write.mode("overwrite").parquet(f"{out}/worklist")
    return profile.join(history, "customer_id", "left").select(
        "customer_id", "full_name", "plan_type", "churn_score", "churn_risk", "factor_count",
        "owned_products", "recommended_products", "months", "total_revenue", "mean_revenue")


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw tables.

SCORED_SQL = """
WITH scored AS (
  SELECT *, (CASE WHEN tenure_months < 6 THEN 30 WHEN tenure_months < 12 THEN 20
                  WHEN tenure_months < 24 THEN 10 ELSE 0 END
           + CASE WHEN satisfaction_score < 2 THEN 40 WHEN satisfaction_score < 3 THEN 25
                  WHEN satisfaction_score < 4 THEN 10 ELSE 0 END
           + CASE WHEN support_tickets_6m > 3 THEN 25 WHEN support_tickets_6m > 1 THEN 15 ELSE 0 END
           + CASE WHEN overdue_amount > 0 THEN 30 ELSE 0 END
           + CASE WHEN date_diff('day', last_payment_date, DATE '2024-07-31') > 45 THEN 20 ELSE 0 END
           )::INTEGER AS churn_score
  FROM subscribers),
banded AS (
  SELECT *, CASE WHEN churn_score >= 60 THEN 'High' WHEN churn_score >= 30 THEN 'Medium' ELSE 'Low' END
            AS churn_risk,
         list_filter(list_transform(string_split(products_owned, ','), lambda x: trim(x)), lambda x: length(x) > 0)
            AS owned
  FROM scored),
offers AS (
  SELECT *, list_filter([
      CASE WHEN data_gb_30d > 15 AND NOT list_contains(owned, 'Unlimited Data') THEN 'Unlimited Data Plan' END,
      CASE WHEN NOT list_contains(owned, 'International Roaming') THEN 'International Package' END,
      'Device Upgrade',
      CASE WHEN NOT list_contains(owned, 'Internet') THEN 'Home Internet' END,
      CASE WHEN list_contains(owned, 'Internet') AND NOT list_contains(owned, 'TV Service') THEN 'TV Bundle' END,
      CASE WHEN plan_type IN ('Premium', 'Enterprise') AND NOT list_contains(owned, 'Home Security')
           THEN 'Home Security System' END], lambda x: x IS NOT NULL)[1:3] AS recommended,
    list_filter([
      CASE WHEN tenure_months < 12 THEN 'new_customer' END,
      CASE WHEN satisfaction_score < 3 THEN 'low_satisfaction' END,
      CASE WHEN support_tickets_6m > 2 THEN 'high_support_activity' END,
      CASE WHEN overdue_amount > 0 THEN 'overdue_payment' END,
      CASE WHEN nps_score < 0 THEN 'negative_nps' END], lambda x: x IS NOT NULL) AS factors
  FROM banded)
"""

CHURN_RISK_SQL = SCORED_SQL + "SELECT customer_id, churn_score, churn_risk FROM offers"

RISK_FACTORS_SQL = SCORED_SQL + \
    "SELECT customer_id, factors AS risk_factors, len(factors)::INTEGER AS factor_count FROM offers"

RETENTION_ACTIONS_SQL = SCORED_SQL + """
SELECT customer_id, churn_risk,
  CASE churn_risk WHEN 'High' THEN 'Immediate Action Required' WHEN 'Medium' THEN 'Monitor Closely'
       ELSE 'Low Risk - Maintain Relationship' END AS action,
  CASE churn_risk
    WHEN 'High' THEN ['Schedule immediate call with customer', 'Review account for service issues',
                      'Consider retention offers or discounts']
    WHEN 'Medium' THEN ['Proactive outreach recommended', 'Review recent support tickets',
                        'Consider service upgrades or promotions']
    ELSE ['Continue excellent service', 'Explore upsell opportunities', 'Regular satisfaction surveys'] END AS steps
FROM offers
"""

PRODUCT_RECOMMENDATIONS_SQL = SCORED_SQL + "SELECT customer_id, recommended FROM offers"

CUSTOMER_PROFILE_SQL = SCORED_SQL + """
SELECT customer_id, first_name || ' ' || last_name AS full_name, email, phone, plan_type, account_status,
       tenure_months, satisfaction_score, nps_score, voice_minutes_30d, data_gb_30d, sms_count_30d,
       churn_risk, owned AS owned_products, recommended AS recommended_products
FROM offers
"""

RISK_SUMMARY_SQL = SCORED_SQL + """
SELECT count(*) FILTER (WHERE churn_risk = 'High') AS high,
       count(*) FILTER (WHERE churn_risk = 'Medium') AS medium,
       count(*) FILTER (WHERE churn_risk = 'Low') AS low,
       count(*) AS total,
       count(*) FILTER (WHERE churn_risk = 'High') * 100.0 / NULLIF(count(*), 0) AS high_risk_percent
FROM offers
"""

HIGH_RISK_WORKLIST_SQL = SCORED_SQL + """
SELECT row_number() OVER (ORDER BY monthly_revenue DESC, customer_id) AS position,
       customer_id, first_name, last_name, plan_type, monthly_revenue, satisfaction_score,
       support_tickets_6m, overdue_amount
FROM offers WHERE churn_risk = 'High'
"""

CUSTOMER_JOURNEY_SQL = """
SELECT customer_id, 'Last Payment' AS event, last_payment_date AS event_date,
       date_diff('day', last_payment_date, DATE '2024-07-31') AS days_ago
FROM subscribers WHERE last_payment_date IS NOT NULL
UNION ALL
SELECT customer_id, 'Last Support Contact', last_support_date,
       date_diff('day', last_support_date, DATE '2024-07-31')
FROM subscribers WHERE last_support_date IS NOT NULL
"""


def _corr_sql() -> str:
    names = ["risk_score", "satisfaction_score", "support_tickets_6m", "tenure_months", "overdue_amount"]
    parts = []
    for a in names:
        for b in names:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            if a == b:
                expr = f"CASE WHEN var_samp({a}) FILTER (WHERE {both}) > 0 THEN 1.0 END"
            else:
                expr = (f"CASE WHEN stddev_samp({a}) FILTER (WHERE {both}) > 0 AND "
                        f"stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) FILTER (WHERE {both}) END")
            parts.append(f"SELECT '{a}' AS var_a, '{b}' AS var_b, {expr}::DOUBLE AS corr FROM v")
    return SCORED_SQL + """, v AS (
  SELECT CASE churn_risk WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END::DOUBLE AS risk_score,
         satisfaction_score::DOUBLE AS satisfaction_score, support_tickets_6m::DOUBLE AS support_tickets_6m,
         tenure_months::DOUBLE AS tenure_months, overdue_amount::DOUBLE AS overdue_amount FROM offers)
""" + "\nUNION ALL\n".join(parts)


RISK_CORR_MATRIX_SQL = _corr_sql()

SATISFACTION_BOX_BY_RISK_SQL = SCORED_SQL + """, v AS (
  SELECT churn_risk, satisfaction_score::DOUBLE AS s FROM offers WHERE satisfaction_score IS NOT NULL),
q AS (
  SELECT churn_risk, count(*) AS n, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS median,
         quantile_cont(s, 0.75) AS q3 FROM v GROUP BY churn_risk)
SELECT q.churn_risk, q.n, q.q1, q.median, q.q3,
       min(s) FILTER (WHERE s >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(s) FILTER (WHERE s <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE s < q1 - 1.5 * (q3 - q1) OR s > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (churn_risk)
GROUP BY q.churn_risk, q.n, q.q1, q.median, q.q3
"""

OVERVIEW_KPIS_SQL = SCORED_SQL + """
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE account_status = 'Active') AS active_customers,
       count(*) FILTER (WHERE churn_risk = 'High') AS high_risk_customers,
       sum(monthly_revenue)::DOUBLE / count(monthly_revenue) AS avg_monthly_revenue
FROM offers
"""

REVENUE_BY_PLAN_SQL = """
WITH p AS (SELECT plan_type, count(*) AS customers, sum(monthly_revenue) AS total,
                  count(monthly_revenue) AS n FROM subscribers GROUP BY plan_type)
SELECT plan_type, customers, round_even(total::DOUBLE / n, 2) AS mean_revenue,
       round_even(total::DOUBLE, 2) AS total_revenue,
       round_even(total::DOUBLE * 100 / (SELECT sum(total) FROM p)::DOUBLE, 2) AS revenue_share_percent
FROM p
"""

USAGE_BY_PLAN_SQL = """
SELECT plan_type, round_even(sum(voice_minutes_30d)::DOUBLE / count(voice_minutes_30d), 2) AS mean_voice_minutes,
       round_even(sum(data_gb_30d)::DOUBLE / count(data_gb_30d), 2) AS mean_data_gb,
       round_even(sum(sms_count_30d)::DOUBLE / count(sms_count_30d), 2) AS mean_sms
FROM subscribers GROUP BY plan_type
UNION ALL
SELECT 'ALL', round_even(sum(voice_minutes_30d)::DOUBLE / count(voice_minutes_30d), 2),
       round_even(sum(data_gb_30d)::DOUBLE / count(data_gb_30d), 2),
       round_even(sum(sms_count_30d)::DOUBLE / count(sms_count_30d), 2)
FROM subscribers
"""

USAGE_VS_PLAN_SQL = """
WITH m AS (SELECT plan_type, sum(voice_minutes_30d)::DOUBLE / count(voice_minutes_30d) AS plan_voice_mean,
                  sum(data_gb_30d)::DOUBLE / count(data_gb_30d) AS plan_data_mean,
                  sum(sms_count_30d)::DOUBLE / count(sms_count_30d) AS plan_sms_mean
           FROM subscribers GROUP BY plan_type)
SELECT s.customer_id, s.plan_type, s.voice_minutes_30d, s.data_gb_30d, s.sms_count_30d,
       plan_voice_mean, plan_data_mean, plan_sms_mean,
       s.data_gb_30d::DOUBLE > 1.5 * plan_data_mean AS heavy_data,
       s.data_gb_30d::DOUBLE < 0.5 * plan_data_mean AS light_data,
       s.voice_minutes_30d::DOUBLE > 1.3 * plan_voice_mean AS heavy_voice,
       s.sms_count_30d > 100 AS heavy_sms
FROM subscribers s JOIN m ON s.plan_type IS NOT DISTINCT FROM m.plan_type
"""

USAGE_TREND_SQL = """
SELECT customer_id, len(series)::INTEGER AS points, series FROM (
  SELECT customer_id, list_sort(list(DISTINCT {'month': month, 'voice_minutes': voice_minutes,
         'data_gb': data_gb, 'sms_count': sms_count, 'revenue': revenue})) AS series
  FROM usage_months GROUP BY customer_id)
"""

REVENUE_HISTORY_SQL = """
SELECT customer_id, count(*) AS months, sum(revenue) AS total_revenue, sum(revenue) / count(*) AS mean_revenue
FROM (SELECT DISTINCT customer_id, month, voice_minutes, data_gb, sms_count, revenue FROM usage_months)
GROUP BY customer_id
"""

BILLING_STATUS_SQL = """
SELECT customer_id, last_payment_date, date_diff('day', last_payment_date, DATE '2024-07-31')::INTEGER
       AS days_since_payment, payment_method, overdue_amount, coalesce(overdue_amount > 0, false) AS overdue
FROM subscribers
"""

BILLING_KPIS_SQL = """
SELECT sum(monthly_revenue)::DECIMAL(18,2) AS total_revenue,
       sum(monthly_revenue)::DOUBLE / count(monthly_revenue) AS avg_revenue,
       count(*) FILTER (WHERE overdue_amount > 0) AS overdue_customers,
       sum(overdue_amount)::DECIMAL(18,2) AS total_overdue
FROM subscribers
"""

SUBSCRIBER_SEARCH_SQL = """
SELECT customer_id, first_name, last_name, plan_type FROM subscribers
WHERE regexp_matches(customer_id, 'zoë', 'i') OR regexp_matches(first_name, 'zoë', 'i')
   OR regexp_matches(last_name, 'zoë', 'i')
"""

SUBSCRIBER_VALUE_COUNTS_SQL = SCORED_SQL + """, c AS (
  SELECT 'plan_type' AS column_name, plan_type AS value, count(*) AS subscribers FROM offers
    WHERE plan_type IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'payment_method', payment_method, count(*) FROM offers
    WHERE payment_method IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'churn_risk', churn_risk, count(*) FROM offers GROUP BY 2)
SELECT column_name, value, subscribers,
       row_number() OVER (PARTITION BY column_name ORDER BY subscribers DESC, value)::INTEGER AS rank
FROM c
"""


def _hist_sql() -> str:
    spec = [("satisfaction_score", 20, ""), ("data_gb_30d", 30, ""), ("voice_minutes_30d", 30, ""),
            ("monthly_revenue", 30, ""), ("overdue_amount", 20, " AND overdue_amount > 0")]
    longs = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM subscribers WHERE {c} IS NOT NULL{cond}"
        for c, _, cond in spec)
    bins = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {b} AS bins" for c, b, _ in spec)
    return f"""
WITH l AS ({longs}), nb AS ({bins}),
b AS (SELECT column_name, min(v) AS lo, max(v) AS hi, any_value(bins) AS bins
      FROM l JOIN nb USING (column_name) GROUP BY column_name),
c AS (SELECT column_name,
             CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / bins))::INTEGER + 1, bins) END AS bin,
             count(*) AS cnt
      FROM l JOIN b USING (column_name) GROUP BY ALL),
g AS (SELECT column_name, lo, hi, bins, unnest(range(1, bins + 1)) AS bin FROM b)
SELECT g.column_name, g.bin::INTEGER AS bin, lo + (g.bin - 1) * ((hi - lo) / bins) AS lower,
       lo + g.bin * ((hi - lo) / bins) AS upper, coalesce(cnt, 0) AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""


SUBSCRIBER_HISTOGRAMS_SQL = _hist_sql()

CUSTOMER_360_BUILD_SQL = SCORED_SQL + """, h AS (
  SELECT customer_id, count(*) AS months, sum(revenue) AS total_revenue, sum(revenue) / count(*) AS mean_revenue
  FROM (SELECT DISTINCT customer_id, month, voice_minutes, data_gb, sms_count, revenue FROM usage_months)
  GROUP BY customer_id)
SELECT o.customer_id, first_name || ' ' || last_name AS full_name, plan_type, churn_score, churn_risk,
       len(factors)::INTEGER AS factor_count, owned AS owned_products, recommended AS recommended_products,
       months, total_revenue, mean_revenue
FROM offers o LEFT JOIN h USING (customer_id)
"""
