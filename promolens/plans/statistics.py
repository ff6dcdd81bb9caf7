"""Profiling and statistics queries: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators import campaigns as C
from promolens.operators import stats as S
from promolens.plans.campaign import COMPLETE_OFFERS_SQL, CUSTOMER_FEATURES_SQL, CampaignInputs, FEATURE_CUTOFF
from promolens.plans.purchases import DISTINCT_PURCHASES
from promolens.sources.tables import Tables

PROFILE_SCHEMA_COLUMNS = ["column", "n", "nulls", "distinct", "mean", "stddev", "min", "q1",
                          "median", "q3", "max"]
# Sampling fraction per purchase channel for the stratified sample.
SAMPLE_FRACTIONS = {"store": 0.01, "mobile_app": 0.02, "drive_thru": 0.05, "web": 0.1}
SAMPLE_SEED = 42


def _profile(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    t = Tables(spark, tables_dir)
    members = S.profile_columns(t.members, {"members.birth_year": "birth_year",
                                            "members.income": "income"}, exact)
    amounts = S.profile_columns(C.distinct_purchases(t.purchase_log),
                                {"purchase_log.amount": "amount"}, exact)
    return members.unionByName(amounts)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of member birth year and income and purchase amount."""
    return _profile(spark, tables_dir, exact=True)


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile with fixed-memory distinct counts and quartiles."""
    return _profile(spark, tables_dir, exact=False)


def member_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of income with purchase and response features, all pairs."""
    ci = CampaignInputs(spark, tables_dir)
    feats = C.customer_features(ci.t.members, ci.purchases, ci.outcomes, FEATURE_CUTOFF)
    joined = feats.join(ci.t.members.select("member_id", "income"), "member_id", "inner")
    cols = ["income", "n_purchases", "total_spend", "offers_sent", "offers_completed"]
    return S.correlation_matrix(joined.select(*[F.col(c).cast("double") for c in cols]), cols)


def chi_square_type_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence between offer type and completion."""
    return S.chi_square(CampaignInputs(spark, tables_dir).outcomes, "offer_type", "completed")


def welch_t_bogo_vs_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t for the difference in mean window spend, bogo against discount."""
    return S.welch_t(CampaignInputs(spark, tables_dir).outcomes, "spend", "offer_type",
                     "bogo", "discount")


def _positive_amounts(t: Tables) -> DataFrame:
    return C.distinct_purchases(t.purchase_log).where(F.col("amount") > 0)


def amount_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of positive purchase amounts, empty bins included."""
    return S.histogram(_positive_amounts(Tables(spark, tables_dir)), "amount", bins)


def amount_histogram_by_store(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of positive purchase amounts per store, between the store's own extremes."""
    amounts = _positive_amounts(Tables(spark, tables_dir)).where(F.col("store_id").isNotNull())
    return S.grouped_histogram(amounts, "amount", bins, "store_id")


def amount_box_stats_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of positive purchase amounts per channel."""
    return S.box_stats(_positive_amounts(Tables(spark, tables_dir)), "amount", "channel")


def approx_members_by_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying members per store and day."""
    p = C.distinct_purchases(Tables(spark, tables_dir).purchase_log).where(
        F.col("member_id").isNotNull() & F.col("store_id").isNotNull())
    return S.approx_distinct_by(p, ["store_id", F.to_date("ts").alias("day")],
                                "member_id", "members")


def approx_amount_quantiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase amounts per store."""
    p = _positive_amounts(Tables(spark, tables_dir)).where(F.col("store_id").isNotNull())
    return S.approx_quantiles_by(p, "store_id", "amount", [0.5, 0.9, 0.99],
                                 ["p50", "p90", "p99"])


def frequent_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members making at least one per cent of all purchases, found in one pass."""
    p = C.distinct_purchases(Tables(spark, tables_dir).purchase_log).where(
        F.col("member_id").isNotNull())
    return S.frequent_items(p, "member_id", 0.01)


def stratified_purchase_sample(spark: SparkSession, tables_dir: str,
                               seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded random sample of distinct purchases with a fixed fraction per channel."""
    p = C.distinct_purchases(Tables(spark, tables_dir).purchase_log)
    return S.stratified_sample(p, "channel", SAMPLE_FRACTIONS, "purchase_id", seed)


# Reference SQL (DuckDB, raw tables as views) for the statistics above.
AMOUNT_HISTOGRAM_BY_STORE_SQL = "WITH" + DISTINCT_PURCHASES + """,
a AS (SELECT store_id, CAST(amount * 100 AS BIGINT) AS v FROM p WHERE amount > 0 AND store_id IS NOT NULL),
e AS (SELECT store_id, min(v) AS lo, max(v) AS hi FROM a GROUP BY store_id),
f AS (SELECT store_id, CAST(CASE WHEN lo = hi THEN 1 ELSE least(((v - lo) * 10) // (hi - lo), 9) + 1 END AS INTEGER) AS bin, count(*) AS n
      FROM a JOIN e USING (store_id) GROUP BY ALL),
g AS (SELECT store_id, lo, hi, CAST(unnest(range(1, CASE WHEN lo = hi THEN 2 ELSE 11 END)) AS INTEGER) AS bin FROM e)
SELECT store_id, bin, CAST((lo * 10 + (hi - lo) * (bin - 1)) / 1000.0 AS DECIMAL(21,3)) AS lower,
       CAST((lo * 10 + (hi - lo) * bin) / 1000.0 AS DECIMAL(21,3)) AS upper, coalesce(n, 0) AS count
FROM g LEFT JOIN f USING (store_id, bin)
"""

AMOUNT_BOX_STATS_BY_CHANNEL_SQL = "WITH" + DISTINCT_PURCHASES + """,
a AS (SELECT channel, CAST(amount AS DOUBLE) AS v FROM p WHERE amount > 0),
q AS (SELECT channel, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3, q3 - q1 AS iqr FROM a GROUP BY channel)
SELECT channel, n, q1, median, q3, iqr, min(v) FILTER (WHERE v >= q1 - 1.5 * iqr) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * iqr) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * iqr OR v > q3 + 1.5 * iqr) AS outliers
FROM a JOIN q USING (channel) GROUP BY ALL
"""

PROFILE_COLUMNS_SQL = "WITH" + DISTINCT_PURCHASES + """,
v AS (SELECT 'members.birth_year' AS "column", CAST(birth_year AS DOUBLE) AS v FROM members
      UNION ALL SELECT 'members.income', income FROM members
      UNION ALL SELECT 'purchase_log.amount', CAST(amount AS DOUBLE) FROM p)
SELECT "column", count(v) AS n, count(*) - count(v) AS nulls, count(DISTINCT v) AS "distinct", avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM v GROUP BY "column"
"""

CHI_SQUARE_TYPE_COMPLETION_SQL = "WITH o AS (" + COMPLETE_OFFERS_SQL + """),
t AS (SELECT offer_type, count(*) AS r FROM o GROUP BY ALL), c AS (SELECT completed, count(*) AS k FROM o GROUP BY ALL),
x AS (SELECT r::DOUBLE * k / (SELECT count(*) FROM o) AS expected,
             (SELECT count(*) FROM o WHERE o.offer_type = t.offer_type AND o.completed = c.completed) AS observed FROM t, c)
SELECT n, statistic, CAST((types - 1) * (kinds - 1) AS INTEGER) AS dof, sqrt(statistic / nullif(n * (least(types, kinds) - 1), 0)) AS cramers_v
FROM (SELECT (SELECT count(*) FROM o) AS n, sum((observed - expected) ^ 2 / expected) AS statistic,
             (SELECT count(*) FROM t) AS types, (SELECT count(*) FROM c) AS kinds FROM x)
"""

MEMBER_FEATURE_CORRELATIONS_SQL = "WITH f AS (" + CUSTOMER_FEATURES_SQL + """),
x AS (SELECT income, n_purchases::DOUBLE AS n_purchases, total_spend::DOUBLE AS total_spend,
             offers_sent::DOUBLE AS offers_sent, offers_completed::DOUBLE AS offers_completed
      FROM f JOIN members USING (member_id)),
n AS (SELECT unnest(['income', 'n_purchases', 'total_spend', 'offers_sent', 'offers_completed']) AS name, unnest(range(5)) AS at),
l AS (SELECT row_number() OVER () AS i, [income, n_purchases, total_spend, offers_sent, offers_completed] AS v FROM x)
SELECT a.name AS col_a, b.name AS col_b, count(*) FILTER (WHERE v[a.at + 1] IS NOT NULL AND v[b.at + 1] IS NOT NULL) AS n,
       corr(v[a.at + 1], v[b.at + 1]) AS r
FROM n a JOIN n b ON a.at < b.at, l GROUP BY ALL
"""
