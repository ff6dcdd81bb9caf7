"""Member queries and the member refresh job: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import campaigns as C
from promolens.operators import ingest as I
from promolens.operators import members as M
from promolens.operators.models import train_test_split
from promolens.session import run_dir
from promolens.sources.tables import Tables
from promolens.sources.writers import write_table


def clean_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardised member profiles, written as the cleaned member table."""
    out = out_dir or run_dir(spark, "clean_members")
    write_table(M.clean_members(Tables(spark, tables_dir).members), f"{out}/members_clean",
                mode="overwrite")
    return spark.read.parquet(f"{out}/members_clean")


def apply_profile_updates(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Member snapshot with the change feed applied in the order changes happened."""
    out = out_dir or run_dir(spark, "apply_profile_updates")
    t = Tables(spark, tables_dir)
    write_table(M.apply_profile_updates(t.members, t.profile_updates), f"{out}/members",
                mode="overwrite")
    return spark.read.parquet(f"{out}/members")


def member_tier_history(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Slowly changing history of each member's tier."""
    out = out_dir or run_dir(spark, "member_tier_history")
    t = Tables(spark, tables_dir)
    write_table(M.tier_history(t.members, t.profile_updates), f"{out}/tier_history",
                mode="overwrite")
    return spark.read.parquet(f"{out}/tier_history")


def member_data_refresh(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Whole member job: ingest the change feed, merge it, clean and write the members."""
    out = out_dir or run_dir(spark, "member_data_refresh")
    t = Tables(spark, tables_dir)
    clean_feed, quarantine = I.clean_profile_updates(t.profile_updates, t.members)
    write_table(quarantine, f"{out}/updates_quarantine", mode="overwrite")
    write_table(clean_feed, f"{out}/updates", mode="overwrite")
    merged = M.apply_profile_updates(t.members, spark.read.parquet(f"{out}/updates"))
    write_table(merged, f"{out}/members_merged", mode="overwrite")
    merged = spark.read.parquet(f"{out}/members_merged")
    cleaned = M.clean_members(merged).select(*M.CLEAN_COLUMNS, "last_change_at")
    write_table(cleaned, f"{out}/members_current", mode="overwrite")
    return spark.read.parquet(f"{out}/members_current")


def member_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member counts and income statistics per cleaned gender and age band."""
    return M.member_demographics(M.clean_members(Tables(spark, tables_dir).members))


def impute_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member incomes with gaps filled by the median of the same gender."""
    return M.impute_income(M.clean_members(Tables(spark, tables_dir).members))


def gender_tier_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned gender against loyalty tier with the elite share per row."""
    return M.gender_tier_crosstab(M.clean_members(Tables(spark, tables_dir).members)).select(
        "gender", "basic", "plus", "elite", "total", "share_elite")


def _purchases(t: Tables) -> DataFrame:
    return C.distinct_purchases(t.purchase_log)


def join_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join-month cohort and campaign week: the share of the cohort that bought."""
    t = Tables(spark, tables_dir)
    return M.cohort_activity(t.members, _purchases(t))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per member, scored 1 to 5 by rank."""
    return M.rfm_segments(_purchases(Tables(spark, tables_dir)))


def member_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: purchases, spend, refunds, first/last purchase, stores, top channel."""
    return M.member_spend_summary(_purchases(Tables(spark, tables_dir)))


def top_members_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five members with the highest net spend in each home-store region."""
    t = Tables(spark, tables_dir)
    return M.top_members_by_region(M.member_spend_summary(_purchases(t)), t.members, t.stores)


def lapsed_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who bought before but not in the 28 days before the cut-off."""
    t = Tables(spark, tables_dir)
    return M.lapsed_members(t.members, _purchases(t))


def split_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test assignment per member from a seeded hash of the member id."""
    return train_test_split(Tables(spark, tables_dir).members.select("member_id"),
                            "member_id", 80, 42)


# Reference SQL (DuckDB, raw tables as views) for the member spend summary.
MEMBER_SPEND_SUMMARY_SQL = """
WITH p AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn
        FROM purchase_log) WHERE rn = 1 AND member_id IS NOT NULL),
ch AS (SELECT member_id, channel, count(*) AS n FROM p GROUP BY ALL),
top AS (SELECT member_id, arg_min(channel, (-n, channel)) AS top_channel
        FROM ch GROUP BY member_id)
SELECT member_id,
       count(*) FILTER (WHERE amount > 0) AS n_purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS total_spend,
       count(*) FILTER (WHERE amount < 0) AS n_refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS refund_total,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0)
            + coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(29,2)) AS net_spend,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT store_id) AS n_stores, any_value(top.top_channel) AS top_channel
FROM p JOIN top USING (member_id) GROUP BY member_id
"""

# Reference SQL (DuckDB, raw tables as views) for the lapsed-member list.
LAPSED_MEMBERS_SQL = """
WITH p AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn
        FROM purchase_log) WHERE rn = 1 AND amount > 0
                             AND ts < TIMESTAMP '2025-04-28 00:00:00'),
b AS (SELECT member_id, max(ts) AS last_ts, count(*) AS n_purchases FROM p GROUP BY member_id)
SELECT m.member_id, b.last_ts, b.n_purchases,
       CAST(datediff('day', CAST(b.last_ts AS DATE), DATE '2025-04-28') AS INTEGER) AS days_since,
       m.tier, m.home_store_id
FROM members m JOIN b USING (member_id)
WHERE b.last_ts < TIMESTAMP '2025-03-31 00:00:00'
"""

CLEAN_MEMBERS_SQL = """
SELECT member_id, joined_on, birth AS birth_year, CAST(2025 - birth AS INTEGER) AS age, sex AS gender, income, home_store_id, tier,
       lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, joined_on > DATE '2025-04-27' AS future_join,
       sex IS NOT NULL AND birth IS NOT NULL AND income IS NOT NULL AS complete
FROM (SELECT *, nullif(birth_year, 1900) AS birth,
             CASE WHEN upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) IN ('F', 'M', 'O')
                  THEN upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) END AS sex FROM members)
"""

_CLEAN = "WITH c AS (" + CLEAN_MEMBERS_SQL + ")"

MEMBER_DEMOGRAPHICS_SQL = _CLEAN + """
SELECT gender, CASE WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
                    WHEN age < 65 THEN '55-64' WHEN age >= 65 THEN '65+' END AS age_band,
       count(*) AS members, count(income) AS with_income, avg(income) AS mean_income, median(income) AS median_income
FROM c GROUP BY ALL
"""

IMPUTE_INCOME_SQL = _CLEAN + """,
m AS (SELECT gender, median(income) AS middle FROM c WHERE NOT isnan(income) GROUP BY gender)
SELECT member_id, c.gender, CASE WHEN income IS NULL OR isnan(income) THEN middle ELSE income END AS income,
       (income IS NULL OR isnan(income)) AND middle IS NOT NULL AS imputed
FROM c LEFT JOIN m ON c.gender IS NOT DISTINCT FROM m.gender
"""

GENDER_TIER_CROSSTAB_SQL = _CLEAN + """
SELECT gender, count(*) FILTER (WHERE tier = 'basic') AS basic, count(*) FILTER (WHERE tier = 'plus') AS plus,
       count(*) FILTER (WHERE tier = 'elite') AS elite, basic + plus + elite AS total, elite::DOUBLE / nullif(total, 0) AS share_elite
FROM c GROUP BY gender
"""

SPLIT_MEMBERS_SQL = """
SELECT member_id, CASE WHEN CAST('0x' || left(md5('42:' || member_id), 8) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM members
"""

TOP_MEMBERS_BY_REGION_SQL = "WITH s AS (" + MEMBER_SPEND_SUMMARY_SQL + """)
SELECT region, CAST(rank AS INTEGER) AS rank, member_id, net_spend FROM (
  SELECT region, member_id, net_spend, row_number() OVER (PARTITION BY region ORDER BY net_spend DESC, member_id) AS rank
  FROM s JOIN members USING (member_id) LEFT JOIN stores ON store_id = home_store_id)
WHERE rank <= 5
"""

_BUYS = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn FROM purchase_log)
           WHERE rn = 1 AND amount > 0 AND member_id IS NOT NULL AND ts < TIMESTAMP '2025-04-28')"""

JOIN_COHORT_ACTIVITY_SQL = _BUYS + """,
m AS (SELECT member_id, CAST(date_trunc('month', joined_on) AS DATE) AS cohort FROM members),
n AS (SELECT cohort, count(*) AS cohort_size FROM m GROUP BY cohort)
SELECT cohort, CAST(date_trunc('week', ts) AS DATE) AS week, count(DISTINCT member_id) AS active,
       any_value(n.cohort_size) AS cohort_size, active::DOUBLE / any_value(n.cohort_size) AS active_share
FROM p JOIN m USING (member_id) JOIN n USING (cohort) WHERE ts >= TIMESTAMP '2025-03-03' GROUP BY 1, 2
"""

RFM_SEGMENTS_SQL = _BUYS + """,
f AS (SELECT member_id, CAST(datediff('day', CAST(max(ts) AS DATE), DATE '2025-04-28') AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(sum(amount) AS DECIMAL(28,2)) AS monetary FROM p GROUP BY member_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // (SELECT count(*) FROM f) AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // (SELECT count(*) FROM f) AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // (SELECT count(*) FROM f) AS INTEGER) AS m_score
FROM f
"""
