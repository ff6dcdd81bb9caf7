"""Purchase and store queries: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import campaigns as C
from promolens.operators import members as M
from promolens.operators import revenue as R
from promolens.session import run_dir
from promolens.sources.tables import Tables
from promolens.sources.writers import write_table


def _purchases(t: Tables) -> DataFrame:
    return C.distinct_purchases(t.purchase_log)


def daily_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and day: purchases, gross spend, refunds and net spend."""
    return R.daily_store_revenue(_purchases(Tables(spark, tables_dir)))


def hourly_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net spend and purchases per store region and hour of the campaign span."""
    t = Tables(spark, tables_dir)
    return R.hourly_revenue_by_region(_purchases(t), t.stores)


def refund_rate_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: refunds against purchases by count and by amount."""
    t = Tables(spark, tables_dir)
    return R.refund_rate_by_store(_purchases(t), t.stores)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and channel: late purchase rows and the worst delay."""
    return R.late_arrivals(Tables(spark, tables_dir).purchase_log)


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: number, mean and median of hours between consecutive purchases."""
    return R.purchase_gaps(_purchases(Tables(spark, tables_dir)))


def region_revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net spend per region with its trailing seven-day average."""
    t = Tables(spark, tables_dir)
    return R.region_revenue_moving_average(_purchases(t), t.stores)


def store_weekly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores ranked within their region by net spend for every campaign week."""
    t = Tables(spark, tables_dir)
    return R.store_weekly_rank(_purchases(t), t.stores)


def purchases_with_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every purchase with the member's profile as it was at that time, written as a table."""
    out = out_dir or run_dir(spark, "purchases_with_profile")
    t = Tables(spark, tables_dir)
    versions = M.profile_versions(t.members, t.profile_updates)
    write_table(M.with_profile(_purchases(t), versions), f"{out}/purchases", mode="overwrite")
    return spark.read.parquet(f"{out}/purchases")


# Reference SQL (DuckDB, over the raw tables as views) stating what the
# revenue reports above return; the test suite compares the two.
DISTINCT_PURCHASES = """
p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn
        FROM purchase_log) WHERE rn = 1)"""

DAILY_STORE_REVENUE_SQL = "WITH" + DISTINCT_PURCHASES + """
SELECT store_id, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE amount > 0) AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS gross,
       count(*) FILTER (WHERE amount < 0) AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS refund_total,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0)
            + coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(29,2)) AS net
FROM p WHERE store_id IS NOT NULL GROUP BY ALL
"""

REFUND_RATE_BY_STORE_SQL = "WITH" + DISTINCT_PURCHASES + """,
s AS (SELECT store_id, count(*) FILTER (WHERE amount > 0) AS purchases,
             coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS gross,
             count(*) FILTER (WHERE amount < 0) AS refunds,
             coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS refund_amount
      FROM p WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT st.store_id, st.region, coalesce(s.purchases, 0) AS purchases,
       CAST(coalesce(s.gross, 0) AS DECIMAL(28,2)) AS gross,
       coalesce(s.refunds, 0) AS refunds,
       CAST(coalesce(s.refund_amount, 0) AS DECIMAL(28,2)) AS refund_amount,
       coalesce(s.refunds, 0)::DOUBLE / nullif(coalesce(s.purchases, 0), 0) AS refund_rate,
       coalesce(s.refund_amount, 0)::DOUBLE / nullif(coalesce(s.gross, 0), 0) AS refund_share
FROM stores st LEFT JOIN s USING (store_id)
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(logged_at AS DATE) AS day, channel, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 3600000000) AS late,
       (count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 3600000000))::DOUBLE
         / count(*) AS late_share,
       max((epoch_us(logged_at) - epoch_us(ts)) / 3600000000.0) AS max_delay_hours
FROM purchase_log GROUP BY ALL
"""

HOURLY_REVENUE_BY_REGION_SQL = "WITH" + DISTINCT_PURCHASES + """
SELECT st.region, date_trunc('hour', p.ts) AS hour,
       count(*) FILTER (WHERE p.amount > 0) AS purchases,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS net
FROM p LEFT JOIN stores st ON p.store_id = st.store_id
WHERE p.ts >= TIMESTAMP '2025-03-03' AND p.ts < TIMESTAMP '2025-04-28'
GROUP BY ALL
"""


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund with the purchase it reverses."""
    return R.match_refunds(_purchases(Tables(spark, tables_dir)))


def revenue_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's net revenue changed after it was first reported."""
    return R.revenue_as_reported(_purchases(Tables(spark, tables_dir)))


def unusual_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with far fewer or more purchases than a store usually makes, such as missing uploads."""
    t = Tables(spark, tables_dir)
    return R.unusual_store_days(_purchases(t), t.stores)


def similar_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each store, the five others whose members overlap most with its own."""
    return R.similar_stores(_purchases(Tables(spark, tables_dir)))


IN_SPAN = "ts >= TIMESTAMP '2025-03-03' AND ts < TIMESTAMP '2025-04-28'"

PURCHASE_GAPS_SQL = "WITH" + DISTINCT_PURCHASES + f""",
g AS (SELECT member_id, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY member_id ORDER BY ts, purchase_id)) AS gap
      FROM p WHERE member_id IS NOT NULL AND amount > 0 AND {IN_SPAN})
SELECT member_id, count(*) AS n_gaps, avg(gap) / 3.6e9 AS mean_gap_hours, median(gap::DOUBLE) / 3.6e9 AS median_gap_hours
FROM g WHERE gap IS NOT NULL GROUP BY member_id
"""

REGION_REVENUE_MOVING_AVERAGE_SQL = "WITH" + DISTINCT_PURCHASES + f""",
d AS (SELECT region, CAST(ts AS DATE) AS day, sum(amount) AS net FROM p LEFT JOIN stores USING (store_id) WHERE {IN_SPAN} GROUP BY ALL),
g AS (SELECT region, CAST(unnest(range(DATE '2025-03-03', DATE '2025-04-28', INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT DISTINCT region FROM d)),
f AS (SELECT g.region, g.day, CAST(coalesce(d.net, 0) AS DECIMAL(28,2)) AS net
      FROM g LEFT JOIN d ON g.region IS NOT DISTINCT FROM d.region AND g.day = d.day)
SELECT region, day, net, (SELECT avg(b.net::DOUBLE) FROM f b WHERE b.region IS NOT DISTINCT FROM f.region
                                                              AND b.day BETWEEN f.day - 6 AND f.day) AS avg_7d
FROM f
"""

STORE_WEEKLY_RANK_SQL = "WITH" + DISTINCT_PURCHASES + f""",
w AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week, store_id, region, CAST(sum(amount) AS DECIMAL(28,2)) AS net
      FROM p JOIN stores USING (store_id) WHERE {IN_SPAN} GROUP BY ALL)
SELECT week, store_id, region, net,
       CAST(1 + (SELECT count(*) FROM w b WHERE b.week = w.week AND b.region = w.region AND b.net > w.net) AS INTEGER) AS rank,
       net::DOUBLE / nullif((SELECT sum(b.net) FROM w b WHERE b.week = w.week AND b.region = w.region), 0)::DOUBLE AS share
FROM w
"""

REVENUE_AS_REPORTED_SQL = "WITH" + DISTINCT_PURCHASES + """
SELECT *, CAST(sum(change) OVER (PARTITION BY day ORDER BY reported_on) AS DECIMAL(28,2)) AS net FROM (
  SELECT CAST(ts AS DATE) AS day, CAST(logged_at AS DATE) AS reported_on, count(*) AS arrived,
         CAST(sum(amount) AS DECIMAL(28,2)) AS change FROM p GROUP BY ALL)
"""

UNUSUAL_STORE_DAYS_SQL = "WITH" + DISTINCT_PURCHASES + """,
d AS (SELECT store_id, CAST(day AS DATE) AS day FROM stores, unnest(range(DATE '2025-03-03', DATE '2025-04-28', INTERVAL 1 DAY)) t(day)
      WHERE opened_on <= day AND (closed_on IS NULL OR closed_on > day)),
n AS (SELECT d.store_id, d.day, count(p.purchase_id) AS purchases
      FROM d LEFT JOIN p ON p.store_id = d.store_id AND CAST(p.ts AS DATE) = d.day AND p.amount > 0 GROUP BY ALL),
q AS (SELECT store_id, quantile_cont(purchases::DOUBLE, 0.25) AS q1, quantile_cont(purchases::DOUBLE, 0.75) AS q3 FROM n GROUP BY store_id)
SELECT store_id, day, purchases, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM n JOIN q USING (store_id) WHERE purchases < q1 - 1.5 * (q3 - q1) OR purchases > q3 + 1.5 * (q3 - q1)
"""

SIMILAR_STORES_SQL = "WITH" + DISTINCT_PURCHASES + """,
v AS (SELECT DISTINCT member_id, store_id FROM p WHERE member_id IS NOT NULL AND store_id IS NOT NULL AND amount > 0),
n AS (SELECT store_id, count(*) AS n FROM v GROUP BY store_id),
s AS (SELECT a.store_id, b.store_id AS other_id, count(*) AS shared FROM v a JOIN v b USING (member_id)
      WHERE a.store_id <> b.store_id GROUP BY ALL),
r AS (SELECT s.*, shared::DOUBLE / (x.n + y.n - shared) AS similarity FROM s JOIN n x USING (store_id) JOIN n y ON y.store_id = other_id)
SELECT store_id, CAST(rank AS INTEGER) AS rank, other_id, shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY similarity DESC, other_id) AS rank FROM r)
WHERE rank <= 5
"""

PURCHASES_WITH_PROFILE_SQL = "WITH" + DISTINCT_PURCHASES + """,
u AS (SELECT DISTINCT ON (update_id) * FROM profile_updates WHERE op IN ('update', 'delete')),
c AS (SELECT p.purchase_id, arg_max(u.op, (u.updated_at, u.update_id)) AS last_op,
             arg_max(u.tier, (u.updated_at, u.update_id)) FILTER (op = 'update' AND u.tier IS NOT NULL) AS tier,
             arg_max(u.income, (u.updated_at, u.update_id)) FILTER (op = 'update' AND u.income IS NOT NULL) AS income,
             arg_max(u.home_store_id, (u.updated_at, u.update_id))
               FILTER (op = 'update' AND u.home_store_id IS NOT NULL) AS home_store_id
      FROM p JOIN u ON u.member_id = p.member_id AND u.updated_at <= p.ts GROUP BY ALL)
SELECT p.purchase_id, p.member_id, p.store_id, p.ts, p.amount,
       CASE WHEN c.last_op IS DISTINCT FROM 'delete' THEN coalesce(c.tier, m.tier) END AS tier,
       CASE WHEN c.last_op IS DISTINCT FROM 'delete' THEN coalesce(c.income, m.income) END AS income,
       CASE WHEN c.last_op IS DISTINCT FROM 'delete' THEN coalesce(c.home_store_id, m.home_store_id) END AS home_store_id
FROM p LEFT JOIN members m USING (member_id)
LEFT JOIN c ON c.purchase_id = p.purchase_id AND m.member_id IS NOT NULL"""
