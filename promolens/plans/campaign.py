"""Campaign queries over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each function reads the raw tables it needs, removes repeated deliveries,
and composes the operators of :mod:`promolens.operators.campaigns`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators import campaigns as C
from promolens.operators.ingest import collapse_views
from promolens.operators.revenue import match_refunds
from promolens.session import materialize, run_dir
from promolens.sources.tables import Tables
from promolens.sources.writers import write_table

# Cut-off separating feature history from the windows a model predicts.
FEATURE_CUTOFF = "2025-04-14 00:00:00"


class CampaignInputs:
    """The shared steps of the campaign reports, built lazily once per query."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.t = Tables(spark, tables_dir)
        self._windows = self._purchases = self._attributed = self._outcomes = None

    @property
    def windows(self) -> DataFrame:
        if self._windows is None:
            self._windows = C.offer_windows(self.t.offer_sends, self.t.offer_catalog)
        return self._windows

    @property
    def purchases(self) -> DataFrame:
        if self._purchases is None:
            self._purchases = C.distinct_purchases(self.t.purchase_log)
        return self._purchases

    @property
    def attributed(self) -> DataFrame:
        if self._attributed is None:
            self._attributed = C.attribute_purchases(self.purchases, self.windows)
        return self._attributed

    @property
    def outcomes(self) -> DataFrame:
        if self._outcomes is None:
            self._outcomes = C.complete_offers(self.windows, self.attributed)
        return self._outcomes

    def viewed(self) -> DataFrame:
        return C.windows_with_views(self.outcomes, self.t.offer_views)


def offer_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct send of a known offer with its terms and validity window."""
    return CampaignInputs(spark, tables_dir).windows.select(*C.WINDOW_COLUMNS)


def attribute_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct purchase with the window it is attributed to (or null)."""
    return CampaignInputs(spark, tables_dir).attributed


def complete_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: attributed purchases and spend, completion time, reward paid."""
    return CampaignInputs(spark, tables_dir).outcomes.select(*C.OUTCOME_COLUMNS)


def offer_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer type: sent, completed, completion rate, spend and reward cost."""
    return C.offer_performance(CampaignInputs(spark, tables_dir).outcomes)


def offer_performance_as_of(spark: SparkSession, tables_dir: str,
                            as_of: str = FEATURE_CUTOFF) -> DataFrame:
    """Offer performance over windows that had closed by ``as_of``."""
    return C.offer_performance(CampaignInputs(spark, tables_dir).outcomes, as_of=as_of)


def offer_performance_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer performance per send week (Monday) and offer type."""
    return C.performance_by_wave(CampaignInputs(spark, tables_dir).outcomes)


def offer_performance_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer performance per home-store region of the member and offer type."""
    ci = CampaignInputs(spark, tables_dir)
    return C.performance_by_region(ci.outcomes, ci.t.members, ci.t.stores)


def customer_features(spark: SparkSession, tables_dir: str,
                      as_of: str = FEATURE_CUTOFF) -> DataFrame:
    """Per member purchase and response features from activity before ``as_of``."""
    ci = CampaignInputs(spark, tables_dir)
    return C.customer_features(ci.t.members, ci.purchases, ci.outcomes, as_of)


def offer_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer: sends viewed within their window, completed, completed after a view."""
    return C.offer_funnel(CampaignInputs(spark, tables_dir).viewed()).select(
        "offer_id", "offer_type", "sent", "viewed", "completed",
        "viewed_before_completed", "view_rate")


def channel_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per send channel and offer type: sends, view rate and completion rate."""
    return C.channel_response(CampaignInputs(spark, tables_dir).viewed())


def wave_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of weekly spend of members with and without an offer, for all waves but the first."""
    t = Tables(spark, tables_dir)
    return C.wave_lift(t.members, t.offer_sends, C.distinct_purchases(t.purchase_log), "2025-03-10", 7)


def view_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer type and send channel: how soon members open an offer."""
    return C.view_latency(CampaignInputs(spark, tables_dir).viewed())


def daily_reward_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward cost per completion day and offer type."""
    return C.daily_reward_cost(CampaignInputs(spark, tables_dir).outcomes)


def time_to_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer: mean, median and 90th percentile hours from send to completion."""
    return C.time_to_completion(CampaignInputs(spark, tables_dir).outcomes)


def concurrent_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: windows received and the most open at the same moment."""
    return C.concurrent_offers(CampaignInputs(spark, tables_dir).windows)


def offer_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer type: spend during the window against the period just before it."""
    ci = CampaignInputs(spark, tables_dir)
    return C.offer_uplift(ci.windows, ci.purchases)


def unattributed_spend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: total positive spend and the share attributed to an offer."""
    return C.unattributed_spend_daily(CampaignInputs(spark, tables_dir).attributed)


def completion_by_send_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion rate by how many offers the member had already received."""
    return C.completion_by_send_order(CampaignInputs(spark, tables_dir).outcomes).select(
        F.col("send_order").cast("int").alias("send_order"), "offer_type", "sent",
        "completed", "completion_rate")


def member_offer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: offers received, viewed, completed, reward earned, top type."""
    return C.member_offer_summary(CampaignInputs(spark, tables_dir).viewed())


def reward_clawback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewards paid for offers that refunds bring back under their spend target."""
    ci = CampaignInputs(spark, tables_dir)
    attributed = materialize(ci.attributed, "reward_clawback", "attributed", cache=False)
    return C.reward_clawback(ci.windows, attributed, match_refunds(ci.purchases))


def features_at_send(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows: what was known of the member when each offer was sent, and its outcome."""
    out = out_dir or run_dir(spark, "features_at_send")
    ci = CampaignInputs(spark, tables_dir)
    outcomes = materialize(ci.outcomes, "features_at_send", "outcomes", cache=False)
    write_table(C.features_at_send(outcomes, ci.purchases), f"{out}/features", mode="overwrite")
    return spark.read.parquet(f"{out}/features")


def member_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every offer received, viewed and completed, purchase and refund of each member, in order."""
    out = out_dir or run_dir(spark, "member_timeline")
    ci = CampaignInputs(spark, tables_dir)
    outcomes = materialize(ci.outcomes, "member_timeline", "outcomes", cache=False)
    write_table(C.member_timeline(outcomes, collapse_views(ci.t.offer_views), ci.purchases),
                f"{out}/timeline", mode="overwrite")
    return spark.read.parquet(f"{out}/timeline")


# Reference SQL (DuckDB) over the raw tables, used by the tests as an
# independent statement of what the core campaign queries return.
OFFER_WINDOWS_SQL = """
WITH s AS (SELECT DISTINCT * FROM offer_sends)
SELECT s.send_id, s.member_id, s.offer_id, c.offer_type, c.reward, c.difficulty,
       s.sent_at,
       s.sent_at + to_microseconds(CAST(round(c.duration * 86400000000) AS BIGINT)) AS expires_at
FROM s JOIN offer_catalog c ON s.offer_id = c.id
"""

ATTRIBUTE_PURCHASES_SQL = """
WITH w AS (""" + OFFER_WINDOWS_SQL + """),
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn
    FROM purchase_log) WHERE rn = 1),
m AS (
  SELECT p.purchase_id, w.send_id,
         row_number() OVER (PARTITION BY p.purchase_id
                            ORDER BY w.sent_at DESC, w.send_id DESC) AS rk
  FROM p JOIN w ON p.member_id = w.member_id AND w.sent_at <= p.ts AND p.ts < w.expires_at
  WHERE p.amount > 0)
SELECT p.purchase_id, p.member_id, p.ts, p.amount, m.send_id
FROM p LEFT JOIN m ON p.purchase_id = m.purchase_id AND m.rk = 1
"""

COMPLETE_OFFERS_SQL = """
WITH w AS (""" + OFFER_WINDOWS_SQL + """),
a AS (""" + ATTRIBUTE_PURCHASES_SQL + """),
r AS (
  SELECT a.send_id, a.ts, a.amount, w.difficulty, w.offer_type,
         sum(a.amount) OVER (PARTITION BY a.send_id ORDER BY a.ts, a.purchase_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM a JOIN w ON a.send_id = w.send_id),
g AS (
  SELECT send_id, count(*) AS n_purchases, sum(amount) AS spend,
         min(CASE WHEN offer_type <> 'informational' AND run >= difficulty THEN ts END)
           AS completed_at
  FROM r GROUP BY send_id)
SELECT w.send_id, w.member_id, w.offer_id, w.offer_type, w.sent_at, w.expires_at,
       coalesce(g.n_purchases, 0) AS n_purchases,
       CAST(coalesce(g.spend, 0) AS DECIMAL(28,2)) AS spend,
       g.completed_at, g.completed_at IS NOT NULL AS completed,
       CASE WHEN g.completed_at IS NOT NULL THEN w.reward ELSE 0 END AS reward_paid
FROM w LEFT JOIN g ON w.send_id = g.send_id
"""

OFFER_PERFORMANCE_SQL = """
WITH o AS (""" + COMPLETE_OFFERS_SQL + """)
SELECT offer_type, count(*) AS sent, count(*) FILTER (WHERE completed) AS completed,
       (count(*) FILTER (WHERE completed))::DOUBLE / count(*) AS completion_rate,
       CAST(sum(spend) AS DECIMAL(38,2)) AS spend,
       CAST(coalesce(sum(reward_paid), 0) AS BIGINT) AS reward_paid
FROM o GROUP BY offer_type
"""


def campaign_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole campaign job from raw sends, purchases and catalogue to written tables.

    Removes repeated sends and purchases, sets aside sends of unknown offers,
    writes the attributed purchases, the per-window outcomes and the
    per-type performance, and returns the performance read back.  Each
    stage is written and read back, which cuts the lineage: a lost executor
    recomputes from the last written table, not from the raw feeds.
    Tables are overwritten, so rerunning on the same input gives the same
    tables.
    """
    from promolens.operators.ingest import clean_sends

    out = out_dir or run_dir(spark, "campaign_results")
    t = Tables(spark, tables_dir)
    sends, unknown = clean_sends(t.offer_sends, t.offer_catalog)
    write_table(unknown, f"{out}/sends_quarantine", mode="overwrite")
    windows = C.offer_windows(sends, t.offer_catalog)
    write_table(windows, f"{out}/windows", mode="overwrite")
    windows = spark.read.parquet(f"{out}/windows")
    attributed = C.attribute_purchases(C.distinct_purchases(t.purchase_log), windows)
    write_table(attributed, f"{out}/attributed_purchases", mode="overwrite")
    attributed = spark.read.parquet(f"{out}/attributed_purchases")
    outcomes = C.complete_offers(windows, attributed).select(*C.OUTCOME_COLUMNS)
    write_table(outcomes, f"{out}/outcomes", mode="overwrite")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    write_table(C.offer_performance(outcomes), f"{out}/performance", mode="overwrite")
    return spark.read.parquet(f"{out}/performance")


def versioned_windows(sends: DataFrame, versions: DataFrame) -> DataFrame:
    """Windows using the offer terms in force when each send went out.

    A send takes the version of its offer with
    ``valid_from <= sent_at < valid_to`` (open ends meaning always / still);
    sends with no such version are dropped.  The version table is small (a
    few rows per catalogue offer), so this is an equi-join on offer id with
    a range condition.
    """
    from promolens.functions.columns import add_days, clean_code

    s = C.distinct_sends(sends)
    v = versions.select(F.col("id").alias("_vid"), "offer_type", "reward", "difficulty",
                        "duration", "valid_from", "valid_to")
    cond = [s.offer_id == v._vid,
            v.valid_from.isNull() | (v.valid_from <= s.sent_at),
            v.valid_to.isNull() | (s.sent_at < v.valid_to)]
    return (s.join(v, cond, "inner")
            .select("send_id", "member_id", "offer_id", "offer_type", "reward", "difficulty",
                    "sent_at", add_days("sent_at", "duration").alias("expires_at"),
                    "duration", clean_code("channel").alias("channel")))


def campaign_results_versioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer performance per type with each send judged by the terms in force when sent."""
    from promolens.operators.feed import offer_versions, quarantine_feed
    from promolens.sources.feed import parse_feed

    t = Tables(spark, tables_dir)
    valid = quarantine_feed(parse_feed(t.offer_feed)).where("valid")
    versions = offer_versions(t.offer_catalog, valid)
    windows = versioned_windows(t.offer_sends, versions)
    attributed = C.attribute_purchases(C.distinct_purchases(t.purchase_log), windows)
    return C.offer_performance(C.complete_offers(windows, attributed))

_OUTCOMES_CTE = "WITH o AS (" + COMPLETE_OFFERS_SQL + ")\n"
_PERF_COLUMNS = """count(*) AS sent, count(*) FILTER (WHERE completed) AS completed,
       (count(*) FILTER (WHERE completed))::DOUBLE / count(*) AS completion_rate,
       CAST(sum(spend) AS DECIMAL(38,2)) AS spend,
       CAST(coalesce(sum(reward_paid), 0) AS BIGINT) AS reward_paid"""

OFFER_PERFORMANCE_AS_OF_SQL = _OUTCOMES_CTE + f"""
SELECT offer_type, {_PERF_COLUMNS}
FROM o WHERE expires_at <= TIMESTAMP '2025-04-14 00:00:00' GROUP BY offer_type
"""

OFFER_PERFORMANCE_BY_WAVE_SQL = _OUTCOMES_CTE + f"""
SELECT CAST(date_trunc('week', sent_at) AS DATE) AS week, offer_type, {_PERF_COLUMNS}
FROM o GROUP BY ALL
"""

DAILY_REWARD_COST_SQL = _OUTCOMES_CTE + """
SELECT CAST(completed_at AS DATE) AS day, offer_type, count(*) AS completions,
       CAST(coalesce(sum(reward_paid), 0) AS BIGINT) AS reward_paid,
       CAST(sum(spend) AS DECIMAL(38,2)) AS spend
FROM o WHERE completed GROUP BY ALL
"""

TIME_TO_COMPLETION_SQL = _OUTCOMES_CTE + """,
h AS (SELECT offer_id, offer_type,
             (epoch_us(completed_at) - epoch_us(sent_at)) / 3600000000.0 AS hours
      FROM o WHERE completed)
SELECT offer_id, offer_type, count(*) AS n_completed, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY ALL
"""

COMPLETION_BY_SEND_ORDER_SQL = _OUTCOMES_CTE + """,
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY member_id ORDER BY sent_at, send_id)
                     AS INTEGER) AS send_order FROM o)
SELECT send_order, offer_type, count(*) AS sent, count(*) FILTER (WHERE completed) AS completed,
       (count(*) FILTER (WHERE completed))::DOUBLE / count(*) AS completion_rate
FROM n GROUP BY ALL
"""

UNATTRIBUTED_SPEND_DAILY_SQL = "WITH a AS (" + ATTRIBUTE_PURCHASES_SQL + """)
SELECT CAST(ts AS DATE) AS day, count(*) AS purchases,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend,
       CAST(coalesce(sum(amount) FILTER (WHERE send_id IS NOT NULL), 0) AS DECIMAL(28,2))
         AS attributed_spend,
       CAST(sum(amount) - coalesce(sum(amount) FILTER (WHERE send_id IS NOT NULL), 0)
            AS DECIMAL(28,2)) AS unattributed_spend,
       coalesce(sum(amount) FILTER (WHERE send_id IS NOT NULL), 0)::DOUBLE
         / sum(amount)::DOUBLE AS attributed_share
FROM a WHERE amount > 0 GROUP BY ALL
"""

_VIEWED_CTE = _OUTCOMES_CTE + """,
fv AS (SELECT o.send_id, min(v.viewed_at) AS first_view_at
       FROM o JOIN offer_views v ON o.member_id = v.member_id AND o.offer_id = v.offer_id
        AND v.viewed_at >= o.sent_at AND (o.expires_at IS NULL OR v.viewed_at < o.expires_at)
       GROUP BY o.send_id),
ch AS (SELECT DISTINCT send_id, lower(trim(channel)) AS channel FROM offer_sends),
vw AS (SELECT o.*, fv.first_view_at, fv.first_view_at IS NOT NULL AS viewed, ch.channel
       FROM o LEFT JOIN fv USING (send_id) LEFT JOIN ch USING (send_id))
"""

OFFER_FUNNEL_SQL = _VIEWED_CTE + """
SELECT offer_id, offer_type, count(*) AS sent, count(*) FILTER (WHERE viewed) AS viewed,
       count(*) FILTER (WHERE completed) AS completed,
       count(*) FILTER (WHERE completed AND first_view_at <= completed_at)
         AS viewed_before_completed,
       (count(*) FILTER (WHERE viewed))::DOUBLE / count(*) AS view_rate
FROM vw GROUP BY ALL
"""

CHANNEL_RESPONSE_SQL = _VIEWED_CTE + """
SELECT channel, offer_type, count(*) AS sent, count(*) FILTER (WHERE viewed) AS viewed,
       count(*) FILTER (WHERE completed) AS completed,
       (count(*) FILTER (WHERE viewed))::DOUBLE / count(*) AS view_rate,
       (count(*) FILTER (WHERE completed))::DOUBLE / count(*) AS completion_rate
FROM vw GROUP BY ALL
"""

VIEW_LATENCY_SQL = _VIEWED_CTE + """,
h AS (SELECT offer_type, channel,
             (epoch_us(first_view_at) - epoch_us(sent_at)) / 3600000000.0 AS hours
      FROM vw WHERE viewed)
SELECT offer_type, channel, count(*) AS viewed, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY ALL
"""

MEMBER_OFFER_SUMMARY_SQL = _VIEWED_CTE + """,
t AS (SELECT member_id, offer_type, count(*) AS n FROM vw WHERE completed GROUP BY ALL),
top AS (SELECT member_id, arg_min(offer_type, (-n, offer_type)) AS top_type
        FROM t GROUP BY member_id)
SELECT member_id, count(*) AS n_sent, count(*) FILTER (WHERE viewed) AS n_viewed,
       count(*) FILTER (WHERE completed) AS n_completed,
       CAST(coalesce(sum(reward_paid), 0) AS BIGINT) AS reward_earned, top.top_type
FROM vw LEFT JOIN top USING (member_id) GROUP BY member_id, top.top_type
"""

OFFER_PERFORMANCE_BY_REGION_SQL = _OUTCOMES_CTE + f""",
r AS (SELECT m.member_id, s.region FROM members m LEFT JOIN stores s
      ON m.home_store_id = s.store_id)
SELECT r.region, offer_type, {_PERF_COLUMNS}
FROM o LEFT JOIN r USING (member_id) GROUP BY ALL
"""

CUSTOMER_FEATURES_SQL = _OUTCOMES_CTE + """,
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at)
                     AS rn FROM purchase_log) WHERE rn = 1 AND member_id IS NOT NULL),
ids AS (SELECT member_id FROM members UNION SELECT member_id FROM p
        UNION SELECT member_id FROM o),
b AS (SELECT member_id,
        count(*) FILTER (WHERE ts < TIMESTAMP '2025-04-14' AND amount > 0) AS n_purchases,
        sum(amount) FILTER (WHERE ts < TIMESTAMP '2025-04-14' AND amount > 0) AS total_spend,
        max(ts) FILTER (WHERE ts < TIMESTAMP '2025-04-14' AND amount > 0) AS last_ts,
        count(*) FILTER (WHERE ts < TIMESTAMP '2025-04-14' AND amount < 0) AS n_refunds
      FROM p GROUP BY member_id),
f AS (SELECT member_id, count(*) FILTER (WHERE sent_at < TIMESTAMP '2025-04-14') AS offers_sent,
        count(*) FILTER (WHERE completed_at < TIMESTAMP '2025-04-14') AS offers_completed
      FROM o GROUP BY member_id)
SELECT ids.member_id, coalesce(n_purchases, 0) AS n_purchases,
       CAST(coalesce(total_spend, 0) AS DECIMAL(28,2)) AS total_spend,
       CAST(datediff('day', CAST(last_ts AS DATE), DATE '2025-04-14') AS INTEGER)
         AS days_since_last_purchase,
       coalesce(n_refunds, 0) AS n_refunds, coalesce(offers_sent, 0) AS offers_sent,
       coalesce(offers_completed, 0) AS offers_completed
FROM ids LEFT JOIN b USING (member_id) LEFT JOIN f USING (member_id)
"""

CONCURRENT_OFFERS_SQL = "WITH w AS (" + OFFER_WINDOWS_SQL + """),
v AS (SELECT * FROM w WHERE expires_at IS NOT NULL AND expires_at > sent_at),
pairs AS (SELECT a.member_id, count(*) AS overlapping_pairs FROM v a JOIN v b
          ON a.member_id = b.member_id AND a.send_id < b.send_id
         AND a.sent_at < b.expires_at AND b.sent_at < a.expires_at GROUP BY a.member_id),
peak AS (SELECT a.member_id, a.send_id, count(*) AS open_at_start FROM v a JOIN v b
         ON a.member_id = b.member_id AND b.sent_at <= a.sent_at AND a.sent_at < b.expires_at
         GROUP BY a.member_id, a.send_id)
SELECT member_id, count(DISTINCT send_id) AS n_windows, CAST(max(open_at_start) AS INTEGER)
       AS max_open, coalesce(any_value(pairs.overlapping_pairs), 0) AS overlapping_pairs
FROM peak LEFT JOIN pairs USING (member_id) GROUP BY member_id
"""

OFFER_UPLIFT_SQL = "WITH w AS (" + OFFER_WINDOWS_SQL + """),
v AS (SELECT * FROM w WHERE expires_at IS NOT NULL AND expires_at > sent_at),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at)
                     AS rn FROM purchase_log) WHERE rn = 1 AND member_id IS NOT NULL
      AND amount > 0),
s AS (SELECT v.send_id, v.offer_type,
        coalesce(sum(p.amount) FILTER (WHERE p.ts >= v.sent_at AND p.ts < v.expires_at), 0)::DOUBLE
          AS d,
        coalesce(sum(p.amount) FILTER (WHERE p.ts < v.sent_at
                 AND p.ts >= v.sent_at - (v.expires_at - v.sent_at)), 0)::DOUBLE AS b
      FROM v LEFT JOIN p ON p.member_id = v.member_id
        AND p.ts >= v.sent_at - (v.expires_at - v.sent_at) AND p.ts < v.expires_at
      GROUP BY v.send_id, v.offer_type)
SELECT offer_type, count(*) AS windows, avg(b) AS mean_before, avg(d) AS mean_during,
       avg(d) - avg(b) AS mean_uplift
FROM s GROUP BY offer_type
"""

REWARD_CLAWBACK_SQL = "WITH w AS (" + OFFER_WINDOWS_SQL + "),\na AS (" + ATTRIBUTE_PURCHASES_SQL + """),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn
                     FROM purchase_log) WHERE rn = 1),
refunded AS (
  SELECT DISTINCT b.purchase_id
  FROM p r ASOF JOIN (SELECT member_id, store_id, amount, ts, max(purchase_id) AS purchase_id
                      FROM p WHERE amount > 0 GROUP BY ALL) b
    ON r.member_id = b.member_id AND r.store_id IS NOT DISTINCT FROM b.store_id AND r.amount = -b.amount AND r.ts >= b.ts
  WHERE r.amount < 0),
spend AS (
  SELECT w.send_id, sum(a.amount) AS whole, coalesce(sum(a.amount) FILTER (WHERE f.purchase_id IS NULL), 0) AS kept
  FROM w JOIN a USING (send_id) LEFT JOIN refunded f USING (purchase_id) GROUP BY ALL)
SELECT w.send_id, w.member_id, w.offer_id, w.reward AS reward_paid, CAST(kept AS DECIMAL(28,2)) AS spend_kept,
       CAST(w.difficulty - kept AS DECIMAL(28,2)) AS shortfall
FROM w JOIN spend USING (send_id)
WHERE w.offer_type <> 'informational' AND whole >= w.difficulty AND kept < w.difficulty
"""

MEMBER_TIMELINE_SQL = "WITH o AS (" + COMPLETE_OFFERS_SQL + """),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn
                     FROM purchase_log) WHERE rn = 1),
v AS (SELECT *, lag(viewed_at) OVER (PARTITION BY member_id, offer_id ORDER BY viewed_at, view_id) AS last_at
      FROM offer_views),
e AS (
  SELECT member_id, 1 AS place, 'received' AS event, sent_at AS event_at, send_id AS source_id, offer_id,
         NULL::DECIMAL(18,2) AS amount, NULL::BIGINT AS reward FROM o
  UNION ALL SELECT member_id, 2, 'viewed', viewed_at, view_id, offer_id, NULL, NULL
            FROM v WHERE last_at IS NULL OR viewed_at - last_at >= INTERVAL 10 SECOND
  UNION ALL SELECT member_id, 3, 'purchase', ts, purchase_id, NULL, amount, NULL FROM p WHERE amount > 0
  UNION ALL SELECT member_id, 4, 'refund', ts, purchase_id, NULL, amount, NULL FROM p WHERE amount < 0
  UNION ALL SELECT member_id, 5, 'completed', completed_at, send_id, offer_id, NULL, reward_paid FROM o WHERE completed)
SELECT member_id, row_number() OVER (PARTITION BY member_id ORDER BY event_at, place, source_id) AS seq,
       event, event_at, source_id, offer_id, amount, reward
FROM e WHERE member_id IS NOT NULL
"""

FEATURES_AT_SEND_SQL = "WITH o AS (" + COMPLETE_OFFERS_SQL + """),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn
                     FROM purchase_log) WHERE rn = 1 AND amount > 0),
b AS (SELECT o.send_id, count(*) FILTER (p.ts >= o.sent_at - INTERVAL 28 DAY) AS n,
             sum(p.amount) FILTER (p.ts >= o.sent_at - INTERVAL 28 DAY) AS spend, max(p.ts) AS last
      FROM o JOIN p ON p.member_id = o.member_id AND p.ts < o.sent_at GROUP BY ALL),
h AS (SELECT o.send_id, count(*) FILTER (x.sent_at < o.sent_at) AS sends,
             count(*) FILTER (x.completed_at < o.sent_at) AS completions
      FROM o JOIN o x ON x.member_id = o.member_id GROUP BY ALL)
SELECT o.send_id, o.member_id, o.offer_id, o.sent_at, coalesce(b.n, 0) AS purchases_28d,
       CAST(coalesce(b.spend, 0) AS DECIMAL(28,2)) AS spend_28d,
       (epoch_us(o.sent_at) - epoch_us(b.last)) / 3.6e9 AS hours_since_purchase,
       coalesce(h.sends, 0) AS sends_before, coalesce(h.completions, 0) AS completed_before, o.completed
FROM o LEFT JOIN b USING (send_id) LEFT JOIN h USING (send_id)
"""
