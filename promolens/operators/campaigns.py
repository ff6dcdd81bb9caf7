"""Offers applied to purchases: windows, attribution, completion, performance.

The rules, shared by every campaign report:

* An offer sent to a member is open during ``[sent_at, expires_at)`` where
  ``expires_at = sent_at + duration`` days of 86,400 seconds.
* A purchase with a member and a positive amount goes to the open window of
  that member with the latest ``sent_at`` (ties: higher ``send_id``),
  whatever the offer type and even if that window already completed.
* A window completes at the first attributed purchase (ordered by ``ts``,
  then ``purchase_id``) at which its running spend reaches ``difficulty``.
  Informational offers never complete; a completed window pays its reward
  once.

Which window wins at a moment depends on the windows alone.  Attribution first
turns each member's few windows into stretches of time with one winner each, so
a purchase meets at most one of them.  The join is an equi-join on member and
span of days, whose purchase side adaptive execution can split where one member is busy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import (
    add_days, clean_code, hours_between, minute_number, safe_div, sum_nonnull_or_zero, week_start,
)
from promolens.functions.dedupe import distinct_by_key, first_per_key
from promolens.operators.percentiles import exact_percentiles

WINDOW_COLUMNS = ["send_id", "member_id", "offer_id", "offer_type", "reward",
                  "difficulty", "sent_at", "expires_at"]
ATTRIBUTION_COLUMNS = ["purchase_id", "member_id", "ts", "amount", "send_id"]
OUTCOME_COLUMNS = ["send_id", "member_id", "offer_id", "offer_type", "sent_at",
                   "expires_at", "n_purchases", "spend", "completed_at", "completed",
                   "reward_paid"]
# Purchases and stretches of a member meet by spans of so many days.  Offers run for about a week:
# with single days their stretches would be repeated more often than there are purchases.
SPAN_DAYS = 4
PERFORMANCE_COLUMNS = ["sent", "completed", "completion_rate", "spend", "reward_paid"]


# ---------------------------------------------------------------------------
# Clean inputs
# ---------------------------------------------------------------------------

def distinct_sends(sends: DataFrame) -> DataFrame:
    """One row per ``send_id`` (repeated deliveries of a send are identical)."""
    return distinct_by_key(sends, ["send_id"])


def distinct_purchases(purchase_log: DataFrame) -> DataFrame:
    """One row per ``purchase_id``: the first-arrived copy (earliest ``logged_at``)."""
    return first_per_key(purchase_log, ["purchase_id"], "logged_at")


# ---------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------

def offer_windows(sends: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalogue terms and the validity window to every distinct send.

    Sends of offers in no catalogue (exact id match) are dropped.  The
    catalogue is small and fixed-size; Spark broadcasts it when its measured
    size is under the broadcast threshold, otherwise it shuffles.
    Besides ``WINDOW_COLUMNS`` the result carries ``duration`` and the
    cleaned send ``channel`` for the reports that need them.
    """
    return windows_of(distinct_sends(sends), catalog)


def windows_of(sends: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`offer_windows` of sends that hold every ``send_id`` once."""
    terms = catalog.select(
        F.col("id").alias("offer_id"), "offer_type", "reward", "difficulty", "duration")
    return (sends
            .join(terms, "offer_id", "inner")
            .select("send_id", "member_id", "offer_id", "offer_type", "reward",
                    "difficulty", "sent_at",
                    add_days("sent_at", "duration").alias("expires_at"),
                    "duration", clean_code("channel").alias("channel")))


def _day(c: str | Column) -> Column:
    """Day number since 1970-01-01 of a timestamp or date."""
    return F.datediff(F.to_date(c if isinstance(c, Column) else F.col(c)),
                      F.lit("1970-01-01").cast("date"))


def _span(c: str | Column) -> Column:
    """Number of the span of ``SPAN_DAYS`` days that holds a timestamp."""
    return F.floor(_day(c) / SPAN_DAYS)


def _winning_stretches(windows: DataFrame) -> DataFrame:
    """``(member_id, span, from, to, send_id)``: the window that gets purchases in ``[from, to)``.

    A member's windows start and end at a few moments; between two of them the
    open window sent last wins (ties: higher ``send_id``).  Stretches of one
    member never overlap and are repeated per span of days they touch.
    """
    moments = F.array_sort(F.array_distinct(F.concat(
        F.transform("_windows", lambda w: w["sent_at"]), F.transform("_windows", lambda w: w["expires_at"]))))
    return (windows.where(F.col("expires_at") > F.col("sent_at"))
            .groupBy("member_id").agg(F.collect_list(F.struct("sent_at", "send_id", "expires_at")).alias("_windows"))
            .select("member_id", "_windows", moments.alias("_moments"))
            .select("member_id", "_windows", "_moments", F.posexplode("_moments").alias("_i", "_from"))
            .select("member_id", "_from", F.get("_moments", F.col("_i") + 1).alias("_to"),
                    F.array_max(F.filter("_windows", lambda w: (w["sent_at"] <= F.col("_from"))
                                         & (w["expires_at"] > F.col("_from"))))["send_id"].alias("send_id"))
            .where(F.col("send_id").isNotNull())
            .withColumn("_span", F.explode(F.sequence(
                _span("_from"), _span(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND"))))))


def attribute_purchases(purchases: DataFrame, windows: DataFrame) -> DataFrame:
    """Give each distinct purchase to at most one open window of its member.

    ``purchases`` must hold one row per ``purchase_id``.  Anonymous
    purchases, refunds, zero amounts and purchases outside every window keep
    a null ``send_id``; the first three bypass the join, so the null member
    key never lands in one partition.  Row count and total amount are
    unchanged.
    """
    p = purchases.select("purchase_id", "member_id", "ts", "amount")
    can_count = F.coalesce(F.col("member_id").isNotNull() & (F.col("amount") > 0), F.lit(False))
    others = p.where(~can_count).withColumn("send_id", F.lit(None).cast("bigint"))
    p, w = p.where(can_count).withColumn("_span", _span("ts")), _winning_stretches(windows)
    met = p.join(w, (p["member_id"] == w["member_id"]) & (p["_span"] == w["_span"])
                 & (w["_from"] <= p["ts"]) & (p["ts"] < w["_to"]), "left")
    return met.select(*[p[c] for c in ATTRIBUTION_COLUMNS[:-1]], w["send_id"]).unionByName(others)


def complete_offers(windows: DataFrame, attributed: DataFrame) -> DataFrame:
    """One row per window: attributed spend, completion time and reward paid.

    ``spend_at_completion`` is the running spend including the purchase that
    reached the target (null for windows that never completed).

    Attributed amounts are positive, so a window's running spend only grows.
    Purchases are first ordered within each day of a window.  Those made after
    the day's spend alone reached the highest target of all cannot complete
    anything, so they become one row.  The rest are few, even of a busy member,
    and a running sum over them finds the one that reaches the target.
    """
    in_day = Window.partitionBy("send_id", "_day").orderBy("ts", "purchase_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    highest = windows.agg(F.max("difficulty").alias("_highest"))
    decides = F.sum("amount").over(in_day) - F.col("amount") < F.col("_highest")
    steps = (attributed.where(F.col("send_id").isNotNull())
             .select("send_id", "purchase_id", "ts", "amount", F.to_date("ts").alias("_day"))
             .crossJoin(F.broadcast(highest))
             .withColumn("_step", F.when(decides | (F.row_number().over(in_day) == 1), F.col("purchase_id")))
             .groupBy("send_id", "_day", "_step")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_spend"), F.min("ts").alias("_ts")))
    through = Window.partitionBy("send_id").orderBy("_day", F.col("_step").isNull(), "_ts", "_step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = (F.col("offer_type") != "informational") & (F.col("_through") >= F.col("difficulty"))
    out = (windows.join(steps, "send_id", "left")
           .withColumn("_through", F.sum("_spend").over(through))
           .groupBy("send_id")
           .agg(*(F.first(c).alias(c) for c in windows.columns if c != "send_id"),
                F.coalesce(F.sum("_n"), F.lit(0).cast("bigint")).alias("n_purchases"),
                F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
                F.min(F.when(reached, F.col("_ts"))).alias("completed_at"),
                F.min(F.when(reached, F.col("_through"))).cast("decimal(28,2)").alias("spend_at_completion"))
           .withColumn("completed", F.col("completed_at").isNotNull())
           .withColumn("reward_paid", F.when(F.col("completed"), F.col("reward"))
                       .otherwise(F.lit(0).cast("bigint"))))
    extra = [c for c in ("reward", "difficulty", "duration", "channel") if c in windows.columns]
    return out.select(*OUTCOME_COLUMNS, "spend_at_completion", *extra)


# ---------------------------------------------------------------------------
# Performance reports over outcomes
# ---------------------------------------------------------------------------

def performance_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.col("completed")).alias("completed"),
        F.sum("spend").alias("spend"),
        sum_nonnull_or_zero("reward_paid").alias("reward_paid"),
    ]


def offer_performance(outcomes: DataFrame, by: list[str | Column] | None = None,
                      as_of: str | None = None) -> DataFrame:
    """Sent, completed, completion rate, spend and reward cost per group.

    With ``as_of`` only windows that had closed by then
    (``expires_at <= as_of``) count, so still-open windows do not lower the
    rates.
    """
    by = by if by is not None else ["offer_type"]
    if as_of is not None:
        outcomes = outcomes.where(
            F.col("expires_at") <= F.lit(as_of).cast("timestamp_ntz"))
    agg = outcomes.groupBy(*by).agg(*performance_aggs())
    group_cols = [c for c in agg.columns if c not in ("sent", "completed", "spend", "reward_paid")]
    return agg.select(*group_cols, "sent", "completed",
                      safe_div("completed", "sent").alias("completion_rate"),
                      "spend", "reward_paid")


def performance_by_wave(outcomes: DataFrame) -> DataFrame:
    return offer_performance(outcomes, [week_start("sent_at").alias("week"), "offer_type"])


def windows_with_views(outcomes: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``first_view_at`` and ``viewed`` to every window.

    A window is viewed when a view of the same member and offer falls in
    ``[sent_at, expires_at)`` (any time from ``sent_at`` when the window has
    no end).  Double taps and views outside the window change nothing.
    """
    v = views.select("member_id", "offer_id", "viewed_at")
    w = outcomes.select("send_id", "member_id", "offer_id", "sent_at", "expires_at")
    cond = [w.member_id == v.member_id, w.offer_id == v.offer_id,
            v.viewed_at >= w.sent_at,
            w.expires_at.isNull() | (v.viewed_at < w.expires_at)]
    first_view = (w.join(v, cond, "inner")
                  .groupBy(w.send_id).agg(F.min(v.viewed_at).alias("first_view_at")))
    return (outcomes.join(first_view, "send_id", "left")
            .withColumn("viewed", F.col("first_view_at").isNotNull()))


def offer_funnel(viewed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per offer (and ``by``): sends viewed in their window, completed, completed after a view."""
    return (viewed.groupBy("offer_id", "offer_type", *by)
            .agg(F.count(F.lit(1)).alias("sent"),
                 F.count_if("viewed").alias("viewed"),
                 F.count_if("completed").alias("completed"),
                 F.count_if(F.col("completed")
                            & (F.col("first_view_at") <= F.col("completed_at")))
                 .alias("viewed_before_completed"))
            .withColumn("view_rate", safe_div("viewed", "sent")))


def channel_response(viewed: DataFrame) -> DataFrame:
    """Per send channel (trimmed, lower-cased) and offer type: view and completion rates."""
    return (viewed.groupBy("channel", "offer_type")
            .agg(F.count(F.lit(1)).alias("sent"),
                 F.count_if("viewed").alias("viewed"),
                 F.count_if("completed").alias("completed"))
            .withColumn("view_rate", safe_div("viewed", "sent"))
            .withColumn("completion_rate", safe_div("completed", "sent")))


def view_latency(viewed: DataFrame) -> DataFrame:
    """Per offer type and send channel: exact median and 90th percentile of hours to first view."""
    return exact_percentiles(viewed.where(F.col("viewed")), hours_between("first_view_at", "sent_at"),
                             {"median_hours": 0.5, "p90_hours": 0.9}, ["offer_type", "channel"], count="viewed")


def daily_reward_cost(outcomes: DataFrame) -> DataFrame:
    """Reward cost per completion day and offer type."""
    return (outcomes.where(F.col("completed"))
            .groupBy(F.to_date("completed_at").alias("day"), "offer_type")
            .agg(F.count(F.lit(1)).alias("completions"),
                 sum_nonnull_or_zero("reward_paid").alias("reward_paid"),
                 F.sum("spend").alias("spend")))


def time_to_completion(outcomes: DataFrame) -> DataFrame:
    """Per offer: mean, exact median and 90th percentile of hours from send to completion."""
    return exact_percentiles(outcomes.where(F.col("completed")), hours_between("completed_at", "sent_at"),
                             {"median_hours": 0.5, "p90_hours": 0.9}, ["offer_id", "offer_type"],
                             count="n_completed", mean="mean_hours")


def concurrent_offers(windows: DataFrame) -> DataFrame:
    """Per member: windows received, most open at one instant, overlapping pairs.

    A sweep over window start (+1) and end (-1) events per member: at equal
    times ends sort before starts, so windows that only touch do not
    overlap.  The number of overlapping pairs is the sum, over windows, of
    the windows already open when it starts.
    """
    w = windows.where(F.col("expires_at").isNotNull()
                      & (F.col("expires_at") > F.col("sent_at")))
    events = (w.select("member_id", F.col("sent_at").alias("t"), F.lit(1).alias("delta"),
                       "send_id")
              .unionByName(w.select("member_id", F.col("expires_at").alias("t"),
                                    F.lit(-1).alias("delta"), "send_id")))
    sweep = Window.partitionBy("member_id").orderBy("t", "delta", "send_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    opened = events.withColumn("_open", F.sum("delta").over(sweep))
    return (opened.groupBy("member_id")
            .agg(F.count_if(F.col("delta") == 1).alias("n_windows"),
                 F.max("_open").cast("int").alias("max_open"),
                 F.sum(F.when(F.col("delta") == 1, F.col("_open") - 1).otherwise(0))
                 .cast("bigint").alias("overlapping_pairs")))


def offer_uplift(windows: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per offer type: mean spend in the window against an equally long period before it.

    Each window is compared with the member's positive purchases in
    ``[sent_at - length, expires_at)``.  Like attribution this is an
    equi-join on member and day (the window, extended backwards, repeated
    per day it covers).  Purchases of one moment are summed first, so a busy
    member brings at most one row per second or microsecond, and adaptive
    execution can split a day that is still large.
    """
    w = (windows.where(F.col("expires_at").isNotNull()
                       & (F.col("expires_at") > F.col("sent_at")))
         .select("send_id", "member_id", "offer_type", "sent_at", "expires_at")
         .withColumn("_from", F.col("sent_at") - (F.col("expires_at") - F.col("sent_at"))))
    last_instant = F.col("expires_at") - F.expr("INTERVAL 1 MICROSECOND")
    wd = w.select("send_id", "member_id", "sent_at", "expires_at", "_from",
                  F.explode(F.sequence(_day("_from"), _day(last_instant))).alias("_day"))
    p = (purchases.where(F.col("member_id").isNotNull() & (F.col("amount") > 0))
         .groupBy("member_id", "ts").agg(F.sum("amount").alias("amount"))
         .withColumn("_day", _day("ts")))
    cond = [wd.member_id == p.member_id, wd._day == p._day,
            p.ts >= wd._from, p.ts < wd.expires_at]
    sums = (wd.join(p, cond, "inner")
            .groupBy(wd.send_id)
            .agg(F.sum(F.when(p.ts < wd.sent_at, p.amount)).alias("_before"),
                 F.sum(F.when(p.ts >= wd.sent_at, p.amount)).alias("_during")))
    per_window = (w.join(sums, "send_id", "left")
                  .select("offer_type",
                          F.coalesce(F.col("_before").cast("double"), F.lit(0.0)).alias("b"),
                          F.coalesce(F.col("_during").cast("double"), F.lit(0.0)).alias("d")))
    return (per_window.groupBy("offer_type")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.avg("b").alias("mean_before"),
                 F.avg("d").alias("mean_during"))
            .withColumn("mean_uplift", F.col("mean_during") - F.col("mean_before")))


def unattributed_spend_daily(attributed: DataFrame) -> DataFrame:
    """Per purchase day: total positive spend and the share attributed to an offer."""
    pos = attributed.where(F.col("amount") > 0)
    return (pos.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("amount").alias("total_spend"),
                 F.coalesce(F.sum(F.when(F.col("send_id").isNotNull(), F.col("amount"))),
                            F.lit(0).cast("decimal(28,2)")).alias("attributed_spend"))
            .withColumn("unattributed_spend",
                        (F.col("total_spend") - F.col("attributed_spend")).cast("decimal(28,2)"))
            .withColumn("attributed_share", safe_div("attributed_spend", "total_spend")))


def completion_by_send_order(outcomes: DataFrame) -> DataFrame:
    """Completion rate by the member's running count of offers received."""
    order = Window.partitionBy("member_id").orderBy("sent_at", "send_id")
    return (outcomes.withColumn("send_order", F.row_number().over(order))
            .groupBy("send_order", "offer_type")
            .agg(F.count(F.lit(1)).alias("sent"),
                 F.count_if("completed").alias("completed"))
            .withColumn("completion_rate", safe_div("completed", "sent")))


def member_offer_summary(viewed: DataFrame) -> DataFrame:
    """Per member: offers received, viewed, completed, reward earned and top completed type."""
    sums = ["n_sent", "n_viewed", "n_completed", "reward_earned"]
    by_type = (viewed.groupBy("member_id", "offer_type")
               .agg(F.count(F.lit(1)).alias("n_sent"),
                    F.count_if("viewed").alias("n_viewed"),
                    F.count_if("completed").alias("n_completed"),
                    sum_nonnull_or_zero("reward_paid").alias("reward_earned")))
    ranked = F.when(F.col("member_id").isNotNull() & (F.col("n_completed") > 0),
                    F.struct(-F.col("n_completed"), F.col("offer_type")))
    return by_type.groupBy("member_id").agg(
        *(F.sum(c).alias(c) for c in sums), F.min_by("offer_type", ranked).alias("top_type"))


def customer_features(members: DataFrame, purchases: DataFrame, outcomes: DataFrame,
                      as_of: str) -> DataFrame:
    """Per member, purchase and offer-response features from activity before ``as_of``.

    ``purchases`` holds one row per purchase_id.  A member appears if listed
    in ``members`` or having a purchase or window at any time; counts are 0
    and spend 0.00 when there is nothing before the cut-off.
    """
    cut = F.lit(as_of).cast("timestamp_ntz")
    p = purchases.where(F.col("member_id").isNotNull())
    before = F.col("ts") < cut
    pos = before & (F.col("amount") > 0)
    buys = (p.groupBy("member_id")
            .agg(F.count_if(pos).alias("n_purchases"),
                 F.sum(F.when(pos, F.col("amount"))).alias("total_spend"),
                 F.max(F.when(pos, F.col("ts"))).alias("_last"),
                 F.count_if(before & (F.col("amount") < 0)).alias("n_refunds")))
    offers = (outcomes.groupBy("member_id")
              .agg(F.count_if(F.col("sent_at") < cut).alias("offers_sent"),
                   F.count_if(F.col("completed_at") < cut).alias("offers_completed")))
    ids = (members.select("member_id")
           .unionByName(p.select("member_id"))
           .unionByName(outcomes.select("member_id"))
           .distinct())
    zero = F.lit(0).cast("bigint")
    return (ids.join(buys, "member_id", "left").join(offers, "member_id", "left")
            .select("member_id",
                    F.coalesce("n_purchases", zero).alias("n_purchases"),
                    F.coalesce("total_spend", F.lit(0).cast("decimal(28,2)")).alias("total_spend"),
                    F.datediff(F.to_date(cut), F.to_date("_last")).alias("days_since_last_purchase"),
                    F.coalesce("n_refunds", zero).alias("n_refunds"),
                    F.coalesce("offers_sent", zero).alias("offers_sent"),
                    F.coalesce("offers_completed", zero).alias("offers_completed")))


def features_at_send(outcomes: DataFrame, purchases: DataFrame, days: int = 28) -> DataFrame:
    """Per offer window: what was known of the member when it was sent, and whether it completed.

    Only purchases with a positive amount count.  Whole days come from totals per member and day;
    purchases themselves are looked up, by member and day, for the first and last day alone.  So a
    busy member costs one row a day, and Spark can split the purchases of that day.
    """
    buys = (purchases.where(F.col("member_id").isNotNull() & (F.col("amount") > 0))
            .select("member_id", F.to_date("ts").alias("day"), "ts", "amount"))
    sends = outcomes.select("send_id", "member_id", "sent_at")
    sent_day, start = F.to_date("sent_at"), F.col("sent_at") - F.expr(f"INTERVAL '{days}' DAY")

    def known(joined: DataFrame, counted: Column, n: Column, spend: str, last: str) -> DataFrame:
        return joined.groupBy("send_id").agg(F.sum(F.when(counted, n)).alias("n"), F.sum(F.when(counted, F.col(spend))).alias("spend"),
                                             F.max(last).alias("last"))

    totals = buys.groupBy("member_id", "day").agg(F.count("*").alias("buys"), F.sum("amount").alias("total"), F.max("ts").alias("latest"))
    whole = known(sends.join(totals, "member_id").where(F.col("day") < sent_day),
                  F.col("day") > F.date_sub(sent_day, days), F.col("buys"), "total", "latest")
    edges = sends.withColumn("day", F.explode(F.array(sent_day, F.date_sub(sent_day, days))))
    part = known(edges.join(buys, ["member_id", "day"]).where(F.col("ts") < F.col("sent_at")),
                 F.col("ts") >= start, F.lit(1), "amount", "ts")
    bought = (whole.unionByName(part).groupBy("send_id")
              .agg(F.sum("n").alias("n"), F.sum("spend").alias("spend"), F.max("last").alias("last")))

    # At one moment sends come before completions, so neither counts for the other.
    moments = (outcomes.select("send_id", "member_id", "completed", F.col("sent_at").alias("at"), F.lit(0).alias("done"), "offer_id")
               .unionByName(outcomes.where("completed").select("member_id", F.col("completed_at").alias("at"), F.lit(1).alias("done")),
                            allowMissingColumns=True))
    earlier = Window.partitionBy("member_id").orderBy("at", "done")
    history = (moments.withColumn("completed_before", F.sum("done").over(earlier))
               .withColumn("sends_before", F.rank().over(earlier) - 1 - F.col("completed_before")).where("done = 0"))
    return history.join(bought, "send_id", "left").select(
        "send_id", "member_id", "offer_id", F.col("at").alias("sent_at"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias(f"purchases_{days}d"),
        F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias(f"spend_{days}d"),
        hours_between("at", "last").alias("hours_since_purchase"),
        F.col("sends_before").cast("bigint").alias("sends_before"), "completed_before", "completed")


def reward_clawback(windows: DataFrame, attributed: DataFrame, refunds: DataFrame) -> DataFrame:
    """Completed windows that miss their target once refunded purchases are left out.

    ``refunds`` names each reversed purchase in ``original_id``.
    """
    refunded = refunds.where(F.col("original_id").isNotNull()).select(F.col("original_id").alias("purchase_id"))
    kept = complete_offers(windows, attributed.join(refunded, "purchase_id", "left_anti"))
    paid = complete_offers(windows, attributed).where("completed").select("send_id", "reward_paid")
    return (kept.where(~F.col("completed")).drop("reward_paid").join(paid, "send_id")
            .select("send_id", "member_id", "offer_id", "reward_paid", F.col("spend").alias("spend_kept"),
                    (F.col("difficulty") - F.col("spend")).cast("decimal(28,2)").alias("shortfall")))


# Events of one moment in the order they are listed.
EVENTS = ["received", "viewed", "purchase", "refund", "completed"]
TIMELINE_COLUMNS = ["member_id", "seq", "event", "event_at", "source_id", "offer_id", "amount", "reward"]


def member_timeline(outcomes: DataFrame, views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Everything that happened to each member, numbered in order of time.

    Events are numbered within each minute and then moved up by the member's events before it,
    so no task orders all events of a busy member.
    """
    def events(rows: DataFrame, event: Column, at: str, source: str, **more: str) -> DataFrame:
        return rows.where(F.col("member_id").isNotNull()).select(
            "member_id", event.alias("event"), F.col(at).alias("event_at"), F.col(source).alias("source_id"),
            *(F.expr(more.get(c, "null")).cast(kind).alias(c)
              for c, kind in (("offer_id", "string"), ("amount", "decimal(18,2)"), ("reward", "bigint"))))

    everything = (
        events(outcomes, F.lit("received"), "sent_at", "send_id", offer_id="offer_id")
        .union(events(views, F.lit("viewed"), "viewed_at", "view_id", offer_id="offer_id"))
        .union(events(purchases.where(F.col("amount") != 0), F.when(F.col("amount") > 0, "purchase").otherwise("refund"),
                      "ts", "purchase_id", amount="amount"))
        .union(events(outcomes.where("completed"), F.lit("completed"), "completed_at", "send_id",
                      offer_id="offer_id", reward="reward_paid"))
        .withColumn("_minute", minute_number("event_at")))
    before = Window.partitionBy("member_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (everything.groupBy("member_id", "_minute").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    rank = F.array_position(F.array(*map(F.lit, EVENTS)), F.col("event"))
    within = Window.partitionBy("member_id", "_minute").orderBy("event_at", rank, "source_id")
    return (everything.withColumn("_at", F.row_number().over(within)).join(minutes, ["member_id", "_minute"])
            .withColumn("seq", F.col("_before") + F.col("_at")).select(TIMELINE_COLUMNS))


def regions_of_members(members: DataFrame, stores: DataFrame) -> DataFrame:
    """member_id -> region of the member's home store (null when unknown)."""
    return (members.select("member_id", "home_store_id")
            .join(stores.select(F.col("store_id").alias("home_store_id"), "region"),
                  "home_store_id", "left")
            .select("member_id", "region"))


def performance_by_region(outcomes: DataFrame, members: DataFrame,
                          stores: DataFrame) -> DataFrame:
    regions = regions_of_members(members, stores)
    return offer_performance(outcomes.join(regions, "member_id", "left"),
                             ["region", "offer_type"])



def wave_lift(members: DataFrame, sends: DataFrame, purchases: DataFrame, first_week: str, weeks: int) -> DataFrame:
    """Per week: how the spend of members who were sent an offer changed, against all others.

    A change is a member's spend of the week less that of the week before.  Spend is summed
    per member and week first; the others' sums are what the sent group leaves of the whole.
    """
    known = members.select("member_id").distinct()
    spend = (purchases.where(F.col("amount") > 0).join(known, "member_id", "left_semi")
             .groupBy("member_id", week_start("ts").alias("week")).agg(F.sum("amount").alias("spend")))
    change = spend.unionByName(spend.select("member_id", F.date_add("week", 7).alias("week"), (-F.col("spend")).alias("spend")))
    sent = (sends.join(known, "member_id", "left_semi")
            .select("member_id", week_start("sent_at").alias("week")).distinct().withColumn("sent", F.lit(True)))
    sums = (change.join(sent, ["member_id", "week"], "left").groupBy("week")
            .agg(F.sum("spend").alias("all"), F.sum(F.when(F.col("sent"), F.col("spend"))).alias("of_sent")))
    numbers = sent.groupBy("week").agg(F.count(F.lit(1)).alias("n_sent"))
    report = members.sparkSession.range(weeks).select(
        F.date_add(F.lit(first_week).cast("date"), (F.col("id") * 7).cast("int")).alias("week"))
    of_sent, whole = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)") for c in ("of_sent", "all"))
    return (report.join(sums, "week", "left").join(numbers, "week", "left")
            .crossJoin(F.broadcast(known.agg(F.count(F.lit(1)).alias("_members"))))
            .withColumn("n_sent", F.coalesce("n_sent", F.lit(0)).cast("bigint"))
            .withColumn("n_other", F.col("_members") - F.col("n_sent"))
            .withColumn("change_sent", safe_div(of_sent, "n_sent"))
            .withColumn("change_other", safe_div(whole - of_sent, "n_other"))
            .select("week", "n_sent", "n_other", "change_sent", "change_other",
                    (F.col("change_sent") - F.col("change_other")).alias("lift")))
