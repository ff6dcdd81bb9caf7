"""Store and channel revenue reports over distinct purchases.

Every report aggregates purchases first (hash aggregates combine map-side,
so the flagship store or a shared account costs no more than its number of
groups) and joins the fixed-size store table afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import hour_start, hours_between, minute_number, safe_div, week_start
from promolens.operators.members import SPAN_END_EXCLUSIVE, SPAN_START, _in_span
from promolens.operators.percentiles import exact_percentiles
from promolens.session import materialize

DEC28 = "decimal(28,2)"


def _zero() -> Column:
    return F.lit(0).cast(DEC28)


def daily_store_revenue(purchases: DataFrame) -> DataFrame:
    """Per store and day: purchases, gross, refunds and net (zero amounts make the row only)."""
    pos, neg = F.col("amount") > 0, F.col("amount") < 0
    return (purchases.where(F.col("store_id").isNotNull())
            .groupBy("store_id", F.to_date("ts").alias("day"))
            .agg(F.count_if(pos).alias("purchases"),
                 F.coalesce(F.sum(F.when(pos, F.col("amount"))), _zero()).alias("gross"),
                 F.count_if(neg).alias("refunds"),
                 F.coalesce(F.sum(F.when(neg, F.col("amount"))), _zero()).alias("refund_total"))
            .withColumn("net", (F.col("gross") + F.col("refund_total")).cast("decimal(29,2)")))


def _store_regions(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "region")


def hourly_revenue_by_region(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Net spend and purchase count per store region and hour within the campaign span."""
    per_store = (purchases.where(_in_span())
                 .groupBy("store_id", hour_start("ts").alias("hour"))
                 .agg(F.count_if(F.col("amount") > 0).alias("purchases"),
                      F.sum("amount").alias("net")))
    return (per_store.join(_store_regions(stores), "store_id", "left")
            .groupBy("region", "hour")
            .agg(F.sum("purchases").cast("bigint").alias("purchases"),
                 F.sum("net").cast(DEC28).alias("net")))


def refund_rate_by_store(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store: refunds against purchases by count and by amount."""
    pos, neg = F.col("amount") > 0, F.col("amount") < 0
    per = (purchases.where(F.col("store_id").isNotNull()).groupBy("store_id")
           .agg(F.count_if(pos).alias("purchases"),
                F.sum(F.when(pos, F.col("amount"))).alias("gross"),
                F.count_if(neg).alias("refunds"),
                F.sum(F.when(neg, -F.col("amount"))).alias("refund_amount")))
    return (_store_regions(stores).join(per, "store_id", "left")
            .select("store_id", "region",
                    F.coalesce("purchases", F.lit(0).cast("bigint")).alias("purchases"),
                    F.coalesce("gross", _zero()).cast(DEC28).alias("gross"),
                    F.coalesce("refunds", F.lit(0).cast("bigint")).alias("refunds"),
                    F.coalesce("refund_amount", _zero()).cast(DEC28).alias("refund_amount"))
            .withColumn("refund_rate", safe_div("refunds", "purchases"))
            .withColumn("refund_share", safe_div("refund_amount", "gross")))


def late_arrivals(purchase_log: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per arrival day and channel: rows, late rows and the worst delay in hours."""
    delay = hours_between("logged_at", "ts")
    return (purchase_log.groupBy(F.to_date("logged_at").alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > late_after_hours).alias("late"),
                 F.max(delay).alias("max_delay_hours"))
            .withColumn("late_share", safe_div("late", "rows"))
            .select("day", "channel", "rows", "late", "late_share", "max_delay_hours"))


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Per member: number, mean and exact median of hours between consecutive purchases.

    The previous purchase is found inside (member, minute) partitions; only the
    first purchase of a minute looks back, to the last purchase of the member's
    previous active minute, through a small per-(member, minute) table.  A member
    with a very large number of purchases is thus spread over many tasks.
    """
    p = (purchases.where(F.col("member_id").isNotNull() & (F.col("amount") > 0) & _in_span())
         .select("member_id", "purchase_id", "ts", minute_number("ts").alias("_d")))
    in_minute = Window.partitionBy("member_id", "_d").orderBy("ts", "purchase_id")
    p = p.withColumn("_prev", F.lag("ts").over(in_minute))
    last_of_minute = (p.groupBy("member_id", "_d").agg(F.max("ts").alias("_last"))
                     .withColumn("_prev_last", F.lag("_last").over(
                         Window.partitionBy("member_id").orderBy("_d")))
                     .select("member_id", "_d", "_prev_last"))
    gaps = (p.join(last_of_minute, ["member_id", "_d"], "left")
            .withColumn("_prev", F.coalesce("_prev", "_prev_last"))
            .where(F.col("_prev").isNotNull())
            .select("member_id", F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("ts")).alias("gap")))
    # Whole microseconds add up without rounding.
    found = exact_percentiles(gaps, "gap", {"median_gap_hours": 0.5}, ["member_id"], count="n_gaps", mean="mean_gap_hours")
    return found.select("member_id", "n_gaps", *((F.col(c) / 3.6e9).alias(c) for c in ("mean_gap_hours", "median_gap_hours")))


def region_revenue_moving_average(purchases: DataFrame, stores: DataFrame,
                                  days: int = 7) -> DataFrame:
    """Daily net spend per region over every span day, with a trailing moving average."""
    per_store_day = (purchases.where(_in_span())
                     .groupBy("store_id", F.to_date("ts").alias("day"))
                     .agg(F.sum("amount").alias("net")))
    daily = (per_store_day.join(_store_regions(stores), "store_id", "left")
             .groupBy("region", "day").agg(F.sum("net").cast(DEC28).alias("net")))
    span_days = F.sequence(F.lit(SPAN_START).cast("date"),
                           F.date_sub(F.lit(SPAN_END_EXCLUSIVE).cast("date"), 1))
    grid = (daily.select("region").distinct()
            .select("region", F.explode(span_days).alias("day")).alias("g"))
    d = daily.alias("d")
    cond = [F.col("g.region").eqNullSafe(F.col("d.region")), F.col("g.day") == F.col("d.day")]
    full = (grid.join(d, cond, "left")
            .select("g.region", "g.day", F.coalesce(F.col("d.net"), _zero()).alias("net")))
    trailing = Window.partitionBy("region").orderBy("day").rowsBetween(-(days - 1), 0)
    return full.withColumn("avg_7d", F.avg(F.col("net").cast("double")).over(trailing))


def store_weekly_rank(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank stores within their region by weekly net spend; share of the region's net."""
    weekly = (purchases.where(_in_span() & F.col("store_id").isNotNull())
              .groupBy(week_start("ts").alias("week"), "store_id")
              .agg(F.sum("amount").cast(DEC28).alias("net")))
    ranked = weekly.join(_store_regions(stores), "store_id", "inner")
    region_week = Window.partitionBy("region", "week")
    return (ranked
            .withColumn("rank", F.rank().over(region_week.orderBy(F.col("net").desc())).cast("int"))
            .withColumn("share", safe_div("net", F.sum("net").over(region_week)))
            .select("week", "store_id", "region", "net", "rank", "share"))


def match_refunds(purchases: DataFrame) -> DataFrame:
    """Each refund with the purchase it reverses, or null.

    A refund picks the latest purchase of its member, store and exact amount up to its own
    time.  Purchases and refunds of one such group are read in order of time, so no
    refund is compared with all purchases.  A purchase picked by several refunds goes to the
    earliest.
    """
    group = ["member_id", "store_id", "_size"]
    order = ["ts", "_refund", "purchase_id"]
    rows = (purchases.where(F.col("member_id").isNotNull() & (F.col("amount") != 0))
            .select("purchase_id", "member_id", "store_id", "ts", "amount",
                    F.abs("amount").alias("_size"), (F.col("amount") < 0).alias("_refund")))
    latest = F.last(F.when(~F.col("_refund"), F.col("purchase_id")), ignorenulls=True).over(
        Window.partitionBy(*group).orderBy(*order))
    picked = rows.withColumn("_picked", latest).where("_refund")
    turn = F.row_number().over(Window.partitionBy("_picked").orderBy("ts", "purchase_id"))
    found = picked.where(F.col("_picked").isNotNull()).withColumn("_turn", turn).where("_turn = 1")
    return (purchases.where(F.col("amount") < 0)
            .join(found.select("purchase_id", F.col("_picked").alias("original_id")), "purchase_id", "left")
            .select(F.col("purchase_id").alias("refund_id"), "member_id", F.col("ts").alias("refunded_at"),
                    "amount", "original_id"))


def revenue_as_reported(purchases: DataFrame) -> DataFrame:
    """Net revenue of each day as it stood at the end of every day on which rows of it arrived."""
    arrivals = (purchases.groupBy(F.to_date("ts").alias("day"), F.to_date("logged_at").alias("reported_on"))
                .agg(F.count(F.lit(1)).alias("arrived"), F.sum("amount").cast(DEC28).alias("change")))
    so_far = Window.partitionBy("day").orderBy("reported_on").rowsBetween(Window.unboundedPreceding, 0)
    return arrivals.withColumn("net", F.sum("change").over(so_far).cast(DEC28))


def unusual_store_days(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Open days on which a store made far fewer or more purchases than on its other days.

    Far means beyond 1.5 times the distance between the store's quartiles; days without a purchase
    count as 0.
    """
    made = (purchases.where((F.col("amount") > 0) & F.col("store_id").isNotNull() & _in_span())
            .groupBy("store_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("purchases")))
    days = F.sequence(F.lit(SPAN_START).cast("date"), F.date_sub(F.lit(SPAN_END_EXCLUSIVE).cast("date"), 1))
    opened = (stores.withColumn("day", F.explode(days))
              .where((F.col("opened_on") <= F.col("day")) & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("day"))))
              .select("store_id", "day"))
    daily = materialize(opened.join(made, ["store_id", "day"], "left").withColumn("purchases", F.coalesce("purchases", F.lit(0).cast("bigint"))),
                        "unusual-store-days", "daily", cache=False)
    quartiles = exact_percentiles(daily, "purchases", {"q1": 0.25, "q3": 0.75}, ["store_id"])
    return (daily.join(quartiles, "store_id")
            .withColumns({"lower": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "upper": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
            .where((F.col("purchases") < F.col("lower")) | (F.col("purchases") > F.col("upper")))
            .select("store_id", "day", "purchases", "lower", "upper"))


def similar_stores(purchases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other stores that share the largest part of their members with each store.

    Similarity is the number of shared members by that of all members of both stores.  Visits are
    reduced to one row per member and store first, so a busy member counts once, and a pair of
    stores is counted on the map side.
    """
    visits = materialize(purchases.where(F.col("member_id").isNotNull() & F.col("store_id").isNotNull() & (F.col("amount") > 0))
                         .select("member_id", "store_id").distinct(), "similar-stores", "visits", cache=False)
    sizes = visits.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (visits.join(visits.withColumnRenamed("store_id", "other_id"), "member_id").where("store_id <> other_id")
             .groupBy("store_id", "other_id").agg(F.count(F.lit(1)).alias("shared"))
             .join(sizes, "store_id").join(sizes.select(F.col("store_id").alias("other_id"), F.col("n").alias("m")), "other_id")
             .withColumn("similarity", safe_div("shared", F.col("n") + F.col("m") - F.col("shared"))))
    best = Window.partitionBy("store_id").orderBy(F.desc("similarity"), "other_id")
    return (pairs.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select("store_id", "rank", "other_id", "shared", "similarity"))
