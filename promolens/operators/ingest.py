"""Ingestion of the raw feeds: repeated deliveries, standard codes, quarantines.

Each ``clean_*`` function returns ``(clean, quarantine)``.  The quarantine
keeps the offending rows with a ``reason`` so nothing is silently lost:
clean rows plus quarantined keys always add up to the distinct keys in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import clean_code
from promolens.functions.dedupe import distinct_by_key, first_per_key

# Purchases before this instant come from tills whose clock was reset.
EARLIEST_VALID_TS = "2025-01-01 00:00:00"
# Views of one offer closer than this are one double tap.
DOUBLE_TAP_SECONDS = 10

PURCHASE_COLUMNS = ["purchase_id", "member_id", "store_id", "channel", "ts", "amount",
                    "logged_at"]
SEND_COLUMNS = ["send_id", "member_id", "offer_id", "channel", "sent_at", "logged_at"]
UPDATE_COLUMNS = ["update_id", "member_id", "updated_at", "logged_at", "op", "tier",
                  "income", "home_store_id", "email"]
PROFILE_FIELDS = ["tier", "income", "home_store_id", "email"]


def dedupe_purchases(purchase_log: DataFrame) -> DataFrame:
    """First-arrived row of every purchase, with the number of ``copies`` delivered."""
    return first_per_key(purchase_log, ["purchase_id"], "logged_at", count_as="copies")


def clean_purchases(purchase_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct purchases with ``purchase_date``; impossible timestamps quarantined.

    A purchase is quarantined (reason ``bad_ts``) when its ``ts`` lies
    before 2025-01-01 or after its own ``logged_at``.
    """
    first = first_per_key(purchase_log, ["purchase_id"], "logged_at").select(*PURCHASE_COLUMNS)
    bad = ((F.col("ts") < F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz"))
           | (F.col("ts") > F.col("logged_at")))
    clean = first.where(~bad).withColumn("purchase_date", F.to_date("ts"))
    quarantine = first.where(bad).withColumn("reason", F.lit("bad_ts"))
    return clean, quarantine


def clean_sends(sends: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct sends with a standard channel; sends of unknown offers quarantined."""
    d = (distinct_by_key(sends, ["send_id"])
         .withColumn("channel", clean_code("channel"))
         .select(*SEND_COLUMNS))
    ids = catalog.select(F.col("id").alias("offer_id")).distinct()
    clean = d.join(ids, "offer_id", "left_semi").select(*SEND_COLUMNS)
    quarantine = (d.join(ids, "offer_id", "left_anti").select(*SEND_COLUMNS)
                  .withColumn("reason", F.lit("unknown_offer")))
    return clean, quarantine


def collapse_views(views: DataFrame, gap_seconds: int = DOUBLE_TAP_SECONDS) -> DataFrame:
    """One row per tap group: a view less than ``gap_seconds`` after the previous
    view of the same member and offer joins its group (chains continue)."""
    order = Window.partitionBy("member_id", "offer_id").orderBy("viewed_at", "view_id")
    gap = F.timestamp_diff("MICROSECOND", F.lag("viewed_at").over(order), F.col("viewed_at"))
    starts = views.withColumn(
        "_start", F.when(gap.isNull() | (gap >= gap_seconds * 1_000_000), 1).otherwise(0))
    grouped = starts.withColumn("_group", F.sum("_start").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first = F.struct("viewed_at", "view_id", "channel")
    return (grouped.groupBy("member_id", "offer_id", "_group")
            .agg(F.min(first).alias("_f"), F.count(F.lit(1)).alias("taps"))
            .select(F.col("_f.view_id").alias("view_id"), "member_id", "offer_id",
                    F.col("_f.channel").alias("channel"),
                    F.col("_f.viewed_at").alias("viewed_at"), "taps"))


def clean_profile_updates(updates: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct changes; unusable ones quarantined with the first reason that applies:
    ``unknown_member``, ``unknown_op``, ``empty_update``."""
    d = distinct_by_key(updates, ["update_id"]).select(*UPDATE_COLUMNS)
    known = members.select("member_id", F.lit(True).alias("_known"))
    none_set = F.lit(True)
    for f in PROFILE_FIELDS:
        none_set = none_set & F.col(f).isNull()
    reason = (F.when(F.col("_known").isNull(), "unknown_member")
              .when(~F.col("op").isin("update", "delete") | F.col("op").isNull(), "unknown_op")
              .when((F.col("op") == "update") & none_set, "empty_update"))
    judged = d.join(known, "member_id", "left").withColumn("reason", reason)
    clean = judged.where(F.col("reason").isNull()).select(*UPDATE_COLUMNS)
    quarantine = judged.where(F.col("reason").isNotNull()).select(*UPDATE_COLUMNS, "reason")
    return clean, quarantine
