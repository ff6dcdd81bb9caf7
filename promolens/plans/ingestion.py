"""Ingestion jobs: clean the raw feeds and write clean tables and quarantines.

Each job writes under ``out_dir`` (default: a fresh run folder under the
shared checkpoint root) and returns the clean table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import ingest as I
from promolens.session import run_dir
from promolens.sources.tables import Tables
from promolens.sources.writers import overwrite_partitions, write_table


def dedupe_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arrived row of every purchase with the number of copies delivered."""
    return I.dedupe_purchases(Tables(spark, tables_dir).purchase_log).select(
        *I.PURCHASE_COLUMNS, "copies")


def ingest_purchase_log(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Distinct purchases partitioned by purchase date; impossible timestamps quarantined.

    Reruns overwrite exactly the date partitions they produce, so running
    twice on the same input replaces rather than duplicates.
    """
    out = out_dir or run_dir(spark, "ingest_purchase_log")
    clean, quarantine = I.clean_purchases(Tables(spark, tables_dir).purchase_log)
    overwrite_partitions(clean, f"{out}/purchases", ["purchase_date"])
    write_table(quarantine, f"{out}/purchases_quarantine", mode="overwrite")
    return spark.read.parquet(f"{out}/purchases").select(*I.PURCHASE_COLUMNS, "purchase_date")


def ingest_offer_sends(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Distinct sends with standard channels; sends of unknown offers quarantined."""
    out = out_dir or run_dir(spark, "ingest_offer_sends")
    t = Tables(spark, tables_dir)
    clean, quarantine = I.clean_sends(t.offer_sends, t.offer_catalog)
    write_table(quarantine, f"{out}/sends_quarantine", mode="overwrite")
    write_table(clean, f"{out}/sends", mode="overwrite")
    return spark.read.parquet(f"{out}/sends")


def ingest_offer_views(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Views with double taps collapsed into one view each."""
    out = out_dir or run_dir(spark, "ingest_offer_views")
    write_table(I.collapse_views(Tables(spark, tables_dir).offer_views),
                f"{out}/views", mode="overwrite")
    return spark.read.parquet(f"{out}/views")


def ingest_profile_updates(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Distinct member changes; unusable ones quarantined with a reason."""
    out = out_dir or run_dir(spark, "ingest_profile_updates")
    t = Tables(spark, tables_dir)
    clean, quarantine = I.clean_profile_updates(t.profile_updates, t.members)
    write_table(quarantine, f"{out}/updates_quarantine", mode="overwrite")
    write_table(clean, f"{out}/updates", mode="overwrite")
    return spark.read.parquet(f"{out}/updates")


# Reference SQL (DuckDB, raw tables as views) for the de-duplicated purchases.
DEDUPE_PURCHASES_SQL = """
SELECT purchase_id, member_id, store_id, channel, ts, amount, logged_at, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY purchase_id) AS copies,
         row_number() OVER (PARTITION BY purchase_id ORDER BY logged_at) AS rn FROM purchase_log)
WHERE rn = 1
"""
