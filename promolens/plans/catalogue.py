"""Catalogue queries and jobs: ``(spark, tables_dir) -> DataFrame``.

Jobs that write tables put them in a fresh run folder under the shared
checkpoint root (``spark.checkpoint.dir``) unless ``out_dir`` is given, and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens import schemas
from promolens.functions.columns import CHANNELS, OFFER_TYPES
from promolens.operators import catalog as K
from promolens.operators import feed as FD
from promolens.session import run_dir
from promolens.sources.feed import CORRUPT, parse_feed, read_offers_jsonl
from promolens.sources.tables import Tables
from promolens.sources.writers import read_back, write_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).offer_catalog


def validate_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule violation in the catalogue, one row per offer and rule."""
    return K.validate_offers(_catalog(spark, tables_dir))


def filter_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bogo and discount offers on mobile or social needing a spend of at most 10."""
    return K.filter_offers(_catalog(spark, tables_dir), types=["bogo", "discount"],
                           any_channels=["mobile", "social"], max_difficulty=10)


def explode_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per offer and distinct delivery channel."""
    return K.explode_channels(_catalog(spark, tables_dir))


def encode_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 indicator per known delivery channel for every offer."""
    return K.encode_channels(_catalog(spark, tables_dir)).select(
        "id", *[f"channel_{c}" for c in CHANNELS])


def offer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-offer reward ratio, spend per day, validity hours and channel count."""
    return K.offer_metrics(_catalog(spark, tables_dir)).select(
        "id", "offer_type", "reward_ratio", "spend_per_day", "duration_hours", "n_channels")


def offer_type_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of offers and mean terms per offer type and channel."""
    return K.type_channel_summary(_catalog(spark, tables_dir))


def offer_summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type x channel summary with per-type subtotals and a grand total."""
    return K.summary_rollup(_catalog(spark, tables_dir))


def channel_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared offers and Jaccard index per pair of channels."""
    return K.channel_overlap(_catalog(spark, tables_dir))


def top_offers_by_type(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k offers of each type with the highest reward per unit of spend."""
    m = K.offer_metrics(_catalog(spark, tables_dir))
    return (K.top_offers(m, "reward_ratio", k, by=["offer_type"])
            .select("offer_type", F.col("rank").cast("int"), "id", "reward_ratio"))


def one_hot_offer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer type as three 0/1 columns."""
    return K.one_hot(_catalog(spark, tables_dir), "offer_type", OFFER_TYPES).select(
        "id", *[f"is_{t}" for t in OFFER_TYPES])


def export_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as Parquet partitioned by type and as JSON Lines.

    Refuses to write into folders that already hold data.  Returns the
    Parquet copy read back with the catalogue schema.
    """
    out = out_dir or run_dir(spark, "export_offers")
    cat = _catalog(spark, tables_dir)
    write_table(cat, f"{out}/parquet", "parquet", partition_by=["offer_type"])
    write_table(cat, f"{out}/jsonl", "json")
    back = read_back(spark, f"{out}/parquet", "parquet", schemas.OFFER_CATALOG)
    return back.select(*K.OFFER_FIELDS)


def _parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_feed(Tables(spark, tables_dir).offer_feed)


PARSED_COLUMNS = ["feed_id", "received_at", "id", "offer_type", "reward", "difficulty",
                  "duration", "channels", CORRUPT]


def ingest_offer_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw feed with the fixed offer schema and write the parsed table."""
    out = out_dir or run_dir(spark, "ingest_offer_feed")
    write_table(_parsed_feed(spark, tables_dir).select(*PARSED_COLUMNS),
                f"{out}/parsed_feed", mode="overwrite")
    return spark.read.parquet(f"{out}/parsed_feed")


def load_catalogue_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of catalogue files as delivered and write the loaded lines as a table."""
    out = out_dir or run_dir(spark, "load_catalogue_files")
    write_table(read_offers_jsonl(spark, folder), f"{out}/lines", mode="overwrite")
    return spark.read.parquet(f"{out}/lines")


def _quarantine(parsed: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    judged = FD.quarantine_feed(parsed)
    write_table(judged.where("valid").select(*PARSED_COLUMNS[:-1]),
                f"{out}/valid_feed", mode="overwrite")
    write_table(judged.where(~F.col("valid")).select(*PARSED_COLUMNS, "raw", "reasons"),
                f"{out}/feed_quarantine", mode="overwrite")
    return judged, parsed.sparkSession.read.parquet(f"{out}/valid_feed")


def quarantine_offer_feed(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Split parsed feed lines into valid revisions and a quarantine with reasons."""
    out = out_dir or run_dir(spark, "quarantine_offer_feed")
    _quarantine(_parsed_feed(spark, tables_dir), out)
    valid = spark.read.parquet(f"{out}/valid_feed").select(
        "feed_id", "id", F.lit(True).alias("valid"),
        F.array().cast("array<string>").alias("reasons"))
    bad = spark.read.parquet(f"{out}/feed_quarantine").select(
        "feed_id", "id", F.lit(False).alias("valid"), "reasons")
    return valid.unionByName(bad)


def merge_offer_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert valid feed revisions into the snapshot; latest revision wins."""
    out = out_dir or run_dir(spark, "merge_offer_feed")
    _, valid = _quarantine(_parsed_feed(spark, tables_dir), out)
    merged = FD.merge_feed(_catalog(spark, tables_dir), valid)
    write_table(merged, f"{out}/catalog_current", mode="overwrite")
    return spark.read.parquet(f"{out}/catalog_current")


def offer_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full history of each offer's terms as validity intervals."""
    out = out_dir or run_dir(spark, "offer_versions")
    _, valid = _quarantine(_parsed_feed(spark, tables_dir), out)
    hist = FD.offer_versions(_catalog(spark, tables_dir), valid)
    write_table(hist, f"{out}/offer_history", mode="overwrite")
    return spark.read.parquet(f"{out}/offer_history")


def catalogue_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole catalogue job: ingest and check the feed, merge it, report type x channel."""
    out = out_dir or run_dir(spark, "catalogue_report")
    ingest_offer_feed(spark, tables_dir, out)
    _, valid = _quarantine(_parsed_feed(spark, tables_dir), out)
    merged = FD.merge_feed(_catalog(spark, tables_dir), valid)
    write_table(merged, f"{out}/catalog_current", mode="overwrite")
    merged = spark.read.parquet(f"{out}/catalog_current")
    write_table(K.type_channel_summary(merged), f"{out}/report", mode="overwrite")
    return spark.read.parquet(f"{out}/report")


# Reference SQL (DuckDB, raw tables as views) stating what the catalogue
# queries above return; the test suite compares the two.
EXPLODE_CHANNELS_SQL = """
SELECT id, offer_type, channel FROM (
  SELECT id, offer_type, unnest(list_distinct(channels)) AS channel
  FROM offer_catalog WHERE len(channels) > 0
  UNION ALL
  SELECT id, offer_type, NULL AS channel FROM offer_catalog
  WHERE channels IS NULL OR len(channels) = 0)
"""

OFFER_TYPE_CHANNEL_SUMMARY_SQL = """
WITH e AS (
  SELECT c.*, x.channel FROM offer_catalog c JOIN (""" + EXPLODE_CHANNELS_SQL + """) x
  USING (id))
SELECT offer_type, channel, count(*) AS n_offers, avg(reward)::DOUBLE AS mean_reward,
       avg(difficulty)::DOUBLE AS mean_difficulty, avg(duration) AS mean_duration
FROM e GROUP BY ALL
"""

OFFER_METRICS_SQL = """
SELECT id, offer_type, reward::DOUBLE / nullif(difficulty, 0) AS reward_ratio,
       difficulty::DOUBLE / nullif(duration, 0) AS spend_per_day,
       duration * 24 AS duration_hours,
       CAST(len(list_distinct(channels)) AS INTEGER) AS n_channels
FROM offer_catalog
"""

ENCODE_CHANNELS_SQL = """
SELECT id,
       CAST(coalesce(list_contains(channels, 'web'), false) AS INTEGER) AS channel_web,
       CAST(coalesce(list_contains(channels, 'email'), false) AS INTEGER) AS channel_email,
       CAST(coalesce(list_contains(channels, 'mobile'), false) AS INTEGER) AS channel_mobile,
       CAST(coalesce(list_contains(channels, 'social'), false) AS INTEGER) AS channel_social
FROM offer_catalog
"""

FILTER_OFFERS_SQL = """
SELECT * FROM offer_catalog
WHERE offer_type IN ('bogo', 'discount') AND difficulty <= 10
  AND len(list_intersect(channels, ['mobile', 'social'])) > 0
"""

_RATIO = "SELECT *, reward::DOUBLE / nullif(difficulty, 0) AS reward_ratio FROM offer_catalog"

TOP_OFFERS_BY_TYPE_SQL = f"""
SELECT offer_type, CAST(rank AS INTEGER) AS rank, id, reward_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY offer_type ORDER BY reward_ratio DESC NULLS LAST, id) AS rank FROM ({_RATIO}))
WHERE rank <= 3
"""

OFFER_SUMMARY_ROLLUP_SQL = """
WITH e AS (SELECT c.*, x.channel FROM offer_catalog c JOIN (""" + EXPLODE_CHANNELS_SQL + """) x USING (id))
SELECT offer_type, channel, CAST(grouping(offer_type, channel) AS INTEGER) AS level, count(*) AS n_rows,
       avg(reward)::DOUBLE AS mean_reward, avg(difficulty)::DOUBLE AS mean_difficulty, avg(duration) AS mean_duration
FROM e GROUP BY ROLLUP (offer_type, channel)
"""

CHANNEL_OVERLAP_SQL = """
WITH c AS (SELECT DISTINCT id, channel FROM (SELECT id, unnest(channels) AS channel FROM offer_catalog) WHERE channel IS NOT NULL)
SELECT *, shared::DOUBLE / either AS jaccard FROM (
  SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared,
         (SELECT count(DISTINCT id) FROM c WHERE channel IN (a.channel, b.channel)) AS either
  FROM c a JOIN c b ON a.id = b.id AND a.channel < b.channel GROUP BY a.channel, b.channel)
"""

ONE_HOT_OFFER_TYPE_SQL = """
SELECT id, CAST(coalesce(offer_type = 'bogo', false) AS INTEGER) AS is_bogo,
       CAST(coalesce(offer_type = 'discount', false) AS INTEGER) AS is_discount,
       CAST(coalesce(offer_type = 'informational', false) AS INTEGER) AS is_informational
FROM offer_catalog
"""

VALIDATE_OFFERS_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM offer_catalog)
SELECT DISTINCT id, rule FROM (
  SELECT id, 'missing_field' AS rule FROM c WHERE id IS NULL OR offer_type IS NULL OR reward IS NULL OR difficulty IS NULL
                                               OR duration IS NULL OR channels IS NULL
  UNION ALL SELECT id, 'bad_id' FROM c WHERE NOT regexp_full_match(id, '[0-9a-f]{32}')
  UNION ALL SELECT id, 'duplicate_id' FROM c WHERE id IS NOT NULL AND n > 1
  UNION ALL SELECT id, 'unknown_type' FROM c WHERE offer_type NOT IN ('bogo', 'discount', 'informational')
  UNION ALL SELECT id, 'bad_channels' FROM c
            WHERE len(channels) = 0 OR len(channels) <> len(list_intersect(channels, ['web', 'email', 'mobile', 'social']))
  UNION ALL SELECT id, 'bad_duration' FROM c WHERE duration <= 0
  UNION ALL SELECT id, 'bad_terms' FROM c
            WHERE (offer_type = 'bogo' AND NOT (reward = difficulty AND difficulty > 0))
               OR (offer_type = 'discount' AND NOT (0 < reward AND reward < difficulty))
               OR (offer_type = 'informational' AND NOT (reward = 0 AND difficulty = 0)))
"""
