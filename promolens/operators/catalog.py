"""Offer catalogue operators: rules, selection, channel encodings, summaries.

A catalogue row has six fields: ``id`` (32 lower-case hex digits),
``offer_type`` (bogo, discount, informational), ``reward``, ``difficulty``
(the spend needed to earn the reward), ``duration`` (days valid after the
send) and ``channels`` (a list of web, email, mobile, social).

Catalogues are small, but every operator here is a plain DataFrame
expression, so it runs unchanged on a catalogue of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import CHANNELS, OFFER_TYPES, safe_div

OFFER_FIELDS = ["id", "offer_type", "reward", "difficulty", "duration", "channels"]
ID_PATTERN = r"^[0-9a-f]{32}\z"
# Rules a catalogue row can break, in the order they are reported.
RULES = ["missing_field", "bad_id", "duplicate_id", "unknown_type", "bad_channels",
         "bad_duration", "bad_terms"]


def _lit_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def rule_conditions(include_duplicates: bool = True) -> list[tuple[str, Column]]:
    """(rule, condition) pairs; a condition is true exactly when the rule is broken.

    A null field raises only ``missing_field``: every other rule is false
    when a field it needs is null.  Nothing is trimmed or case-folded.
    """
    c = F.col
    missing = F.lit(False)
    for f in OFFER_FIELDS:
        missing = missing | c(f).isNull()
    bad_value = F.exists("channels", lambda x: x.isNull() | ~x.isin(*CHANNELS))
    repeated = F.size(F.array_distinct("channels")) < F.size("channels")
    t, r, d = c("offer_type"), c("reward"), c("difficulty")
    known = t.isNotNull() & r.isNotNull() & d.isNotNull()
    terms_ok = (F.when(~known, F.lit(True)).when(t == "bogo", (r == d) & (d > 0))
                .when(t == "discount", (r > 0) & (r < d))
                .when(t == "informational", (r == 0) & (d == 0)))
    rules = [
        ("missing_field", missing),
        ("bad_id", ~c("id").rlike(ID_PATTERN)),
        ("duplicate_id", c("_id_rows") > 1),
        ("unknown_type", ~t.isin(*OFFER_TYPES)),
        ("bad_channels", (F.size("channels") == 0) | bad_value | repeated),
        ("bad_duration", c("duration") <= 0),
        ("bad_terms", ~terms_ok),
    ]
    if not include_duplicates:
        rules = [(n, cond) for n, cond in rules if n != "duplicate_id"]
    return [(n, F.coalesce(cond, F.lit(False))) for n, cond in rules]


def broken_rules(df: DataFrame, include_duplicates: bool = True) -> Column:
    """Sorted array of the rules a row breaks (``_id_rows`` needed for duplicates)."""
    names = [F.when(cond, F.lit(name)) for name, cond in rule_conditions(include_duplicates)]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))


def validate_offers(offers: DataFrame) -> DataFrame:
    """One row per distinct (id, rule) that a catalogue row breaks; drops nothing."""
    counted = offers.withColumn(
        "_id_rows", F.when(F.col("id").isNotNull(),
                           F.count(F.lit(1)).over(Window.partitionBy("id"))))
    return (counted.select("id", F.explode(broken_rules(counted)).alias("rule"))
            .distinct())


def filter_offers(offers: DataFrame, types: Sequence[str] | None = None,
                  any_channels: Sequence[str] | None = None,
                  all_channels: Sequence[str] | None = None,
                  max_difficulty: int | None = None) -> DataFrame:
    """Keep rows meeting every given condition; a null or empty field fails its test."""
    cond = F.lit(True)
    if types is not None:
        cond = cond & F.col("offer_type").isin(*types)
    if any_channels is not None:
        cond = cond & F.arrays_overlap("channels", _lit_array(any_channels))
    if all_channels is not None:
        for ch in all_channels:
            cond = cond & F.array_contains("channels", ch)
    if max_difficulty is not None:
        cond = cond & (F.col("difficulty") <= max_difficulty)
    return offers.where(F.coalesce(cond, F.lit(False)))


def explode_channels(offers: DataFrame, keep: Sequence[str] = ("id", "offer_type")) -> DataFrame:
    """One row per offer and distinct channel; no channel gives one null-channel row."""
    return offers.select(*keep, F.explode_outer(F.array_distinct("channels")).alias("channel"))


def encode_channels(offers: DataFrame, vocabulary: Sequence[str] = CHANNELS) -> DataFrame:
    """Add ``channel_<name>`` 0/1 columns; a null list gives zeros."""
    return offers.withColumns({
        f"channel_{name}": F.coalesce(F.array_contains("channels", name).cast("int"), F.lit(0))
        for name in vocabulary})


def offer_metrics(offers: DataFrame) -> DataFrame:
    """Add reward_ratio, spend_per_day, duration_hours and n_channels; never fails."""
    return offers.withColumns({
        "reward_ratio": safe_div("reward", "difficulty"),
        "spend_per_day": safe_div("difficulty", "duration"),
        "duration_hours": F.col("duration") * F.lit(24.0),
        "n_channels": F.when(F.col("channels").isNotNull(),
                             F.size(F.array_distinct("channels"))).cast("int"),
    })


def _term_means() -> list[Column]:
    return [F.avg("reward").alias("mean_reward"),
            F.avg("difficulty").alias("mean_difficulty"),
            F.avg("duration").alias("mean_duration")]


def type_channel_summary(offers: DataFrame) -> DataFrame:
    """Offers and mean terms per (offer_type, channel), one row per offer and channel."""
    pairs = explode_channels(offers, ["id", "offer_type", "reward", "difficulty", "duration"])
    return (pairs.groupBy("offer_type", "channel")
            .agg(F.count(F.lit(1)).alias("n_offers"), *_term_means()))


def summary_rollup(offers: DataFrame) -> DataFrame:
    """Type x channel detail (level 0), per-type subtotals (1) and a grand total (3)."""
    pairs = explode_channels(offers, ["id", "offer_type", "reward", "difficulty", "duration"])
    return (pairs.rollup("offer_type", "channel")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count(F.lit(1)).alias("n_rows"), *_term_means())
            .select("offer_type", "channel", "level", "n_rows",
                    "mean_reward", "mean_difficulty", "mean_duration"))


def channel_overlap(offers: DataFrame) -> DataFrame:
    """Shared offers and Jaccard index for each pair of channels used together.

    Pairs are formed inside each offer's own (short) channel set, so the
    work is linear in the catalogue; per-channel totals give ``either``.
    """
    sets = offers.select(
        "id", F.array_sort(F.array_distinct(F.array_compact("channels"))).alias("chs"))
    per_channel = (sets.select(F.explode("chs").alias("channel"))
                   .groupBy("channel").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select(F.posexplode("chs").alias("i", "channel_a"), "chs")
             .select("channel_a", F.explode(F.slice("chs", F.col("i") + 2, F.size("chs")))
                     .alias("channel_b")))
    shared = pairs.groupBy("channel_a", "channel_b").agg(F.count(F.lit(1)).alias("shared"))
    a = per_channel.select(F.col("channel").alias("channel_a"), F.col("n").alias("_na"))
    b = per_channel.select(F.col("channel").alias("channel_b"), F.col("n").alias("_nb"))
    return (shared.join(a, "channel_a").join(b, "channel_b")
            .withColumn("either", F.col("_na") + F.col("_nb") - F.col("shared"))
            .withColumn("jaccard", safe_div("shared", "either"))
            .select("channel_a", "channel_b", "shared", "either", "jaccard"))


def top_offers(offers: DataFrame, metric: str, k: int,
               by: Sequence[str] | None = None) -> DataFrame:
    """The k highest rows by ``metric`` (nulls last, ties to the lower id), per group.

    Per group it is planned as a window rank with a group limit, so each group keeps only k
    rows before the final sort.  Over the whole table every task keeps its own k highest rows,
    and only those are ranked together.
    """
    order = [F.col(metric).desc_nulls_last(), F.col("id").asc()]
    if not by:
        best = offers.orderBy(*order).limit(k).agg(F.collect_list(F.struct(*offers.columns)).alias("_best"))
        return (best.select(F.posexplode("_best").alias("_at", "_row"))
                .select("_row.*", (F.col("_at") + 1).alias("rank")))
    w = Window.partitionBy(*by).orderBy(*order)
    return (offers.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def one_hot(df: DataFrame, column: str, categories: Sequence[str],
            prefix: str = "is_") -> DataFrame:
    """One 0/1 column per category; null and unseen values give all zeros."""
    return df.withColumns({
        f"{prefix}{cat}": F.coalesce((F.col(column) == cat).cast("int"), F.lit(0))
        for cat in categories})
