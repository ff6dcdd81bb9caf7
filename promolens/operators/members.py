"""Member profiles: cleaning, change-feed merge, tier history and member reports.

Purchase-based member reports first aggregate purchases per member (or per
member and period) and only then join the member table, so a shared house
account with a large share of all purchases becomes one row before any
join and never skews a join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import TIERS, month_start, safe_div, strip, week_start
from promolens.functions.dedupe import distinct_by_key
from promolens.functions.ranking import with_rank
from promolens.operators.ingest import PROFILE_FIELDS
from promolens.operators.percentiles import exact_percentiles, join_groups
from promolens.session import materialize

UNKNOWN_BIRTH_YEAR = 1900
# Reference year for ages and last day of the campaign span.
AGE_YEAR = 2025
SPAN_START = "2025-03-03"
SPAN_END_EXCLUSIVE = "2025-04-28"
SPAN_LAST_DAY = "2025-04-27"

MEMBER_COLUMNS = ["member_id", "joined_on", "birth_year", "gender", "income",
                  "home_store_id", "tier", "email"]
CLEAN_COLUMNS = ["member_id", "joined_on", "birth_year", "age", "gender", "income",
                 "home_store_id", "tier", "email", "future_join", "complete"]
AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def clean_gender(c: str | Column) -> Column:
    g = F.upper(strip(c))
    return F.when(g.isin("F", "M", "O"), g)


def clean_members(members: DataFrame) -> DataFrame:
    """Standard gender codes, unknown birth year as null, age, email form, flags.

    Idempotent: cleaning a cleaned table changes nothing.
    """
    by = F.when(F.col("birth_year") != UNKNOWN_BIRTH_YEAR, F.col("birth_year"))
    out = members.withColumns({
        "gender": clean_gender("gender"),
        "birth_year": by,
        "email": F.lower(strip("email")),
    })
    out = out.withColumns({
        "age": (F.lit(AGE_YEAR) - F.col("birth_year")).cast("int"),
        "future_join": F.col("joined_on") > F.lit(SPAN_LAST_DAY).cast("date"),
        "complete": (F.col("gender").isNotNull() & F.col("birth_year").isNotNull()
                     & F.col("income").isNotNull()),
    })
    extra = [c for c in out.columns if c not in CLEAN_COLUMNS]
    return out.select(*CLEAN_COLUMNS, *extra)


def _change_order() -> Column:
    """Total order of a member's changes: when they happened, then update_id."""
    return F.struct("updated_at", "update_id")


def apply_profile_updates(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the change feed into the member snapshot.

    Changes apply in the order they happened (``updated_at``, then
    ``update_id``), whatever their arrival order; a member whose last change
    is a delete is removed; each field takes the value of the last update
    that sets it.  Done as one grouped aggregate per member (map-side
    combined), so applying the feed twice or in pieces gives the same table.
    """
    u = (distinct_by_key(updates, ["update_id"])
         .where(F.col("op").isin("update", "delete"))
         .join(members.select("member_id"), "member_id", "left_semi"))
    order = _change_order()
    is_update = F.col("op") == "update"
    aggs = [F.max_by("op", order).alias("_last_op"),
            F.max("updated_at").alias("last_change_at")]
    for f in PROFILE_FIELDS:
        aggs.append(F.max_by(f, F.when(is_update & F.col(f).isNotNull(), order)).alias(f"_new_{f}"))
    changes = u.groupBy("member_id").agg(*aggs)
    merged = members.join(changes, "member_id", "left")
    merged = merged.where(F.col("_last_op").isNull() | (F.col("_last_op") != "delete"))
    return merged.select(
        "member_id", "joined_on", "birth_year", "gender",
        F.coalesce("_new_income", "income").alias("income"),
        F.coalesce("_new_home_store_id", "home_store_id").alias("home_store_id"),
        F.coalesce("_new_tier", "tier").alias("tier"),
        F.coalesce("_new_email", "email").alias("email"),
        "last_change_at")


def profile_versions(members: DataFrame, updates: DataFrame) -> DataFrame:
    """What was known of each member from when to when, removals included.

    Every moment with changes opens a version, from ``valid_from`` (null for the first) up to
    ``valid_to`` (null for the last).  Changes apply in the order they happened, so when they
    arrived or how often makes no difference.  A removed member has a version with ``removed``.
    """
    fields = ["tier", "income", "home_store_id"]
    changes = (distinct_by_key(updates, ["update_id"])
               .where(F.col("op").isin("update", "delete") & F.col("updated_at").isNotNull())
               .join(members.select("member_id"), "member_id", "left_semi")
               .select("member_id", "updated_at", "update_id", "op",
                       *(F.when(F.col("op") == "update", F.col(f)).alias(f) for f in fields)))
    start = members.select("member_id", *fields)
    order = Window.partitionBy("member_id").orderBy("updated_at", "update_id")
    known = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = start.unionByName(changes, allowMissingColumns=True).select(
        "member_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(order).alias("valid_to"),
        F.coalesce(F.col("op") == "delete", F.lit(False)).alias("removed"),
        *(F.last(f, ignorenulls=True).over(known).alias(f) for f in fields))
    # Of changes at one moment only the last opens a version.
    return versions.where("valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to")


def with_profile(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """``purchases`` with the member's tier, income and home store at the time of each.

    They are null for anonymous purchases and for members removed by then or unknown.  Purchases
    are joined by member, so those of a very busy one are read by one task.
    """
    then = versions.where("NOT removed").withColumnRenamed("member_id", "_member")
    at = ((F.col("member_id") == F.col("_member"))
          & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("ts")))
          & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to"))))
    return (purchases.select("purchase_id", "member_id", "store_id", "ts", "amount").join(then, at, "left")
            .select("purchase_id", "member_id", "store_id", "ts", "amount", "tier", "income", "home_store_id"))


def tier_history(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity intervals of each member's tier from the snapshot and the feed.

    Version 1 is the snapshot tier (``valid_from`` null).  An update with a
    different non-null tier opens a new version; the first delete closes
    the current version and nothing follows it.
    """
    u = (distinct_by_key(updates, ["update_id"])
         .join(members.select("member_id"), "member_id", "left_semi"))
    first_delete = (u.where(F.col("op") == "delete").groupBy("member_id")
                    .agg(F.min(F.struct("updated_at", "update_id")).alias("_del")))
    tiers = (u.where((F.col("op") == "update") & F.col("tier").isNotNull())
             .join(first_delete, "member_id", "left")
             .where(F.col("_del").isNull()
                    | (F.struct("updated_at", "update_id") < F.col("_del")))
             .select("member_id", "tier", F.col("updated_at").alias("valid_from"),
                     F.col("update_id").alias("_uid"), F.lit(1).alias("_src")))
    snap = members.select("member_id", "tier",
                          F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                          F.lit(None).cast("bigint").alias("_uid"), F.lit(0).alias("_src"))
    order = Window.partitionBy("member_id").orderBy("_src", "valid_from", "_uid")
    rows = snap.unionByName(tiers)
    changed = rows.withColumn(
        "_keep", F.lag("_src").over(order).isNull()
        | ~F.col("tier").eqNullSafe(F.lag("tier").over(order))).where("_keep")
    versions = (changed
                .withColumn("version", F.row_number().over(order).cast("int"))
                .withColumn("_next", F.lead("valid_from").over(order))
                .withColumn("_is_last", F.lead("_src").over(order).isNull())
                .join(first_delete, "member_id", "left"))
    valid_to = F.when(F.col("_is_last"), F.col("_del.updated_at")).otherwise(F.col("_next"))
    return versions.select(
        "member_id", "version", "tier", "valid_from", valid_to.alias("valid_to"),
        (F.col("_is_last") & valid_to.isNull()).alias("is_current"))


def age_band(age: str | Column) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    band = F.when(a.isNull(), F.lit(None).cast("string"))
    for upper, label in AGE_BANDS:
        band = band.when(a < upper, label)
    return band.otherwise("65+")


def member_demographics(clean: DataFrame) -> DataFrame:
    """Members and income statistics per cleaned gender and age band."""
    banded, by = clean.withColumn("age_band", age_band("age")), ["gender", "age_band"]
    groups = banded.groupBy(*by).agg(F.count(F.lit(1)).alias("members"), F.count("income").alias("with_income"),
                                     F.avg("income").alias("mean_income"))
    return join_groups(groups, exact_percentiles(banded, "income", {"median_income": 0.5}, by), by)


def impute(df: DataFrame, how: dict[str, str], by: str, fit_on: DataFrame) -> DataFrame:
    """Fill missing values with the ``mean``, ``median`` or ``mode`` of the row's group.

    ``how`` says which for each column.  Null and NaN are missing.  Group values are learned from
    ``fit_on``; a group without any leaves null.  Ties of a mode go to the smallest value.
    Adds ``filled``, the number of values filled in the row.
    """
    def known(frame: DataFrame, name: str) -> Column:
        c = F.col(name)
        return F.when(~F.isnan(c), c) if dict(frame.dtypes)[name] in ("double", "float") else c

    learn = {"mean": F.avg, "mode": lambda c: F.mode(c, deterministic=True)}
    values = fit_on.groupBy(by).agg(F.count(F.lit(1)).alias("_rows"), *(
        learn[kind](known(fit_on, name)).alias(f"_{name}") for name, kind in how.items() if kind != "median"))
    for name, kind in how.items():
        if kind == "median":
            values = join_groups(values, exact_percentiles(fit_on, known(fit_on, name), {f"_{name}": 0.5}, [by]), [by])
    own = join_groups(df.withColumns({name: known(df, name) for name in how}), values, [by])
    filled = sum((F.when(F.col(name).isNull() & F.col(f"_{name}").isNotNull(), 1).otherwise(0) for name in how), F.lit(0))
    return (own.withColumn("filled", filled)
            .withColumns({name: F.coalesce(name, f"_{name}") for name in how})
            .select(*df.columns, "filled"))


def impute_income(clean: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Fill missing (null or NaN) incomes with the median of the member's gender group.

    The medians are learned from ``fit_on`` (default: all rows); one row per
    gender, so the lookup is a small broadcast join.
    """
    def valid_income(df: DataFrame) -> DataFrame:
        return df.withColumn("income", F.when(~F.isnan("income"), F.col("income")))
    base = valid_income(clean)
    medians = exact_percentiles(valid_income(fit_on if fit_on is not None else clean), "income", {"_median": 0.5}, ["gender"])
    return join_groups(base, F.broadcast(medians), ["gender"]).select(
        "member_id", "gender", F.coalesce("income", "_median").alias("income"),
        (F.col("income").isNull() & F.col("_median").isNotNull()).alias("imputed"))


def crosstab(df: DataFrame, row: str, col: str, values: list[str],
             normalize_by: str | None = None) -> DataFrame:
    """Count table with one column per listed value, 0 in empty cells, and a total."""
    table = df.groupBy(row).pivot(col, values).count().fillna(0, subset=values)
    total = sum((F.col(v) for v in values[1:]), F.col(values[0]))
    table = table.withColumn("total", total)
    if normalize_by is not None:
        table = table.withColumn(f"share_{normalize_by}", safe_div(normalize_by, "total"))
    return table


def gender_tier_crosstab(clean: DataFrame) -> DataFrame:
    return crosstab(clean, "gender", "tier", TIERS, normalize_by="elite")


# ---------------------------------------------------------------------------
# Purchase-based member reports (inputs: one row per purchase_id)
# ---------------------------------------------------------------------------

def _in_span(ts: str = "ts") -> Column:
    return ((F.col(ts) >= F.lit(SPAN_START).cast("timestamp_ntz"))
            & (F.col(ts) < F.lit(SPAN_END_EXCLUSIVE).cast("timestamp_ntz")))


def cohort_activity(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per join-month cohort and campaign week: share of the cohort that bought."""
    weekly = (purchases.where(F.col("member_id").isNotNull() & (F.col("amount") > 0) & _in_span())
              .select("member_id", week_start("ts").alias("week")).distinct())
    cohorts = members.select("member_id", month_start("joined_on").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weekly.join(cohorts, "member_id", "inner")
              .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort", "inner")
            .withColumn("active_share", safe_div("active", "cohort_size"))
            .select("cohort", "week", "active", "cohort_size", "active_share"))


def rfm_segments(purchases: DataFrame, as_of: str = "2025-04-28 00:00:00") -> DataFrame:
    """Recency, frequency and monetary value per member, each scored 1-5 by rank.

    Ranks are taken over all purchasing members without a global sort into
    one task (see :mod:`promolens.functions.ranking`).
    """
    cut = F.lit(as_of).cast("timestamp_ntz")
    per = (purchases.where(F.col("member_id").isNotNull() & (F.col("amount") > 0)
                           & (F.col("ts") < cut))
           .groupBy("member_id")
           .agg(F.max("ts").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                F.sum("amount").alias("monetary"))
           .withColumn("recency_days", F.datediff(F.to_date(cut), F.to_date("_last")))
           .drop("_last"))
    per = materialize(per, "rfm", "members", cache=False)
    n = per.count()
    scored = with_rank(per, "recency_days", "_r_rank", ascending=False)
    scored = with_rank(scored, "frequency", "_f_rank", ascending=True)
    scored = with_rank(scored, "monetary", "_m_rank", ascending=True)

    def score(rank: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank) - 1) / F.lit(max(n, 1)))).cast("int")
    return scored.select("member_id", "recency_days", "frequency", "monetary",
                         score("_r_rank").alias("r_score"), score("_f_rank").alias("f_score"),
                         score("_m_rank").alias("m_score"))


def member_spend_summary(purchases: DataFrame) -> DataFrame:
    """Per member: purchases, spend, refunds, first/last purchase, stores, top channel.

    Rows are first combined per (member, store, channel), which bounds the
    work per member by the number of stores and channels it used.
    """
    p = purchases.where(F.col("member_id").isNotNull())
    pos, neg = F.col("amount") > 0, F.col("amount") < 0
    fine = (p.groupBy("member_id", "store_id", "channel")
            .agg(F.count_if(pos).alias("n_pos"),
                 F.sum(F.when(pos, F.col("amount"))).alias("s_pos"),
                 F.count_if(neg).alias("n_neg"),
                 F.sum(F.when(neg, F.col("amount"))).alias("s_neg"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_rows")))
    channels = (fine.groupBy("member_id", "channel").agg(F.sum("n_rows").alias("_n"))
                .groupBy("member_id")
                .agg(F.min_by("channel", F.struct(-F.col("_n"), F.col("channel")))
                     .alias("top_channel")))
    zero = F.lit(0).cast("decimal(28,2)")
    totals = (fine.groupBy("member_id")
              .agg(F.sum("n_pos").alias("n_purchases"),
                   F.coalesce(F.sum("s_pos"), zero).alias("total_spend"),
                   F.sum("n_neg").alias("n_refunds"),
                   F.coalesce(F.sum("s_neg"), zero).alias("refund_total"),
                   F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                   F.count_distinct("store_id").alias("n_stores")))
    return (totals.join(channels, "member_id")
            .select("member_id", F.col("n_purchases").cast("bigint"),
                    F.col("total_spend").cast("decimal(28,2)"),
                    F.col("n_refunds").cast("bigint"),
                    F.col("refund_total").cast("decimal(28,2)"),
                    (F.col("total_spend") + F.col("refund_total")).cast("decimal(29,2)")
                    .alias("net_spend"),
                    "first_ts", "last_ts", "n_stores", "top_channel"))


def top_members_by_region(spend: DataFrame, members: DataFrame, stores: DataFrame,
                          k: int = 5) -> DataFrame:
    """The k members with the highest net spend per home-store region."""
    regions = (members.select("member_id", "home_store_id")
               .join(stores.select(F.col("store_id").alias("home_store_id"), "region"),
                     "home_store_id", "left"))
    w = Window.partitionBy("region").orderBy(F.col("net_spend").desc(), F.col("member_id"))
    return (spend.select("member_id", "net_spend")
            .join(regions.select("member_id", "region"), "member_id", "inner")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int"), "member_id", "net_spend"))


def lapsed_members(members: DataFrame, purchases: DataFrame,
                   as_of: str = "2025-04-28 00:00:00", quiet_days: int = 28) -> DataFrame:
    """Members who bought before ``as_of`` but not in the last ``quiet_days`` days."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    per = (purchases.where(F.col("member_id").isNotNull() & (F.col("amount") > 0)
                           & (F.col("ts") < cut))
           .groupBy("member_id")
           .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_purchases")))
    lapsed = per.where(F.col("last_ts") < cut - F.expr(f"INTERVAL {quiet_days} DAYS"))
    return (lapsed.join(members.select("member_id", "tier", "home_store_id"), "member_id")
            .select("member_id", "last_ts", "n_purchases",
                    F.datediff(F.to_date(cut), F.to_date("last_ts")).alias("days_since"),
                    "tier", "home_store_id"))
