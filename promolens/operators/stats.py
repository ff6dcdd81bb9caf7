"""Table profiling and statistics as distributed aggregates.

Every statistic is one or two grouped aggregates; only one-row summaries
(a minimum and maximum, a test statistic) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.operators.percentiles import exact_percentiles, join_groups
from promolens.session import materialize

PROFILE_FIELDS = ["n", "nulls", "distinct", "mean", "stddev", "min", "q1", "median", "q3", "max"]
# Relative standard deviation of the HyperLogLog++ distinct counts.
APPROX_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def profile_columns(df: DataFrame, columns: dict[str, str], exact: bool = True) -> DataFrame:
    """One row per column: count, nulls, distinct, mean, sample sd, min, quartiles, max.

    ``columns`` maps the output name (e.g. ``'members.income'``) to a column
    of ``df``.  Exact mode uses ``count(DISTINCT)`` and percentiles with linear
    interpolation; approximate mode uses HyperLogLog++ and
    ``percentile_approx``, which need a fixed amount of memory per column.
    """
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    aggs: list[Column] = []
    for i, src in enumerate(columns.values()):
        v = F.col(src).cast("double")
        if exact:
            distinct, qs = F.count_distinct(v), F.lit(None).cast("array<double>")
        else:
            distinct = F.approx_count_distinct(v, APPROX_RSD)
            qs = F.percentile_approx(v, list(quartiles.values()), APPROX_ACCURACY)
        aggs += [F.count(v).alias(f"n{i}"), F.count_if(v.isNull()).alias(f"nulls{i}"),
                 distinct.alias(f"distinct{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"stddev{i}"), F.min(v).alias(f"min{i}"),
                 qs.alias(f"q{i}"), F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, name in enumerate(columns):
        q = F.col(f"q{i}")
        rows.append(F.struct(
            F.lit(name).alias("column"), F.col(f"n{i}").alias("n"),
            F.col(f"nulls{i}").cast("bigint").alias("nulls"),
            F.col(f"distinct{i}").cast("bigint").alias("distinct"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"stddev{i}")).alias("stddev"),
            F.col(f"min{i}").alias("min"), q[0].alias("q1"), q[1].alias("median"),
            q[2].alias("q3"), F.col(f"max{i}").alias("max")))
    profile = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if not exact:
        return profile
    values = df.select(F.inline(F.array(*(F.struct(F.lit(name).alias("column"), F.col(src).cast("double").alias("v"))
                                          for name, src in columns.items()))))
    return (profile.drop(*quartiles).join(exact_percentiles(values, "v", quartiles, ["column"]), "column", "left")
            .select(profile.columns))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every pair (col_a before col_b) over rows where both are present.

    r = cov / (sd_a * sd_b) with ``try_divide``, so a constant column gives
    null rather than an error; clamped to [-1, 1] against rounding.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            k = len(pairs)
            aggs += [F.count(x).alias(f"n{k}"), F.covar_samp(x, y).alias(f"c{k}"),
                     F.stddev_samp(x).alias(f"sx{k}"), F.stddev_samp(y).alias(f"sy{k}")]
            pairs.append((a, b))
    wide = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"c{k}"), F.col(f"sx{k}") * F.col(f"sy{k}"))
        r = F.when((F.col(f"n{k}") >= 2) & (F.col(f"sx{k}") > 0) & (F.col(f"sy{k}") > 0),
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(f"n{k}").alias("n"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson chi-square independence statistic, degrees of freedom and Cramér's V.

    Uses statistic = sum over observed cells of O^2 / E minus n, which
    equals the sum over all R x C cells (empty ones included) without
    building the full grid.
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("o"))
    # Totals by window over the few cells, so that ``df`` is computed once.
    totals = (cells.withColumn("ra", F.sum("o").over(Window.partitionBy(a)))
              .withColumn("cb", F.sum("o").over(Window.partitionBy(b))))
    n, s = F.col("n"), F.col("s")
    return (totals.where(F.col(a).isNotNull() & F.col(b).isNotNull())
            .agg(F.sum("o").alias("n"), F.sum(F.col("o") * F.col("o") / (F.col("ra") * F.col("cb"))).alias("s"),
                 F.count_distinct(a).alias("r"), F.count_distinct(b).alias("c"))
            .select(n.cast("bigint").alias("n"), (n * s - n).alias("statistic"),
                    ((F.col("r") - 1) * (F.col("c") - 1)).cast("int").alias("dof"),
                    F.sqrt(F.try_divide(n * s - n, n * F.nullif(F.least("r", "c") - 1, F.lit(0)))).alias("cramers_v")))


def welch_t(df: DataFrame, value: str, group: str, a: str, b: str) -> DataFrame:
    """Difference of means, Welch's t and its degrees of freedom (no p-value)."""
    v = F.col(value).cast("double")
    ga, gb = F.col(group) == a, F.col(group) == b
    s = df.agg(F.count(F.when(ga, v)).alias("n_a"), F.count(F.when(gb, v)).alias("n_b"),
               F.avg(F.when(ga, v)).alias("mean_a"), F.avg(F.when(gb, v)).alias("mean_b"),
               F.var_samp(F.when(ga, v)).alias("va"), F.var_samp(F.when(gb, v)).alias("vb"))
    qa, qb = F.col("va") / F.col("n_a"), F.col("vb") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("va") > 0) | (F.col("vb") > 0))
    diff = F.col("mean_a") - F.col("mean_b")
    return s.select(
        "n_a", "n_b", "mean_a", "mean_b", diff.alias("diff"),
        F.when(ok, diff / F.sqrt(qa + qb)).alias("t"),
        F.when(ok, (qa + qb) * (qa + qb) / (qa * qa / (F.col("n_a") - 1)
                                          + qb * qb / (F.col("n_b") - 1))).alias("df"))


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram with edges and counts; empty bins included.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the
    maximum.  A constant column gives one bin with lower = upper.
    """
    v = F.col(col).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        return (values.agg(F.count(F.lit(1)).alias("count"))
                .select(F.lit(1).alias("bin"), F.lit(float(lo)).alias("lower"),
                        F.lit(float(lo)).alias("upper"), "count"))
    w = (hi - lo) / bins
    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    lower_of = (lambda b: F.lit(lo) + (b - 1) * F.lit(w))
    b = (F.when(F.col("v") < lower_of(guess), guess - 1)
         .when(F.col("v") >= lower_of(guess + 1), guess + 1).otherwise(guess))
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
            .select("bin", lower_of(F.col("bin")).alias("lower"),
                    lower_of(F.col("bin") + 1).alias("upper"),
                    F.coalesce("count", F.lit(0).cast("bigint")).alias("count")))


def grouped_histogram(df: DataFrame, col: str, bins: int, by: str) -> DataFrame:
    """A histogram per group of a decimal column, with edges of its own; empty bins included.

    Bins run from the lowest to the highest value of the group, which lies in the last one.  A
    value on an edge goes to the upper bin, which whole numbers decide, not rounded edges.  A group
    of equal values has one bin with lower = upper.  Null values do not count.
    """
    counts = materialize(df.where(F.col(col).isNotNull()).groupBy(by, F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c")),
                         "grouped-histogram", "counts", cache=False)
    ends = materialize(counts.groupBy(by).agg(F.min("v").alias("lo"), F.max("v").alias("hi")),
                       "grouped-histogram", "ends", cache=False)
    place = F.least(F.coalesce(F.expr(f"((v - lo) * {bins}) div nullif(hi - lo, 0)"), F.lit(0)), F.lit(bins - 1)).cast("int") + 1
    found = join_groups(counts, ends, [by]).groupBy(by, place.alias("bin")).agg(F.sum("c").alias("count"))
    grid = ends.withColumn("bin", F.explode(F.sequence(F.lit(1), F.when(F.col("lo") == F.col("hi"), 1).otherwise(bins))))

    def edge(steps: Column) -> Column:
        return (F.col("lo") + (F.col("hi") - F.col("lo")) * steps / bins).cast("decimal(21,3)")
    return (join_groups(grid, found, [by, "bin"])
            .select(by, "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
                    F.coalesce("count", F.lit(0).cast("bigint")).alias("count")))


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Exact quartiles, whiskers (furthest values within 1.5 IQR) and outliers per group."""
    v = F.col(col).cast("double")
    counts = materialize(df.select(by, v.alias("v")).where(F.col("v").isNotNull()).groupBy(by, "v")
                         .agg(F.count(F.lit(1)).alias("c")), "box-stats", "counts", cache=False)
    # Written, so that Spark knows its size and sends it around where there are few groups.
    q = materialize(exact_percentiles(counts, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [by], times="c")
                    .withColumn("iqr", F.col("q3") - F.col("q1")), "box-stats", "quartiles", cache=False)
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    box = ["q1", "median", "q3", "iqr"]
    return (join_groups(counts, q, [by]).groupBy(by)
            .agg(F.sum("c").alias("n"), *(F.first(c).alias(c) for c in box),
                 F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
                 F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
                 F.coalesce(F.sum(F.when((F.col("v") < lo) | (F.col("v") > hi), F.col("c"))), F.lit(0).cast("bigint")).alias("outliers"))
            .select(by, "n", *box, "lower_whisker", "upper_whisker", "outliers"))


def approx_distinct_by(df: DataFrame, keys: Sequence[str | Column], col: str,
                       name: str) -> DataFrame:
    """Distinct count of ``col`` per group from a sketch, with the exact row count.

    The sketch lists its first values one by one, so small counts are exact; larger
    ones have a standard error below one per cent.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(14))).alias(name),
                                 F.count(F.lit(1)).alias("purchases"))


def approx_quantiles_by(df: DataFrame, key: str, col: str,
                        probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Greenwald-Khanna quantile estimates of ``col`` per group (rank error <= n/10,000)."""
    q = F.percentile_approx(F.col(col).cast("double"), list(probs), APPROX_ACCURACY)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_items(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of the rows (null ones count in the total).

    One grouped count gives both the values and the total: the plan reuses its shuffle.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("purchases"))
    total = counts.agg(F.sum("purchases").alias("_total"))  # one row
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col(col).isNotNull() & (F.col("purchases") >= min_share * F.col("_total")))
            .select(col, "purchases"))


def stratified_sample(df: DataFrame, strata: str, fractions: dict[str, float],
                      key: str, seed: int) -> DataFrame:
    """Bernoulli sample with a per-stratum fraction, decided by a seeded hash of ``key``.

    The decision depends only on the key and seed, never on partitioning,
    so the same seed always gives the same sample.
    """
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)).cast("double")
         / F.lit(float(1 << 53)))
    frac = F.lit(0.0)
    for value, f in fractions.items():
        frac = F.when(F.col(strata) == value, F.lit(float(f))).otherwise(frac)
    return df.where(u < frac)

