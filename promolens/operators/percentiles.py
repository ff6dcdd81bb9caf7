"""Exact percentiles of groups of any size.

``F.percentile`` and ``F.median`` bring all distinct values of a group together in one task.  Here the
values are cut into ranges of about equal size, whatever their distribution.  Counting each range
tells which ones hold the wanted ranks, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.session import materialize


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join on group columns in which null is a group like any other."""
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in by})
    same = [left[c].eqNullSafe(right[f"_right_{c}"]) for c in by]
    return (left.join(right, same, "left") if by else left.crossJoin(right)).drop(*(f"_right_{c}" for c in by))


def exact_percentiles(df: DataFrame, value: str | Column, probs: dict[str, float],
                      by: Sequence[str] = (), times: str | None = None,
                      count: str | None = None, mean: str | None = None) -> DataFrame:
    """One row per group with a column for each entry of ``probs``, equal to ``F.percentile``.

    Percentile p of n sorted values lies at position (n - 1) p, in a straight line between its
    neighbours.  A row counts as often as ``times`` says.  Null values do not count; a group
    without others has no row.  ``count`` and ``mean`` name columns for the number of values and
    their mean, which come at no further cost.  The values are written once, at most one row for
    each distinct value of a group.
    """
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    group = F.struct(F.lit(0).alias("_all"), *by).alias("group")
    often = (F.col(times) if times else F.lit(1)).cast("bigint").alias("c")
    counts = df.select(group, value.alias("v"), often).where("v IS NOT NULL").groupBy("group", "v").agg(F.sum("c").alias("c"))
    ranged = materialize(counts.repartitionByRange("group", "v").withColumn("range", F.spark_partition_id()),
                         "percentiles", "ranges", cache=False)
    # One row per group and range it spans.
    whole = Window.partitionBy("group")
    sizes = (ranged.groupBy("group", "range").agg(F.sum("c").alias("n"), F.sum(F.col("v") * F.col("c")).alias("sum"))
             .withColumn("total", F.sum("n").over(whole)).withColumn("mean", F.sum("sum").over(whole) / F.col("total"))
             .withColumn("until", F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, 0))))
    places = {name: (F.col("total") - 1) * F.lit(float(p)) for name, p in probs.items()}
    ranks = F.array(*(f(at).cast("bigint") for at in places.values() for f in (F.floor, F.ceil)))
    wanted = (sizes.withColumn("ranks", F.filter(F.array_distinct(ranks), lambda r: (r < F.col("until")) & (r >= F.col("until") - F.col("n"))))
              .where(F.size("ranks") > 0).select("group", "range", "total", "mean", "ranks", (F.col("until") - F.col("n")).alias("before")))
    sorted_range = Window.partitionBy("group", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    found = (ranged.join(wanted, ["group", "range"])
             .withColumn("upto", F.col("before") + F.sum("c").over(sorted_range))
             .select("group", "total", "mean", "v", F.explode(F.filter(
                 "ranks", lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("c")))).alias("rank")))

    def between(at: Column) -> Column:
        lower, upper = (F.max(F.when(F.col("rank") == f(at).cast("bigint"), F.col("v"))) for f in (F.floor, F.ceil))
        place = F.max(at)
        return F.when(lower == upper, lower).otherwise((F.ceil(place) - place) * lower + (place - F.floor(place)) * upper)
    also = {name: F.first(c) for name, c in ((count, "total"), (mean, "mean")) if name}
    out = found.groupBy("group").agg(*(a.alias(name) for name, a in also.items()), *(between(at).alias(name) for name, at in places.items()))
    return out.select(*(F.col(f"group.{c}").alias(c) for c in by), *also, *probs)
