"""Exact percentiles against Spark's own, which hold a whole group in one task."""

import random

import pytest
from pyspark.sql import functions as F

from promolens.operators.percentiles import exact_percentiles, join_groups

PROBS = {"low": 0.0, "q1": 0.25, "mid": 0.5, "p90": 0.9, "high": 1.0}


@pytest.fixture(scope="module")
def rows(spark):
    chance = random.Random(8)
    made = [(chance.choice(["big"] * 12 + ["a", "b", None]), chance.choice([1, None]),
             chance.choice([None, 5.0, 5.0, -0.5, chance.gauss(0, 100), chance.gauss(0, 1e-9)])) for _ in range(20_000)]
    made += [("one", 1, 3.25), ("two", 1, 1.0), ("two", 1, 2.0), ("none", 1, None), ("same", 2, 7.0), ("same", 2, 7.0)]
    return spark.createDataFrame(made, "g string, h int, x double").repartition(5)


@pytest.mark.parametrize("by", [[], ["g"], ["g", "h"]])
def test_equal_to_percentile(rows, by):
    want = rows.where("x IS NOT NULL").groupBy(*by).agg(*(F.percentile("x", p).alias(n) for n, p in PROBS.items()))
    got = exact_percentiles(rows, "x", PROBS, by)
    assert got.columns == want.columns
    key = [str(c) for c in by]
    assert sorted(map(tuple, got.collect()), key=lambda r: str(r[:len(key)])) == sorted(
        map(tuple, want.collect()), key=lambda r: str(r[:len(key)]))


def test_a_large_group_is_spread(spark, rows):
    plan = exact_percentiles(rows, "x", {"mid": 0.5}, ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "percentile(" not in plan and "collect_" not in plan
    ranges = exact_percentiles(rows.where("g = 'big'"), "x", {"mid": 0.5})
    assert ranges.count() == 1
    assert exact_percentiles(rows.limit(0), "x", {"mid": 0.5}, ["g"]).count() == 0


def test_count_and_mean_come_along(rows):
    got = exact_percentiles(rows, "x", {"mid": 0.5}, ["g"], count="n", mean="m")
    want = {r.g: (r.n, r.m) for r in rows.where("x IS NOT NULL").groupBy("g").agg(F.count("x").alias("n"), F.avg("x").alias("m")).collect()}
    assert {r.g: (r.n, pytest.approx(r.m, abs=1e-9)) for r in got.collect()} == want


def test_join_keeps_groups_without_a_match(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "g string, n int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "g string, m int")
    assert sorted(((r.g or "", r.n, r.m) for r in join_groups(left, right, ["g"]).collect())) == [
        ("", 2, 20), ("a", 1, 10), ("b", 3, None)]
