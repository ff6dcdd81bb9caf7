"""Rules at their edges, on small made-up rows and against brute force."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from promolens.functions.columns import clean_code
from promolens.operators import campaigns, catalog, members, models, revenue, stats

DAY = dt.datetime(2025, 3, 10)


def test_null_terms_raise_only_the_missing_field(spark):
    known = ("0" * 32, "bogo", None, 0, 1.0, ["web"])
    rows = [known, ("1" * 32 + "\n", "bogo", 5, 5, 1.0, ["web"])]
    offers = spark.createDataFrame(rows, "id string, offer_type string, reward long, difficulty long, duration double, channels array<string>")
    rules = catalog.broken_rules(offers, include_duplicates=False)
    assert [r[0] for r in offers.select(rules).collect()] == [["missing_field"], ["bad_id"]]


def test_codes_lose_any_white_space(spark):
    frame = spark.createDataFrame([("\t Web \r\n",), (None,)], "c string")
    assert [r[0] for r in frame.select(clean_code("c")).collect()] == ["web", None]


def test_auc_of_many_scores_equals_brute_force(spark):
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "2")
    try:
        chance = np.random.default_rng(8)
        scores = chance.random(20_000).round(5)
        labels = (chance.random(20_000) < scores).astype(int)
        frame = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "s double, y int").repartition(7)
        below = np.searchsorted(neg := np.sort(scores[labels == 0]), scores[labels == 1])
        upto = np.searchsorted(neg, scores[labels == 1], side="right")
        want = (below + upto).mean() / 2 / len(neg)
        assert abs(models.roc_auc(frame, "y", "s") - want) < 1e-9
    finally:
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")


def test_a_week_long_offer_is_not_repeated_for_every_day(spark):
    w = spark.createDataFrame([(1, 1, DAY, DAY + dt.timedelta(days=7))],
                              "send_id long, member_id long, sent_at timestamp_ntz, expires_at timestamp_ntz")
    hours = range(-24, 9 * 24, 6)
    p = spark.createDataFrame([(h, 1, DAY + dt.timedelta(hours=h), Decimal(1)) for h in hours],
                              "purchase_id long, member_id long, ts timestamp_ntz, amount decimal(18,2)")
    given = {r.purchase_id: r.send_id for r in campaigns.attribute_purchases(p, w).collect()}
    assert given == {h: 1 if 0 <= h < 7 * 24 else None for h in hours}
    assert campaigns._winning_stretches(w).count() <= 3


def test_attribution_and_completion_of_a_busy_member(spark):
    chance = random.Random(9)
    windows = []
    for i in range(12):  # overlapping and nested, some with equal starts
        start = DAY + dt.timedelta(hours=chance.randint(0, 100))
        windows.append((i, 1, f"o{i}", chance.choice(["bogo", "informational"]), 5, chance.randint(1, 900),
                        start, start + dt.timedelta(hours=chance.randint(0, 90))))
    buys = [(i, 1 if i % 50 else None, DAY + dt.timedelta(seconds=chance.randint(0, 200 * 3600)),
             Decimal(chance.randint(-300, 900)) / 100) for i in range(4000)]
    w = spark.createDataFrame(windows, "send_id long, member_id long, offer_id string, offer_type string, reward long, "
                                       "difficulty long, sent_at timestamp_ntz, expires_at timestamp_ntz")
    p = spark.createDataFrame(buys, "purchase_id long, member_id long, ts timestamp_ntz, amount decimal(18,2)")
    given = {}
    for i, member, ts, amount in buys:
        able = [(x[6], x[0]) for x in windows if member == 1 and amount > 0 and x[6] <= ts < x[7]]
        given[i] = max(able)[1] if able else None
    attributed = campaigns.attribute_purchases(p, w)
    assert {r.purchase_id: r.send_id for r in attributed.collect()} == given
    for r in campaigns.complete_offers(w, attributed).collect():
        spend, when = 0, None
        for i, _, ts, amount in sorted(buys, key=lambda b: (b[2], b[0])):
            if given[i] == r.send_id:
                spend += amount
                if when is None and r.offer_type != "informational" and spend >= windows[r.send_id][5]:
                    when = ts
        assert (r.spend, r.completed_at) == (spend, when)


def test_completion_looks_at_purchases_once(spark):
    start = DAY + dt.timedelta(hours=1)
    # Each window gets three purchases of 5.00 at one moment.
    targets = {0: 0, 1: 7, 2: 15, 3: 16}
    w = spark.createDataFrame([(i, 1, "o", "bogo", 2, target, start, start + dt.timedelta(days=3)) for i, target in targets.items()],
                              "send_id long, member_id long, offer_id string, offer_type string, reward long, "
                              "difficulty long, sent_at timestamp_ntz, expires_at timestamp_ntz")
    attributed = spark.range(12).selectExpr("id AS purchase_id", "1L AS member_id", f"timestamp_ntz '{start}' AS ts",
                                            "cast(5 AS decimal(18,2)) AS amount", "id % 4 AS send_id")
    out = campaigns.complete_offers(w, attributed)
    assert {r.send_id: (r.n_purchases, r.completed_at, r.spend_at_completion) for r in out.collect()} == {
        0: (3, start, 5), 1: (3, start, 10), 2: (3, start, 15), 3: (3, None, None)}
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 12,") == 1


def test_refunds_find_their_purchase(spark):
    def at(n):
        return DAY + dt.timedelta(seconds=n)
    rows = [(1, 7, 1, at(0), "5.00"), (2, 7, 1, at(9), "5.00"), (3, 7, 1, at(9), "-5.00"), (4, 7, 1, at(12), "-5.00"),
            (5, 7, None, at(3), "2.00"), (6, 7, None, at(5), "-2.00"), (7, None, 1, at(20), "-5.00"), (8, 7, 1, at(-5), "-5.00")]
    frame = spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows],
                                  "purchase_id long, member_id long, store_id long, ts timestamp_ntz, amount decimal(18,2)")
    got = {r.refund_id: r.original_id for r in revenue.match_refunds(frame).collect()}
    assert got == {3: 2, 4: None, 6: 5, 7: None, 8: None}


def test_imputation_by_group(spark):
    rows = [(1, "a", 10.0, "M"), (2, "a", 20.0, "F"), (3, "a", float("nan"), None), (4, "b", None, None), (5, None, 1.0, "O"), (6, None, None, None)]
    frame = spark.createDataFrame(rows, "id long, tier string, age double, gender string")
    got = members.impute(frame, {"age": "mean", "gender": "mode"}, "tier", frame)
    assert {r.id: (r.age, r.gender, r.filled) for r in got.collect() if r.id in (1, 3, 4, 6)} == {
        1: (10.0, "M", 0), 3: (15.0, "F", 2), 4: (None, None, 0), 6: (1.0, "O", 2)}


def test_wave_lift(spark):
    people = spark.createDataFrame([(1,), (2,), (3,)], "member_id long")
    sends = spark.createDataFrame([(1, DAY), (1, DAY), (9, DAY)], "member_id long, sent_at timestamp_ntz")
    week = dt.timedelta(days=7)
    buys = spark.createDataFrame([(1, DAY, Decimal(9)), (1, DAY - week, Decimal(4)), (2, DAY - week, Decimal(6)), (9, DAY, Decimal(99))],
                                 "member_id long, ts timestamp_ntz, amount decimal(18,2)")
    rows = sorted(tuple(r) for r in campaigns.wave_lift(people, sends, buys, "2025-03-10", 2).collect())
    assert rows[0] == (DAY.date(), 1, 2, 5.0, -3.0, 8.0)
    assert rows[1][1:] == (0, 3, None, -3.0, None)


def test_segments_are_stable_and_none_is_empty(spark):
    chance = np.random.default_rng(10)
    points = chance.normal(size=(600, 2)) * [1, 9]
    frame = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "id long, x double, y double")
    got = {r.id: r.cluster for r in models.segment(frame, ["x", "y"], 4)[1].collect()}
    own = np.array([got[i] for i in range(600)])
    means = np.array([points[own == c].mean(axis=0) for c in range(4)])
    far = np.linalg.norm(points[:, None] - means, axis=2)
    assert (far[np.arange(600), own] <= far.min(axis=1) * (1 + 1e-9)).all()


def test_regression_metrics(spark):
    frame = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 3.0)], "y double, p double")
    row = models.regression_metrics(frame, "y", "p").first()
    assert (row.n, round(row.rmse, 6), row.mae, round(row.r2, 6)) == (3, round((5 / 3) ** 0.5, 6), 1.0, 0.375)
    assert tuple(models.regression_metrics(frame.limit(0), "y", "p").first()) == (0, None, None, None)


def test_small_distinct_counts_are_exact(spark):
    frame = spark.range(40_000).select((F.col("id") % 2000).alias("k"), F.xxhash64("id").alias("v"))
    got = stats.approx_distinct_by(frame, ["k"], "v", "n").select("n").distinct().collect()
    assert [r.n for r in got] == [20]


def test_frequent_items(spark):
    frame = spark.range(1000).select(F.when(F.col("id") < 300, 1).otherwise(F.col("id")).alias("v"))
    assert [tuple(r) for r in stats.frequent_items(frame, "v", 0.1).collect()] == [(1, 300)]
