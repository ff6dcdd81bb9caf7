"""Forecasts, recommendations and response segments: their laws, and brute force for silhouettes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens.operators import models
from promolens.plans import modelling
from promolens.sources.tables import read_table

CUT = "2025-04-14 00:00:00"


def test_silhouette_equals_brute_force(spark):
    chance = np.random.default_rng(3)
    points = chance.normal(size=(60, 2)).round(1)
    cluster = np.r_[0, chance.integers(1, 4, 59)]  # the first point is alone
    times = np.r_[1, chance.integers(1, 4, 59)]
    frame = spark.createDataFrame([(i, float(x), float(y), int(c), int(w)) for i, ((x, y), c, w) in
                                   enumerate(zip(points, cluster, times))], "id long, x double, y double, cluster int, w long")
    got = {r.id: r.silhouette for r in models.silhouette(frame, ["x", "y"], "w").collect()}
    far = ((points[:, None] - points) ** 2).sum(axis=2) * times
    for i, c in enumerate(cluster):
        if times[cluster == c].sum() == 1:
            assert got[i] == 0
            continue
        own = far[i, cluster == c].sum() / (times[cluster == c].sum() - 1)
        other = min(far[i, cluster == o].sum() / times[cluster == o].sum() for o in range(4) if o != c)
        assert got[i] == pytest.approx((other - own) / max(own, other))


def test_minmax(spark):
    frame = spark.createDataFrame([(1, 5), (3, 5), (2, 5)], "a int, b int")
    assert [tuple(r) for r in models.minmax(frame, {"x": "a", "y": "b"}, frame).select("x", "y").collect()] == [
        (0.0, 0.0), (1.0, 0.0), (0.5, 0.0)]


@pytest.fixture(scope="module")
def without_future(spark, sf0001, tmp_path_factory):
    """The same tables without sends and purchases from the cut-off on."""
    out = str(tmp_path_factory.mktemp("past"))
    for name, time in (("members", None), ("offer_catalog", None), ("offer_sends", "sent_at"), ("purchase_log", "ts")):
        table = read_table(spark, sf0001, name)
        (table.where(F.col(time) < F.lit(CUT).cast("timestamp_ntz")) if time else table).write.parquet(f"{out}/{name}.parquet")
    return out


def test_recommendations_know_only_the_past(spark, sf0001, without_future):
    got, past = ({r.member_id: (r.offer_id, round(r.probability, 6)) for r in modelling.recommend_offers(spark, d).collect()}
                 for d in (sf0001, without_future))
    assert got == past and all(0 <= p <= 1 for _, p in got.values())
    assert set(got) == {r[0] for r in read_table(spark, sf0001, "members").select("member_id").collect()}


def test_forecast_beats_the_median(spark, sf001):
    rows = modelling.forecast_member_spend(spark, sf001).toPandas()
    actual = rows["actual_spend"].astype(float)
    assert (actual - rows["predicted_spend"]).abs().mean() < 0.7 * (actual - actual.median()).abs().mean()


def test_response_segments_are_stable(spark, sf0001):
    from promolens.plans.campaign import member_offer_summary
    rows = (member_offer_summary(spark, sf0001).join(modelling.response_segments(spark, sf0001), "member_id").toPandas())
    x = np.stack([rows.n_sent, rows.n_viewed / rows.n_sent, rows.n_completed / rows.n_sent], axis=1).astype(float)
    x = (x - x.min(axis=0)) / (x.max(axis=0) - x.min(axis=0))
    k = rows.cluster.max() + 1
    means = np.array([x[rows.cluster == c].mean(axis=0) for c in range(k)])
    far = np.linalg.norm(x[:, None] - means, axis=2)
    assert (far[np.arange(len(x)), rows.cluster] <= far.min(axis=1) * (1 + 1e-9)).all()
