"""Statistics against brute-force numpy computations on the same rows."""

import math
import os

import numpy as np
import pytest

from promolens.operators import campaigns as C, stats
from promolens.plans import campaign, statistics as S
from tests.frames import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_amount_histogram_counts(spark, tables):
    amounts = np.array([r[0] for r in duck(tables).sql("""
        SELECT amount::DOUBLE FROM (SELECT DISTINCT ON (purchase_id) amount FROM purchase_log
                                   ORDER BY purchase_id, logged_at) WHERE amount > 0
        """).fetchall()])
    got = sorted(tuple(r) for r in S.amount_histogram(spark, tables).collect())
    assert [r[0] for r in got] == list(range(1, 21))
    assert sum(r[3] for r in got) == len(amounts)
    lo, hi = amounts.min(), amounts.max()
    width = (hi - lo) / 20
    for b, lower, upper, count in got:
        assert lower == pytest.approx(lo + (b - 1) * width)
        assert upper == pytest.approx(lo + b * width)
        inside = (amounts >= lower) & ((amounts < upper) if b < 20 else (amounts <= hi))
        # Values within a rounding error of an edge may fall on either side.
        near = np.isclose(amounts, lower) | np.isclose(amounts, upper)
        assert abs(int(inside.sum()) - count) <= int(near.sum())


def test_welch_t_matches_formula(spark, tables):
    rows = campaign.CampaignInputs(spark, tables).outcomes.select("offer_type", "spend").collect()
    a = np.array([float(r[1]) for r in rows if r[0] == "bogo"])
    b = np.array([float(r[1]) for r in rows if r[0] == "discount"])
    got = S.welch_t_bogo_vs_discount(spark, tables).first()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    assert (got["n_a"], got["n_b"]) == (len(a), len(b))
    assert got["diff"] == pytest.approx(a.mean() - b.mean())
    assert got["t"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(va + vb))
    assert got["df"] == pytest.approx(
        (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1)))


def test_inputs_of_summaries_are_computed_once(spark):
    rows = spark.range(12).selectExpr(
        "id % 3 AS member_id", "if(id % 2 = 0, 'bogo', 'discount') AS offer_type", "id % 4 = 0 AS viewed",
        "id > 5 AS completed", "if(id > 5, 2L, 0L) AS reward_paid")
    for summary in (stats.chi_square(rows, "offer_type", "completed"), C.member_offer_summary(rows)):
        assert summary._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert sorted(tuple(r) for r in C.member_offer_summary(rows).collect()) == [
        (0, 4, 1, 2, 4, "bogo"), (1, 4, 1, 2, 4, "bogo"), (2, 4, 1, 2, 4, "bogo")]
