"""Campaign queries against independent DuckDB SQL over the same raw tables."""

import os

import pytest

from promolens.plans import campaign as P
from tests.frames import assert_matches_sql, duck

CASES = [
    ("offer_windows", P.offer_windows, P.OFFER_WINDOWS_SQL),
    ("attribute_purchases", P.attribute_purchases, P.ATTRIBUTE_PURCHASES_SQL),
    ("complete_offers", P.complete_offers, P.COMPLETE_OFFERS_SQL),
    ("offer_performance", P.offer_performance, P.OFFER_PERFORMANCE_SQL),
    ("offer_performance_as_of", P.offer_performance_as_of, P.OFFER_PERFORMANCE_AS_OF_SQL),
    ("offer_performance_by_wave", P.offer_performance_by_wave,
     P.OFFER_PERFORMANCE_BY_WAVE_SQL),
    ("daily_reward_cost", P.daily_reward_cost, P.DAILY_REWARD_COST_SQL),
    ("time_to_completion", P.time_to_completion, P.TIME_TO_COMPLETION_SQL),
    ("completion_by_send_order", P.completion_by_send_order, P.COMPLETION_BY_SEND_ORDER_SQL),
    ("unattributed_spend_daily", P.unattributed_spend_daily, P.UNATTRIBUTED_SPEND_DAILY_SQL),
    ("offer_funnel", P.offer_funnel, P.OFFER_FUNNEL_SQL),
    ("channel_response", P.channel_response, P.CHANNEL_RESPONSE_SQL),
    ("view_latency", P.view_latency, P.VIEW_LATENCY_SQL),
    ("member_offer_summary", P.member_offer_summary, P.MEMBER_OFFER_SUMMARY_SQL),
    ("offer_performance_by_region", P.offer_performance_by_region,
     P.OFFER_PERFORMANCE_BY_REGION_SQL),
    ("customer_features", P.customer_features, P.CUSTOMER_FEATURES_SQL),
    ("concurrent_offers", P.concurrent_offers, P.CONCURRENT_OFFERS_SQL),
    ("features_at_send", P.features_at_send, P.FEATURES_AT_SEND_SQL),
    ("offer_uplift", P.offer_uplift, P.OFFER_UPLIFT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, query, sql):
    assert_matches_sql(query(spark, tables), duck(tables), sql, label=name)
