"""Catalogue queries against independent DuckDB SQL over the raw tables."""

import os

import pytest

from promolens.plans import catalogue as P
from tests.frames import assert_matches_sql, duck

CASES = [
    ("explode_channels", P.explode_channels, P.EXPLODE_CHANNELS_SQL),
    ("offer_type_channel_summary", P.offer_type_channel_summary,
     P.OFFER_TYPE_CHANNEL_SUMMARY_SQL),
    ("offer_metrics", P.offer_metrics, P.OFFER_METRICS_SQL),
    ("encode_channels", P.encode_channels, P.ENCODE_CHANNELS_SQL),
    ("filter_offers", P.filter_offers, P.FILTER_OFFERS_SQL),
    ("top_offers_by_type", P.top_offers_by_type, P.TOP_OFFERS_BY_TYPE_SQL),
    ("offer_summary_rollup", P.offer_summary_rollup, P.OFFER_SUMMARY_ROLLUP_SQL),
    ("channel_overlap", P.channel_overlap, P.CHANNEL_OVERLAP_SQL),
    ("one_hot_offer_type", P.one_hot_offer_type, P.ONE_HOT_OFFER_TYPE_SQL),
    ("validate_offers", P.validate_offers, P.VALIDATE_OFFERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, query, sql):
    assert_matches_sql(query(spark, tables), duck(tables), sql, label=name)
