"""Revenue and member reports against independent DuckDB SQL over the raw tables."""

import os

import pytest

from promolens.plans import ingestion as I
from promolens.plans import members as M
from promolens.plans import purchases as P
from promolens.plans import statistics as S
from tests.frames import assert_matches_sql, duck

CASES = [
    ("daily_store_revenue", P.daily_store_revenue, P.DAILY_STORE_REVENUE_SQL),
    ("refund_rate_by_store", P.refund_rate_by_store, P.REFUND_RATE_BY_STORE_SQL),
    ("late_arrivals", P.late_arrivals, P.LATE_ARRIVALS_SQL),
    ("hourly_revenue_by_region", P.hourly_revenue_by_region, P.HOURLY_REVENUE_BY_REGION_SQL),
    ("member_spend_summary", M.member_spend_summary, M.MEMBER_SPEND_SUMMARY_SQL),
    ("dedupe_purchases", I.dedupe_purchases, I.DEDUPE_PURCHASES_SQL),
    ("purchase_gaps", P.purchase_gaps, P.PURCHASE_GAPS_SQL),
    ("region_revenue_moving_average", P.region_revenue_moving_average, P.REGION_REVENUE_MOVING_AVERAGE_SQL),
    ("revenue_as_reported", P.revenue_as_reported, P.REVENUE_AS_REPORTED_SQL),
    ("unusual_store_days", P.unusual_store_days, P.UNUSUAL_STORE_DAYS_SQL),
    ("similar_stores", P.similar_stores, P.SIMILAR_STORES_SQL),
    ("purchases_with_profile", P.purchases_with_profile, P.PURCHASES_WITH_PROFILE_SQL),
    ("store_weekly_rank", P.store_weekly_rank, P.STORE_WEEKLY_RANK_SQL),
    ("clean_members", M.clean_members, M.CLEAN_MEMBERS_SQL),
    ("member_demographics", M.member_demographics, M.MEMBER_DEMOGRAPHICS_SQL),
    ("impute_income", M.impute_income, M.IMPUTE_INCOME_SQL),
    ("gender_tier_crosstab", M.gender_tier_crosstab, M.GENDER_TIER_CROSSTAB_SQL),
    ("split_members", M.split_members, M.SPLIT_MEMBERS_SQL),
    ("top_members_by_region", M.top_members_by_region, M.TOP_MEMBERS_BY_REGION_SQL),
    ("join_cohort_activity", M.join_cohort_activity, M.JOIN_COHORT_ACTIVITY_SQL),
    ("rfm_segments", M.rfm_segments, M.RFM_SEGMENTS_SQL),
    ("amount_histogram_by_store", S.amount_histogram_by_store, S.AMOUNT_HISTOGRAM_BY_STORE_SQL),
    ("amount_box_stats_by_channel", S.amount_box_stats_by_channel, S.AMOUNT_BOX_STATS_BY_CHANNEL_SQL),
    ("profile_columns", S.profile_columns, S.PROFILE_COLUMNS_SQL),
    ("chi_square_type_completion", S.chi_square_type_completion, S.CHI_SQUARE_TYPE_COMPLETION_SQL),
    ("member_feature_correlations", S.member_feature_correlations, S.MEMBER_FEATURE_CORRELATIONS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, query, sql):
    assert_matches_sql(query(spark, tables), duck(tables), sql, label=name)


def test_lapsed_members(spark, tables):
    assert_matches_sql(M.lapsed_members(spark, tables), duck(tables), M.LAPSED_MEMBERS_SQL,
                       label="lapsed_members")


def test_frequent_members_bounds(spark, tables):
    """Every member with 1 % of purchases is listed, none under 0.5 %, counts near exact."""
    con = duck(tables)
    exact = dict(con.sql("""
        SELECT member_id, count(*) FROM (SELECT DISTINCT purchase_id, member_id
                                         FROM purchase_log WHERE member_id IS NOT NULL)
        GROUP BY member_id""").fetchall())
    n = sum(exact.values())
    got = {r["member_id"]: r["purchases"] for r in S.frequent_members(spark, tables).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact.get(m, 0) >= 0.005 * n for m in got)
    assert all(abs(got[m] - exact.get(m, 0)) <= 0.005 * n for m in got)
