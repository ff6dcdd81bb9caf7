"""Data checks, erasure, timelines and clawbacks against SQL and their own laws."""

import os

import pytest
from pyspark.sql import functions as F

from promolens.plans import audit, campaign
from promolens.sources.tables import read_table
from tests.frames import assert_matches_sql, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("query,sql", [
    (audit.data_quality_report, audit.DATA_QUALITY_REPORT_SQL),
    (campaign.reward_clawback, campaign.REWARD_CLAWBACK_SQL),
    (campaign.member_timeline, campaign.MEMBER_TIMELINE_SQL),
], ids=["data_quality_report", "reward_clawback", "member_timeline"])
def test_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), duck(tables), sql)


def test_erasure(spark, tables, tmp_path):
    once, again = str(tmp_path / "once"), str(tmp_path / "again")
    report = {r.table_name: r for r in audit.erase_deleted_members(spark, tables, once).collect()}
    gone = {r[0] for r in duck(tables).sql("""
        SELECT member_id FROM (SELECT member_id, op, row_number() OVER (PARTITION BY member_id ORDER BY updated_at DESC, update_id DESC) AS n
                               FROM profile_updates) WHERE n = 1 AND op = 'delete'""").fetchall()}
    assert gone and set(report) == set(audit.PERSONAL_TABLES)
    for name, row in report.items():
        before, after = (read_table(spark, d, name) for d in (tables, once))
        theirs = before.where(F.col("member_id").isin(gone)).count()
        assert row.rows_in == before.count() and after.where(F.col("member_id").isin(gone)).isEmpty()
        assert (row.rows_removed, row.rows_anonymised) == ((0, theirs) if name == "purchase_log" else (theirs, 0))
    totals = [read_table(spark, d, "purchase_log").agg(F.sum("amount")).first() for d in (tables, once)]
    assert totals[0] == totals[1]
    assert all(r.rows_removed == r.rows_anonymised == 0 for r in audit.erase_deleted_members(spark, once, again).collect())
