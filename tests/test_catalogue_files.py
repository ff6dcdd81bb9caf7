"""Catalogue files, exports, revisions and whole-row de-duplication on small made-up rows."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from promolens import schemas
from promolens.functions.dedupe import deduplicate
from promolens.operators import catalog
from promolens.plans import catalogue
from promolens.sources.writers import read_back, write_table

OFFERS = [("a" * 32, "bogo", 5, 5, 7.0, ["web", "email"]), ("b" * 32, None, None, 0, None, []),
          ("b" * 32, None, None, 0, None, []), ("c" * 32, "discount", 2, 8, 0.5, None), ("d" * 32, "discount", 2, 8, 0.5, ["é", None])]
TERMS = "id string, offer_type string, reward long, difficulty long, duration double, channels array<string>"


def test_files_are_loaded_as_delivered(spark, tmp_path):
    good = '{"id": "x", "offer_type": "bogo", "reward": 1, "difficulty": 1, "duration": 2, "channels": ["web"]}'
    broken = '  {"id": "é", "reward": \r\t '
    (tmp_path / "one.jsonl").write_bytes(f"{good}\n\n \t\r\n{broken}\n{good}".encode())
    (tmp_path / "two.jsonl").write_bytes(f"{good}\n".encode())
    rows = catalogue.load_catalogue_files(spark, str(tmp_path)).collect()
    assert sorted((r.source_file, r.id or "", r.corrupt_record or "") for r in rows) == [
        ("one.jsonl", "", broken), ("one.jsonl", "x", ""), ("one.jsonl", "x", ""), ("two.jsonl", "x", "")]
    assert rows[0].duration in (None, 2.0)


@pytest.mark.parametrize("fmt,parts", [("parquet", []), ("parquet", ["offer_type"]), ("json", [])])
def test_tables_lose_nothing_and_are_not_mixed(spark, tmp_path, fmt, parts):
    offers = spark.createDataFrame(OFFERS, TERMS)
    write_table(offers, f"{tmp_path}/out", fmt, parts)
    back = read_back(spark, f"{tmp_path}/out", fmt, schemas.OFFER_CATALOG).select(offers.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, offers.collect()))
    with pytest.raises(AnalysisException):
        write_table(offers, f"{tmp_path}/out", fmt, parts)


def test_ties_that_differ_are_never_mixed(spark):
    rows = [(1, 5, "b", 1), (1, 5, "a", 9), (1, 7, "0", 0), (2, 1, None, 3), (2, 1, None, 3), (None, 2, "n", 1), (None, 1, "m", 2)]
    frame = spark.createDataFrame(rows, "k int, at int, x string, y int").repartition(5)
    assert sorted(map(tuple, deduplicate(frame, ["k"], ["at"]).collect()), key=str) == sorted(
        [(1, 5, "a", 9), (2, 1, None, 3), (None, 1, "m", 2)], key=str)
    assert sorted(map(tuple, deduplicate(frame, ["k"], [-F.col("at")]).collect()), key=str) == sorted(
        [(1, 7, "0", 0), (2, 1, None, 3), (None, 2, "n", 1)], key=str)


def test_top_offers_of_the_whole_table(spark):
    rows = [(f"{i:03}", None if i % 5 == 0 else i % 7) for i in range(60)]
    offers = spark.createDataFrame(rows, "id string, m int").repartition(6)
    best = catalog.top_offers(offers, "m", 12)
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[:12]
    assert [(r.id, r.m, r.rank) for r in sorted(best.collect(), key=lambda r: r.rank)] == [(*r, i + 1) for i, r in enumerate(want)]
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Window" not in plan
