"""Data checks and privacy jobs: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens import schemas
from promolens.operators import audit as A
from promolens.session import materialize, run_dir
from promolens.sources.tables import read_table
from promolens.sources.writers import write_table

PERSONAL_TABLES = ["members", "profile_updates", "offer_sends", "offer_views", "purchase_log"]


def data_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that break a rule per table; the rows' keys are written to ``failing_rows``."""
    out = out_dir or run_dir(spark, "data_quality_report")
    tables = {name: read_table(spark, tables_dir, name) for name in schemas.TABLES}
    write_table(A.failing_rows(tables), f"{out}/failing_rows", mode="overwrite")
    return A.quality_report(tables, spark.read.parquet(f"{out}/failing_rows"))


def erase_deleted_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all tables without deleted members; their purchases stay, made anonymous."""
    out = out_dir or run_dir(spark, "erase_deleted_members")
    before = {name: read_table(spark, tables_dir, name) for name in PERSONAL_TABLES}
    gone = materialize(A.deleted_members(before["profile_updates"]), "erase_deleted_members", "gone", cache=False)
    for name, table in before.items():
        change = A.anonymised if name == "purchase_log" else A.without_members
        write_table(change(table, gone), f"{out}/{name}.parquet", mode="overwrite")
    return A.erasure_report(before, {name: read_table(spark, out, name) for name in before})


DATA_QUALITY_REPORT_SQL = """
WITH checks AS (
""" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'repeated_key' AS rule, count(*) AS rows_checked, "
     f"count(*) - count(DISTINCT {s.fieldNames()[0]}) AS rows_failed FROM {t}" for t, s in schemas.TABLES.items()]
    + [f"SELECT '{t}', '{rule}', count(*), count(*) FILTER (WHERE {column} NOT IN (SELECT {id} FROM {other} WHERE {id} IS NOT NULL)) FROM {t}"
       for t, rules in A.REFERENCES.items() for rule, column, other, id in rules]
    + [f"SELECT '{t}', 'early_arrival', count(*), count(*) FILTER (WHERE {time} > logged_at) FROM {t}"
       for t, time in A.EVENT_TIMES.items()]) + """)
SELECT table_name, rule, rows_checked, rows_failed FROM checks
"""
