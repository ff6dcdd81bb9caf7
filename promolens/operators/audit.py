"""Checks across tables, and removing members from all of them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What each table must hold: references as (column, table, column there), and the time that
# cannot lie after the row's arrival.
UNKNOWN_MEMBER = ("unknown_member", "member_id", "members", "member_id")
UNKNOWN_OFFER = ("unknown_offer", "offer_id", "offer_catalog", "id")
REFERENCES = {
    "members": [("unknown_store", "home_store_id", "stores", "store_id")],
    "profile_updates": [UNKNOWN_MEMBER, ("unknown_store", "home_store_id", "stores", "store_id")],
    "offer_sends": [UNKNOWN_MEMBER, UNKNOWN_OFFER],
    "offer_views": [UNKNOWN_MEMBER, UNKNOWN_OFFER],
    "purchase_log": [UNKNOWN_MEMBER, ("unknown_store", "store_id", "stores", "store_id")],
}
EVENT_TIMES = {"profile_updates": "updated_at", "offer_sends": "sent_at", "purchase_log": "ts"}


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def failing_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, key, rule, rows)``: how many rows of each key break each rule.

    The key is a table's first column.  Every row after the first of a repeated key fails
    ``repeated_key``.  Null references and times fail nothing.
    """
    def failed(name: str, rule: str, rows: DataFrame) -> DataFrame:
        return (rows.groupBy(F.col(rows.columns[0]).cast("string").alias("key"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "key", F.lit(rule).alias("rule"), "rows"))

    found = []
    for name, table in tables.items():
        found.append(failed(name, "repeated_key", table).withColumn("rows", F.col("rows") - 1).where("rows > 0"))
        for rule, column, other, id in REFERENCES.get(name, ()):
            known = tables[other].select(F.col(id).alias("_known")).distinct()
            found.append(failed(name, rule, table.where(F.col(column).isNotNull())
                                .join(known, F.col(column) == F.col("_known"), "left_anti")))
        if name in EVENT_TIMES:
            found.append(failed(name, "early_arrival", table.where(F.col(EVENT_TIMES[name]) > F.col("logged_at"))))
    return _union(found)


def quality_report(tables: Mapping[str, DataFrame], failures: DataFrame) -> DataFrame:
    """``(table_name, rule, rows_checked, rows_failed)`` for every rule, also those that nothing breaks."""
    rules = [(name, rule) for name in tables
             for rule in ["repeated_key", *(r[0] for r in REFERENCES.get(name, ())),
                          *(["early_arrival"] if name in EVENT_TIMES else [])]]
    checked = _union(t.agg(F.count(F.lit(1)).alias("rows_checked")).withColumn("table_name", F.lit(name))
                     for name, t in tables.items())
    sums = failures.groupBy("table_name", "rule").agg(F.sum("rows").alias("rows_failed"))
    return (failures.sparkSession.createDataFrame(rules, "table_name string, rule string")
            .join(checked, "table_name").join(sums, ["table_name", "rule"], "left")
            .select("table_name", "rule", "rows_checked", F.coalesce("rows_failed", F.lit(0).cast("bigint")).alias("rows_failed")))


def deleted_members(updates: DataFrame) -> DataFrame:
    """Members whose last change is a deletion."""
    last = F.max_by("op", F.struct("updated_at", "update_id"))
    return (updates.where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(last.alias("_last")).where("_last = 'delete'").select("member_id"))


def without_members(table: DataFrame, gone: DataFrame) -> DataFrame:
    """``table`` without the rows of the members in ``gone``."""
    return table.join(gone, "member_id", "left_anti").select(table.columns)


def anonymised(table: DataFrame, gone: DataFrame) -> DataFrame:
    """``table`` with a null ``member_id`` for the members in ``gone``.

    Rows that are anonymous already bypass the join, so they do not meet in one task.
    """
    named = (table.where(F.col("member_id").isNotNull()).join(gone.withColumn("_gone", F.lit(True)), "member_id", "left")
             .withColumn("member_id", F.when(F.col("_gone").isNull(), F.col("member_id"))))
    return named.select(table.columns).union(table.where(F.col("member_id").isNull()))


def erasure_report(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows_in, rows_removed, rows_anonymised)`` from the tables before and after."""
    def counts(tables: Mapping[str, DataFrame], sign: int) -> list[DataFrame]:
        return [t.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("member_id").isNull()).alias("nameless"))
                .select(F.lit(name).alias("table_name"), F.lit(sign).alias("sign"), "rows", "nameless")
                for name, t in tables.items()]
    return (_union(counts(before, 1) + counts(after, -1)).groupBy("table_name")
            .agg(F.sum(F.when(F.col("sign") == 1, F.col("rows"))).alias("rows_in"),
                 F.sum(F.col("sign") * F.col("rows")).alias("rows_removed"),
                 F.greatest(-F.sum(F.col("sign") * F.col("nameless")), F.lit(0)).cast("bigint").alias("rows_anonymised")))
