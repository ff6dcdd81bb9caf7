"""Removing repeated deliveries.

Feeds deliver some rows more than once.  Identical copies go with ``dropDuplicates``; where
copies differ, the first to arrive is kept.  Both are aggregates that combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for feeds whose repeated rows are identical copies."""
    return df.dropDuplicates(list(keys))


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of every key in the given order.

    Whole rows are compared and kept, so rows that tie but differ are never mixed; of those, the
    smallest in all columns stays, and the result does not depend on the order of arrival.  Use
    ``Column`` negation or a flag for descending order.  Null keys form one group, as in ``groupBy``.
    """
    row = F.struct(*df.columns)
    order = F.struct(*(c.alias(f"o{i}") if isinstance(c, Column) else F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)), row.alias("row"))
    return df.groupBy(*(F.col(k).alias(f"_key_{k}") for k in keys)).agg(F.min_by(row, order).alias("row")).select("row.*")


def first_per_key(df: DataFrame, keys: Sequence[str], arrival: str,
                  count_as: str | None = None) -> DataFrame:
    """Keep the first-arrived row of every key.

    Rows with the same key and ``arrival`` must be identical copies.  With ``count_as``
    the number of rows the key had is kept in that column.  Every column is an aggregate of its
    own, so those that a query does not use are neither read nor shuffled, and numbers, times
    and amounts are combined by hash without a sort.
    """
    others = [c for c in df.columns if c not in keys and c != arrival]
    counted = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    return (df.groupBy(*keys)
            .agg(*(F.min_by(c, arrival).alias(c) for c in others), F.min(arrival).alias(arrival), *counted)
            .select(*df.columns, *([count_as] if count_as else [])))
