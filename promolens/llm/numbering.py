"""Consecutive numbers for the rows of a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.session import materialize


def numbered(rows: DataFrame, order: Sequence[str | Column], name: str = "at") -> DataFrame:
    """Add ``name``, which counts the rows from 0 in the given order.

    The rows are range-sorted and written; only the number of rows of each written part is then
    added up in one place.  The numbers are part of a stored table, so they stay the same however
    often it is read.
    """
    placed = materialize(rows.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()),
                         "numbered", "rows", cache=False)
    # The upper bits of a row's mark say which part it lies in, the lower 33 where in that part.
    placed = placed.withColumn("_part", F.shiftrightunsigned("_row", 33))
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(parts), "_part")  # one row a part
            .withColumn(name, F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_row", "_before"))
