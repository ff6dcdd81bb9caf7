"""Pattern matches with their places, and replacing each by an expression of itself.

Spark's functions return the matches of a pattern but not where they stand.  Splitting the text
at the same pattern gives what lies between them, and from both the places follow.  A pattern
must not match the empty string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# So many matches are placed one after the other; adding each to a longer list would copy it every time.
PIECE = 128
SPANS = "array<struct<start:int,end:int,value:string>>"


def spans(text: Column, pattern: str) -> Column:
    """``(start, end, value)`` of all leftmost non-overlapping matches.

    Places count code points from 0; the end is exclusive.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(sofar: Column, pair: Column) -> Column:
        start = sofar["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(sofar["spans"], F.array(found)).cast(SPANS).alias("spans"))

    pairs = F.filter(F.zip_with(F.split(text, pattern), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
                     lambda p: p["value"].isNotNull())
    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def moved(done: Column, piece: Column) -> Column:
        spans_there = F.transform(piece["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["at"] + piece["at"]).alias("at"), F.array_append(done["pieces"], spans_there).alias("pieces"))

    def placed(found: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / PIECE).cast("int")),
                             lambda i: F.aggregate(F.slice(found, i * PIECE + 1, F.lit(PIECE)), start, add))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("pieces"))
        return F.aggregate(pieces, begin, moved, lambda done: F.flatten(done["pieces"]))
    return F.when(F.size(values) > 0, F.transform(F.array(pairs), placed)[0]).otherwise(none)


def replaced(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """The text with every match put through ``change``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern), F.transform(values, change),
                       lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return F.when(F.size(values) > 0, F.array_join(parts, "")).otherwise(text)
