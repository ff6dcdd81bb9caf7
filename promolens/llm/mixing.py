"""Mixing sources to target weights along a curriculum that changes over training.

A source's weight runs in a straight line from its value at the start of training to its value
at the end.  The integral of that line is the source's share of all words; the running integral
says how much of the source is due by any moment.  Inverting it gives each document the moment
at which the mix asks for it, and ordering by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.numbering import numbered
from promolens.session import materialize

# (weight at the start, weight at the end) for the first, second, third source, and so on again.
# Their means are 5, 2 and 1: common sources fade while rare ones grow.
RAMPS = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
# A source is cut into so many slots by a hash of the document, so no task orders a whole source.
SLOTS = 4096


def _before(column: str, window) -> Column:
    """The sum of the rows before this one in the window."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def source_targets(sizes: DataFrame, ramps=RAMPS, repeats: int = 3) -> DataFrame:
    """Add ``start``, ``end`` (the ramp) and ``target`` to ``(source, source_size)`` rows.

    Sources take the ramps in order of ``source``.  Targets share the sum of all sizes by mean
    weight, but none exceeds ``repeats`` times its source's size; what that leaves over is
    shared again by weight.  The table has one row per source, so one task can order it.
    """
    ramp = F.array(*(F.struct(F.lit(float(a)).alias("start"), F.lit(float(b)).alias("end")) for a, b in ramps))
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("ramp", ramp[F.pmod(F.row_number().over(Window.orderBy("source")) - 1, F.lit(len(ramps)))])
              .select("*", "ramp.start", "ramp.end").drop("ramp")
              .withColumn("weight", (F.col("start") + F.col("end")) / 2)
              .withColumn("most", F.col("source_size") * repeats))
    # Sources reach their limit in order of limit by weight.  If those before one get their
    # limit, the others share the rest at this level; it is highest where no more need one.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source")
    level = ((F.sum("source_size").over(everything) - _before("most", order))
             / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "start", "end", "target"))


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
        ramps=RAMPS, repeats: int = 3, prefix: str = "") -> DataFrame:
    """Add to each document how often, and when in training, the mix takes it.

    New columns, each with ``prefix`` before its name (input columns of the same name are
    replaced): ``size`` (words), ``source_size`` (words of the source), ``target`` (words the
    mix wants from the source), ``taken`` (words it takes from this document, repeats
    counted) and ``moments`` (when it takes them, from 0 to 1; empty if never).

    A source is laid out in hash order and read in a circle until its target is reached, so
    its taken words miss the target by half a document at most and no document is taken more than
    ``repeats`` times.  Null and empty texts have size 0 and take nothing.  A null source is a
    source of its own and the last in order.  Equal rows are separate documents.
    """
    own = {name: f"_{prefix}mix_{name}" for name in
           ("source", "hash", "slot", "size", "source_size", "start", "end", "target", "before", "at")}
    col = {name: F.col(full) for name, full in own.items()}
    marked = docs.withColumns({
        own["source"]: F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source))),
        own["size"]: F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint"),
        own["hash"]: F.xxhash64(F.col(id), F.lit("mix")),
    }).withColumn(own["slot"], F.pmod(col["hash"], F.lit(SLOTS)))
    slots = marked.groupBy(col["source"].alias("source"), col["slot"].alias("slot")).agg(F.sum(col["size"]).alias("slot_size"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), ramps, repeats)
    slots = (slots.withColumn("slot_before", _before("slot_size", Window.partitionBy("source").orderBy("slot")))
             .join(targets, "source")
             .select(F.col("source").alias(own["source"]), F.col("slot").alias(own["slot"]),
                     F.col("slot_before").alias(own["before"]),
                     *(F.col(c).alias(own[c]) for c in ("source_size", "start", "end", "target"))))
    within = Window.partitionBy(own["source"], own["slot"]).orderBy(own["hash"], own["size"])
    middle = col["before"] + _before(own["size"], within) + col["size"] / 2
    rounds = F.greatest(F.lit(0), F.ceil(F.try_divide(col["target"] - col["at"], col["source_size"]))).cast("int")
    # The share of the target that is due at moment t is (start t + (end - start) t^2 / 2) / mean;
    # this is its inverse, in the form that also holds for level ramps.
    def moment(turn: Column) -> Column:
        due = (col["at"] + turn * col["source_size"]) / col["target"] * (col["start"] + col["end"])
        return due / (col["start"] + F.sqrt(col["start"] * col["start"] + (col["end"] - col["start"]) * due))
    moments = F.when((col["size"] > 0) & (rounds > 0),
                     F.transform(F.sequence(F.lit(0), rounds - 1), moment)).otherwise(F.array().cast("array<double>"))
    return (marked.join(slots, [own["source"], own["slot"]]).withColumn(own["at"], middle)
            .withColumns({f"{prefix}size": col["size"], f"{prefix}source_size": col["source_size"],
                          f"{prefix}target": col["target"], f"{prefix}moments": moments})
            .withColumn(f"{prefix}taken", F.size(f"{prefix}moments") * F.col(f"{prefix}size"))
            .drop(*own.values()))


def in_training_order(mixed: DataFrame, moments: str = "moments") -> DataFrame:
    """One row for each time a document is taken, range-sorted by that moment; ``moments`` goes."""
    return (mixed.withColumn(moments, F.explode(moments)).orderBy(moments).drop(moments))


def with_places(mixed: DataFrame, id: str = "doc_id", moments: str = "moments") -> DataFrame:
    """Add ``places``: where in the training order each taking of a document stands, from 0.

    All takings are range-sorted by moment, ties by ``id`` and ``size``.  ``mixed`` is written
    first, so leave out columns such as texts.
    """
    rows = materialize(mixed.withColumn("_taken_row", F.monotonically_increasing_id()), "mix", "taken", cache=False)
    takings = rows.select("_taken_row", F.col(id).alias("_id"), "size", F.explode(moments).alias("_moment"))
    places = (numbered(takings, ["_moment", "_id", "size"], "_place").groupBy("_taken_row")
              .agg(F.array_sort(F.collect_list("_place")).alias("places")))
    return (rows.join(places, "_taken_row", "left").drop("_taken_row")
            .withColumn("places", F.coalesce("places", F.array().cast("array<bigint>"))))
