"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

A row's place in its group follows from a bitmap of the group's ids.  The bitmap is stored as its
64-bit words that are not empty, and a directory says how many ids lie before each word.  The rank
of an id is then one lookup and one count of bits, so the rows themselves are never sorted.  Sixteen
neighbours at a time become the digest of their digests, until one is left for each group, and the
groups' digests are reduced in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.numbering import numbered
from promolens.session import materialize

# So many neighbours share a parent.
RUN = 16
PATH = "array<struct<left:string,right:string>>"


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(columns: Sequence[str]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))
    return _digest(F.concat(*map(framed, columns)))


def _leaves(docs: DataFrame, id: str, group: str, columns: Sequence[str]) -> DataFrame:
    """``(group, id, leaf)`` of every row; a null group sorts before all others."""
    name = F.col(group).cast("string")
    return docs.select(F.when(name.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), name)).alias("group"),
                       F.col(id).cast("bigint").alias("id"), leaf(columns).alias("leaf"))


def _counted(rows: DataFrame, levels: int = 4) -> DataFrame:
    """Add ``before``: the sum of ``n`` over the rows of the group with a smaller ``key``.

    Keys are added up among those that agree in all but their last 16 bits, and what lies before
    such a block is found in the same way.  No window holds more than 65,536 rows, however many
    ids a group has and however far apart they lie.
    """
    last = levels == 1
    block = F.lit(0).cast("bigint") if last else F.shiftright("key", 16)
    rows = rows.withColumn("block", block)
    near = Window.partitionBy("group", "block").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("n").over(near), F.lit(0)))
    if last:
        return rows.drop("block")
    blocks = _counted(rows.groupBy("group", F.col("block").alias("key")).agg(F.sum("n").alias("n")), levels - 1)
    return (rows.join(blocks.select("group", F.col("key").alias("block"), F.col("before").alias("earlier")), ["group", "block"])
            .withColumn("before", F.col("before") + F.col("earlier")).drop("block", "earlier"))


def _bitmaps(leaves: DataFrame) -> DataFrame:
    """``(group, key, bits, before)``: the words of each group's bitmap and the ids before each."""
    bit = F.expr("shiftleft(1L, cast(id & 63 AS int))")
    words = leaves.where("id IS NOT NULL").groupBy("group", F.shiftright("id", 6).alias("key")).agg(F.bit_or(bit).alias("bits"))
    return _counted(words.withColumn("n", F.bit_count("bits").cast("bigint"))).drop("n")


def _ranked(leaves: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``at``, the rank of the id in its group, null for an id that the bitmaps lack."""
    found = F.expr("bits & shiftleft(1L, cast(id & 63 AS int)) <> 0")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 AS int)))")
    return (leaves.withColumn("key", F.shiftright("id", 6)).join(bitmaps, ["group", "key"], "left")
            .withColumn("at", F.when(found, F.col("before") + below)).drop("key", "bits", "before"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Reduce ``(group, at, digest)`` to one digest a group.

    Each level is a table of runs, ``(group, run, digests, digest, alone)``: sixteen slots keyed by
    place, of which the last run may fill fewer, and the digest of the run.  A group is ``alone``
    once it has one node, which stays as it is and is not carried on.  If rows share a place, the
    smallest digest stands for them.
    """
    found = []
    while True:
        slots = F.array_compact(F.array(*(F.min(F.when(F.col("at") % RUN == i, F.col("digest"))) for i in range(RUN))))
        runs = nodes.groupBy("group", F.shiftright("at", 4).alias("run")).agg(slots.alias("digests"))
        # Only a group with one run can be alone, and its other runs have another number.
        more = nodes.groupBy("group").agg((F.max("at") == 0).alias("alone"))
        runs = materialize(runs.join(more, "group").withColumn(
            "digest", F.when(F.col("alone"), F.col("digests")[0]).otherwise(_digest(F.array_join("digests", "")))),
            "manifest", f"level-{len(found)}", cache=False)
        found.append(runs)
        nodes = runs.where("NOT alone").select("group", F.col("run").alias("at"), "digest")
        if nodes.isEmpty():
            return found


def _siblings(digests: Column, at: Column) -> Column:
    """What stands left and right of a place in its run, as a path of one step."""
    return F.array(F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                            F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "").alias("right"))).cast(PATH)


def _paths(levels: list[DataFrame], tops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The way to the root from each lowest run, as ``above`` beside it, and from each node in it.

    ``tops`` holds ``(group, above)``, the way from each group's last digest to the root.  The second
    table is ``(group, at, above)``.
    """
    nodes = None
    for runs in reversed(levels):
        reached = runs.where("alone").join(tops, "group")
        if nodes is not None:
            reached = reached.unionByName(runs.where("NOT alone").join(nodes.withColumnRenamed("at", "run"), ["group", "run"]))
        nodes = reached.select("*", F.posexplode("digests").alias("place", "_")).select(
            "group", (F.col("run") * RUN + F.col("place")).alias("at"), _way(F.col("place")).alias("above"))
    return reached, nodes


def _way(place: Column) -> Column:
    """The way to the root from a place in a run; one that is alone has no siblings there."""
    step = _siblings(F.col("digests"), place)
    return F.when(F.col("alone"), F.col("above")).otherwise(F.concat(step, F.col("above")))


@dataclass(frozen=True)
class Manifest:
    """A written manifest: bitmaps that place an id, the lowest runs with their paths, and the root."""

    bitmaps: DataFrame
    runs: DataFrame
    root: str | None
    id: str
    group: str
    columns: tuple[str, ...]

    def verify(self, docs: DataFrame) -> DataFrame:
        """Check received rows against the manifest.

        Returns for every row the id, then what the manifest holds for it: ``leaf``, ``subroot``,
        ``root`` and ``proof_sha256`` (digest of all siblings from the leaf to the root), and what
        follows from the row as received: ``folded_root`` and whether it is ``verified``.  A row whose
        id is null or not listed in its group has no leaf and is not verified.  Copies of a row are
        verified alike; of different rows with one id in one group at most one is.
        """
        rows = _ranked(_leaves(docs, self.id, self.group, self.columns).withColumnRenamed("leaf", "received"), self.bitmaps)
        place = (F.col("at") % RUN).cast("int")
        folded = F.aggregate("way", F.col("received"), lambda sofar, step: _digest(F.concat(step["left"], sofar, step["right"])))
        proof = _digest(F.array_join(F.transform("way", lambda step: F.concat(step["left"], step["right"])), ""))
        return (rows.withColumn("run", F.shiftright("at", 4)).join(self.runs, ["group", "run"], "left")
                .withColumn("way", _way(place))
                .select(F.col("id").alias(self.id), F.get("digests", place).alias("leaf"), "subroot",
                        F.lit(self.root).alias("root"), proof.alias("proof_sha256"), folded.alias("folded_root"),
                        F.coalesce(folded == F.lit(self.root), F.lit(False)).alias("verified")))


def build(docs: DataFrame, id: str = "doc_id", group: str = "source",
          columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")) -> Manifest:
    """Make the manifest of a table.

    Rows are leaves in order of ``id`` within their ``group``; groups follow in order of their
    UTF-8 bytes, a null one first.  Rows without an id are not listed.  Rows that share group and id
    are one leaf: the smallest digest among them.  An empty table has no root.
    """
    leaves = materialize(_leaves(docs, id, group, columns), "manifest", "leaves", cache=False)
    bitmaps = materialize(_bitmaps(leaves), "manifest", "bitmaps", cache=False)
    nodes = _ranked(leaves.where("id IS NOT NULL"), bitmaps).select("group", "at", F.col("leaf").alias("digest"))
    levels = _levels(nodes)
    last = [runs.where("alone").select("group", F.col("digest").alias("subroot")) for runs in levels]
    subroots = last[0]
    for more in last[1:]:
        subroots = subroots.union(more)
    groups = materialize(numbered(subroots, ["group"]), "manifest", "groups", cache=False)
    upper = _levels(groups.select(F.lit("").alias("group"), "at", F.col("subroot").alias("digest")))
    top = upper[-1].where("alone").first()
    start = upper[-1].select("group", F.array().cast(PATH).alias("above")).distinct()
    _, ways = _paths(upper, start)
    tops = groups.join(ways.select("at", "above"), "at")
    lowest, _ = _paths(levels, tops.select("group", "above"))
    runs = materialize(lowest.join(groups.select("group", "subroot"), "group")
                       .select("group", "run", "alone", "digests", "above", "subroot"), "manifest", "runs", cache=False)
    return Manifest(bitmaps, runs, top and top["digest"], id, group, tuple(columns))
