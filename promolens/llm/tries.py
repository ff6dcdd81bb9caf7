"""A trie of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share nodes, so the trie shows where they part and
what their shared beginnings would save a model that reads each of them once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.numbering import numbered
from promolens.llm.rollup import subtree_totals
from promolens.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"


def in_turn(turns: DataFrame, conv: str = "conv_id", order: str = "turn") -> DataFrame:
    """``turns`` with ``place``, the number of turns before this one in its conversation.

    Turns without a number come first; turns of equal number follow role and text, of which null
    ones become empty.  A conversation of any length is spread over many tasks.
    """
    whole = turns.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")})
    rows = numbered(whole, [conv, F.col(order).asc_nulls_first(), "role", "text"], "_at")
    first = rows.groupBy(F.col(conv).alias("_conv")).agg(F.min("_at").alias("_first"))
    return (rows.join(first, F.col(conv) == F.col("_conv"))
            .withColumn("place", F.col("_at") - F.col("_first")).drop("_at", "_conv", "_first"))


def _steps(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """``(path, depth, node, parent, words)``: the nodes that each conversation runs through.

    A node is known by the exclusive or of the 128-bit hashes of its turns, each taken with its
    place.  Such hashes can be added up in pieces, so a long conversation is no single task's work.
    """
    hashes = ["k1", "k2"]
    rows = turns.select(
        F.col("conv_id").alias("path"), (F.col("place") + 1).alias("depth"), F.shiftright("place", 12).alias("piece"),
        F.regexp_count("text", F.lit(WORDS)).cast("bigint").alias("words"),
        *(F.xxhash64(F.lit(h), "place", "role", "text").alias(h) for h in hashes))
    earlier = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy("path", "piece").agg(*(F.bit_xor(h).alias(f"{h}_piece") for h in hashes))
              .select("path", "piece", *(F.coalesce(F.bit_xor(f"{h}_piece").over(earlier), F.lit(0)).alias(f"{h}_before") for h in hashes)))
    sofar = Window.partitionBy("path", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.select("*", *(F.bit_xor(h).over(sofar).alias(f"{h}_sofar") for h in hashes)).join(pieces, ["path", "piece"])
            .withColumns({f"{h}_node": F.col(f"{h}_sofar").bitwiseXOR(F.col(f"{h}_before")) for h in hashes}))
    key = "struct<k1:bigint,k2:bigint>"
    return rows.select(
        "path", "depth", F.struct(*(F.col(f"{h}_node").alias(h) for h in hashes)).cast(key).alias("node"),
        F.struct(*(F.col(f"{h}_node").bitwiseXOR(F.col(h)).alias(h) for h in hashes)).cast(key).alias("parent"), "words",
    ).unionByName(ids.select(
        F.col("conv_id").alias("path"), F.lit(0).cast("bigint").alias("depth"),
        F.struct(F.lit(0).alias("k1"), F.lit(0).alias("k2")).cast(key).alias("node"),
        F.lit(None).cast(key).alias("parent"), F.lit(0).cast("bigint").alias("words")))


def _listed(ends: DataFrame) -> DataFrame:
    """``(k1, k2, ends_sha256)``: digest of the ids that end at a node, in order and comma-joined.

    However many conversations end alike, the ids are sorted and joined by many tasks; the last one
    hashes a few long strings one after the other and keeps none.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("k1", "k2", "path")))
            found = [(*key, ids[0], ",".join(map(str, ids))) for key, group in groupby(rows, lambda r: r[:2])
                     for ids in [[r[2] for r in group]]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["k1", "k2", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(batch[c].to_pylist() for c in ("k1", "k2", "ids"))):
                if at == (k1, k2):
                    digest.update(b",")
                else:
                    if at:
                        done.append((*at, digest.hexdigest()))
                    at, digest = (k1, k2), hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["k1", "k2", "ends_sha256"])
        if at:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*at, digest.hexdigest())], ["k1", "k2", "ends_sha256"])

    order = ["k1", "k2", "path"]
    strings = (ends.select("node.k1", "node.k2", "path").repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(joined, "k1 bigint, k2 bigint, first bigint, ids string"))
    return (strings.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "first")
            .mapInArrow(hashed, "k1 bigint, k2 bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = 512) -> DataFrame:
    """One row for every distinct beginning of a conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, in the order of ``in_turn``; repeated
    turns count as often as they come.  ``conversations`` lists ids, without repeats, of which some
    may have no turn; by default they are those of ``turns``.  Rows without an id take no part.

    A node is known by ``conv_id``, the smallest conversation that runs through it, and its ``depth``;
    the root, at depth 0, has no text.  ``n_convs`` conversations run through it, ``n_children`` nodes
    follow it, and ``ends_sha256`` is the digest of the ids that end there.  ``n_leaves`` and
    ``saved_tokens`` are totals over the subtree: nodes without a child, and the words of each node's
    turn times the conversations that repeat it.  No conversation at all gives no row.
    """
    turns = turns.where("conv_id IS NOT NULL")
    ids = (turns.select("conv_id").distinct() if conversations is None else conversations.where("conv_id IS NOT NULL"))
    steps = materialize(_steps(in_turn(turns), ids), "prefix-trie", "steps", cache=False)
    lengths = steps.groupBy("path").agg(F.max("depth").alias("length"))
    walked = materialize(steps.join(lengths, "path"), "prefix-trie", "walked", cache=False)
    nodes = materialize(walked.groupBy("node").agg(
        F.min("path").alias("path"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "prefix-trie", "nodes", cache=False)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = (nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
             .withColumns({"n_leaves": (F.col("n_children") == 0).cast("bigint"),
                           "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}))
    summed = subtree_totals(nodes.drop("words"), steps.drop("words"), ["n_leaves", "saved_tokens"], most)
    over = nodes.select(F.col("node").alias("parent"), F.col("path").alias("parent_conv_id"))
    ends = _listed(walked.where("depth = length")).select(F.struct("k1", "k2").alias("node"), "ends_sha256")
    return (summed.join(over, "parent", "left").join(ends, "node", "left")
            .select(F.col("path").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
                    F.col("sum_n_leaves").alias("n_leaves"), F.col("sum_saved_tokens").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
