"""Benchmark items that documents contain, found by a size-partitioned MinHash search.

An item is contained in a document if the document has at least a given share of the item's
word shingles.  The search keeps only a sketch of each item: its shingles with the smallest
hashes.  How many depends on the item's size class: one more than the class may miss, so that a
document that contains the item always shares one of them, however long the document is.  Pairs
found that way are checked by counting the item's shingles in the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.text import plain_words, shingles
from promolens.session import materialize

# Shingles of documents pass a bit map of this many bits (2 MB) before they leave their task.
MAP_BITS = 1 << 24
SEED = 42


def _item_shingles(text: str | None, length: int) -> list[bytes]:
    """The shingles of an item; one with fewer words than ``length`` is a single shingle."""
    words = plain_words(text)
    return shingles(words, min(length, len(words))) if words else []


def _shingle_rows(frame: DataFrame, id: str, text: str, cut_text: Callable[[str | None], list[bytes]],
                  seen: np.ndarray | None = None) -> DataFrame:
    """``(id, shingle)`` for the distinct shingles of each row, of those in the bit map if given."""
    spark = frame.sparkSession
    kind = frame.schema[id].dataType.simpleString()
    shared = None if seen is None else spark.sparkContext.broadcast(seen)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                own = list(set(cut_text(text)))
                if shared is not None and own:
                    spots = np.fromiter((xxhash.xxh64_intdigest(s, SEED) % MAP_BITS for s in own),
                                        np.int64, len(own))
                    own = [own[i] for i in np.flatnonzero(shared.value[spots >> 3] >> (spots & 7) & 1)]
                at += [row] * len(own)
                found += own
            ids = batch.column(0).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary()).cast(pa.string())],
                                             ["id", "shingle"])
    return (frame.select(F.col(id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(cut, f"id {kind}, shingle string"))


def _bit_map(rows: DataFrame) -> np.ndarray:
    """The bits of every item shingle, gathered as at most ``MAP_BITS / 32`` numbers."""
    spot = F.pmod(F.xxhash64("shingle"), F.lit(MAP_BITS)).cast("int")
    words = (rows.select(spot.alias("spot")).groupBy(F.expr("spot div 32").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, spot % 32)")).alias("bits")).toPandas())
    out = np.zeros(MAP_BITS // 32, "<u4")
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def _needed(size: Column, share: float) -> Column:
    return F.ceil(size * F.lit(share) - F.lit(1e-9))


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
                    item_id: str = "item_id", item_text: str = "text",
                    length: int = 5, share: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that contains an item.

    Words are compared in lower case and without ASCII punctuation.  ``containment`` is the
    share of the item's distinct ``length``-word shingles that the document has, at least
    ``share``.  An item with fewer words is found where all of them stand in a row.  Items
    without a word are never found, nor is anything in null or empty documents.  Rows with the
    same id count as one text; rows with a null id take no part.
    """
    parts = materialize(_shingle_rows(items.where(F.col(item_id).isNotNull()), item_id, item_text,
                                      lambda text: _item_shingles(text, length))
                        .distinct(), "contained-items", "item-shingles", cache=False)
    # At most ``length`` different numbers; documents are cut into shingles of each.
    lengths = [row[0] for row in parts.select(F.size(F.split("shingle", " "))).distinct().collect()]

    def cut(text: str | None) -> list[bytes]:
        words = plain_words(text)
        return [shingle for n in lengths for shingle in shingles(words, n)]

    sizes = (parts.groupBy("id").agg(F.count("*").alias("size"))
             .withColumn("class_size", F.pow(2.0, F.ceil(F.log2("size"))).cast("bigint")))
    sketches = (parts.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("shingle"), "shingle"))).alias("order"))
                .join(sizes, "id")
                .select(F.col("id").alias("item"), F.explode(F.slice(
                    "order", F.lit(1), (F.col("class_size") - _needed(F.col("class_size"), share) + 1).cast("int")))
                    .alias("kept")).select("item", "kept.shingle"))
    hits = materialize(_shingle_rows(docs.where(F.col(doc_id).isNotNull()), doc_id, doc_text, cut,
                                     _bit_map(parts)), "contained-items", "hits", cache=False)
    pairs = hits.join(sketches, "shingle").select("id", "item").distinct()
    wanted = parts.select(F.col("id").alias("item"), "shingle").join(
        sizes.select(F.col("id").alias("item"), "size"), "item")
    return (pairs.join(wanted, "item").join(hits.distinct(), ["id", "shingle"])
            .groupBy("id", "item").agg(F.count("*").alias("found"), F.first("size").alias("size"))
            .where(F.col("found") >= _needed(F.col("size"), share))
            .select(F.col("id").alias(doc_id), F.col("item").alias(item_id),
                    (F.col("found") / F.col("size")).alias("containment")))
