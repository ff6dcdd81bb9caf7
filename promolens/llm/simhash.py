"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most three bits differ in at most three of their eight
bytes, so they share at least five bytes in the same places.  An inverted index on single
positional bytes would have only 2,048 lists, each growing with the corpus.  The index
therefore lists fingerprints under *four* positional bytes at a time, for 14 choices of places
that leave no way to share five bytes without sharing one choice whole.  Within a list, pairs
are kept if they share at least five positional bytes, and then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.components import connected_components
from promolens.llm.text import shingles, spaced_words
from promolens.session import materialize

SEED = 42
BYTES = 8


def fingerprint(text: str | None, length: int) -> int:
    """SimHash over the word shingles of one text, as an unsigned 64-bit number."""
    words = spaced_words(text)
    found = shingles(words, length) or [b" ".join(words)] * bool(words)
    if not found:
        return 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in found), np.uint64, len(found))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, length: int = 3) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number with the same bits."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, length) for t in texts], np.uint64).view(np.int64))
    return of(text)


def _places() -> list[tuple[int, ...]]:
    """14 choices of four of the eight places; any five places contain one of them.

    The places are the corners of a cube, numbered in binary; a choice is four corners whose
    numbers cancel out under exclusive or.
    """
    return [c for c in combinations(range(BYTES), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]


def _lists(print_: Column) -> Column:
    """The keys of the lists that a fingerprint belongs to."""
    keys = []
    for number, places in enumerate(_places()):
        key = F.lit(number).cast("bigint")
        for place in places:
            byte = F.shiftrightunsigned(print_, 8 * place).bitwiseAND(F.lit(255))
            key = F.shiftleft(key, 8).bitwiseOR(byte)
        keys.append(key)
    return F.array(*keys)


def _near(one: np.uint64, others: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``others`` share enough positional bytes with ``one`` and then differ in few bits."""
    unlike = others ^ one
    shared = (unlike.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    near = shared >= BYTES - bits
    near[near] = np.bitwise_count(unlike[near]) <= bits
    return near


def links(prints: np.ndarray, bits: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that join the fingerprints of one list as all close pairs would.

    A fingerprint leaves the list once something reaches it, so a list yields fewer links
    than it has members, however many of its pairs are close.
    """
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _near(one, left, bits)
            for other in left[near]:
                yield one, other
            reached.extend(left[near])
            left = left[~near]


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    length: int = 3, bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row: the groups of near-duplicate documents.

    Fingerprints of ``length``-word shingles that differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest id that a chain of links reaches, the row's own included.
    Texts with fewer words count as one shingle.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  Equal texts are indexed once.  Rows that repeat an id
    are returned as often as they come in.  A null id is never the smallest; a group without
    any other has a null ``component_id``.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the index guarantees a find for at most 3 differing bits")
    prints = materialize(
        docs.select(F.col(id).alias("id"), fingerprints(F.col(text), length).alias("print")),
        "near-duplicates", "fingerprints", cache=False)
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["prints"]:
                found = list(links(np.asarray(members, np.int64).view(np.uint64), bits))
                if found:
                    yield pd.DataFrame(np.array(found, np.uint64).view(np.int64), columns=["a", "b"])

    edges = (distinct.select("print", F.explode(_lists(F.col("print"))).alias("list"))
             .groupBy("list").agg(F.collect_list("print").alias("prints"))
             .where(F.size("prints") > 1).select("prints")
             .mapInPandas(find, "a bigint, b bigint"))
    roots = connected_components(edges, "a", "b").withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
