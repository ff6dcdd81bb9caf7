"""Exact search for the largest inner products of integer vectors.

All vectors are sorted by length and packed into blocks, which are searched against blocks of
queries.  By the Cauchy-Schwarz inequality no product exceeds the product of the lengths, so a
block that is too short for every query of another is never paired with it.  Within a pair the
vectors are turned so that most of their length lies in the first coordinates: the product of
those, plus the product of the lengths of the rest, bounds the whole.  Only pairs whose bound
reaches the query's current k-th score are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.session import materialize

BLOCK = 2048      # vectors in a block, a few MB with some hundred coordinates
QUERIES = 256     # queries in a block
SLICE = 512       # vectors bounded at once
BLOCKS = "longest double, least double, ids binary, vectors binary, floors binary"


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows.  Doubles hold them exactly below 2^53, and are faster."""
    most = np.linalg.norm(a.astype(float), axis=1).max() * np.linalg.norm(b.astype(float), axis=1).max()
    if most < 2.0 ** 52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


class Turn:
    """A rotation that gathers the length of typical vectors in the first coordinates."""

    def __init__(self, typical: np.ndarray, share: float = 0.25):
        self.axes = np.linalg.svd(typical.astype(float), full_matrices=True)[2].T
        self.first = max(1, int(share * typical.shape[1]))

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first coordinates and the length of the rest."""
        turned = vectors.astype(float) @ self.axes
        return turned[:, :self.first], np.linalg.norm(turned[:, self.first:], axis=1)


def search(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray,
           ids: np.ndarray, vectors: np.ndarray, turn: Turn, k: int) -> pd.DataFrame:
    """The ``k`` best of ``vectors`` (longest first) for each query, of those scoring ``floors`` or more."""
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    own = np.linalg.norm(queries.astype(float), axis=1)
    (q_first, q_rest), (v_first, v_rest) = turn(queries), turn(vectors)
    floors, found = floors.copy(), []
    best = np.full((len(queries), k), -np.inf)
    for at in range(0, len(vectors), SLICE):
        slack = 1 + 1e-9 * own * lengths[at]  # rounding of the turned coordinates
        live = np.flatnonzero(own * lengths[at] + slack >= floors)
        if not len(live):
            break
        part = slice(at, at + SLICE)
        bounds = q_first[live] @ v_first[part].T + np.outer(q_rest[live], v_rest[part]) + slack[live, None]
        able = (bounds >= floors[live, None]) & (query_ids[live, None] != ids[None, part])
        columns = np.flatnonzero(able.any(axis=0))
        if not len(columns):
            continue
        scores = _exact(queries[live], vectors[part][columns])
        able = able[:, columns] & (scores >= floors[live, None])
        row, column = np.nonzero(able)
        found.append(pd.DataFrame({"query_id": query_ids[live[row]], "vec_id": ids[at + columns[column]],
                                   "score": scores[row, column]}))
        seen = np.concatenate([best[live], np.where(able, scores, -np.inf)], axis=1)
        best[live] = -np.partition(-seen, k - 1, axis=1)[:, :k]
        floors[live] = np.maximum(floors[live], best[live].min(axis=1))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    return (pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            .groupby("query_id").head(k))


def _blocks(rows: DataFrame, size: int, longest: np.ndarray | None = None,
            longest_ids: np.ndarray | None = None, k: int = 0) -> DataFrame:
    """Pack ``(id, vector)`` rows, in their order, into blocks of ``size``.

    With ``longest`` vectors given, the rows are queries: ``floors`` are their k-th best scores
    among those, and ``least`` is the length that a vector needs to reach one of them.
    """
    def packed(pdf: pd.DataFrame) -> tuple:
        ids, vectors = pdf["id"].to_numpy(np.int64), np.stack(pdf["vector"]).astype(np.int64)
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        floors, least = np.empty(0), 0.0
        if longest is not None:
            floors = np.full(len(ids), -np.inf)
            if len(longest) > k:
                scores = np.where(ids[:, None] == longest_ids, -np.inf, _exact(vectors, longest))
                floors = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
            least = float((floors / np.maximum(lengths, 1e-9)).min()) * (1 - 1e-9) - 1e-6
        return float(lengths.max()), least, ids.tobytes(), vectors.tobytes(), floors.tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in BLOCKS.split(", ")]
        held = pd.DataFrame({"id": [], "vector": []})
        for batch in batches:
            held = pd.concat([held, batch]) if len(held) else batch
            while len(held) >= size:
                yield pd.DataFrame([packed(held[:size])], columns=names)
                held = held[size:]
        if len(held):
            yield pd.DataFrame([packed(held)], columns=names)
    return rows.select("id", "vector").mapInPandas(pack, BLOCKS)


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10,
                       id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products.

    Both inputs hold an id and an array of whole numbers.  A vector is no candidate for a query
    of the same id.  Ties go to the smaller id; a query with fewer candidates gets them all.
    A repeated query row is answered once; repeated rows of ``vectors`` are a candidate each.
    Rows with a null id, vector or component take no part.  Shorter vectors count as ending in
    zeros.  Scores are exact as long as the product of two lengths stays below 2^63.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        own = rows.select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
        return own.where(F.col("id").isNotNull() & F.col("vector").isNotNull()
                         & ~F.exists("vector", F.isnull) & (F.size("vector") > 0))

    both = [usable(queries).distinct(), usable(vectors)]
    width = both[0].union(both[1]).agg(F.max(F.size("vector"))).first()[0] or 1
    asked, given = (rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width)), 1, width))
                    .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
                    for rows in both)
    # One block of the longest vectors gives every query a first floor and the typical directions.
    head = given.orderBy(F.desc("length"), "id").limit(BLOCK).select("id", "vector").toPandas()
    if head.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    longest = np.stack(head["vector"]).astype(np.int64)
    turn = Turn(longest)
    parts = spark.sparkContext.defaultParallelism
    query_blocks = materialize(_blocks(asked.repartitionByRange(parts, "length").sortWithinPartitions("length"),
                                       QUERIES, longest, head["id"].to_numpy(np.int64), k),
                               "top-inner-products", "queries", cache=False)
    vector_blocks = materialize(_blocks(given.repartitionByRange(F.desc("length"))
                                        .sortWithinPartitions(F.desc("length")), BLOCK),
                                "top-inner-products", "vectors", cache=False)

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield search(np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.q_vectors, np.int64).reshape(-1, width),
                             np.frombuffer(row.q_floors), np.frombuffer(row.ids, np.int64),
                             np.frombuffer(row.vectors, np.int64).reshape(-1, width), turn, k)

    found = (query_blocks.select("least", *(F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "floors")))
             .join(vector_blocks.select("longest", "ids", "vectors"), F.col("least") <= F.col("longest"))
             .drop("least", "longest").mapInPandas(pair, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
