"""Totals over every subtree of a very large tree, by centroid decomposition.

A component's centroid is the lowest node that still has half of the component's weight at or below
it.  What lies there is added up once, the sum goes to every node between the centroid and the top
of the component, and the centroid is taken out.  What remains are smaller components, to which the
same is done.  Weights halve with every cut, so a long chain takes no more rounds than a bush.
Components above a given size are cut by joins over the whole table, all in the same round; smaller
ones are finished within a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.session import materialize


def component_totals(up: Sequence[int], weight: Sequence[int], values: np.ndarray) -> np.ndarray:
    """Totals at or below each node of a forest that fits a task.

    ``up`` holds each node's parent, -1 for a top, and ``weight`` what lies at or below each node,
    every node's own share being positive.
    """
    below: list[set[int]] = [set() for _ in up]
    weight, sums = list(weight), np.zeros_like(values)
    todo: list[tuple[int, list[int] | None]] = []
    for node, parent in enumerate(up):
        if parent < 0:
            todo.append((node, None))
        else:
            below[parent].add(node)
    while todo:
        node, way = todo.pop()
        if way is not None:  # all components below this centroid are done
            sums[way] += values[node] + sums[list(below[node])].sum(axis=0)
            continue
        way, half = [node], weight[node] / 2
        while (heavy := next((n for n in below[way[-1]] if weight[n] >= half), None)) is not None:
            way.append(heavy)
        centroid = way[-1]
        todo.append((centroid, way))
        if len(way) > 1:
            below[way[-2]].remove(centroid)
            for above in way[:-1]:
                weight[above] -= weight[centroid]
            todo.append((node, None))
        todo += [(child, None) for child in below[centroid]]
    return sums


def _finished(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Add what each node of a small component has at or below it to the sums so far."""
    keys = {f"_{c}{i}": F.col(f"{c}.k{i}") for c in ("part", "node", "parent") for i in (1, 2)}

    def finish(table: pa.Table) -> pa.Table:
        part, node, parent = (list(zip(table[f"_{c}1"].to_pylist(), table[f"_{c}2"].to_pylist()))
                              for c in ("part", "node", "parent"))
        place = {key: i for i, key in enumerate(node)}
        up = [-1 if own == top else place[over] for own, top, over in zip(node, part, parent)]
        found = component_totals(up, table["weight"].to_pylist(), np.stack([table[v].to_numpy() for v in values], axis=1))
        for i, v in enumerate(values):
            at = table.schema.get_field_index(f"sum_{v}")
            table = table.set_column(at, f"sum_{v}", pa.array(table[at].to_numpy() + found[:, i]))
        return table

    def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = batch["_part1"].to_numpy(), batch["_part2"].to_numpy()
            start = int(np.flatnonzero((first != first[-1]) | (second != second[-1]))[-1:].sum() + 1) if (
                (first[0], second[0]) != (first[-1], second[-1])) else 0
            # The last component of a batch may go on in the next one.
            if start or held and (held[-1]["_part1"][-1].as_py(), held[-1]["_part2"][-1].as_py()) != (first[0], second[0]):
                yield from finish(pa.Table.from_batches([*held, batch.slice(0, start)])).combine_chunks().to_batches()
                held = []
            held.append(batch.slice(start))
        if held:
            yield from finish(pa.Table.from_batches(held)).combine_chunks().to_batches()

    keyed = rows.withColumns(keys)
    return (keyed.repartition("_part1", "_part2").sortWithinPartitions("_part1", "_part2")
            .mapInArrow(whole_parts, keyed.schema).drop(*keys))


def subtree_totals(nodes: DataFrame, steps: DataFrame, values: Sequence[str], most: int = 512) -> DataFrame:
    """Add ``sum_<value>``, the total of a value over a node and all below it.

    ``nodes`` has one row per node of one tree: ``node`` and ``parent`` (structs of two numbers ``k1``
    and ``k2``; the top's parent is null), ``depth``, ``weight`` (as in ``component_totals``) and
    ``path``, a path that runs through the node.  ``steps`` lists the nodes of each path, ``(path,
    depth, node, parent)`` from the top down.  Components of more than ``most`` nodes are cut by
    joins.  Values must not be null; an empty tree stays empty.
    """
    sums = [f"sum_{v}" for v in values]
    top = nodes.where("parent IS NULL").select(F.col("node").alias("part"))
    rows = nodes.crossJoin(F.broadcast(top)).withColumns({s: F.lit(0).cast("bigint") for s in sums})  # one row
    columns, settled = rows.columns, []
    while True:
        rows = materialize(rows.select(columns), "subtree-totals", "open", cache=False)
        large = materialize(rows.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("whole"))
                            .where(F.col("n") > most).drop("n"), "subtree-totals", "large", cache=False)
        settled.append(_finished(rows.join(large, "part", "left_anti").select(columns), values))
        if large.isEmpty():
            break
        active = rows.join(large, "part")
        # The nodes with half of the weight form a chain, so the lightest of them is the lowest.
        cuts = (active.where(2 * F.col("weight") >= F.col("whole")).groupBy("part")
                .agg(F.min_by(F.struct("node", "path", "depth", "weight"), "weight").alias("cut")))
        # Below the cut, a node's new component is named by the node one step under the centroid.
        under = steps.select("path", F.col("depth").alias("under"), F.col("node").alias("new"), F.col("parent").alias("over"))
        cut = materialize(
            active.drop("whole").join(cuts, "part")
            .withColumn("under", F.when(F.col("depth") > F.col("cut.depth"), F.col("cut.depth") + 1))
            .join(under, ["path", "under"], "left")
            .withColumn("new", F.when(F.col("node") == F.col("cut.node"), F.col("node"))
                        .when(F.col("over") == F.col("cut.node"), F.col("new"))),
            "subtree-totals", "cut", cache=False)
        totals = cut.where("new IS NOT NULL").groupBy("part").agg(
            F.first("cut").alias("c"), *(F.sum(v).alias(f"more_{v}") for v in values))
        ways = (totals.join(steps.withColumnRenamed("path", "p"), (F.col("p") == F.col("c.path")) & (F.col("depth") <= F.col("c.depth")))
                .select("part", "node", F.when(F.col("node") == F.col("c.node"), 0).otherwise(F.col("c.weight")).alias("less"),
                        *(f"more_{v}" for v in values)))
        added = (cut.join(ways, ["part", "node"], "left")
                 .withColumns({f"sum_{v}": F.col(f"sum_{v}") + F.coalesce(f"more_{v}", F.lit(0)) for v in values})
                 .withColumn("weight", F.col("weight") - F.coalesce("less", F.lit(0)))
                 .withColumn("final", F.col("node") == F.col("cut.node"))
                 .withColumn("part", F.coalesce("new", "part")))
        added = materialize(added.select(*columns, "final"), "subtree-totals", "added", cache=False)
        settled.append(added.where("final").select(columns))
        rows = added.where("NOT final")
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.drop("part")
