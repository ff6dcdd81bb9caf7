"""Manifests against a plain Merkle tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from promolens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, at int, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def reduced(nodes):
    """``(root, path of each node)``; a path step is what stands left and right."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            path.append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def plain(rows):
    """What ``verify`` must say of untouched rows with distinct ids."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = [reduced([leaf(r) for r in group]) for group in groups.values()]
    root, ways = reduced([subroot for subroot, _ in trees])
    return {r[0]: (leaf(r), subroot, root, sha("".join(a + b for a, b in path + way)))
            for group, (subroot, paths), way in zip(groups.values(), trees, ways) for r, path in zip(group, paths)}


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 300, 16, 33, 257, 2] + [1] * 14])
def test_equals_a_plain_tree(spark, sizes):
    chance = random.Random(len(sizes))
    ids = chance.sample(range(-400, 5000), sum(sizes) - 1) + [2 ** 63 - 1]  # close together and far apart
    sources = [None, "", "é", "Z", "a", "zz"] + [f"s{i}" for i in range(20)]
    rows = []
    for source, size in zip(sources, sizes):
        for _ in range(size):
            i = ids.pop()
            rows.append((i, source, chance.choice([None, "en"]), chance.choice([None, 7]), chance.choice([None, "", f"É{i}"]), 1, "x"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    made = manifest.build(docs)
    want = plain(rows)
    got = made.verify(docs).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    assert len(got) == len(rows) and all(r.verified and r.folded_root == r.root for r in got)
    changed = made.verify(docs.withColumn("text", F.lower("text"))).collect()
    assert all(r.verified == (not dict((x[0], x[4]) for x in rows)[r.doc_id]) for r in changed)
    assert {r.doc_id: r.leaf for r in changed} == {i: w[0] for i, w in want.items()}


def test_missing_repeated_and_foreign_rows(spark):
    rows = [(1, "a", "en", 1, "x", 0, ""), (1, "a", "en", 1, "x", 0, ""), (2, "a", "en", 1, "y", 0, ""),
            (2, "a", "en", 1, "z", 0, ""), (None, "a", "en", 1, "n", 0, ""), (1, None, None, None, None, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    made = manifest.build(docs)
    got = made.verify(docs)
    assert got.count() == 6
    assert sorted((r.doc_id or 0, r.verified) for r in got.collect()) == [
        (0, False), (1, True), (1, True), (1, True), (2, False), (2, True)]
    foreign = spark.createDataFrame([(3, "a", "en", 1, "x", 0, ""), (1, "b", "en", 1, "x", 0, "")], SCHEMA)
    assert [(r.leaf, r.verified) for r in made.verify(foreign).collect()] == [(None, False)] * 2
    empty = manifest.build(docs.limit(0))
    assert empty.root is None and empty.verify(docs.limit(0)).count() == 0
    assert not any(r.verified for r in empty.verify(docs).collect())
