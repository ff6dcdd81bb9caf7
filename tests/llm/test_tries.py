"""Prefix tries against a plain walk over all prefixes."""

import hashlib
import random
import re

import numpy as np
import pytest

from promolens.llm import rollup, tries

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(convs):
    """``{(conv_id, depth): other columns}`` for ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, said in convs.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    out = {}
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n)
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in under)]
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in under),
            len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(rows):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in rows}


@pytest.mark.parametrize("most", [1, 6, 512])
def test_equals_a_plain_walk(spark, most):
    chance = random.Random(most)
    # Made up for the test: short talk that often starts alike, one long talk, and copies of it.
    said = [("user", "hello  there"), ("user", ""), ("assistant", "hello  there"), ("assistant", "É yes\tyes")]
    convs = {i * 7 - 90: [chance.choice(said) for _ in range(chance.randint(0, 5))] for i in range(60)}
    convs |= {1000 + i: [said[k % 3] for k in range(40 + 2 * (i == 3))] for i in range(6)}
    rows = [(c, t, role or None, text or None, "x") for c, talk in convs.items() for t, (role, text) in enumerate(talk)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = tries.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids, most).collect()
    want = plain(convs)
    assert found(got) == want and len(got) == len(want)


def test_order_repeats_and_nulls(spark):
    rows = [(1, 2, "b", "two", ""), (1, None, "z", "none", ""), (1, 2, "a", None, ""), (1, 2, "a", None, ""), (None, 1, "a", "x", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert [(r.place, r.role, r.text) for r in tries.in_turn(turns.where("conv_id = 1")).orderBy("place").collect()] == [
        (0, "z", "none"), (1, "a", ""), (2, "a", ""), (3, "b", "two")]
    assert found(tries.prefix_trie(turns).collect()) == plain({1: [("z", "none"), ("a", ""), ("a", ""), ("b", "two")]})
    assert tries.prefix_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_component_totals_equal_plain_sums(shape):
    chance = random.Random(shape)
    n = 3000
    up = [-1] + [{"chain": i - 1, "star": 0, "random": chance.randrange(max(0, i - 40), i)}[shape] for i in range(1, n)]
    up[n // 2] = -1
    values = np.array([[chance.randint(-5, 9), i] for i in range(n)])
    want, weight = values.copy(), [1] * n
    for i in range(n - 1, 0, -1):
        if up[i] >= 0:
            want[up[i]] += want[i]
            weight[up[i]] += weight[i]
    assert (rollup.component_totals(up, weight, values) == want).all()
