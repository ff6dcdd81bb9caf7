"""Near-duplicate groups against all pairs."""

import random

import numpy as np
import xxhash

from promolens.llm.components import connected_components
from promolens.llm.simhash import fingerprint, links, near_duplicates


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(p, seed=42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, close):
    """Smallest member of each node's component, by repeated passes over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if close(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_by_definition():
    for text in [None, "", " \t", "One", "one TWO x É", "a b c d e f a b c", "wörter " * 500]:
        assert fingerprint(text, 3) == plain_print(text)


def test_links_join_what_all_pairs_join():
    chance = random.Random(1)
    centre = chance.getrandbits(64)
    prints = {centre}
    while len(prints) < 150:  # a chain of small steps, so that some pairs are far apart
        prints.add(chance.choice(sorted(prints)) ^ sum(1 << b for b in chance.sample(range(64), chance.randint(1, 5))))
    prints = sorted(prints)
    want = groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    made = list(links(np.array(prints, np.uint64), 3))
    assert len(made) < len(prints)
    joined = {(int(a), int(b)) for a, b in made}
    assert groups(prints, lambda a, b: (a, b) in joined or (b, a) in joined) == want


def test_groups_equal_all_pairs(spark):
    chance = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    rows = [(100, None, "x"), (7, "", "x"), (101, " ", "x"), (55, "Same Text here", "x"), (54, "same text HERE", "x")]
    for i in range(12):
        base = [chance.choice(words) for _ in range(300)]
        for j in range(6):
            changed = list(base)
            changed[chance.randrange(300)] = "other"
            rows.append((1000 - 10 * i - j, " ".join(changed), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    prints = {i: plain_print(t) for i, t, _ in rows}
    want = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "z")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert len(found) == 121
