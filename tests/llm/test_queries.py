"""The corpus queries over a folder of small made-up tables, against plain computations."""

import hashlib
import math
import random
import re
import zlib

import pytest

from promolens.llm import queries

PAGE = "<p>" + "long enough to be worth a revisit " * 4 + "</p>"
PAGES = {1: PAGE, 2: None, 3: "é", 4: "é", 7: PAGE, 9: PAGE, 10: PAGE.upper()}
# Made-up credentials.
SECRETS = {1: None, 2: "", 3: "Password = 'abcdefghijkl' and token:short", 4: "é AKIA" + "Z9" * 8 + " " + "0af" * 6,
           5: 'api_key="' + "0123456789abcdef" * 2 + '"', 6: "nothing here", 7: "AKIA123 " + "f" * 15}
KINDS = {"assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 12, 2),
         "access": (re.compile("AKIA[A-Z0-9]+"), 18, 0), "hex": (re.compile("[0-9a-f]+"), 16, 0)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    chance = random.Random(11)

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    good = {i: " ".join(chance.choice(["river", "stone", "under", "the"]) for _ in range(40)) + "." for i in range(100, 400)}
    texts = SECRETS | {i: text if i % 3 else text.replace(" ", " $#% ") for i, text in good.items()}
    write("documents", [(i, "web", text) for i, text in texts.items()], "doc_id long, source string, text string")
    write("labels", [(i, int(i % 3 > 0)) for i in good], "doc_id long, quality int")
    write("pages", [(i, f"http://a.example/{i}", html) for i, html in PAGES.items()], "page_id long, url string, html string")
    vectors = {i: [chance.uniform(-1, 1) for _ in range(4)] for i in range(0, 300, 4)}
    odd = {500: None, 600: [1.0, None, 0.0, 0.0], 700: [math.nan] * 4, 800: [math.inf] * 4}
    write("embeddings", list((vectors | odd).items()), "vec_id long, embedding array<double>")
    return folder, vectors


def test_archived_pages(spark, tables):
    rows = {r.page_id: r for r in queries.archived_pages(spark, tables[0]).collect()}
    assert set(rows) == set(PAGES)
    for i, html in PAGES.items():
        body, r = (html or "").encode(), rows[i]
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(body), hashlib.sha256(body).hexdigest(), None)
        assert (r.record_type, r.refers_to) == (("revisit", 1) if i in (7, 9) else ("response", None))


def test_found_credentials(spark, tables):
    rows = {r.doc_id: r for r in queries.found_credentials(spark, tables[0]).where("doc_id < 100").collect()}
    assert set(rows) == set(SECRETS)
    for i, text in SECRETS.items():
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, least, group)) in enumerate(KINDS.items())
                 for m in pattern.finditer(text or "") if len(m[group]) >= least]
        listed = ",".join(span for _, _, span in sorted(found))
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [rows[i][f"n_{kind}"] for kind in KINDS] == [sum(n == k for _, k, _ in found) for n in range(3)]
        assert {span for _, _, span in found} <= set(rows[i].spans.split(",")) | {""}
    assert rows[3].n_assign == rows[4].n_access == rows[4].n_hex == rows[5].n_hex == 1


def test_nearest_embeddings(spark, tables):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in tables[1].items()}
    want = set()
    for q in (0, 100, 200):
        order = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(order)}
    got = queries.nearest_embeddings(spark, tables[0]).select("query_id", "rank", "vec_id", "score")
    assert {tuple(r) for r in got.collect()} == want


def test_quality_scores(spark, tables):
    rows = queries.quality_scores(spark, tables[0]).collect()
    assert len(rows) == 300 + len(SECRETS)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    held = [r for r in rows if r.held_out and r.doc_id >= 100]
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held) > 0


def test_near_duplicates(spark, tables):
    rows = {r.doc_id: r for r in queries.near_duplicates(spark, tables[0]).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint == "0" * 16 and rows[2].component_id == 1
    assert len(rows) == 300 + len(SECRETS) and all(r.component_id <= i for i, r in rows.items())


def test_named_licences_and_pseudonyms_keep_plain_texts(spark, tables, monkeypatch):
    monkeypatch.setenv("PSEUDONYM_KEY", "made-up key")
    assert queries.named_licences(spark, tables[0]).count() == 0
    changed = {r.doc_id: r.text for r in queries.pseudonymised_documents(spark, tables[0]).where("doc_id < 100").collect()}
    assert changed == SECRETS


def test_mixed_sources(spark, tables):
    rows = queries.mixed_sources(spark, tables[0]).collect()
    total = sum(r.size for r in rows)
    assert {(r.source_size, r.target) for r in rows} == {(total, float(total))}
    assert abs(sum(r.taken for r in rows) - total) <= 100 and all(r.taken <= 3 * r.size for r in rows)
