"""Archives and inner products against plain computations, and the whole pipeline."""

import base64
import hashlib
import io

import numpy as np
import pytest

from promolens.llm import topk, warc


def test_archives_return_what_was_written(spark, tmp_path):
    big, other = "<p>é</p>" * 50, "x" * 99
    pages = {5: big, 3: big, 9: big, 1: other, 2: other, 4: None, 6: "", 7: "\r\n\r\n" * 30, 8: "z" * 3_000_000}
    frame = spark.createDataFrame([(i, f"http://a.example/ {i}", h, "x") for i, h in pages.items()] + [(None, None, big, "x")],
                                  "page_id long, url string, html string, digest string").repartition(3)
    archives = warc.write_archives(frame, str(tmp_path / "records"), size=2000)
    rows = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == len(pages) + 1 and archives.count() > 1
    for i, html in pages.items():
        body, r = (html or "").encode(), rows[f"<urn:page:{i}>"]
        assert r.problem is None and r.payload_bytes == len(body)
        assert r.payload_digest == hashlib.sha256(body).hexdigest()
        if i in (5, 9):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:page:3>", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)


def test_damage_costs_no_other_record():
    def record(n):
        body = bytes([n]) * 2000
        return warc.member({"WARC-Type": "response", "WARC-Record-ID": str(n),
                            "WARC-Payload-Digest": "sha256:" + hashlib.sha256(body).hexdigest()}, b"HTTP/1.1 200 OK\r\n\r\n", body)
    parts = [record(n) for n in range(5)]
    parts[1] = parts[1][:30] + b"\xff" * 20 + parts[1][50:]
    parts[4] = parts[4][:-12]
    rows = [warc.parsed(m) for m in warc.members(io.BytesIO(b"".join(parts)))]
    assert [r.get("record_id") for r in rows if not r["problem"]] == ["0", "2", "3"]
    assert [r["problem"] for r in rows if r["problem"]] == ["damaged gzip member"] * 2
    assert warc.parsed(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabcd\r\n\r\n")["problem"] == "wrong length"


def test_archives_from_elsewhere(spark):
    def read(block, **fields):
        head = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items())
        return warc.parsed(f"WARC/1.0\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    page = b"HTTP/1.1 200 OK\r\n\r\n<p>hello</p>"
    sha1 = hashlib.sha1(b"<p>hello</p>").digest()
    forms = ["sha1:" + base64.b32encode(sha1).decode(), "sha1:" + sha1.hex(), "SHA-1:" + sha1.hex().upper(), "crc:12"]
    for row in [read(page, WARC_Type="response")] + [read(page, WARC_Payload_Digest=f) for f in forms]:
        assert row["problem"] is None and row["payload"] == b"<p>hello</p>"
        assert row["payload_digest"] == hashlib.sha256(b"<p>hello</p>").hexdigest()
    assert read(page, WARC_Payload_Digest=forms[0][:-1] + "7")["problem"] == "wrong payload digest"
    assert read(page, WARC_Block_Digest=forms[0])["problem"] == "wrong block digest"
    info = read(b"software: x\r\n\r\n", WARC_Type="warcinfo", Content_Type="application/warc-fields")
    assert info["problem"] is None and info["payload"] == b"software: x\r\n\r\n"
    again = read(b"HTTP/1.1 200 OK\r\n\r\n", WARC_Type="revisit", WARC_Payload_Digest=forms[0])
    assert (again["problem"], again["payload"], again["payload_bytes"], again["payload_digest"]) == (None, None, None, forms[0])


def test_addresses(spark):
    assert warc.address(spark, "/shared/x") == "file:/shared/x"
    assert [warc.store_uri(u) for u in ("s3a://b/k", "s3://b/k", "hdfs://n:1/k", "/k")] == ["s3://b/k", "s3://b/k", "hdfs://n:1/k", "/k"]


@pytest.mark.parametrize("top", [40, 3_000_000])
def test_inner_products_equal_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(topk, "BLOCK", 64)
    chance = np.random.default_rng(7)
    scale = chance.exponential(1, 500)[:, None]
    vectors = (chance.integers(-top, top, (500, 12)) * scale).astype(np.int64)
    vectors[100:120] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [1, None]), (602, [3]), (None, [1])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = frame.where("vec_id % 50 = 0")
    got = topk.top_inner_products(asked.union(asked), frame, k=7)
    full = {i: v for i, v in enumerate(vectors)} | {602: np.array([3] + [0] * 11)}
    want = set()
    for q in range(0, 500, 50):
        order = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:7]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(order)}
    assert {tuple(r) for r in got.collect() if r.query_id != 600} == want
    assert topk.top_inner_products(frame.limit(0), frame.limit(0)).count() == 0
    assert topk.top_inner_products(frame.where("vec_id = 0"), frame.where("vec_id < 3"), k=7).count() == 2
