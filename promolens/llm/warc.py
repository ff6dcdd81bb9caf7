"""WARC archives: writing pages as records and reading them back.

Each record is one gzip member, so an archive can be read from any record on and a damaged
record costs no other.  Pages with a payload that an earlier page has too become revisit
records, which refer to that page and hold no payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.session import materialize, run_dir

CHUNK = 1 << 20
DIGESTS = ("md5", "sha1", "sha256", "sha512")
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, refers_to string, target_uri string, "
          "payload_bytes bigint, payload_digest string, payload binary, problem string")


def address(spark: SparkSession, folder: str) -> str:
    """``folder`` as workers reach it: a path without a scheme lies where Spark's own files do."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def store_uri(uri: str) -> str:
    """The URI under the name that pyarrow has for its storage: S3 is one store with three names in Spark."""
    scheme, colon, rest = uri.partition(":")
    return "s3" + colon + rest if scheme in ("s3a", "s3n") else uri


def agrees(digest: str, data: bytes) -> bool:
    """Whether ``data`` has a digest such as ``sha1:…``, in hexadecimal or Base32.

    True for a missing digest or an algorithm other than ``DIGESTS``: nothing speaks against the data.
    """
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if name not in DIGESTS:
        return True
    own = hashlib.new(name, data).digest()
    return value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")


def member(headers: dict[str, str], http: bytes, payload: bytes) -> bytes:
    """One record as a gzip member."""
    block = http + payload
    lines = headers | {"Content-Length": str(len(block)), "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes | None]:
    """The gzip members of an archive, unpacked piece by piece; None for a damaged stretch."""
    data, sound = stream.read(CHUNK), True
    while data:
        unpack, parts = zlib.decompressobj(wbits=31), []
        try:
            while not unpack.eof:
                parts.append(unpack.decompress(data))
                data = unpack.unused_data if unpack.eof else stream.read(CHUNK)
                if not data and not unpack.eof:
                    raise zlib.error("the archive ends within a member")
        except zlib.error:
            if sound:
                yield None
            sound = False
            # Go on at what looks like the next member; a wrong guess fails and leads here again.
            at = data.find(MAGIC, 1)
            while at < 0 and (more := stream.read(CHUNK)):
                data = data[-2:] + more
                at = data.find(MAGIC)
            data = data[at:] if at >= 0 else b""
            continue
        sound = True
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed(data: bytes | None) -> dict:
    """The columns of ``RECORD`` for one unpacked member, with what is wrong in ``problem``."""
    if data is None:
        return {"problem": "damaged gzip member"}
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not head.startswith(b"WARC/") or not length.isdigit():
        return {"problem": "no WARC header"}
    block, end = rest[:int(length)], rest[int(length):]
    http, payload = b"", block
    if fields.get("content-type", "application/http").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "")
    problem = None
    if end != b"\r\n\r\n":
        problem = "wrong length"
    elif not agrees(fields.get("warc-block-digest", ""), block):
        problem = "wrong block digest"
    elif not revisit and not agrees(digest, payload):
        problem = "wrong payload digest"
    own = digest.removeprefix("sha256:") or None if revisit else hashlib.sha256(payload).hexdigest()
    size = len(payload)
    if revisit:
        stated = _fields(http).get("content-length", "")
        size = int(stated) if stated.isdigit() else None
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": own, "payload": None if revisit else payload, "problem": problem}


def with_first_copies(pages: DataFrame, id: str, payload: str, least: int = 100) -> DataFrame:
    """Add ``digest`` and ``first``: the smallest id with an equal payload of ``least`` bytes or more.

    ``first`` is null for pages that are the first themselves, have a smaller payload or no id.
    """
    marked = pages.withColumn("digest", F.sha2(payload, 256))
    copies = materialize(marked.where(F.octet_length(payload) >= least).groupBy("digest")
                         .agg(F.min(id).alias("first"), F.count("*").alias("copies")).where("copies > 1")
                         .drop("copies"), "warc", "copies", cache=False)
    return (marked.join(copies, "digest", "left")
            .withColumn("first", F.when(F.col(id) > F.col("first"), F.col("first"))))


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   least: int = 100, size: int = 1 << 30, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page under ``folder``; returns ``(archive, records)``.

    Every task starts a new archive when one exceeds ``size`` bytes.  Archives are named after the
    attempt that wrote them, and only those of successful tasks are returned, so a repeated task
    leaves no record twice.  ``folder`` is a path or URI in storage that both Spark and pyarrow reach,
    such as HDFS, S3 or a shared disk; pyarrow takes its credentials from the workers' environment.
    A null html is an empty payload, a null url an empty address; pages without an id are
    responses.  ``date`` is the capture time that all records carry.
    """
    folder = address(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(store_uri(folder))
        store.create_dir(path)
        out, written, records = None, [], 0
        for batch in batches:
            for key, address, body, digest, first in zip(*(batch.column(i) for i in range(5))):
                payload, first = body.as_py(), first.as_py()
                headers = {"WARC-Type": "response" if first is None else "revisit",
                           "WARC-Record-ID": f"<urn:page:{key.as_py()}>", "WARC-Date": date,
                           "WARC-Target-URI": " ".join((address.as_py() or "").split()),
                           "WARC-Payload-Digest": f"sha256:{digest.as_py()}",
                           "Content-Type": "application/http;msgtype=response"}
                if first is not None:
                    headers |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE}
                http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                        f"Content-Length: {len(payload)}\r\n\r\n").encode()
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(f"{path}/{name}", compression=None), 0
                out.write(member(headers, http, payload if first is None else b""))
                records += 1
                if out.tell() >= size:
                    out.close()
                    written.append((name, records))
                    out = None
        if out is not None:
            out.close()
            written.append((name, records))
        names, counts = zip(*written) if written else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string()),
                                          pa.array(counts, pa.int64())], ["archive", "records"])

    body = pages.select(F.col(id).alias("id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    rows = with_first_copies(body, "id", "payload", least).select("id", "url", "payload", "digest", "first")
    return materialize(rows.mapInArrow(write, "archive string, records bigint"), "warc", "archives", cache=False)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives named in ``archive``, with the columns of ``RECORD``.

    Archives are read as streams, so a task holds one record at a time.  Every record is framed
    by its length and checked against the digests it states, if any; ``problem`` says what failed
    and is null for a sound record.  A revisit has the size and digest of the payload it refers to,
    as far as the archive states them; a digest other than SHA-256 keeps its algorithm's name.
    Archives from elsewhere are read too: what is no HTTP message is a payload as a whole.
    ``payloads=False`` leaves the payloads out once they are checked.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary(), pa.string()]
        for archive in (a for batch in batches for a in batch.column(0).to_pylist()):
            store, path = FileSystem.from_uri(store_uri(archive))
            with store.open_input_stream(path, compression=None) as stream:
                held, size = [], 0
                for data in members(stream):
                    row = parsed(data)
                    if not payloads:
                        row["payload"] = None
                    held.append(row)
                    size += 1000 + len(row.get("payload") or b"")
                    if size > 16 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in held], t) for n, t in zip(names, types)], names)
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in held], t) for n, t in zip(names, types)], names)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, RECORD)


def archive_folder(spark) -> str:
    """A fresh folder for archives in the shared folder."""
    return run_dir(spark, "warc") + "/records"
