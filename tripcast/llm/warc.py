"""Write web pages to WARC archives and read them back with their digests checked."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.staging import fresh_dir, in_small_batches, staged

CHUNK = 1 << 20
IDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard name space for URLs
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(value: object) -> str:
    return " ".join(str(value).split())


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit that leaves the payload out.

    The HTTP headers, with the full payload's length, are part of both kinds.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to is not None else payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(IDS, f'page {page_id}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(IDS, f'page {refers_to}')}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Refers-To-Page-ID": refers_to,
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {one_line(v)}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The content of one gzip member after the other, decompressed as the bytes arrive."""
    waiting = b""
    while waiting or (waiting := stream.read(CHUNK)):
        member, content = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            waiting = waiting or stream.read(CHUNK)
            if not waiting:
                raise ValueError("the archive ends within a record")
            content += member.decompress(waiting)
            waiting = member.unused_data
        yield bytes(content)


def parse(content: bytes) -> dict:
    """Split a record by its content length and check its digests."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines if ": " in line)
    length = int(fields["Content-Length"])
    block = rest[:length]
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} isn't framed by its content length")
    if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"record {fields['WARC-Record-ID']} has another block digest than stated")
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    full = int(next(x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")))
    if fields["WARC-Type"] == "response" and (stated != digest(payload) or full != len(payload)):
        raise ValueError(f"record {fields['WARC-Record-ID']} has another payload than stated")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"), "payload_bytes": full, "payload_digest": stated, "payload": payload,
    }


def with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest page id with the same payload, null for that page itself.

    Ids are combined by digest before the shuffle; in the join, adaptive
    execution splits the partition of a payload that very many pages share.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    marked = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html.cast("binary"))).alias("sha1"))
    firsts = marked.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    other = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return marked.join(firsts, "sha1", "left").select("page_id", "url", "html", F.when(other, F.col("first_id")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, most_bytes: int = 1 << 30, date: str = "2031-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page below ``folder``; returns the archives' paths.

    Pages whose payload of ``least_bytes`` or more occurs under a smaller id
    become revisits of it. A null page is empty; a null id or address is left
    out of the record. A task starts a new file beyond ``most_bytes``. Every
    attempt writes files of its own, and only those of successful tasks are
    listed, so retries leave no double records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        paths, out = [], None
        for batch in batches:
            for page in range(batch.num_rows):
                if out is None or out.tell() >= most_bytes:
                    if out:
                        out.close()
                    paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(paths[-1], compression=None)
                page_id, url, html, refers_to = (batch[c][page].as_py() for c in ("page_id", "url", "html", "refers_to"))
                out.write(record(page_id, url, html.encode("utf-8", "replace"), refers_to, date))
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    return staged(with_first_copies(in_small_batches(pages), least_bytes).mapInArrow(write, "path string"), "archives")


def read_archives(paths: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record of the archives in ``paths``, one archive per task, one record in memory at a time.

    ``payload`` is null without ``payloads``, and empty for a revisit.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for content in members(stream):
                        rows.append(parse(content) | ({} if payloads else {"payload": None}))
                        size += len(content) if payloads else 1
                        if size >= 8 * CHUNK or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in the shared folder and read the records back.

    Rows with equal ids and payloads are all responses. Other columns aren't
    read, and an empty table gives no rows.
    """
    folder = fresh_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder, payloads=False).drop("payload")
