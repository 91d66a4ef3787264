"""Web archives packed in ZIP files, read in place.

An archive is a ZIP whose members are stored, not compressed: WARC files with
one gzip stream per record under ``archive/`` and indexes (a JSON object per
line with ``filename``, ``offset`` and ``length``) under ``indexes/``.  The
reader finds the members through the central directory, ZIP64 fields
included, and reads only the byte ranges of the records.

Files are opened through ``pyarrow.fs``, so folders may be local shared mounts,
HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import urllib.parse
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel.llm.tables import join_groups, new_folder, stored

#: Size at which a writer begins the next archive, and bytes of records read at once.
ARCHIVE_BYTES, RANGE_BYTES = 32 << 20, 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record indexes; other files beside them, such as an index of an index, name no records.
INDEXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip stream with a response, or a revisit that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _write(folder: str, date: str):
    """Task function: write archives and give the path of each."""

    def packed(records: list[bytes]) -> bytes:
        lines, at = [], 0
        for record in records:
            lines.append(json.dumps({"filename": "pages.warc.gz", "offset": at, "length": len(record)}))
            at += len(record)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            archive.writestr("archive/pages.warc.gz", b"".join(records))
            archive.writestr("indexes/index.cdxj", "\n".join(lines))
        return out.getvalue()

    def run(batches):
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        records, size = [], 0

        def flush():
            name = f"{uuid.uuid4().hex}.wacz"
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(packed(records))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

        for batch in batches:
            for page, url, payload, refers_to in zip(*(c for c in batch.columns)):
                records.append(warc_record(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    return run


def write_archives(pages: DataFrame, revisit_bytes: int = 0, date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to new archives in the shared folder; returns their ``path``.

    The payload is the html in UTF-8, empty for null.  Among pages with equal
    payloads of at least ``revisit_bytes`` the largest page_id is written in
    full and the others refer to it.  A task that is repeated writes new files;
    only those of the attempt that counted are listed.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("same", F.concat(F.sha1("payload"), F.lit("-"), F.octet_length("payload").cast("string")))
    # Payloads stay out of the search for equal ones and follow by page, so a common payload burdens no task.
    small = rows.where(F.octet_length("payload") >= revisit_bytes).select("page_id", "same")
    full = stored(small.groupBy("same").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")), "payloads")
    refers = join_groups(small, full, ["same"], "copies").where("refers_to <> page_id").distinct()
    rows = rows.join(refers, ["page_id", "same"], "left").select("page_id", "url", "payload", "refers_to")
    return stored(rows.mapInArrow(_write(new_folder(pages.sparkSession, "archives"), date), "path string"), "archive-list")


def zip_members(file, size: int) -> dict[str, tuple[int, int, int]]:
    """Name, first byte, stored size and compression method of a ZIP's members, from its central directory."""
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    count, length, start = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide_at,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        count, length, start = struct.unpack("<QQQ", file.read_at(56, wide_at)[32:56])
    directory = file.read_at(length, start)
    members, at = {}, 0
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method = struct.unpack("<H", directory[at + 10 : at + 12])[0]
        packed, full, name_len, extra_len, note_len = struct.unpack("<LLHHH", directory[at + 20 : at + 34])
        header = struct.unpack("<L", directory[at + 42 : at + 46])[0]
        name = directory[at + 46 : at + 46 + name_len].decode("utf-8", "replace")
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: the values that do not fit above, in this order
                wide = list(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + width :]
        members[name] = (header, packed, method)
        at += 46 + name_len + extra_len + note_len
    return members


def _data_start(file, header: int) -> int:
    name_len, extra_len = struct.unpack("<HH", file.read_at(30, header)[26:30])
    return header + 30 + name_len + extra_len


def _locate(batches):
    """Task function: the byte ranges of all indexed records, in runs of at most ``RANGE_BYTES``."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, inner = FileSystem.from_uri(path)
            with files.open_input_file(inner) as file:
                members = zip_members(file, file.size())
                starts = {}
                for name, (header, _, method) in members.items():
                    if name.startswith("archive/") and not name.endswith("/") or name.startswith("indexes/") and name.endswith(INDEXES):
                        if method != 0:
                            raise ValueError(f"{path}: {name} is compressed, so its records cannot be read in place")
                        starts[name] = _data_start(file, header)
                run: list[tuple[int, int]] = []
                for name in (n for n in starts if n.startswith("indexes/")):
                    raw = file.read_at(members[name][1], starts[name])
                    for line in (gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw).splitlines():
                        entry = json.loads(line[line.index(b"{") :])
                        at = starts[f"archive/{entry['filename']}"] + int(entry["offset"])
                        if run and at + int(entry["length"]) - run[0][0] > RANGE_BYTES or run and at < run[-1][0]:
                            yield _run(path, run)
                            run = []
                        run.append((at, int(entry["length"])))
                if run:
                    yield _run(path, run)


def _run(path: str, run: list[tuple[int, int]]) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array([path]), pa.array([[at for at, _ in run]], longs), pa.array([[n for _, n in run]], longs)],
        names=["path", "starts", "lengths"],
    )


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and body of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = lambda part: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in part.decode("utf-8", "replace").split("\r\n")[1:])}
    warc = fields(head)
    http, _, body = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), body


RECORD = pa.schema(
    [
        ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ]
)


def _read(payloads: bool):
    def run(batches):
        for batch in batches:
            for path, starts, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                files, inner = FileSystem.from_uri(path)
                with files.open_input_file(inner) as file:
                    raw = file.read_at(starts[-1] + lengths[-1] - starts[0], starts[0])
                rows = []
                for at, length in zip(starts, lengths):
                    packed = raw[at - starts[0] : at - starts[0] + length]
                    warc, http, body = parse_record(zlib.decompress(packed, wbits=31))
                    stated = warc.get("warc-payload-digest", "").removeprefix("sha1:")
                    size, full = int(http.get("content-length", len(body))), warc["warc-type"] != "revisit"
                    if full and (len(body) != size or stated and digest(body) != stated):
                        raise ValueError(f"{path}: the payload of {warc['warc-record-id']} is damaged")
                    rows.append(
                        (warc["warc-record-id"], warc["warc-type"], warc.get("warc-target-uri"), warc.get("warc-refers-to"), size, stated or digest(body), body if full and payloads else None)
                    )
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD)], schema=RECORD)

    return run


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per indexed record of the archives in column ``path``.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, for revisits
    as their headers state them) and ``payload`` (null for revisits, or if not
    asked for).  Damaged records and compressed members raise an error; an
    archive without an index has no records.
    """
    found = paths.select("path").repartition(F.col("path")).mapInArrow(_locate, "path string, starts array<long>, lengths array<long>")
    spread = found.repartition(F.col("path"), F.col("starts")[0])
    schema = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return spread.mapInArrow(_read(payloads), schema)


def page_of(record_id: str):
    """The page number in a record id made by ``write_archives``, as an expression."""
    return F.expr(f"try_cast(nullif(regexp_extract({record_id}, '^<urn:page:(-?[0-9]+)>$', 1), '') as bigint)")
