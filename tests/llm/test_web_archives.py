"""Round trips of made-up pages through ZIP-packed archives."""

from __future__ import annotations

import base64
import hashlib
import zipfile

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from crosspanel.llm import web_archives
from crosspanel.llm.web_archives import page_of, read_archives, write_archives, zip_members

# Invented pages.
PAGES = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, None), (3, "http://b.example/\r\n", ""), (9, "u", "<p>é</p>"), (5, "u", "z" * 70_000), (-7, "ü", "<p>é</p>\r\n\r\n")]


@pytest.mark.parametrize("least,size", [(0, 32 << 20), (5, 100)])
def test_round_trip(spark, monkeypatch, least, size):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", size)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as same", "2 as payload")
    read = read_archives(write_archives(pages, revisit_bytes=least))
    rows = {r.page: r for r in read.select("*", page_of("record_id").alias("page"), page_of("refers_to").alias("ref")).collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        raw = (html or "").encode()
        same = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        ref = same if same != page and len(raw) >= least else None
        assert (rows[page].ref, rows[page].record_type) == (ref, "revisit" if ref else "response")
        assert rows[page].payload_bytes == len(raw) and rows[page].payload == (None if ref else raw)
        assert rows[page].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert read_archives(write_archives(pages.limit(0))).collect() == []


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"note"
        for name in ("archive/a", "archive/b", "indexes/c"):
            archive.writestr(name, name * 9)
    with LocalFileSystem().open_input_file(str(path)) as file:
        members = zip_members(file, file.size())
        for name, (header, size, method) in members.items():
            assert method == 0 and file.read_at(size, web_archives._data_start(file, header)).decode() == name * 9
    assert len(members) == 3


def test_no_zip_file():
    with pytest.raises(ValueError):
        zip_members(pa.BufferReader(b"x" * 100), 100)


def test_files_beside_the_record_index_are_skipped(spark):
    archives = write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"))
    for row in archives.collect():
        with zipfile.ZipFile(row[0].removeprefix("file:"), "a", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("indexes/index.idx", 'com,example)/ 2024 {"offset": 0, "length": 9, "filename": "index.cdx.gz"}')
    assert read_archives(archives).count() == len(PAGES)
