"""Archives hold every page and are read back whole; the capture index is in order."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import web_archive
from tidemark.session import new_run_folder

PAGES = "page_id long, url string, html string, url_key int"


def order(values):
    """Nulls first, as Spark sorts."""
    return tuple((v is not None, v) for v in values)


def expected(rows):
    same = collections.defaultdict(list)
    for page_id, _, html, _ in rows:
        same[html or ""].append(page_id)
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        first = min((i for i in same[html or ""] if i is not None), default=None)
        revisit = len(payload) >= 100 and first is not None and page_id != first
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: copies, nulls, addresses with line ends, and contents that look like archive records."""
    record = "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:0>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [
        (1, "http://www.Ex.com:80/a?b#c", "x" * 100, 0),
        (2, None, "x" * 100, 0),
        (3, "bad\r\nurl: 1", None, 0),
        (4, "http://a.b/", record, 0),
        (5, "", "é\r\n\r\n" * 4000, 0),
        (None, "q", "x" * 100, 0),
        (None, "q", "", 0),
        (7, "ftp://u@h.org", "é\r\n\r\n" * 4000, 0),
        (6, "http://a.b", record * 2, 0),
    ]
    return pages + pages[-2:] + [(k, "http://hot.org/page", "hot" * 50, 0) for k in range(100, 400)]


def test_archives_round_trip(spark, rows):
    path = new_run_folder(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame(rows, PAGES).repartition(4), path, "0000-1")
    captures = web_archive.read_archives(spark, path, "0000-1")
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in captures.collect()]
    assert sorted(got, key=order) == sorted(expected(rows), key=order)
    contents = {r.page_id: r.payload for r in captures.where("record_type = 'response' and page_id is not null").collect()}
    assert all(bytes(contents[i]).decode() == (html or "") for i, _, html, _ in rows if i in contents)

    index = web_archive.capture_index(captures, captures_per_span=50)
    files = collections.defaultdict(list)
    for r in index.select(F.col("_metadata.file_name").alias("file"), "url_key", "captured_at", "page_id").collect():
        files[r.file].append(order((r.url_key, r.captured_at, r.page_id)))
    keys = [key for name in sorted(files) for key in files[name]]
    assert keys == sorted(keys) and len(keys) == len(rows)
    assert max(map(len, files.values())) < 150  # one address with most captures spreads over several files


def test_archive_of_no_pages(spark):
    path = new_run_folder(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame([], PAGES), path, "0000-2")
    assert web_archive.capture_index(web_archive.read_archives(spark, path, "0000-2")).count() == 0


@pytest.mark.parametrize(
    ("url", "key"),
    [("http://www.Ex.com:80/A?b#c", "com,ex)/a?b"), ("https://u:p@a.b", "b,a)/"), ("mailto:x", "mailto:x"), (None, ""), ("http://a.b?q", "b,a)?q")],
)
def test_url_key(spark, url, key):
    assert spark.createDataFrame([(url,)], "url string").select(web_archive.url_key(F.col("url"))).first()[0] == key


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(1)
    for count in range(20):
        runs = [sorted(draw.choices(range(30), k=draw.randint(0, 9))) for _ in range(count)]
        tree = web_archive.LoserTree([((value, value) for value in run) for run in runs])
        assert list(tree) == sorted(value for run in runs for value in run)
    assert [list(r) for r in web_archive.ascending_runs([(1,), (1,), (0,), (2,), (1,)])] == [[0, 1], [2, 3], [4]]
