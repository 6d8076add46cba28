"""Web pages as WARC archives, and an index of their captures ordered by address and time.

A page whose content another page already has is archived as a revisit, which
names that page instead of repeating the content.  Archives are text files
whose records Spark writes and reads in parallel: every record begins with a
line that names its archive run, so a reader can start at any record.

The index is built by an external merge.  Each task that reads archives sorts
its captures and writes them as a run; runs are cut at common bounds, and
every span between two bounds is merged by a loser tree.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import staged
from tidemark.session import new_run_folder
from tidemark.sources.landed import read_landed

# Contents of fewer bytes are archived in full each time.
LEAST_REVISIT_BYTES = 100
# A content that at least one in so many pages has is looked up without a shuffle; there are no more such contents than this.
HOT_SHARE = 1000
# Captures merged in one task.
CAPTURES_PER_SPAN = 250_000

BREAK = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
CAPTURE = "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string"


def url_key(url: Column) -> Column:
    """The address with its host's parts in reverse, so that a site's pages sort together: ``com,example)/path``.

    Scheme, user, ``www.`` and port are left out, and letters are lowered.  An
    address without a host is its own key; null gives an empty one.
    """
    whole = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    parts = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]+)(?::\d*)?([^#]*)"
    host, path = F.regexp_extract(whole, parts, 1), F.regexp_extract(whole, parts, 2)
    turned = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.when(host == "", whole).otherwise(F.concat(turned, F.lit(")"), F.when(path == "", "/").otherwise(path)))


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same content, null for that page itself and for short contents."""
    contents = staged(pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"), "repeated-contents")
    often = F.col("copies") * HOT_SHARE >= pages.count()
    hot = contents.where(often).select(F.col("payload_digest").alias("hot"), F.col("original").alias("hot_original"))
    rest = contents.where(~often).select(F.col("payload_digest").alias("content"), "original")
    found = pages.join(F.broadcast(hot), F.col("payload_digest") == F.col("hot"), "left")
    # Pages already answered get a key of their own, so that they spread over all tasks.
    key = F.when(F.col("hot").isNull(), F.col("payload_digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("page_id", "url").cast("string")))
    found = found.join(rest, key == F.col("content"), "left")
    original = F.coalesce("hot_original", "original")
    return found.withColumn("refers_to", F.when(original != F.coalesce("page_id", original - 1), original)).drop("hot", "hot_original", "content", "original")


def record_id(archive: str, page_id: Column) -> Column:
    """A record's name: a UUID made from the archive run and the page."""
    digest = F.md5(F.concat_ws("/", F.lit(archive), page_id.cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def first_lines(archive: str) -> str:
    """What each record of an archive run begins with.  The run's random name keeps it out of every page's content."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def write_archives(pages: DataFrame, path: str, archive: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``pages`` to text files in ``path``.

    ``pages`` has ``page_id``, ``url``, ``html`` and perhaps ``captured_at``
    (UTC; else the time of writing).  Null contents are empty.  Of
    pages with equal contents of ``least_revisit_bytes`` or more, the one with
    the smallest id is a response and the others revisit it; rows that repeat
    its id are responses too.  A page without an id revisits one that has an
    id, and pages without an address have an empty one.
    """
    now = F.lit(datetime.now(UTC).replace(tzinfo=None)).cast("timestamp_ntz")
    time = F.coalesce(F.col("captured_at").cast("timestamp_ntz"), now) if "captured_at" in pages.columns else now
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"),
    )
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(HTTP_HEAD), F.col("payload_bytes").cast("string"), F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))

    def line(name: str, value: Column) -> Column:
        """A header line, empty without a value; line ends and other control characters are percent-encoded."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    address = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "%(?![0-9A-Fa-f]{2})", "%25"), "\r", "%0D"), "\n", "%0A")
    record = F.concat(
        F.lit(first_lines(archive)),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(archive, F.col("page_id"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", record_id(archive, F.col("refers_to"))))).otherwise(""),
        line("Page-ID", F.col("page_id").cast("string")),
        line("Refers-To-Page-ID", F.col("refers_to").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(BREAK),
        block,
    )
    with_originals(rows, least_revisit_bytes).select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def read_archives(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The captures in the files that ``write_archives`` wrote to ``path``, with each response's ``payload``.

    Length and digest of a response come from the content as read, those of a
    revisit from its record.
    """
    records = spark.read.schema("value string").option("lineSep", first_lines(archive)).text(path).where("value != ''")
    head = F.substring_index("value", BREAK, 1)

    def field(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r]*)", 1)
        return F.when(found != "", found)

    block = F.expr(f"substring(cast(value as binary), octet_length(head) + {len(BREAK) + 1}, cast(length as int))")
    http = F.substring_index(F.col("block").cast("string"), BREAK, 1)
    payload = F.expr(f"substring(block, octet_length(http) + {len(BREAK) + 1})")
    full = F.col("record_type") == "response"
    parsed = (
        records.select("value", head.alias("head"), F.col("_metadata.file_name").alias("archive"))
        .withColumn("length", field("Content-Length"))
        .select("head", "archive", block.alias("block"))
        .withColumns({"http": http, "record_type": field("WARC-Type")})
        .withColumn("payload", F.when(full, payload))
    )
    return parsed.select(
        url_key(field("WARC-Target-URI")).alias("url_key"),
        field("WARC-Date").alias("captured_at"),
        field("Page-ID").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        "record_type",
        F.when(full, F.octet_length("payload")).otherwise(F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.regexp_extract("head", "WARC-Payload-Digest: sha256:([0-9a-f]+)", 1)).alias("payload_digest"),
        field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        "archive",
        "payload",
    )


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next row costs one match per level."""

    def __init__(self, runs: list[Iterator[tuple[Any, Any]]]) -> None:
        """``runs`` give (key, row) pairs in ascending order of keys."""
        self._runs = runs
        self._heads = [next(run, None) for run in runs]
        self._losers = [0] * len(runs)
        # Leaves follow the inner nodes; play all matches from the bottom up.
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            winners[node], self._losers[node] = self._match(winners[2 * node], winners[2 * node + 1])
        self._winner = winners[1] if runs else 0

    def _match(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs: the smaller key wins, an ended run loses."""
        x, y = self._heads[a], self._heads[b]
        return (b, a) if x is None or (y is not None and y[0] < x[0]) else (a, b)

    def __iter__(self) -> Iterator[Any]:
        while self._runs and (head := self._heads[self._winner]) is not None:
            yield head[1]
            winner = self._winner
            self._heads[winner] = next(self._runs[winner], None)
            node = (winner + len(self._runs)) // 2
            while node:
                winner, self._losers[node] = self._match(winner, self._losers[node])
                node //= 2
            self._winner = winner


def ascending_runs(keys: list[tuple]) -> list[range]:
    """Places of the longest ascending stretches of ``keys``."""
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    return [range(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]


def capture_index(captures: DataFrame, captures_per_span: int = CAPTURES_PER_SPAN) -> DataFrame:
    """``captures`` in the order of ``url_key``, ``captured_at`` and ``page_id``, written so: file by file, each address's history.

    Spans between bounds hold about ``captures_per_span`` rows each, however
    many captures one address has.  Rows that are equal in all three follow
    each other in any order.
    """
    order = ["url_key", "captured_at", "page_id"]
    runs = staged(captures.select(*(name.split()[0] for name in CAPTURE.split(", "))).sortWithinPartitions(*order), "capture-runs")
    spans = max(1, -(-runs.count() // captures_per_span))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        span = pa.Table.from_batches(held)
        # Rows without a value come first, as Spark orders them.
        columns = [[(value is not None, value) for value in span.column(name).to_pylist()] for name in order]
        keys = list(zip(*columns, strict=True))
        tree = LoserTree([((keys[i], i) for i in run) for run in ascending_runs(keys)])
        yield from span.take(pa.array(list(tree), pa.int64())).to_batches(max_chunksize=8192)

    return staged(runs.repartitionByRange(spans, *order).mapInArrow(merge, CAPTURE), "capture-index")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and return from the index of the archives as read back what each page's record holds."""
    path, archive = new_run_folder(spark, "archives"), str(uuid.uuid4())
    write_archives(read_landed(spark, folder, "pages"), path, archive)
    index = capture_index(read_archives(spark, path, archive))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
