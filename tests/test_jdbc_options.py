"""The JDBC reader's range split and pushed lookback, checked without a database."""

from __future__ import annotations

import datetime as dt

from tidemark.sources import jdbc


class _FakeRead:
    """Stands in for spark.read: records the options and returns a canned frame."""

    def __init__(self, frame):
        self.frame = frame
        self.options_seen: dict = {}

    def format(self, name):
        assert name == "jdbc"
        return self

    def option(self, key, value):
        self.options_seen[key] = value
        return self

    def options(self, **kwargs):
        self.options_seen.update(kwargs)
        return self

    def load(self):
        return self.frame


class _FakeSession:
    def __init__(self, frame):
        self.read = _FakeRead(frame)


def test_range_options_cover_every_row():
    # A made-up connection property, only to see it passed through.
    opts = jdbc.range_options(5, 99, "id", 4, properties={"user": "u"})
    assert opts["partitionColumn"] == "id" and opts["lowerBound"] == "5" and opts["upperBound"] == "100"
    assert opts["numPartitions"] == "4" and opts["fetchsize"] == "50000" and opts["preferTimestampNTZ"] == "true"
    assert opts["user"] == "u"
    assert jdbc.range_options(0, 0, "id", 0)["numPartitions"] == "1"


def test_read_table_pushes_lookback_filter(spark, monkeypatch):
    rows = [(1, dt.datetime(2024, 1, 30), None), (2, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)),
            (None, None, dt.datetime(2024, 1, 29))]
    frame = spark.createDataFrame(rows, "id bigint, inserted_at timestamp_ntz, updated_at timestamp_ntz")
    fake = _FakeSession(frame)
    monkeypatch.setattr(jdbc, "split_bounds", lambda *a, **k: (1, 2))
    df = jdbc.read_table(fake, "jdbc:test:made-up", "pets", since=dt.datetime(2024, 1, 29), partitions=3)
    assert sorted(r["id"] if r["id"] is not None else -1 for r in df.collect()) == [-1, 1]
    seen = fake.read.options_seen
    assert seen["dbtable"] == "pets" and seen["partitionColumn"] == "id" and seen["upperBound"] == "3"
    assert seen["numPartitions"] == "3" and seen["fetchsize"] == "50000"
