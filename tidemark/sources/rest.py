"""A paged, multi-tenant REST API as a Spark data source.

The source lists every tenant's records of one entity set, one input
partition per tenant, so tenants are fetched in parallel on the executors.
Within a tenant, pages are requested in creation order (then ID, so equal
creation dates page deterministically) until a page shorter than the page
size arrives; the total is never known up front.

Each output row is one page response, the same shape the landed
``api_pages`` table has, so the parsing and merge jobs run unchanged on live
or landed responses:

    installation_id, entity, mode, run_at, skip, top, attempt, status,
    fetched_at, body, error

A request that fails (non-200 status or a dropped connection) is resent up
to ``tries`` times, waiting ``delay`` seconds and multiplying the wait by
``backoff`` each time.  When all tries fail, ``on_error='fail'`` (default)
fails the task, and with ``'skip'`` the page counts as lost and the next one
follows, as long as the API answers any later page.  A 200 answer without a
record array is not resent; its page is lost too.

Credentials are read from the environment variables named by the
``user_env`` / ``password_env`` options; they never appear in code or plans.
"""

from __future__ import annotations

import base64
import datetime as dt
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCE_NAME = "tidemark_rest"
# Steps, each twice as far as the last, in which a page that is answered is sought after a lost one.
PROBES = 16

PAGE_SCHEMA = StructType(
    [
        StructField("installation_id", StringType()),
        StructField("entity", StringType()),
        StructField("mode", StringType()),
        StructField("run_at", TimestampNTZType()),
        StructField("skip", LongType()),
        StructField("top", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

# Transport: (url, headers, timeout seconds) -> (HTTP status, body text).
# It raises ConnectionError (or OSError) when the connection drops.
Transport = Callable[[str, dict, float], tuple[int, str]]


def http_transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    """Plain HTTP GET with a timeout."""
    request = urllib.request.Request(url, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def resolve_transport(path: str | None) -> Transport:
    """``module:function`` import path of a transport, or the HTTP default."""
    if not path:
        return http_transport
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def odata_filter(
    mode: str,
    since: str | None,
    removed_field: str = "APIRemovedDate",
    created_from: str | None = None,
    created_until: str | None = None,
) -> str:
    """The $filter of a listing: live records, for 'latest' the lookback window,
    and optionally one creation-date range [created_from, created_until)."""
    parts = [f"{removed_field} eq null"]
    if mode == "latest" and since:
        parts.append(f"(APILastChangeDate ge datetime'{since}' or APICreateDate ge datetime'{since}')")
    if created_from:
        parts.append(f"APICreateDate ge datetime'{created_from}'")
    if created_until:
        parts.append(f"APICreateDate lt datetime'{created_until}'")
    return " and ".join(parts)


def page_url(
    base: str,
    entity: str,
    mode: str,
    since: str | None,
    skip: int,
    top: int,
    created_from: str | None = None,
    created_until: str | None = None,
) -> str:
    query = urllib.parse.urlencode(
        {
            "$filter": odata_filter(mode, since, created_from=created_from, created_until=created_until),
            "$orderby": "APICreateDate,Id",
            "$skip": str(skip),
            "$top": str(top),
        },
        quote_via=urllib.parse.quote,
    )
    return f"{base.rstrip('/')}/{entity}?{query}"


def page_length(body: str, field: str = "value") -> int | None:
    """Number of records in a page body, or None when it holds no record array."""
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, dict) or not isinstance(parsed.get(field), list):
        return None
    return len(parsed[field])


class TenantPartition(InputPartition):
    """One tenant's listing, or one creation-date range [created_from, created_until) of it,
    from record ``start`` on for ``pages`` pages at most (None: to its end)."""

    def __init__(
        self, tenant: str, created_from: str | None = None, created_until: str | None = None, start: int = 0, pages: int | None = None
    ):
        super().__init__((tenant, created_from, created_until, start, pages))
        self.tenant = tenant
        self.created_from = created_from
        self.created_until = created_until
        self.start = start
        self.pages = pages


def date_ranges(boundaries: list[str]) -> list[tuple[str | None, str | None]]:
    """Consecutive ranges covering every date once: (-inf, b1), [b1, b2), ..., [bn, +inf)."""
    edges = [None, *sorted(boundaries), None]
    return list(zip(edges[:-1], edges[1:]))


def login_headers(options: dict) -> dict[str, str]:
    """Headers of every request: JSON is wanted, and the login if the named environment variables hold one."""
    headers = {"Accept": "application/json"}
    user, password = os.environ.get(options.get("user_env", "")), os.environ.get(options.get("password_env", ""))
    if user is not None and password is not None:
        headers["Authorization"] = "Basic " + base64.b64encode(f"{user}:{password}".encode()).decode()
    return headers


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict, tenants: list[str]):
        self.options = options
        self.tenants = tenants

    def partitions(self):
        """One partition per tenant; tenants listed in ``split_tenants`` are split further
        into the creation-date ranges cut at ``created_boundaries``, so a tenant holding
        a large share of the records pages in parallel instead of in one task.
        With ``requests``, one partition per requested run of pages."""
        if self.options.get("requests"):
            return [TenantPartition(t, start=start, pages=pages) for t, start, pages in json.loads(self.options["requests"])]
        split = set(filter(None, self.options.get("split_tenants", "").split(",")))
        bounds = [b for b in self.options.get("created_boundaries", "").split(",") if b]
        parts = []
        for t in self.tenants:
            if (t in split or "*" in split) and bounds:
                parts.extend(TenantPartition(t, lo, hi) for lo, hi in date_ranges(bounds))
            else:
                parts.append(TenantPartition(t))
        return parts

    def read(self, partition: TenantPartition) -> Iterator[tuple]:
        o = self.options
        transport = resolve_transport(o.get("transport"))
        sleep = resolve_transport(o["sleep"]) if o.get("sleep") else time.sleep
        entity, mode = o["entity"], o.get("mode", "latest")
        top = int(o.get("page_size", "50000"))
        tries = int(o.get("tries", "7"))
        delay, backoff = float(o.get("delay", "1")), float(o.get("backoff", "2"))
        timeout = float(o.get("timeout", "60"))
        on_error = o.get("on_error", "fail")
        since = o.get("since")
        run_at = dt.datetime.fromisoformat(o["run_at"]) if o.get("run_at") else None
        headers = {
            "Installation": partition.tenant,
            "Content-Type": "application/x-www-form-urlencoded",
            **login_headers(o),
        }
        def url(skip: int) -> str:
            return page_url(o["url"], entity, mode, since, skip, top, partition.created_from, partition.created_until)

        def answered_beyond(skip: int) -> int | None:
            """A later page that the API answers, sought in doubling steps; None if it seems down."""
            for step in range(PROBES):
                try:
                    if transport(url(skip + (top << step)), headers, timeout)[0] == 200:
                        return skip + (top << step)
                except OSError:
                    pass
            return None

        skip, answered = partition.start, 0
        end = None if partition.pages is None else skip + partition.pages * top
        while end is None or skip < end:
            wait, length, last_error = delay, None, None
            for attempt in range(1, tries + 1):
                try:
                    status, body = transport(url(skip), headers, timeout)
                    last_error = None if status == 200 else f"status {status}"
                except OSError as exc:
                    status, body, last_error = None, None, repr(exc)
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                if status == 200:
                    length = page_length(body)
                    last_error = "response without a record array" if length is None else None
                yield (partition.tenant, entity, mode, run_at, skip, top, attempt, status, fetched, body, last_error)
                if status == 200:
                    break
                if attempt < tries:
                    sleep(wait)
                    wait *= backoff
            if length is None:
                if on_error != "skip":
                    raise RuntimeError(f"{entity} page at {skip} for tenant {partition.tenant} failed {attempt} times: {last_error}")
                # The listing goes on after lost pages, however many, as long as the API answers any later one.
                if skip >= answered:
                    answered = answered_beyond(skip)
                    if answered is None:
                        return
            elif length < top:
                return
            skip += top


class RestPagesSource(DataSource):
    """Options: url, entity, mode (all|latest), since, run_at, tenants (comma list)
    or tenants_url, page_size, tries, delay, backoff, timeout, on_error (fail|skip),
    requests (JSON list of [tenant, first record, number of pages]),
    user_env, password_env, split_tenants (comma list, '*' for all) with
    created_boundaries (comma list of ISO dates), transport, sleep."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema) -> RestPagesReader:
        options = dict(self.options)
        return RestPagesReader(options, [] if options.get("requests") else list_tenants(options))


def list_tenants(options: dict) -> list[str]:
    """Tenants to scan: the ``tenants`` option, else one GET of the tenant list."""
    if options.get("tenants"):
        listed = [t for t in options["tenants"].split(",") if t]
    else:
        transport = resolve_transport(options.get("transport"))
        status, body = transport(options["tenants_url"], login_headers(options), 60.0)
        if status != 200:
            raise RuntimeError(f"tenant list failed with status {status}")
        listed = [entry["InstallationId"] for entry in json.loads(body) if entry.get("InstallationId")]
    seen: dict[str, None] = {}
    for t in listed:
        seen.setdefault(t, None)
    return list(seen)


def read_api(
    spark: SparkSession,
    url: str,
    entity: str,
    mode: str = "latest",
    since: dt.datetime | None = None,
    run_at: dt.datetime | None = None,
    tenants: list[str] | None = None,
    tenants_url: str | None = None,
    page_size: int = 50_000,
    tries: int = 7,
    delay: float = 1.0,
    backoff: float = 2.0,
    on_error: str = "fail",
    split_tenants: list[str] | None = None,
    created_boundaries: list[str] | None = None,
    **options: str,
) -> DataFrame:
    """Page responses of one entity set for every tenant, one partition per tenant.

    ``since`` is the lookback cutoff passed to the API as a reader option; the
    API applies it, so only changed records travel.  Tenants in
    ``split_tenants`` are read as several creation-date ranges in parallel.
    """
    spark.dataSource.register(RestPagesSource)
    reader = (
        spark.read.format(SOURCE_NAME)
        .option("url", url)
        .option("entity", entity)
        .option("mode", mode)
        .option("page_size", str(page_size))
        .option("tries", str(tries))
        .option("delay", str(delay))
        .option("backoff", str(backoff))
        .option("on_error", on_error)
    )
    if since is not None:
        reader = reader.option("since", since.strftime("%Y-%m-%dT%H:%M:%S.%f"))
    if run_at is not None:
        reader = reader.option("run_at", run_at.isoformat())
    if tenants is not None:
        reader = reader.option("tenants", ",".join(tenants))
    if tenants_url is not None:
        reader = reader.option("tenants_url", tenants_url)
    if split_tenants and created_boundaries:
        reader = reader.option("split_tenants", ",".join(split_tenants))
        reader = reader.option("created_boundaries", ",".join(created_boundaries))
    for key, value in options.items():
        reader = reader.option(key, value)
    pages = reader.load()
    return pages.withColumn(
        "page_id", F.xxhash64("installation_id", "entity", "mode", "run_at", "skip", "attempt")
    )
