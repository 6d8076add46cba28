"""A made-up paged API for tests: tenants, records and failure behaviours.

Everything here is invented for the tests.  State (how often a page was
requested) lives in the worker process and is keyed by the base URL, so each
test uses its own URL.
"""

from __future__ import annotations

import json
import urllib.parse
from collections import defaultdict

# tenant -> (number of records, behaviour)
TENANTS = {
    "empty": (0, "healthy"),
    "short": (3, "healthy"),
    "exact": (4, "healthy"),
    "flaky": (3, "first_page_fails_twice"),
    "dropped": (3, "first_request_drops"),
    "down": (3, "always_fails"),
    "partial": (5, "fails_from_offset_2"),
    "large": (9, "healthy"),
    "gap": (15, "fails_from_2_to_11"),
    "broken": (5, "second_page_is_cut_off"),
}

_calls: dict = defaultdict(int)


def _records(tenant: str, n: int) -> list[dict]:
    return [
        {
            "odata.etag": f"W/{tenant}-{i}",
            "InstallationId": tenant,
            "Id": str(i),
            "APICreateDate": f"2024-01-0{1 + i % 9}T00:00:00.000",
            "APILastChangeDate": None,
            "APIRemovedDate": None,
        }
        for i in range(n)
    ]


def transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    tenant = headers["Installation"]
    parsed = urllib.parse.urlparse(url)
    query = urllib.parse.parse_qs(parsed.query)
    skip, top = int(query["$skip"][0]), int(query["$top"][0])
    key = (parsed.netloc + parsed.path, tenant, skip)
    _calls[key] += 1
    call = _calls[key]
    n, behaviour = TENANTS[tenant]
    if behaviour == "always_fails":
        return 503, "<html>Service Unavailable</html>"
    if behaviour == "first_page_fails_twice" and skip == 0 and call <= 2:
        return 500, '{"odata.error": {"message": "try again"}}'
    if behaviour == "first_request_drops" and skip == 0 and call == 1:
        raise ConnectionError("connection reset by peer")
    if behaviour == "fails_from_offset_2" and skip >= 2:
        return 502, ""
    if behaviour == "fails_from_2_to_11" and 2 <= skip < 12:
        return 500, ""
    if behaviour == "second_page_is_cut_off" and skip == 2:
        return 200, '{"value": [{"Id"'
    records = _records(tenant, n)
    condition = query["$filter"][0]
    for op, keep in (("ge", lambda d, b: d >= b), ("lt", lambda d, b: d < b)):
        marker = f"APICreateDate {op} datetime'"
        if marker in condition:
            bound = condition.split(marker, 1)[1].split("'", 1)[0]
            records = [r for r in records if keep(r["APICreateDate"], bound)]
    records.sort(key=lambda r: (r["APICreateDate"], r["Id"]))
    page = records[skip : skip + top]
    return 200, json.dumps({"odata.metadata": "m", "value": page})


def no_sleep(seconds: float) -> None:
    return None
