"""The deployment's run schedule.

Sync runs happen every 12 hours, at 00:00 and 12:00, each extracting the
2 days before it.  These defaults name the latest run of the landed data and
the instants the reports look at; every job takes them as arguments.
"""

from datetime import datetime

from tidemark.spec import RunClock

LATEST_RUN = datetime(2024, 1, 31, 0, 0, 0)
PREVIOUS_RUN = datetime(2024, 1, 30, 12, 0, 0)
NEXT_RUN = datetime(2024, 1, 31, 12, 0, 0)
LOOKBACK_DAYS = 2.0
LATEST = RunClock(LATEST_RUN, LOOKBACK_DAYS)

# Backfill listing of Invoices landed by the API jobs.
BACKFILL_RUN = datetime(2024, 1, 20, 3, 0, 0)
# Point in time used by the as-of history report.
HISTORY_INSTANT = datetime(2024, 1, 20, 0, 0, 0)
# Extracts landed up to this run are doomed by the delete example.
EARLY_RUNS_UNTIL = datetime(2024, 1, 15, 12, 0, 0)

ENV = "PROD"
# The tenant whose backfill listing the paging report reads (a large practice chain).
LARGE_TENANT = "7f3c0a12-5b8e-4d21-9a6f-0c4e8b1d2a77"
API_ENTITIES = ("Invoices", "Patients", "Codes")
