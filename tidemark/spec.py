"""Table specifications and the run clock shared by every sync job."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

CURRENT_STATE = "current_state"
INSERT_ONLY = "insert_only"
VERSION_HISTORY = "version_history"
BACKFILL = "backfill"

MODES = (CURRENT_STATE, INSERT_ONLY, VERSION_HISTORY, BACKFILL)


@dataclass(frozen=True)
class RunClock:
    """One fixed clock per run: the run time and the lookback window.

    The cutoff is computed once, so every page or partition of an extract sees
    the same window (a moving cutoff can skip or repeat rows between pages).
    """

    as_of: datetime
    lookback_days: float = 2.0

    @property
    def cutoff(self) -> datetime:
        return self.as_of - timedelta(days=self.lookback_days)


@dataclass(frozen=True)
class TableSpec:
    """How one table is synced.

    name           source table or API entity name, as listed
    mode           current_state, insert_only, version_history or backfill
    keys           identity columns of a record in the target (upper case)
    version        change-timestamp column that makes a version unique, if any
    audit          source columns whose change puts a row in the lookback
    tombstone      removal-date column of API records
    timestamps     record fields that arrive as ISO text and are timestamps
    layout         documented (field, type) pairs of API records; declared fields
                   are columns even in a run whose records all lack them
    target         target table name; defaults to NAME_ENV upper-cased
    """

    name: str
    mode: str
    keys: tuple[str, ...] = ("ID",)
    version: str | None = None
    audit: tuple[str, ...] = ()
    tombstone: str | None = None
    timestamps: tuple[str, ...] = ()
    metadata_fields: tuple[str, ...] = ("odata.etag",)
    layout: tuple[tuple[str, str], ...] = ()
    target: str | None = None
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"unknown sync mode {self.mode!r}; expected one of {MODES}")

    def target_name(self, env: str = "PROD") -> str:
        return self.target or f"{self.name}_{env}".upper()
