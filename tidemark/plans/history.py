"""Reports over a version-history target (``wh_invoices``).

A history row is one observed version of a tenant's record, identified by
(INSTALLATIONID, ID) and started at its change date, or its create date for
a first version.  Rows with a null key part are left out of every report
below except the per-tenant counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.predicates import ts_literal
from tidemark.operators.latest import keep_latest
from tidemark.operators.normalize import col, row_fingerprint
from tidemark.operators.ordered import with_neighbour
from tidemark.plans import schedule
from tidemark.sources.landed import read_landed

HISTORY_KEYS = ("INSTALLATIONID", "ID")
CHANGE_DATE = "APILASTCHANGEDATE"
CREATE_DATE = "APICREATEDATE"
# Business fields whose changes version_diffs names, in sorted order.
TRACKED_FIELDS = ("CLIENT_ID", "LINES", "MEMO", "PAID", "STATUS", "TOTAL")


def version_start() -> F.Column:
    """When a stored version took effect: its change date, else its create date."""
    return F.coalesce(F.col(CHANGE_DATE), F.col(CREATE_DATE))


def _keyed_distinct(history: DataFrame) -> DataFrame:
    keyed = history.filter(reduce(lambda a, b: a & b, [col(k).isNotNull() for k in HISTORY_KEYS]))
    return keyed.dropDuplicates()


def compact_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """One latest row per (tenant, ID): the current state of a version history."""
    history = read_landed(spark, folder, "wh_invoices")
    return keep_latest(history, HISTORY_KEYS, CHANGE_DATE, null_keys="drop")


def history_as_of(spark: SparkSession, folder: str, instant=schedule.HISTORY_INSTANT) -> DataFrame:
    """Each invoice as it stood at ``instant``: its latest version started by then."""
    history = read_landed(spark, folder, "wh_invoices")
    started = history.withColumn("__start", version_start()).filter(F.col("__start") <= ts_literal(instant))
    projected = started.select(
        "INSTALLATIONID", "ID", "APICREATEDATE", "APILASTCHANGEDATE", "STATUS", "TOTAL", "PAID", "__start"
    )
    latest = keep_latest(projected, HISTORY_KEYS, "__start", null_keys="drop")
    return latest.drop("__start")


def history_validity_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Validity interval of every stored version: from its start to the next start.

    The next start is taken over the key's distinct non-null starts with a
    range-partitioned neighbour scan, so an invoice with very many versions
    still splits across tasks; distinct rows with the same start share one
    interval.
    """
    rows = _keyed_distinct(read_landed(spark, folder, "wh_invoices")).withColumn("VALID_FROM", version_start())
    starts = rows.select(*HISTORY_KEYS, "VALID_FROM").filter(F.col("VALID_FROM").isNotNull()).dropDuplicates()
    nexts = with_neighbour(starts, HISTORY_KEYS, "VALID_FROM", ["VALID_FROM"], "next", "NEXT_")
    nexts = nexts.withColumnRenamed("NEXT_VALID_FROM", "VALID_TO")
    joined = rows.join(nexts, [*HISTORY_KEYS, "VALID_FROM"], "left")
    return joined.select(
        "INSTALLATIONID",
        "ID",
        "VALID_FROM",
        "VALID_TO",
        F.col("VALID_TO").isNull().alias("IS_CURRENT"),
        "STATUS",
        "TOTAL",
    )


def version_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """For consecutive versions of each invoice, the sorted names of changed fields.

    Invoices with two distinct rows sharing a start are left out, since their
    order is undefined (found by counting per start, then an anti-join).  The
    previous version comes from a range-partitioned neighbour scan.
    """
    rows = _keyed_distinct(read_landed(spark, folder, "wh_invoices")).withColumn("VALID_FROM", version_start())
    shared = rows.groupBy(*HISTORY_KEYS, "VALID_FROM").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    ambiguous = shared.select(*HISTORY_KEYS).dropDuplicates()
    clear = rows.join(ambiguous, [rows[k].eqNullSafe(ambiguous[k]) for k in HISTORY_KEYS], "left_anti")
    base = clear.select(*HISTORY_KEYS, "VALID_FROM", *[col(c) for c in TRACKED_FIELDS], F.lit(1).alias("__ROW"))
    paired = with_neighbour(base, HISTORY_KEYS, "VALID_FROM", [*TRACKED_FIELDS, "__ROW"], "previous", "__prev_")
    changed = F.array_compact(
        F.array(*[F.when(~col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c)) for c in TRACKED_FIELDS])
    )
    return paired.filter(F.col("__prev___ROW").isNotNull()).select(
        *HISTORY_KEYS, "VALID_FROM", changed.alias("changed")
    )


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: invoices, distinct versions, stored rows and exact duplicate rows."""
    history = read_landed(spark, folder, "wh_invoices")
    fp = row_fingerprint(history)
    distinct = history.groupBy(fp.alias("__fp"), "INSTALLATIONID", "ID", CHANGE_DATE).agg(
        F.count(F.lit(1)).alias("__n")
    )
    return distinct.groupBy("INSTALLATIONID").agg(
        F.count_distinct("ID").cast("bigint").alias("invoices"),
        F.count_distinct(F.struct("ID", CHANGE_DATE)).cast("bigint").alias("versions"),
        F.sum("__n").cast("bigint").alias("rows"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


_KEYED_DISTINCT_SQL = """
(SELECT DISTINCT * FROM wh_invoices WHERE INSTALLATIONID IS NOT NULL AND ID IS NOT NULL)
"""

HISTORY_VALIDITY_RANGES_SQL = f"""
WITH r AS (SELECT *, coalesce(APILASTCHANGEDATE, APICREATEDATE) AS VALID_FROM FROM {_KEYED_DISTINCT_SQL} d),
v AS (SELECT INSTALLATIONID, ID, VALID_FROM,
             (SELECT min(coalesce(x.APILASTCHANGEDATE, x.APICREATEDATE)) FROM wh_invoices x
              WHERE x.INSTALLATIONID = r.INSTALLATIONID AND x.ID = r.ID
                AND coalesce(x.APILASTCHANGEDATE, x.APICREATEDATE) > r.VALID_FROM) AS VALID_TO,
             STATUS, TOTAL
      FROM r)
SELECT INSTALLATIONID, ID, VALID_FROM, VALID_TO, VALID_TO IS NULL AS IS_CURRENT, STATUS, TOTAL FROM v
"""

VERSION_DIFFS_SQL = f"""
WITH r AS (SELECT *, coalesce(APILASTCHANGEDATE, APICREATEDATE) AS VALID_FROM FROM {_KEYED_DISTINCT_SQL} d),
ok AS (SELECT INSTALLATIONID, ID FROM r GROUP BY ALL
       HAVING count(*) - count(VALID_FROM) <= 1
          AND count(DISTINCT VALID_FROM) + least(count(*) - count(VALID_FROM), 1) = count(*)),
s AS (SELECT r.*, row_number() OVER w AS n,
             lag(CLIENT_ID) OVER w AS p_CLIENT_ID, lag(LINES) OVER w AS p_LINES, lag(MEMO) OVER w AS p_MEMO,
             lag(PAID) OVER w AS p_PAID, lag(STATUS) OVER w AS p_STATUS, lag(TOTAL) OVER w AS p_TOTAL
      FROM r JOIN ok USING (INSTALLATIONID, ID)
      WINDOW w AS (PARTITION BY INSTALLATIONID, ID ORDER BY VALID_FROM NULLS FIRST))
SELECT INSTALLATIONID, ID, VALID_FROM,
       list_filter([CASE WHEN CLIENT_ID IS DISTINCT FROM p_CLIENT_ID THEN 'CLIENT_ID' END,
                    CASE WHEN LINES IS DISTINCT FROM p_LINES THEN 'LINES' END,
                    CASE WHEN MEMO IS DISTINCT FROM p_MEMO THEN 'MEMO' END,
                    CASE WHEN PAID IS DISTINCT FROM p_PAID THEN 'PAID' END,
                    CASE WHEN STATUS IS DISTINCT FROM p_STATUS THEN 'STATUS' END,
                    CASE WHEN TOTAL IS DISTINCT FROM p_TOTAL THEN 'TOTAL' END], lambda x: x IS NOT NULL) AS changed
FROM s WHERE n > 1
"""

VERSION_COUNTS_SQL = """
SELECT INSTALLATIONID, count(DISTINCT ID)::BIGINT AS invoices,
       count(DISTINCT {'i': ID, 'c': APILASTCHANGEDATE})::BIGINT AS versions,
       count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wh_invoices) d
                    WHERE d.INSTALLATIONID IS NOT DISTINCT FROM w.INSTALLATIONID))::BIGINT AS duplicate_rows
FROM wh_invoices w GROUP BY INSTALLATIONID
"""

# The greatest whole row wins a tie, so this states the exact result.
HISTORY_AS_OF_SQL = """
SELECT INSTALLATIONID, ID, APICREATEDATE, APILASTCHANGEDATE, STATUS, TOTAL, PAID FROM (
  SELECT *, row_number() OVER (
    PARTITION BY INSTALLATIONID, ID
    ORDER BY s DESC NULLS LAST, APICREATEDATE DESC NULLS LAST, APILASTCHANGEDATE DESC NULLS LAST,
             STATUS DESC NULLS LAST, TOTAL DESC NULLS LAST, PAID DESC NULLS LAST) AS rn
  FROM (SELECT *, coalesce(APILASTCHANGEDATE, APICREATEDATE) AS s FROM wh_invoices
        WHERE INSTALLATIONID IS NOT NULL AND ID IS NOT NULL
          AND coalesce(APILASTCHANGEDATE, APICREATEDATE) <= TIMESTAMP '2024-01-20 00:00:00') x) r
WHERE rn = 1
"""

# The greatest whole row wins a tie, so this states the exact result.
COMPACT_VERSION_HISTORY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY INSTALLATIONID, ID
    ORDER BY APILASTCHANGEDATE DESC NULLS LAST, APICREATEDATE DESC NULLS LAST, APILASTCHANGEDATE DESC NULLS LAST,
             APIREMOVEDDATE DESC NULLS LAST, INVOICENUMBER DESC NULLS LAST, CLIENT_ID DESC NULLS LAST,
             CLIENT_NAME DESC NULLS LAST, CLIENT_ADDRESS_CITY DESC NULLS LAST, CLIENT_ADDRESS_ZIP DESC NULLS LAST,
             TOTAL DESC NULLS LAST, CURRENCY DESC NULLS LAST, STATUS DESC NULLS LAST, LINES DESC NULLS LAST,
             MEMO DESC NULLS LAST, PAID DESC NULLS LAST) AS rn
  FROM wh_invoices WHERE INSTALLATIONID IS NOT NULL AND ID IS NOT NULL) r
WHERE rn = 1
"""
