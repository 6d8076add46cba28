"""Landed extracts as a stream of overlapping micro-batches into a target.

Micro-batches only append: what they bring lies in a table of its own beside
the target, and :func:`read_current` or :func:`read_history` merges the two
when they are read.  The merge is idempotent, so a replayed batch (after a
restart, or an overlapping extract) changes nothing, and the result does not
depend on how landed extracts are grouped into micro-batches or in which order
they arrive.  :func:`compact_current` and :func:`publish_history` write the
merged rows into the target when they are called, such as once a day.

Progress lives in the checkpoint; ``availableNow`` processes everything landed
so far and then stops.  Watermarks are not used: a late row is merged like any
other and survives only if it is the newest version.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import any_null, keep_latest
from tidemark.operators.merge import append_versions, replace_matching
from tidemark.operators.normalize import col, dedupe, upper_names
from tidemark.operators.records import (
    normalize_records,
    order_and_type,
    read_staged_records,
    stage_pages,
    staged_bad_pages,
)
from tidemark.operators.schema import align, evolve
from tidemark.plans.pipelines import SyncContext
from tidemark.sinks.targets import TargetTable
from tidemark.spec import TableSpec

RUN = "__run_at"


def changes_table(ctx: SyncContext, spec: TableSpec) -> TargetTable:
    """The append-only table of rows streamed since the target was last compacted."""
    return ctx.target(f"{spec.target_name(ctx.env)}_CHANGES")


def append_changes(ctx: SyncContext, spec: TableSpec, batch: DataFrame) -> int:
    """Append a batch's latest row per key to the target's changes; return how many rows that were."""
    changes = changes_table(ctx, spec)
    if not changes.exists():
        changes.create_empty(batch.schema)
    changes.add_columns(batch.schema)
    return changes.append(keep_latest(dedupe(batch), spec.keys, spec.version))


def with_changes(current: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Current-state rows and changes as one: the latest row per key, of equal versions the greatest row.

    Rows without a key stay, each changed one once.
    """
    latest = keep_latest(current.unionByName(changes), spec.keys, spec.version, null_keys="drop")
    unkeyed = current.filter(any_null(spec.keys))
    return latest.unionByName(unkeyed).unionByName(changes.filter(any_null(spec.keys)).subtract(unkeyed))


def read_current(ctx: SyncContext, spec: TableSpec) -> DataFrame:
    """The target of :func:`sync_stream` with all changes streamed so far."""
    target, changes = ctx.target(spec), changes_table(ctx, spec)
    if not changes.exists():
        return target.read()
    streamed = changes.read()
    current = evolve(target.read(), streamed.schema) if target.exists() else streamed.limit(0)
    return with_changes(current, align(streamed, current.schema), spec)


def compact_current(ctx: SyncContext, spec: TableSpec) -> None:
    """Write the changes into the buckets of the target that they lie in, and start a new, empty table of changes.

    Call it while no stream runs.  If it stops halfway, the next call
    completes it.
    """
    changes = changes_table(ctx, spec)
    if not changes.exists() or changes.read().isEmpty():
        return
    target = ctx.adopt(spec, changes.read().limit(0))
    target.add_columns(changes.schema)
    streamed = align(changes.read(), target.schema)
    if target.bucket_keys:
        buckets = target.buckets_of(streamed)
        target.place_buckets(target.write_buckets(with_changes(target.read(buckets), streamed, spec)), buckets)
    else:
        target.replace(with_changes(target.read(), streamed, spec))
    changes.replace(changes.read().limit(0))


def sync_stream(
    ctx: SyncContext,
    stream: DataFrame,
    spec: TableSpec,
    checkpoint: str,
    drop_columns=("run_at",),
):
    """Append a stream of landed current-state extracts to the changes of ``spec``'s target.

    :func:`read_current` gives the resulting state.  Returns the finished query (``availableNow``: all landed input, then stop).
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        append_changes(ctx, spec, upper_names(batch.drop(*drop_columns)))

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def earliest_run_rows(rows: DataFrame, keys) -> DataFrame:
    """Rows of the earliest run that brought each key (nulls equal); others dropped.

    The earliest runs are aggregated before they are joined back, so a key
    that recurs in very many rows never gathers in one task.
    """
    first = rows.groupBy(*[col(k).alias(f"__{k}") for k in keys]).agg(F.min(RUN).alias("__first"))
    same = [col(k).eqNullSafe(col(f"__{k}")) for k in keys]
    return rows.join(first, reduce(and_, same, F.col(RUN).eqNullSafe(F.col("__first"))), "left_semi")


def arrivals_table(ctx: SyncContext, spec: TableSpec) -> TargetTable:
    """The append-only table of streamed versions, each with the run that brought it."""
    return ctx.target(f"{spec.target_name(ctx.env)}_ARRIVALS")


def unheld(arrivals: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Batch rows whose key no earlier run has brought yet."""
    held = arrivals.select(*[col(k).alias(f"__{k}") for k in keys], F.col(RUN).alias("__held"))
    same = reduce(and_, [col(k).eqNullSafe(col(f"__{k}")) for k in keys])
    return batch.join(held, same & (F.col("__held") < F.col(RUN)), "left_anti")


def quarantine_once(ctx: SyncContext, spec: TableSpec, bad: DataFrame) -> None:
    """Append bad pages to the entity's quarantine, leaving out those that it holds."""
    path = ctx.quarantine_path(spec.name)
    try:
        known = ctx.spark.read.schema(bad.schema).parquet(path).select("page_id")
        bad = bad.join(known, "page_id", "left_anti").select(bad.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    bad.write.mode("append").parquet(path)


def merge_history(ctx: SyncContext, spec: TableSpec, pages: DataFrame, epoch_id: int) -> None:
    """Take one micro-batch of page responses into the arrivals of a version history.

    Bad pages go to the quarantine once each.  Versions that an earlier run
    has brought are left out; :func:`read_history` settles the rest.  The
    first micro-batch creates the arrivals, even if it brings no records.
    """
    staging = ctx.staging(f"{spec.name}-{epoch_id}")
    try:
        staging_rows = stage_pages(staging, pages, with_run=True)
        bad = staged_bad_pages(staging, staging_rows)
        if bad is not None:
            quarantine_once(ctx, spec, bad)
        arrivals = arrivals_table(ctx, spec)
        if staging_rows == 0 and arrivals.exists():
            return
        staged = order_and_type(read_staged_records(ctx.spark, staging, with_run=True), spec.layout)
        normalized = normalize_records(staged, timestamps=spec.timestamps, metadata=spec.metadata_fields)
        normalized = normalized.withColumnRenamed(RUN.upper(), RUN)
        live = normalized.filter(col(spec.tombstone.upper()).isNull()) if spec.tombstone else normalized
        if not arrivals.exists():
            arrivals.create_empty(live.schema)
        arrivals.add_columns(live.schema)
        arrivals.append(dedupe(unheld(arrivals.read(), live, [*spec.keys, spec.version])))
    finally:
        staging.reset()
        staging.remove()


def keys_before(ctx: SyncContext, spec: TableSpec) -> TargetTable:
    """The versions that the target held when streamed ones were first written to it."""
    return ctx.target(f"{spec.target_name(ctx.env)}_BEFORE_STREAM")


def read_history(ctx: SyncContext, spec: TableSpec) -> DataFrame:
    """The target of :func:`sync_stream_history` with all versions streamed so far.

    It has each version (tenant, ID, change date) from the earliest run that
    brought it, with all distinct rows of that run.  This follows from the
    arrivals alone, so their order, grouping and repeats don't matter.
    Versions that the target held before, or that other jobs added to it,
    stay as they are.
    """
    target, arrivals, before = ctx.target(spec), arrivals_table(ctx, spec), keys_before(ctx, spec)
    if not arrivals.exists():
        return target.read()
    keys = [*spec.keys, spec.version]
    streamed = dedupe(earliest_run_rows(arrivals.read(), keys).drop(RUN))
    if not target.exists():
        return streamed
    held = evolve(target.read(), streamed.schema)
    settled = append_versions(before.read() if before.exists() else held, align(streamed, held.schema), spec.keys, spec.version)
    return replace_matching(held, settled, keys)


def publish_history(ctx: SyncContext, spec: TableSpec) -> None:
    """Write the streamed versions into the target, for readers that know only the target."""
    history, target, before = read_history(ctx, spec), ctx.target(spec), keys_before(ctx, spec)
    if not target.exists():
        target.create_empty(history.schema)
    if not before.exists():
        before.create(target.read().select(*[col(k) for k in [*spec.keys, spec.version]]).distinct())
    target.add_columns(history.schema)
    target.replace(history)


def sync_stream_history(ctx: SyncContext, stream: DataFrame, spec: TableSpec, checkpoint: str):
    """Append a stream of landed API responses to the arrivals of a version history.

    :func:`read_history` gives the resulting history.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_history(ctx, spec, batch, epoch_id)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
