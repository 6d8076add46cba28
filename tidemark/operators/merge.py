"""Insert-only merges and key-based deletes, as anti- and semi-joins.

None of these updates a row in place: a merge returns the rows to append, a
delete returns the rows to keep.  Keys compare null-safely by default, so a
version with a null change date is recognised when it is replayed; pass
``null_safe=False`` for plain SQL equality, under which null never matches.

Plan shape.  A sync batch is usually tiny next to its target.  When the
caller passes the batch's row count and it is under ``BROADCAST_ROW_LIMIT``,
the target's key columns are first semi-joined to the broadcast batch keys
(a map-side filter, so the target is scanned once and never shuffled), the
matching keys are de-duplicated, and that bounded set is broadcast into the
anti-join.  Otherwise both sides shuffle on the keys and adaptive execution
may still switch to a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.predicates import keys_match
from tidemark.operators.normalize import col

# Batches up to this many rows have their keys broadcast.  Eight bytes per key
# column and some overhead keep this well under 100 MB per executor.
BROADCAST_ROW_LIMIT = 2_000_000


def _small(rows: int | None) -> bool:
    return rows is not None and rows <= BROADCAST_ROW_LIMIT


def _target_keys(target: DataFrame, batch: DataFrame, keys, null_safe: bool, batch_rows):
    tkeys = target.select(*[col(k) for k in keys])
    if not _small(batch_rows):
        return tkeys
    bkeys = F.broadcast(batch.select(*[col(k) for k in keys]).dropDuplicates())
    touched = tkeys.join(bkeys, keys_match(tkeys, bkeys, keys, null_safe), "left_semi")
    return F.broadcast(touched.dropDuplicates())


def insert_missing(
    target: DataFrame,
    batch: DataFrame,
    keys,
    null_safe: bool = True,
    batch_rows: int | None = None,
) -> DataFrame:
    """Batch rows whose ``keys`` no target row holds: the rows an insert-only merge adds.

    Batch rows sharing a key are all returned; target rows are never returned.
    """
    keys = list(keys)
    tkeys = _target_keys(target, batch, keys, null_safe, batch_rows)
    return batch.join(tkeys, keys_match(batch, tkeys, keys, null_safe), "left_anti")


def append_versions(
    target: DataFrame,
    batch: DataFrame,
    keys,
    version: str,
    null_safe: bool = True,
    batch_rows: int | None = None,
) -> DataFrame:
    """Batch rows whose identity and change timestamp together are new to the target."""
    return insert_missing(target, batch, list(keys) + [version], null_safe, batch_rows)


def replace_matching(
    target: DataFrame,
    batch: DataFrame,
    keys,
    batch_rows: int | None = None,
) -> DataFrame:
    """Merge a batch that brings new columns: matching versions take the incoming row.

    Returns every target row whose ``keys`` (null-safe) match no batch row,
    plus every batch row; the union is by name, so columns only one side has
    read null on the other.  ``target`` should already carry the new columns
    (see :func:`tidemark.operators.schema.evolve`).
    """
    keys = list(keys)
    bkeys = batch.select(*[col(k) for k in keys]).dropDuplicates()
    if _small(batch_rows):
        bkeys = F.broadcast(bkeys)
    kept = target.join(bkeys, keys_match(target, bkeys, keys, True), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def delete_matching(target: DataFrame, doomed: DataFrame, keys, doomed_rows: int | None = None) -> DataFrame:
    """Target rows whose ``keys`` equal no row of ``doomed``, by plain equality.

    A null in any key part never matches, so such rows always stay.  How many
    doomed rows match one target row does not matter.
    """
    keys = list(keys)
    dkeys = doomed.select(*[col(k) for k in keys]).dropDuplicates()
    if _small(doomed_rows):
        dkeys = F.broadcast(dkeys)
    return target.join(dkeys, keys_match(target, dkeys, keys, False), "left_anti")
