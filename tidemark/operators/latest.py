"""Version ranking and keep-latest clean-up of current-state tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.normalize import col, quote
from tidemark.operators.ordered import running_sum

KEEP_ONE = "keep_one"
DROP_ALL = "drop_all"


def any_null(keys) -> Column:
    """Whether any key column is null."""
    return reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])


def rank_versions(
    df: DataFrame,
    keys=("ID",),
    version: str = "UPDATED_AT",
    rank_col: str = "RANK_IN_KEY",
) -> DataFrame:
    """Number each key's rows newest first (null version last) as ``rank_col``.

    Rows tied on the version get distinct consecutive numbers; all rows with
    a null key form one group.  The number is a BIGINT.

    Exact copies are collapsed first (a partial aggregate before the shuffle)
    and numbered from their count, so a pile of repeated rows never reaches
    the scan as rows; distinct rows are numbered by a range-partitioned
    running count (:func:`tidemark.operators.ordered.running_sum`), so one
    key with many distinct rows still splits across tasks.
    """
    names = df.columns
    counted = df.groupBy(*[col(c) for c in names]).agg(F.count(F.lit(1)).alias("__n"))
    order = [col(version).desc_nulls_last()] + [col(c).asc_nulls_first() for c in names if c not in keys and c != version]
    ended = running_sum(counted, keys, order, "__n", "__end")
    numbered = ended.select(
        *[col(c) for c in names],
        F.explode(F.sequence((F.col("__end") - F.col("__n") + 1).cast("bigint"), F.col("__end").cast("bigint")))
        .alias(rank_col),
    )
    return numbered


def keep_latest(
    df: DataFrame,
    keys=("ID",),
    version: str = "UPDATED_AT",
    prefer: Column | None = None,
    null_keys: str = "keep",
    ties: str = KEEP_ONE,
) -> DataFrame:
    """Leave one row per key: the latest ``version``, a null version counting as oldest.

    Among rows tied on the version, ``prefer`` (higher wins) decides first,
    then the whole row, so the pick is deterministic and always one whole
    existing row.  Rows with a null key part are kept unchanged
    (``null_keys='keep'``) or left out (``'drop'``).

    Planned as an aggregation of ``max(struct(version, prefer, row))`` per
    key, not a window: the partial aggregate runs before the shuffle, so a key
    holding a large share of the rows is collapsed map-side instead of landing
    whole in one task.

    ``ties='drop_all'`` gives the literal clean-up statement instead: see
    :func:`drop_superseded_literal`.
    """
    if ties == DROP_ALL:
        return drop_superseded_literal(df, keys, version)
    if ties != KEEP_ONE:
        raise ValueError(f"ties must be {KEEP_ONE!r} or {DROP_ALL!r}")
    keys = list(keys)
    names = df.columns
    others = [c for c in names if c not in keys]
    null_rows = df.filter(any_null(keys))
    keyed = df.filter(~any_null(keys))
    parts = [col(version).alias("__v")]
    if prefer is not None:
        parts.append(prefer.alias("__p"))
    parts.append(F.struct(*[col(c) for c in others]).alias("__row"))
    best = keyed.groupBy(*[col(k) for k in keys]).agg(F.max(F.struct(*parts)).alias("__best"))
    latest = best.select(*[col(k) for k in keys], *[F.col("__best.__row." + quote(c)).alias(c) for c in others])
    latest = latest.select(*[col(c) for c in names])
    if null_keys == "drop":
        return latest
    return latest.unionByName(null_rows)


def drop_superseded_literal(df: DataFrame, keys=("ID",), version: str = "UPDATED_AT") -> DataFrame:
    """The literal clean-up: delete rows whose (key, version) equals a lower-ranked row's.

    Rank each key's rows by version descending (nulls last) and delete, by
    plain equality, every row matching the key and version of any row ranked
    above 1.  Consequences, which this computes directly: rows with a null
    key or version never go; below the newest version every dated row goes;
    the newest version survives only when exactly one row holds it, so a tie
    for newest deletes all dated rows of that key.

    Planned as a per-(key, version) count (partial aggregation map-side),
    reduced to one summary row per key, joined back on the key: adaptive
    execution can split a hot key's partition in that join, which it cannot
    do for a window.
    """
    keys = list(keys)
    keyed = df.filter(~any_null(keys))
    per_version = keyed.filter(col(version).isNotNull()).groupBy(*[col(k) for k in keys], col(version)).agg(
        F.count(F.lit(1)).alias("__n")
    )
    summary = per_version.groupBy(*[col(k) for k in keys]).agg(
        F.max(col(version)).alias("__newest"), F.max_by("__n", col(version)).alias("__at_newest")
    )
    joined = keyed.join(summary, keys, "left")
    keep = (
        col(version).isNull()
        | ((col(version) == F.col("__newest")) & (F.col("__at_newest") == 1))
    )
    kept = joined.filter(keep).select(*[col(c) for c in df.columns])
    return kept.unionByName(df.filter(any_null(keys)))
