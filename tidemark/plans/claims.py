"""Merge steps over the insert-only promotion-claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.merge import insert_missing
from tidemark.operators.normalize import upper_names
from tidemark.sources.landed import read_landed


def merge_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Source claims whose ID the warehouse copy lacks (nulls equal); first write wins."""
    batch = upper_names(read_landed(spark, folder, "pg_promo_claims"))
    target = read_landed(spark, folder, "wh_promo_claims")
    return insert_missing(target, batch, ["ID"], null_safe=True)


MERGE_NEW_KEYS_SQL = """
SELECT id AS ID, user_id AS USER_ID, promotion_id AS PROMOTION_ID, claimed_at AS CLAIMED_AT, code AS CODE,
       amount AS AMOUNT, channel AS CHANNEL
FROM pg_promo_claims s
WHERE NOT EXISTS (SELECT 1 FROM wh_promo_claims t WHERE t.ID IS NOT DISTINCT FROM s.id)
"""
