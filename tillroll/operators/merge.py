"""Table maintenance as joins: delete-then-insert, insert-if-absent and type-1 upserts.

Parquet has no UPDATE or MERGE, so every change is expressed as a new state
of the table computed from the old one; the caller writes it to a fresh
location and only then makes it current.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_by_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``keys_df`` (a left anti join)."""
    return target.join(keys_df.select(*keys), list(keys), "left_anti")


def replace_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                   delete_keys: DataFrame | None = None) -> DataFrame:
    """Idempotent delete-then-insert: drop target rows keyed in ``delete_keys``
    (default: the keys of ``rows``) and append ``rows``."""
    deleting = rows if delete_keys is None else delete_keys
    kept = delete_by_keys(target, deleting.select(*keys).distinct(), keys)
    return kept.unionByName(rows.select(*target.columns))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose key the target does not hold yet; existing rows stay unchanged."""
    new = rows.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.join(parent.select(*keys).distinct(), list(keys), "left_anti")


def scd1_upsert(dim: DataFrame, src: DataFrame, key: str, attrs: Sequence[str], sk: str,
                now: Column, new_keys: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Type-1 merge of ``src`` into ``dim`` on the natural ``key``.

    Keys in both keep their surrogate key and ``created_at``; their attributes
    are overwritten (NULLs included) and ``updated_at`` becomes ``now``. Keys
    only in ``src`` get a new surrogate key from ``new_keys(df)`` and both
    timestamps ``now``. Keys only in ``dim`` are untouched. Nothing is deleted.
    """
    s = src.select(key, *attrs).withColumn("_in_src", F.lit(True))
    d = dim.withColumn("_in_dim", F.lit(True))
    joined = d.alias("d").join(s.alias("s"), key, "full_outer")
    in_src = F.col("s._in_src").isNotNull()
    in_dim = F.col("d._in_dim").isNotNull()
    merged = joined.select(
        F.col(f"d.{sk}").alias(sk),
        F.col(key),
        *[F.when(in_src, F.col(f"s.{a}")).otherwise(F.col(f"d.{a}")).alias(a) for a in attrs],
        F.when(in_dim, F.col("d.created_at")).otherwise(now).alias("created_at"),
        F.when(in_src, now).otherwise(F.col("d.updated_at")).alias("updated_at"),
    )
    existing = merged.where(F.col(sk).isNotNull())
    fresh = new_keys(merged.where(F.col(sk).isNull()).drop(sk))
    return existing.unionByName(fresh.select(*existing.columns))
