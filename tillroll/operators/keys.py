"""Surrogate keys without a sequence and without a single-partition stage.

Each new row falls in one of ``buckets`` hash buckets of its natural key and
is numbered within its bucket in key order. The key is

    start + (rank_in_bucket - 1) * buckets + bucket + 1

which is unique (bucket and rank identify the row), larger than every key in
use (``start`` is the current maximum) and deterministic for a given set of
new rows, so a recomputed task after an executor loss gives the same keys.
Buckets are numbered in parallel: the window is partitioned by bucket, so the
work spreads over ``buckets`` tasks. Keys have gaps, as identity columns do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets bound the rows numbered in one window group: dimensions gain few new
# keys per load; facts may take a whole history at once, so they use many
# buckets (a trillion rows is ~15 million per bucket), at the price of larger
# gaps between keys, which a bigint absorbs.
DIMENSION_BUCKETS = 64
FACT_BUCKETS = 1 << 16


def assign_surrogate_keys(df: DataFrame, natural_keys: Sequence[str], sk: str, start: Column,
                          buckets: int = DIMENSION_BUCKETS) -> DataFrame:
    """Add ``sk``: unique bigints above ``start`` (a scalar column, e.g. the current maximum)."""
    bucket = F.pmod(F.xxhash64(*natural_keys), F.lit(buckets))
    w = Window.partitionBy("_sk_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in natural_keys])
    return (df.withColumn("_sk_bucket", bucket)
              .withColumn(sk, (F.coalesce(start, F.lit(0)).cast("bigint")
                               + (F.row_number().over(w) - 1).cast("bigint") * buckets
                               + F.col("_sk_bucket") + 1))
              .drop("_sk_bucket"))


def current_max(df: DataFrame, sk: str) -> Column:
    """The table's largest surrogate key as a scalar subquery (0 when empty)."""
    return F.coalesce(df.select(F.max(sk)).scalar(), F.lit(0))
