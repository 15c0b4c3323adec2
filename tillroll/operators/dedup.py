"""Keep one row per key.

``keep_first`` and ``keep_latest`` use ``row_number() == 1`` over a window.
Spark turns that into a WindowGroupLimit on both sides of the shuffle: each
map task keeps only its best row per key before anything is exchanged, so a
key holding a third of all rows still ships one row per map task, never the
whole group to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_tillroll_rn"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """The first whole row per key under ``order_by`` (ties: any one of the tied rows)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_latest(df: DataFrame, keys: Sequence[str | Column], ts: str,
                tie_break: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the newest ``ts`` first (NULL last), then ``tie_break``."""
    return keep_first(df, keys, [F.col(ts).desc_nulls_last(), *tie_break])


def file_order(file_col: str = "file_name", line_col: str = "line_number") -> list[Column]:
    """Feed order: file name by code point, then line number within the file."""
    return [F.col(file_col).asc(), F.col(line_col).asc()]


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` and drop exact duplicates (NULLs equal)."""
    return df.select(*cols).distinct()
