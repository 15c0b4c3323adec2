"""Numbering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_lines(df: DataFrame, group: str = "invoice_no", order: str = "stock_code", out: str = "line_no") -> DataFrame:
    """Number each group's rows from 1 in ``order`` (binary, i.e. code-point, string order).

    An invoice has at most one line per stock code, so a group stays small.
    """
    return df.withColumn(out, F.row_number().over(Window.partitionBy(group).orderBy(F.col(order).asc_nulls_first())))


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[Column]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``tie_break``.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
    its own k best rows and only those reach the final merge.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), *tie_break).limit(k)
