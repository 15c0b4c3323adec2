"""Calendar generation: a spine of days and the date-dimension row for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import date_key, month_name


def date_spine(bounds: DataFrame, lo: str = "min_date", hi: str = "max_date") -> DataFrame:
    """One row ``d`` per day from ``lo`` to ``hi`` inclusive; NULL bounds give no rows.

    The span is bounded by calendar days between the first and last order,
    so its size does not grow with the data volume.
    """
    return (bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
                  .select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("d")))


def date_rows(days: DataFrame, d: str = "d") -> DataFrame:
    """Date-dimension rows (date_key, full_date, year, month, day, month_name) for a column of days."""
    return days.select(
        date_key(d).alias("date_key"),
        F.col(d).cast("date").alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        month_name(d).alias("month_name"),
    )
