"""Load the shops' exported CSV files into a running warehouse as its next batch."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import kpis, quality
from tillroll.plans.extract import extract_all
from tillroll.plans.loads import (RAW, as_raw_text, attached_warehouse, batch_stamp, land_extracts, latest_batch, refresh_warehouse, stage_batch,
                                  utc_now, written_once)
from tillroll.sources.exports import read_exports
from tillroll.sources.tables import TableFolder
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_shop_exports(wh: Warehouse, files: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Files to KPI views in one load; each month's sales revenue before and after it.

    RAW, staging, dimensions and facts become current at once, so a value that can't be read
    fails the load and changes no table. The files are parsed once. The views are published only
    if the quality gate passes; otherwise the failure is logged and kept in ``wh.gate_error``.
    """
    now = now or utc_now()
    batch = max(batch_stamp(now), latest_batch(wh) + 1)
    before = kpis.monthly_revenue(wh.table("dw.fact_sales"), wh.table("dw.dim_date"))

    records = written_once(read_exports(files).withColumnRenamed("record_no", "line_number"))
    landed = land_extracts(wh, {e: as_raw_text(e, df) for e, df in extract_all(records, trimmed=True).items()}, batch, now)
    raw = {e: wh.table(t, [batch], landed[t]) for e, t in RAW.items()}
    wh.gate_error = None
    try:
        refresh_warehouse(wh, batch, now, landed | stage_batch(wh, raw, batch))
    except quality.QualityGateError as error:
        log.warning("shop exports loaded as batch %s, views not published: %s", batch, error)
        wh.gate_error = error

    after = kpis.monthly_revenue(wh.table("dw.fact_sales"), wh.table("dw.dim_date"))
    month = ["year", "month", "month_label"]
    revenue = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(kpis.REVENUE_TYPE).alias(c)
    return (before.withColumnRenamed("revenue", "revenue_before").join(after.withColumnRenamed("revenue", "revenue_after"), month, "full")
                  .select(*month, revenue("revenue_before"), revenue("revenue_after")))


def run_load_shop_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's exported files into a warehouse attached to its tables."""
    return load_shop_exports(attached_warehouse(spark, tables_dir, "shop-exports"), TableFolder(spark, tables_dir).feed_files)
