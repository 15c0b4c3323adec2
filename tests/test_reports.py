"""Reports and the history backfill on small hand-worked tables, made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import backfill, loads
from tillroll.sources.feed import read_feed
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def march(spark):
    """Sales of ten March days as (invoice, customer, product, day, quantity, amount), and their tables."""
    rng = random.Random(8)
    lines = [(str(i // 3), None if i % 50 == 0 else i // 3 % 40, int(rng.paretovariate(0.7)) % 300, i // 3 % 10 + 1, q := rng.randint(1, 9), q * 2.5)
             for i in range(3000)]
    sales = spark.createDataFrame(lines, "invoice_no string, customer_sk long, product_sk long, day int, quantity int, amount double").select(
        "*", (F.lit(20240300) + F.col("day")).alias("date_key")).withColumn("amount", F.col("amount").cast("decimal(14,4)"))
    dates = spark.createDataFrame([(20240300 + d, dt.date(2024, 3, d), 2024, 3, d, "Mar") for d in range(1, 11)], schemas.DIM_DATE)
    return lines, sales, dates


def test_feed_options_for_dates_and_missing_values(spark):
    feed = spark.createDataFrame([("a.csv", 1, "1", "NA", "na", "2", "2/1/2024 8:00", "NA", "NA", "UK")], schemas.FEED_LINES)
    row = read_feed(feed, day_first=False, missing=("NA",)).first()
    assert (row.stock_code, row.description, row.unit_price, row.customer_id) == (None, "na", None, None)
    assert row.invoice_date == dt.datetime(2024, 2, 1, 8) and read_feed(feed, strict=False).first().invoice_date == dt.datetime(2024, 1, 2, 8)


def test_catalog_tables_are_created_once(spark, scratch):
    spark.createDataFrame([("A", "a", None)], schemas.STG_PRODUCTS).write.parquet(f"{scratch}/given")
    first = loads.catalog_layers(spark, f"{scratch}/new", {"stg.products": f"{scratch}/given"}).collect()
    spark.sql("INSERT INTO stg.customers VALUES (11, 'UK')")
    assert loads.catalog_layers(spark, f"{scratch}/other", {}).collect() == first and len(first) == 13
    assert spark.table("stg.products").count() == spark.table("stg.customers").count() == 1 and spark.table("dw.fact_sales").count() == 0
    for namespace in schemas.LAYERS:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def test_backfill_lists_the_rows_it_leaves_out(spark, scratch):
    raw = {"customers": spark.createDataFrame([("11", "UK", 1, None), ("x", "UK", 1, None)], schemas.RAW_CUSTOMERS),
           "products": spark.createDataFrame([("A", "a", "2", 1, None), ("B", "debt", None, 1, None)], schemas.RAW_PRODUCTS),
           "orders": spark.createDataFrame([("1", "2024-01-05 10:00:00", "11", 1, None), ("1", "junk", "11", 2, None)], schemas.RAW_ORDERS),
           "order_items": spark.createDataFrame([("1", "A", "3", "2", 1, None), ("1", "A", "many", "2", 2, None),
                                                 ("1", "B", "1", None, 2, None)], schemas.RAW_ORDER_ITEMS)}
    wh = Warehouse(spark, scratch)
    backfill.backfill(wh, raw)
    assert [(r.invoice_no, r.stock_code, float(r.amount)) for r in backfill.loaded_sales(wh).collect()] == [("1", "A", 6.0)]
    assert sorted((r.batch_id, r.reason) for r in wh.table("stg.set_aside").collect()) == [
        (1, "bad_customer_id"), (2, "bad_date"), (2, "bad_debt_without_price"), (2, "bad_quantity")]
