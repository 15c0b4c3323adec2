"""Two hand-worked batches through the whole load: feed → RAW → staging → star → checks → views.

The invoices are made up for the test. Batch 1 covers a repeated code on one
invoice, a customer under two countries, an anonymous invoice, an undated
invoice, a line without a price, a bad-debt line, a negative-price fee and a
credit note that moves the 30-day window. Batch 2 re-sends invoice 1001 with
one of its two codes, makes 1002 undated and adds 1010.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import kpis, loads
from tillroll.sources.warehouse import Warehouse

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
BATCH_1 = """\
1001,P2,MUG,2,30/01/2011 09:00,1.50,11,France
1001,P1, LAMP ,1,30/01/2011 09:00,10.00,11,France
1001,P2,BIG MUG,5,30/01/2011 09:01,9.00,11,France
1002,P1,LAMP,3,31/01/2011 10:00,10.00,12,Spain
1003,P2,MUG,4,1/2/2011 8:05,1.25,12,Italy
1003,P3,,1,1/2/2011 8:05,0,12,Italy
1003,P4,FEE,1,1/2/2011 8:05,-2.00,12,Italy
1004,B,BAD DEBT,1,15/02/2011 12:00,-100.00,11,France
1005,P1,LAMP,7,16/02/2011 12:00,10.00,,France
1006,P1,LAMP,1,not a date,10.00,13,Norway
1007,P5,CORD,2,20/02/2011 12:00,,13,Norway
1008,P1,LAMP,2,28/02/2011 23:59,9.50,13,Norway
C1009,P1,LAMP,-1,02/03/2011 09:00,10.00,11,France
"""
BATCH_2 = """\
1001,P2,TALL MUG,10,30/01/2011 09:00,2.00,11,Belgium
1002,P1,LAMP,3,not a date,10.00,12,Spain
1010,P6,RUG,1,05/03/2011 11:00,40.00,14,Poland
"""


def feed(spark, text: str, file_name: str):
    rows = []
    for i, line in enumerate(text.strip("\n").split("\n"), start=1):
        fields = [v if v != "" else None for v in line.split(",")]
        rows.append((file_name, i, *fields))
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def facts(wh: Warehouse, table: str) -> list[tuple]:
    df = (wh.table(table).join(wh.table("dw.dim_product").select("product_sk", "stock_code"), "product_sk")
            .select("invoice_no", "line_no", "stock_code", "amount"))
    return sorted((r.invoice_no, r.line_no, r.stock_code, float(r.amount)) for r in df.collect())


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden") / "warehouse")
    t1 = dt.datetime(2011, 3, 3, 6, 0, 0)
    wh = loads.full_load(spark, feed(spark, BATCH_1, "golden/day1.csv"), root, batch_id=20110303060000, now=t1,
                         csv_folder=str(tmp_path_factory.mktemp("golden-csv") / "extracts"))
    after_1 = {
        "counts": {t: wh.table(t).count() for t in ("raw.customers", "raw.products", "raw.orders",
                                                    "raw.order_items", "stg.customers", "stg.products",
                                                    "stg.orders", "stg.order_items")},
        "dim_customer": {r.customer_id: (r.customer_sk, r.country, r.created_at)
                         for r in wh.table("dw.dim_customer").collect()},
        "sales": facts(wh, "dw.fact_sales"),
        "adjustments": facts(wh, "dw.fact_adjustments"),
        "revenue": [(r.month_label, float(r.revenue)) for r in spark.table("v_monthly_revenue").collect()],
        "aov": [float(r.aov) for r in spark.table("v_aov_by_month").collect()],
        "top": [(r.stock_code, r.description, float(r.revenue_30d), r.qty_30d)
                for r in spark.table("v_top_products_30d").collect()],
        "dates": wh.table("dw.dim_date").agg(F.count(F.lit(1)), F.min("full_date"), F.max("full_date")).first(),
        "undated": sorted(r.invoice_no for r in kpis.undated_orders(wh.table("stg.orders")).collect()),
    }
    t2 = dt.datetime(2011, 3, 6, 6, 0, 0)
    loads.land_feed(wh, feed(spark, BATCH_2, "golden/day2.csv"), 20110306060000, t2)
    loads.refresh_staging(wh)
    loads.refresh_warehouse(wh, now=t2)
    return wh, after_1


def test_batch_1_counts(loaded):
    _, a = loaded
    assert a["counts"] == {"raw.customers": 4, "raw.products": 6, "raw.orders": 8, "raw.order_items": 11,
                           "stg.customers": 3, "stg.products": 6, "stg.orders": 8, "stg.order_items": 11}


def test_batch_1_dimensions(loaded):
    _, a = loaded
    assert {k: v[1] for k, v in a["dim_customer"].items()} == {11: "France", 12: "Italy", 13: "Norway"}
    n, first, last = a["dates"]
    assert (n, first, last) == (32, dt.date(2011, 1, 30), dt.date(2011, 3, 2))


def test_batch_1_facts(loaded):
    _, a = loaded
    assert a["sales"] == [("1001", 1, "P1", 10.0), ("1001", 2, "P2", 3.0), ("1002", 1, "P1", 30.0),
                          ("1003", 1, "P2", 5.0), ("1003", 2, "P3", 0.0), ("1008", 1, "P1", 19.0)]
    assert a["adjustments"] == [("1003", 1, "P4", -2.0), ("1004", 1, "B", -100.0)]


def test_batch_1_views(loaded):
    _, a = loaded
    assert a["revenue"] == [("2011-01", 43.0), ("2011-02", 24.0)]
    assert a["aov"] == [21.5, 12.0]
    assert a["top"] == [("P1", "LAMP", 19.0, 2), ("P2", "MUG", 5.0, 4), ("P3", None, 0.0, 1)]
    assert a["undated"] == ["1006"]


def test_batch_2_replaces_invoices(loaded, spark):
    wh, _ = loaded
    assert facts(wh, "dw.fact_sales") == [("1001", 1, "P1", 10.0), ("1001", 2, "P2", 20.0), ("1003", 1, "P2", 5.0),
                                          ("1003", 2, "P3", 0.0), ("1008", 1, "P1", 19.0), ("1010", 1, "P6", 40.0)]
    assert facts(wh, "dw.fact_adjustments") == [("1003", 1, "P4", -2.0), ("1004", 1, "B", -100.0)]
    assert [(r.month_label, r.revenue) for r in spark.table("v_monthly_revenue").collect()] == [
        ("2011-01", Decimal("30.0000")), ("2011-02", Decimal("24.0000")), ("2011-03", Decimal("40.0000"))]
    assert [float(r.aov) for r in spark.table("v_aov_by_month").collect()] == [30.0, 12.0, 40.0]
    assert [(r.stock_code, float(r.revenue_30d), r.qty_30d) for r in spark.table("v_top_products_30d").collect()] \
        == [("P6", 40.0, 1), ("P1", 19.0, 2)]
    assert sorted(r.invoice_no for r in kpis.undated_orders(wh.table("stg.orders")).collect()) == ["1002", "1006"]


def test_batch_2_keeps_dimension_keys(loaded):
    wh, a = loaded
    now = {r.customer_id: (r.customer_sk, r.country, r.created_at) for r in wh.table("dw.dim_customer").collect()}
    assert {k: v[1] for k, v in now.items()} == {11: "Belgium", 12: "Spain", 13: "Norway", 14: "Poland"}
    for cid, (sk, _, created) in a["dim_customer"].items():
        assert now[cid][0] == sk and now[cid][2] == created
    keys = [v[0] for v in now.values()]
    assert len(set(keys)) == len(keys)
    n, _, last = wh.table("dw.dim_date").agg(F.count(F.lit(1)), F.min("full_date"), F.max("full_date")).first()
    assert (n, last) == (35, dt.date(2011, 3, 5))


def test_batch_2_fact_keys_unique_and_months_partitioned(loaded):
    wh, _ = loaded
    sks = [r.sales_sk for r in wh.table("dw.fact_sales").collect()]
    assert len(sks) == len(set(sks)) and None not in sks
    assert sorted(wh.parts("dw.fact_sales")) == [201101, 201102, 201103]


def test_rerun_of_same_batch_changes_no_business_column(loaded, spark):
    wh, _ = loaded
    business = ["invoice_no", "line_no", "customer_sk", "product_sk", "date_key", "quantity", "unit_price", "amount"]
    before = sorted(map(tuple, wh.table("dw.fact_sales").select(*business).collect()))
    dims = sorted(map(tuple, wh.table("dw.dim_product").select("product_sk", "stock_code").collect()))
    loads.refresh_staging(wh)
    loads.refresh_warehouse(wh, now=dt.datetime(2011, 3, 7))
    assert sorted(map(tuple, wh.table("dw.fact_sales").select(*business).collect())) == before
    assert sorted(map(tuple, wh.table("dw.dim_product").select("product_sk", "stock_code").collect())) == dims
