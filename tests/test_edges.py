"""Edge and failure cases of cleaning, staging, routing, checks and keys.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.keys import assign_surrogate_keys
from tillroll.plans import kpis, loads, quality, star
from tillroll.sources.feed import read_feed
from tillroll.sources.warehouse import Warehouse

T0 = dt.datetime(2024, 1, 1, 6, 0, 0)


def feed_rows(spark, rows):
    return spark.createDataFrame([("f.csv", i + 1, *r) for i, r in enumerate(rows)], schemas.FEED_LINES)


def raw(spark, entity, rows, batch_id=1, ts=T0):
    schema = schemas.LAYERS["raw"][entity]
    return spark.createDataFrame([(*r, batch_id, ts) for r in rows], schema)


def empty_raw(spark):
    return {e: spark.createDataFrame([], schemas.LAYERS["raw"][e]) for e in schemas.ENTITIES}


# --- feed typing ---------------------------------------------------------------------------


def test_feed_dates_are_day_first_and_impossible_dates_are_null(spark):
    rows = [("1", "A", None, "1", d, "1.0", "11", "UK") for d in
            ["12/13/2010 8:26", "31/2/2010 8:26", "7/6/2023 11:52", "2023-07-29 07:27:00", "not a date", "", None]]
    got = [r.invoice_date for r in read_feed(feed_rows(spark, rows)).orderBy("line_number").collect()]
    assert got == [None, None, dt.datetime(2023, 6, 7, 11, 52), dt.datetime(2023, 7, 29, 7, 27), None, None, None]


def test_feed_keeps_large_quantities_and_exact_prices(spark):
    df = read_feed(feed_rows(spark, [("1", "A", None, "40000", None, "1234.5678", None, None)]))
    r = df.first()
    assert (r.quantity, r.unit_price) == (40000, Decimal("1234.5678"))


def test_feed_with_malformed_quantity_fails(spark):
    df = read_feed(feed_rows(spark, [("1", "A", None, "6.0", None, "1.0", None, None)]))
    with pytest.raises(Exception, match="malformed quantity"):
        df.collect()


# --- staging cleaning -------------------------------------------------------------------------


# --- routing and facts ---------------------------------------------------------------------------


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, c, q, p, dt.datetime(2011, 2, 1), 11) for i, c, q, p in rows],
        "invoice_no string, stock_code string, quantity int, unit_price decimal(12,4), "
        "invoice_date timestamp, customer_id bigint")


def _dims(spark):
    dc = spark.createDataFrame([(1, 11, "UK", T0, T0)], schemas.DIM_CUSTOMER)
    dp = spark.createDataFrame([(k, c, None, None, T0, T0) for k, c in [(1, "A"), (2, "B"), (3, "C")]],
                               schemas.DIM_PRODUCT)
    return dc, dp


def test_bad_debt_without_price_fails_and_null_price_goes_nowhere(spark):
    dc, dp = _dims(spark)
    lines = _lines(spark, [("1", "A", 1, None), ("1", "C", 1, Decimal("1.0"))])
    assert [r.stock_code for r in star.sales_rows(lines, dc, dp, 1).join(dp, "product_sk").collect()] == ["C"]
    assert star.adjustment_rows(lines, dc, dp, 1).count() == 0
    with pytest.raises(Exception, match="bad-debt line without a price"):
        star.adjustment_rows(_lines(spark, [("1", "B", 1, None)]), dc, dp, 1).collect()


def test_unknown_product_leaves_a_gap_in_line_numbers(spark):
    dc, dp = _dims(spark)
    lines = _lines(spark, [("1", "A", 1, Decimal("1")), ("1", "AA", 1, Decimal("1")), ("1", "C", 1, Decimal("1"))])
    assert sorted(r.line_no for r in star.sales_rows(lines, dc, dp, 1).collect()) == [1, 3]


def test_top_products_break_ties_by_stock_code(spark):
    days = spark.createDataFrame([(20110201, dt.date(2011, 2, 1), 2011, 2, 1, "Feb")], schemas.DIM_DATE)
    products = spark.createDataFrame([(k, f"P{k:02d}", None, None, T0, T0) for k in range(21)], schemas.DIM_PRODUCT)
    sales = spark.createDataFrame([(k, "1", k, 1, k, 20110201, 1, Decimal("5"), Decimal("5"), 1, T0)
                                   for k in range(21)], schemas.FACT_SALES)
    got = [r.stock_code for r in kpis.top_products(sales, products, days).collect()]
    assert got == [f"P{k:02d}" for k in range(20)]


# --- checks and the gate ----------------------------------------------------------------------------


def test_checks_report_corrupted_facts(spark):
    days = spark.createDataFrame([(20110201, dt.date(2011, 2, 1), 2011, 2, 1, "Feb")], schemas.DIM_DATE)
    dc, dp = _dims(spark)
    sales = spark.createDataFrame([
        (1, "1", 1, 1, 1, 20110201, 1, Decimal("-1"), Decimal("-1"), 1, T0),   # negative sale price
        (2, "1", 2, 1, 1, 20110201, 1, Decimal("2"), Decimal("3"), 1, T0),     # amount + 1
        (3, "1", 3, 1, 1, 20110299, 1, Decimal("2"), Decimal("2"), 1, T0),     # unknown date
        (4, "1", 4, 1, 9, 20110201, 0, Decimal("2"), Decimal("0"), 1, T0),     # quantity 0, unknown product
        (5, "1", 4, None, 1, 20110201, 1, Decimal("2"), Decimal("2"), 1, T0),  # repeated line, no customer
    ], schemas.FACT_SALES)
    adjustments = spark.createDataFrame([], schemas.FACT_ADJUSTMENTS)
    facts = {"fact_sales": sales, "fact_adjustments": adjustments}
    dims = {"dim_customer": dc, "dim_product": dp, "dim_date": days}
    report = {r.seq: r.n_violations for r in quality.quality_report(dims, facts).collect()}
    assert report == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0, 6: 1, 7: 0, 8: 1, 9: 0}
    with pytest.raises(quality.QualityGateError, match="assertion 4"):
        quality.enforce_gate(quality.quality_report(dims, facts))
    fks = {(r.table_name, r.column_name): r.n_violations for r in quality.check_foreign_keys(facts, dims).collect()}
    assert fks[("fact_sales", "product_sk")] == 1 and fks[("fact_sales", "date_key")] == 1
    assert fks[("fact_sales", "customer_sk")] == 0
    rules = {(r.rule, r.table_name): r.n_violations for r in quality.check_row_rules(
        {"stg_order_items": spark.createDataFrame([], schemas.STG_ORDER_ITEMS), **facts}).collect()}
    assert rules[("quantity_positive", "fact_sales")] == 1 and rules[("price_not_negative", "fact_sales")] == 1
    nulls = {(r.table_name, r.column_name): r.n_violations
             for r in quality.check_not_null({"dim_date": days, **facts}).collect()}
    assert nulls[("fact_sales", "customer_sk")] == 1
    keys = {(r.table_name, r.key_columns): r.n_violations for r in quality.check_unique_keys(
        {"fact_sales": sales}, [("fact_sales", ("invoice_no", "line_no"))]).collect()}
    assert keys[("fact_sales", "invoice_no,line_no")] == 1


def test_bad_debt_at_positive_price_stops_the_load_before_views(spark, scratch):
    rows = [("1", "A", "x", "1", "01/02/2011 10:00", "1.0", "11", "UK"),
            ("1", "B", "bad debt", "1", "01/02/2011 10:00", "5.0", "11", "UK")]
    for view in loads.VIEWS:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
    with pytest.raises(quality.QualityGateError, match="assertion 5"):
        loads.full_load(spark, feed_rows(spark, rows), f"{scratch}/wh", batch_id=1, now=T0)
    wh = Warehouse(spark, f"{scratch}/wh")
    assert wh.table("dw.fact_adjustments").count() == 1
    assert not spark.catalog.tableExists("v_monthly_revenue")


def test_header_only_feed_creates_tables_and_fails_on_empty_dimension(spark, scratch):
    with pytest.raises(quality.QualityGateError, match="assertion 1"):
        loads.full_load(spark, feed_rows(spark, []), f"{scratch}/wh", batch_id=0, now=T0)
    layers = loads.create_layers(Warehouse(spark, f"{scratch}/wh")).collect()
    assert len(layers) == 13 and {r.namespace for r in layers} == {"raw", "stg", "dw"}


# --- surrogate keys ---------------------------------------------------------------------------------


def test_surrogate_keys_are_unique_above_start_and_deterministic(spark):
    df = spark.range(5000).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("code"))
    a = assign_surrogate_keys(df, ["code"], "sk", F.lit(100), 64)
    b = assign_surrogate_keys(df.repartition(7), ["code"], "sk", F.lit(100), 64)
    ka = {r.code: r.sk for r in a.collect()}
    assert len(set(ka.values())) == 5000 and min(ka.values()) > 100
    assert ka == {r.code: r.sk for r in b.collect()}


def test_dimension_merge_keeps_keys_and_overwrites_with_null(spark):
    dim = spark.createDataFrame([(7, 11, "France", T0, T0)], schemas.DIM_CUSTOMER)
    staged = spark.createDataFrame([(11, None), (12, "Spain")], schemas.STG_CUSTOMERS)
    later = dt.datetime(2024, 2, 1)
    out = {r.customer_id: r for r in star.load_dim_customer(dim, staged, F.lit(later)).collect()}
    assert (out[11].customer_sk, out[11].country, out[11].created_at, out[11].updated_at) == (7, None, T0, later)
    assert out[12].customer_sk > 7 and out[12].created_at == later
