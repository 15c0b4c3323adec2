"""Incremental loads on top of a loaded warehouse: re-sent invoices move between months and facts.

The invoices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import schemas
from tillroll.plans import loads
from tillroll.sources.warehouse import Warehouse, month_of, month_of_batch

T1 = dt.datetime(2011, 2, 1, 6, 0, 0)
T2 = dt.datetime(2011, 3, 1, 6, 0, 0)


def feed(spark, rows, name):
    return spark.createDataFrame([(name, i + 1, *r) for i, r in enumerate(rows)], schemas.FEED_LINES)


def fact_rows(wh, table):
    return sorted((r.invoice_no, r.line_no, r.date_key, float(r.amount)) for r in wh.table(table).collect())


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("incremental") / "wh")
    first = [
        ("2001", "A", "a", "1", "15/01/2011 10:00", "2.00", "11", "UK"),
        ("2002", "A", "a", "2", "03/02/2011 10:00", "2.00", "12", "UK"),
        ("2003", "C", "c", "1", "04/02/2011 10:00", "5.00", "12", "UK"),
    ]
    wh = loads.full_load(spark, feed(spark, first, "day1.csv"), root, batch_id=1, now=T1)
    before = {"sales": fact_rows(wh, "dw.fact_sales"), "months": sorted(wh.parts("dw.fact_sales")),
              "sk": {r.invoice_no: r.sales_sk for r in wh.table("dw.fact_sales").collect()},
              "max_sk": wh.meta("dw.fact_sales.max_sk")}
    second = [
        ("2001", "A", "a", "1", "20/02/2011 10:00", "2.00", "11", "UK"),
        ("2003", "C", "c", "1", "04/02/2011 10:00", "-5.00", "12", "UK"),
    ]
    loads.land_feed(wh, feed(spark, second, "day2.csv"), 2, T2)
    loads.refresh_staging(wh)
    loads.refresh_warehouse(wh, now=T2)
    return wh, before


def test_first_load(warehouse):
    _, before = warehouse
    assert before["sales"] == [("2001", 1, 20110115, 2.0), ("2002", 1, 20110203, 4.0), ("2003", 1, 20110204, 5.0)]
    assert before["months"] == [201101, 201102]
    assert before["max_sk"] == max(before["sk"].values())


def test_invoice_moved_out_of_its_only_month_drops_the_month(warehouse):
    wh, _ = warehouse
    assert sorted(wh.parts("dw.fact_sales")) == [201102]
    assert fact_rows(wh, "dw.fact_sales") == [("2001", 1, 20110220, 2.0), ("2002", 1, 20110203, 4.0)]


def test_sale_resent_at_negative_price_moves_to_adjustments(warehouse):
    wh, _ = warehouse
    assert fact_rows(wh, "dw.fact_adjustments") == [("2003", 1, 20110204, -5.0)]


def test_untouched_rows_keep_their_keys_and_new_keys_are_above_the_old_maximum(warehouse):
    wh, before = warehouse
    now = {r.invoice_no: r.sales_sk for r in wh.table("dw.fact_sales").collect()}
    assert now["2002"] == before["sk"]["2002"]
    assert now["2001"] > before["max_sk"]
    assert wh.meta("dw.fact_sales.max_sk") >= now["2001"]


def test_products_only_batch_stages_products_and_leaves_facts(spark, warehouse):
    wh, _ = warehouse
    facts = fact_rows(wh, "dw.fact_sales")
    products = spark.createDataFrame([("A", "new name", "2.50", 3, T2)], schemas.RAW_PRODUCTS)
    wh.commit({"raw.products": wh.write_landing("raw.products", products)})
    counts = {r.table_name: r.n_rows for r in loads.refresh_staging(wh).collect()}
    assert counts["products"] == 2
    loads.refresh_warehouse(wh, now=T2)
    assert fact_rows(wh, "dw.fact_sales") == facts
    names = {r.stock_code: r.description for r in wh.table("dw.dim_product").collect()}
    assert names["A"] == "new name"


def test_staging_rewrites_only_months_with_a_changed_key(spark, scratch):
    wh = Warehouse(spark, scratch)
    loads.create_layers(wh)
    for batch, invoices in ((20240101000000, "AB"), (20240201000000, "CD"), (20240301000000, "DE")):
        rows = spark.createDataFrame([(i, None, batch // 10**8) for i in invoices], schemas.STG_ORDERS)
        before = wh.parts("stg.orders")
        wh.commit({"stg.orders": loads.replace_keys(wh, "stg.orders", rows, ["invoice_no"], rows, month_of_batch(batch))})
    after = wh.parts("stg.orders")
    assert after[202401] == before[202401] and after[202402] != before[202402]
    assert sorted((r.invoice_no, r.customer_id) for r in wh.table("stg.orders").collect()) == [
        ("A", 202401), ("B", 202401), ("C", 202402), ("D", 202403), ("E", 202403)]


def test_a_failed_load_changes_no_table(spark, warehouse):
    """A made-up bad-debt line without a price stops the load after new customers and products were prepared."""
    wh, _ = warehouse
    rows = [("3001", "NEW", "n", "1", "01/03/2011 10:00", "1.00", "99", "FR"), ("3001", "B", "bad debt", "1", "01/03/2011 10:00", None, "99", "FR")]
    loads.land_feed(wh, feed(spark, rows, "day3.csv"), 4, T2)
    loads.refresh_staging(wh)
    before = dict(wh.state()["tables"])
    with pytest.raises(Exception, match="bad-debt line without a price"):
        loads.refresh_warehouse(wh, now=T2)
    assert Warehouse(spark, wh.root).state()["tables"] == before
    assert "NEW" not in {r.stock_code for r in wh.table("dw.dim_product").collect()}


def test_rows_without_a_date_have_a_part_of_their_own(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, "A", 1, 1, 1, None, 1, None, None, 1, None), (2, "B", 1, 1, 1, 20110301, 1, None, None, 1, None)], schemas.FACT_SALES)
    wh.commit({"dw.fact_sales": loads.replace_keys(wh, "dw.fact_sales", rows, ["invoice_no"], rows, month_of())})
    assert sorted(wh.parts("dw.fact_sales")) == [0, 201103] and wh.table("dw.fact_sales").count() == 2


def test_attached_files_are_read_without_replaced_months(spark, scratch):
    made = lambda key, invoice, day: (key, invoice, 1, 1, 1, day, 1, None, None, 1, None)
    given = spark.createDataFrame([made(1, "A", 20110101), made(2, "B", 20110201), made(3, "C", 20110202)], schemas.FACT_SALES)
    given.write.parquet(f"{scratch}/given")
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.attach({"dw.fact_sales": f"{scratch}/given"})
    new = spark.createDataFrame([made(9, "C", 20110301)], schemas.FACT_SALES)
    wh.commit({"dw.fact_sales": loads.replace_keys(wh, "dw.fact_sales", new, ["invoice_no"], new, month_of())})
    assert sorted(wh.parts("dw.fact_sales")) == [201102, 201103]
    want = [(1, "A"), (2, "B"), (9, "C")]
    assert sorted((r.sales_sk, r.invoice_no) for r in wh.table("dw.fact_sales").collect()) == want
    assert sorted((r.sales_sk, r.invoice_no) for r in spark.sql(wh.sql("dw.fact_sales")).collect()) == want


def test_first_rows_of_a_table_are_computed_once(spark, scratch):
    """Rows without a key and rows that come twice are kept as they are."""
    wh = Warehouse(spark, scratch)
    loads.create_layers(wh)
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    given = [("A", None, 1), ("A", None, 1), (None, None, 2)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize(given).map(counted), schemas.STG_ORDERS)
    wh.commit({"stg.orders": loads.replace_keys(wh, "stg.orders", rows, ["invoice_no"], rows, month_of_batch(20240101000000))})
    assert computed.value == len(given)
    assert sorted(wh.parts("stg.orders")) == [202401]
    assert sorted((r.invoice_no or "", r.customer_id) for r in wh.table("stg.orders").collect()) == [("", 2), ("A", 1), ("A", 1)]


def test_full_load_reads_a_stored_feed_where_it_is(spark, data_dir, monkeypatch):
    sources, extract = set(), loads.extract_all
    monkeypatch.setattr(loads, "extract_all", lambda feed, **how: sources.update(feed.inputFiles()) or extract(feed, **how))
    loads.run_full_load(spark, f"{data_dir}/sf0.001")
    assert sources and all("/sf0.001/feed_lines.parquet" in f for f in sources)
