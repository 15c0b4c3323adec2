"""Jobs over tables that change while they are in use, and on machines in other time zones."""

from __future__ import annotations

import datetime as dt
import os
import time

from tillroll import schemas
from tillroll.plans import kpis, loads
from tillroll.session import utc_literal
from tillroll.sources.tables import TableFolder
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import feed_to_raw, monthly_revenue, raw_to_staging


def test_views_show_rows_added_later(spark, data_dir, scratch):
    given = TableFolder(spark, f"{data_dir}/sf0.001")
    for name in ("fact_sales", "dim_date", "dim_product"):
        given.read(name).write.parquet(f"{scratch}/{name}.parquet")
    loads.run_publish_kpi_views(spark, scratch).collect()
    now = TableFolder(spark, scratch)
    jobs = {"v_monthly_revenue": lambda: kpis.monthly_revenue(now.fact_sales, now.dim_date),
            "v_aov_by_month": lambda: kpis.aov_by_month(now.fact_sales, now.dim_date),
            "v_top_products_30d": lambda: kpis.top_products(now.fact_sales, now.dim_product, now.dim_date)}
    for _ in range(2):
        for view, job in jobs.items():
            another_session = spark.newSession()
            assert [tuple(r) for r in another_session.table(view).collect()] == [tuple(r) for r in job().collect()]
        given.fact_sales.limit(500).write.mode("append").parquet(f"{scratch}/fact_sales.parquet")


def test_streams_read_tables_in_several_files(spark, data_dir, scratch):
    given = TableFolder(spark, f"{data_dir}/sf0.001")
    for name in ("feed_lines", "fact_sales", "dim_date", *[f"raw_{e}" for e in schemas.ENTITIES]):
        given.read(name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (feed_to_raw.run_stream_feed_to_raw, monthly_revenue.run_stream_monthly_revenue, raw_to_staging.run_stream_raw_to_staging):
        want = sorted(map(tuple, job(spark, f"{data_dir}/sf0.001").collect()), key=str)
        assert sorted(map(tuple, job(spark, scratch).collect()), key=str) == want and want


def test_a_feed_file_that_grows_replaces_its_batch(spark, scratch):
    row = lambda n, invoice: ("day1.csv", n, invoice, "A", None, "2", "1/2/2011 8:00", "1.0", "11", "UK")
    source = f"{scratch}/feed"
    spark.createDataFrame([row(1, "1")], schemas.FEED_LINES).write.parquet(source)
    query = feed_to_raw.start_landing(spark, source, f"{scratch}/wh", f"{scratch}/ckpt", available_now=False)
    try:
        for invoices in (1, 2):
            until = time.time() + 90
            while time.time() < until and [r.n_orders for r in _landed(spark, f"{scratch}/wh")] != [invoices]:
                time.sleep(1)
            assert [r.n_orders for r in _landed(spark, f"{scratch}/wh")] == [invoices]
            if invoices == 1:
                spark.createDataFrame([row(2, "2")], schemas.FEED_LINES).write.mode("append").parquet(source)
    finally:
        query.stop()
    orders = Warehouse(spark, f"{scratch}/wh").table("raw.orders")
    assert orders.count() == 2 and orders.select("batch_id").distinct().count() == 1


def _landed(spark, root):
    return feed_to_raw.landed_files(spark, root).collect() if Warehouse(spark, root).has(feed_to_raw.REGISTRY) else []


def test_times_are_utc_in_any_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        noon = spark.range(1).select(utc_literal(dt.datetime(2024, 1, 1, 12)).cast("long").alias("s")).first().s
    finally:
        monkeypatch.undo()
        time.tzset()
    assert noon == 1704110400 and os.environ.get("TZ") != "America/New_York"


def test_refresh_loads_the_newest_customers_and_products(spark, data_dir):
    from tillroll.plans import star
    tables = f"{data_dir}/sf0.001"
    steps = {r.step: r.n for r in loads.run_refresh_warehouse(spark, tables).collect()}
    assert steps["dim_customer"] == star.run_load_dim_customer(spark, tables).count()
    assert steps["dim_product"] == star.run_load_dim_product(spark, tables).count()
    assert list(steps)[-2:] == ["quality_gate", "kpi_views"] and (steps["kpi_views"] == 0) == (steps["quality_gate"] > 0)
