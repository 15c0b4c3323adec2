"""Streams: exactly-once landing across restarts, order-independent staging, running revenue.

The feed and RAW rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
from decimal import Decimal

from tillroll import schemas
from tillroll.plans import kpis
from tillroll.sources.tables import TableFolder
from tillroll.streaming import feed_to_raw, monthly_revenue
from tillroll.sources.warehouse import Warehouse

T0 = dt.datetime(2024, 1, 1, 6, 0, 0)


def _single_file(df, target: str) -> None:
    """Write a DataFrame as one Parquet file at ``target`` (file streams watch top-level files)."""
    staging_dir = tempfile.mkdtemp(prefix="single-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging_dir}/out")
    shutil.move(glob.glob(f"{staging_dir}/out/part-*.parquet")[0], target)


def _feed_file(spark, folder, name, file_name, rows):
    df = spark.createDataFrame([(file_name, i + 1, *r) for i, r in enumerate(rows)], schemas.FEED_LINES)
    _single_file(df, f"{folder}/{name}.parquet")


def test_feed_files_land_once_across_restarts(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    _feed_file(spark, src, "p1", "day1.csv", [("1", "A", None, "2", "1/2/2011 8:00", "1.0", "11", "UK"),
                                              ("1", "A", None, "3", "1/2/2011 8:00", "1.0", "11", "UK"),
                                              ("2", "B", None, "6.0", "1/2/2011 8:00", "1.0", None, "UK")])
    root, ckpt = f"{scratch}/wh", f"{scratch}/ckpt"
    q = feed_to_raw.start_landing(spark, src, root, ckpt, glob="*.parquet")
    q.awaitTermination()
    _feed_file(spark, src, "p2", "day2.csv", [("3", "C", None, "1", "2/2/2011 8:00", "1.0", "12", "UK")])
    q = feed_to_raw.start_landing(spark, src, root, ckpt, glob="*.parquet")
    q.awaitTermination()
    wh = Warehouse(spark, root)
    land = wh.table("raw.order_items")
    # replaying a micro-batch that was already landed changes nothing
    assert feed_to_raw.land_files(wh, spark.read.parquet(f"{src}/p1.parquet"), T0) == 0
    files = {r.file_name: r for r in feed_to_raw.landed_files(spark, root).collect()}
    assert set(files) == {"day1.csv", "day2.csv"}
    assert (files["day1.csv"].n_customers, files["day1.csv"].n_products, files["day1.csv"].n_orders,
            files["day1.csv"].n_order_items) == (1, 2, 1, 1)
    assert land.count() == 2 and land.select("batch_id").distinct().count() == 2


def test_a_micro_batch_reads_only_files_that_hold_its_feed_files(spark, scratch, monkeypatch):
    """Made-up feed of which the second day's file arrives in two pieces."""
    src, root, ckpt = f"{scratch}/src", f"{scratch}/wh", f"{scratch}/ckpt"
    os.makedirs(src)
    line = lambda n: (str(n), "A", None, "1", "1/2/2011 8:00", "1.0", "11", "UK")
    read, land = [], feed_to_raw.land_files

    def noted(wh, batch, now, every_line, sources):
        read.append(sorted(f.rsplit("/", 1)[1] for f in every_line.inputFiles()))
        return land(wh, batch, now, every_line, sources)

    monkeypatch.setattr(feed_to_raw, "land_files", noted)
    for piece, day, n in (("p1", "day1.csv", 1), ("p2", "day2.csv", 2), ("p3", "day2.csv", 3)):
        _feed_file(spark, src, piece, day, [line(n)])
        feed_to_raw.start_landing(spark, src, root, ckpt, glob="*.parquet").awaitTermination()
    assert read == [["p1.parquet"], ["p2.parquet"], ["p2.parquet", "p3.parquet"]]
    assert {r.file_name: r.n_orders for r in feed_to_raw.landed_files(spark, root).collect()} == {"day1.csv": 1, "day2.csv": 2}


def test_a_batch_is_written_to_one_file_by_one_task(spark, scratch):
    """Made-up feed of three files with lines that come twice and lines without a key; each landed batch is one file of each table."""
    src, root = f"{scratch}/src", f"{scratch}/wh"
    os.makedirs(src)
    line = lambda n, customer="11": (str(n), f"S{n}", None, "1", "1/2/2011 8:00", "1.0", customer, "UK")
    for day in range(3):
        rows = [line(n) for n in range(40)] * 2 + [(None, None, None, None, None, None, None, None), line(99, None)]
        _feed_file(spark, src, f"p{day}", f"day{day}.csv", rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        feed_to_raw.start_landing(spark, src, root, f"{scratch}/ckpt").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(r) for r in feed_to_raw.landed_files(spark, root).collect()) == [(f"day{d}.csv", 1, 41, 40, 41) for d in range(3)]
    for table in ("products", "orders", "order_items"):
        assert len(Warehouse(spark, root).table(f"raw.{table}").inputFiles()) == 3


def _raw_file(spark, folder, entity, rows, batch_id):
    schema = schemas.LAYERS["raw"][entity]
    _single_file(spark.createDataFrame([(*r, batch_id, T0) for r in rows], schema),
                 f"{folder}/raw_{entity}_{batch_id}.parquet")


def test_running_revenue_counts_every_appended_row_once(spark, scratch, data_dir):
    tables = f"{data_dir}/sf0.001"
    src = f"{scratch}/facts"
    facts = TableFolder(spark, tables).fact_sales
    os.makedirs(src)
    _single_file(facts.where("date_key % 2 = 0"), f"{src}/a.parquet")
    _single_file(facts.where("date_key % 2 = 1"), f"{src}/b.parquet")
    dim = TableFolder(spark, tables).dim_date
    q = monthly_revenue.start_revenue(spark, src, dim, f"{scratch}/out", f"{scratch}/ckpt", glob="*.parquet")
    q.awaitTermination()
    got = [tuple(r) for r in monthly_revenue.current_revenue(spark, f"{scratch}/out").collect()]
    want = [tuple(r) for r in kpis.monthly_revenue(facts, dim).collect()]
    assert got == want and all(isinstance(r[3], Decimal) for r in got)


def test_waiting_fact_files_are_counted_in_one_trigger(spark, scratch, data_dir):
    tables = TableFolder(spark, f"{data_dir}/sf0.001")
    tables.fact_sales.repartition(6).write.parquet(f"{scratch}/facts")
    start = lambda: monthly_revenue.start_revenue(spark, f"{scratch}/facts", tables.dim_date, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    start()
    assert len(os.listdir(f"{scratch}/out")) == 1
    tables.fact_sales.repartition(3).write.mode("append").parquet(f"{scratch}/facts")
    start()
    assert len(os.listdir(f"{scratch}/out")) == 2
    want = [(r.month_label, 2 * r.revenue) for r in kpis.monthly_revenue(tables.fact_sales, tables.dim_date).collect()]
    assert [(r.month_label, r.revenue) for r in monthly_revenue.current_revenue(spark, f"{scratch}/out").collect()] == want


def test_csv_feed_files_land_with_their_encoding(spark, scratch):
    src = f"{scratch}/csv"
    os.makedirs(src)
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    with open(f"{src}/day1.csv", "wb") as f:
        f.write(header.encode() + "1,A,CAF\xc9,2,1/2/2011 8:00,1.0,11,UK\n".encode("latin-1")
                + b"1,B,x,1,1/2/2011 8:00,2.0,11,UK\n")
    with open(f"{src}/day2.csv", "wb") as f:
        f.write(header.encode() + "2,C,CAF\u00c9,1,2/2/2011 8:00,1.0,12,UK\n".encode())
    root = f"{scratch}/wh"
    feed_to_raw.start_landing(spark, src, root, f"{scratch}/ckpt", glob="*.csv", files_per_trigger=5,
                              fmt="csv").awaitTermination()
    files = {os.path.basename(r.file_name): (r.n_products, r.n_order_items)
             for r in feed_to_raw.landed_files(spark, root).collect()}
    assert files == {"day1.csv": (2, 2), "day2.csv": (1, 1)}
    names = {r.stock_code: r.description for r in Warehouse(spark, root).table("raw.products").collect()}
    assert names == {"A": "CAF\u00c9", "B": "x", "C": "CAF\u00c9"}
