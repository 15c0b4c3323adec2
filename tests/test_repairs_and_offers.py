"""Repaired facts, restated revenue and offers, on the test tables and on small made-up ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import duck
from tillroll import schemas
from tillroll.plans import backfill, loads, offers, repair, restated
from tillroll.sources.tables import TableFolder


def test_a_second_repair_changes_no_amount_and_other_invoices_keep_their_keys(spark, data_dir):
    wh = loads.attached_warehouse(spark, f"{data_dir}/sf0.001", "repair-twice")
    before = {r.sales_sk: r for r in wh.table("dw.fact_sales").collect()}
    faulty = {r.invoice_no for r in repair.repair_facts(wh).collect() if r.table_name == "fact_sales"}
    after = {r.sales_sk: r for r in wh.table("dw.fact_sales").collect()}
    assert faulty and {k for k, r in before.items() if r.invoice_no not in faulty} == {k for k, r in after.items() if r.invoice_no not in faulty}
    assert all(after[k] == r for k, r in before.items() if r.invoice_no not in faulty)
    assert all(r.lines_before == r.lines_after and r.amount_before == r.amount_after for r in repair.repair_facts(wh).collect())


def test_restated_revenue_equals_a_backfill_after_every_batch(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    raw = TableFolder(spark, tables).raw()
    con = duck(tables)
    batches = [b for b, in con.execute("SELECT DISTINCT batch_id FROM raw_orders ORDER BY 1").fetchall()][-40::4]
    got = restated.revenue_as_reported(raw).collect()
    for batch in batches:
        for entity in schemas.ENTITIES:
            con.execute(f"CREATE OR REPLACE TEMP VIEW raw_{entity} AS "
                        f"FROM read_parquet('{tables}/raw_{entity}.parquet') WHERE batch_id <= {batch}")
        want = con.execute(f"SELECT strftime(d, '%Y-%m'), sum(a) FROM ({backfill.BACKFILL_SALES_SQL}) AS s(i, s, c, l, t, d, q, p, a) "
                           "GROUP BY 1 HAVING sum(a) <> 0").fetchall()
        known = {}
        for r in sorted((r for r in got if r.batch_id <= batch), key=lambda r: r.batch_id):
            known[r.month_label] = r.revenue
        assert {m: v for m, v in known.items() if v} == dict(want)


def test_restated_revenue_follows_moved_and_cancelled_lines(spark):
    def raw(orders, items):
        return {"customers": spark.createDataFrame([("11", "UK", 1, None)], schemas.RAW_CUSTOMERS),
                "products": spark.createDataFrame([("A", "a", "2", 2, None)], schemas.RAW_PRODUCTS),
                "orders": spark.createDataFrame(orders, schemas.RAW_ORDERS), "order_items": spark.createDataFrame(items, schemas.RAW_ORDER_ITEMS)}

    orders = [("1", "2024-01-05 10:00:00", "11", 1, None), ("1", "2024-02-05 10:00:00", "11", 3, None), ("1", "junk", "11", 4, None)]
    items = [("1", "A", "3", "2", 1, None), ("1", "A", "0", "2", 5, None)]
    for tables in (raw(orders, items), raw(orders * 2, items * 2)):
        got = [(r.month_label, r.batch_id, float(r.revenue), float(r.change)) for r in restated.revenue_as_reported(tables).collect()]
        # The product is only known from batch 2 on; batch 3 moves the order, batch 5 cancels its line.
        assert sorted(got) == [("2024-01", 2, 6.0, 6.0), ("2024-01", 3, 0.0, -6.0), ("2024-02", 3, 6.0, 6.0), ("2024-02", 5, 0.0, -6.0)]
    assert restated.revenue_as_reported({e: df.where("false") for e, df in tables.items()}).count() == 0


def test_scores_rank_buyers_first_and_ignore_later_sales(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.01")
    as_of = t.dim_date.agg(F.max("full_date")).first()[0] - dt.timedelta(days=60)
    later = F.col("date_key") > int(f"{as_of:%Y%m%d}")
    scores = {r.customer_sk: r.score for r in offers.score_repeat_purchases(t.fact_sales, t.dim_date, as_of).collect()}
    unseen = {r.customer_sk: r.score for r in offers.score_repeat_purchases(t.fact_sales.where(~later), t.dim_date, as_of).collect()}
    assert scores.keys() == unseen.keys() and all(abs(scores[c] - unseen[c]) < 1e-6 for c in scores)
    buyers = {r.customer_sk for r in t.fact_sales.where(later).select("customer_sk").distinct().collect()}
    again, not_again = [s for c, s in scores.items() if c in buyers], [s for c, s in scores.items() if c not in buyers]
    right = sum((a > b) + (a == b) / 2 for a in again for b in not_again)
    assert right / (len(again) * len(not_again)) >= 0.7


def test_scores_without_history(spark):
    dates = spark.createDataFrame([(20240105, dt.date(2024, 1, 5), 2024, 1, 5, "Jan")], schemas.DIM_DATE)
    sales = spark.createDataFrame([(1, 20240105), (None, 20240105)], "customer_sk long, date_key int")
    assert [tuple(r) for r in offers.score_repeat_purchases(sales, dates, dt.date(2024, 1, 6)).collect()] == [(1, 0.5)]
    assert offers.score_repeat_purchases(sales, dates, dt.date(2024, 1, 4)).count() == 0


def test_offers_shuffle_only_each_customers_best_scores(spark):
    """Made-up sales: one popular product shares an invoice with each of 300 others, which 200 customers have yet to buy."""
    sales = [(f"i{n}", None, p) for n in range(300) for p in (0, n + 1)] + [(f"c{c}", c, 0) for c in range(200)]
    products = spark.createDataFrame([(p, f"{p:04d}") for p in range(301)], "product_sk long, stock_code string")
    got = offers.recommend_products(spark.createDataFrame(sales, "invoice_no string, customer_sk long, product_sk long"), products, k=3)
    assert sorted((r.customer_sk, r.rank, r.stock_code) for r in got.collect()) == [(c, n, f"{n:04d}") for c in range(200) for n in (1, 2, 3)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroup" in plan and "sum(likeness" not in plan
