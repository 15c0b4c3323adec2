"""Loading the shops' exported files into a running warehouse."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tillroll.plans import kpis, loads, shop_load
from tillroll.sources.exports import read_exports
from tillroll.sources.tables import TableFolder


def test_revenue_grows_by_the_files_sales_once(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    files = TableFolder(spark, tables).feed_files
    wh = loads.attached_warehouse(spark, tables, "shop-load")
    old_keys = {(r.stock_code, r.product_sk) for r in wh.table("dw.dim_product").collect()}
    given = {r.month_label: r.revenue for r in kpis.monthly_revenue(wh.table("dw.fact_sales"), wh.table("dw.dim_date")).collect()}

    lines, orders = {}, {}
    for r in sorted(read_exports(files).collect(), key=lambda r: (r.file_name, r.record_no)):
        invoice, code = (r.invoice_no or "").strip(" "), (r.stock_code or "").strip(" ")
        if invoice and r.customer_id is not None:
            orders.setdefault(invoice, r.invoice_date)
        if invoice and code and (r.quantity or 0) > 0:
            lines.setdefault((invoice, code), r)
    sales = defaultdict(int)
    for (invoice, code), r in lines.items():
        if orders.get(invoice) and code != "B" and r.unit_price is not None and r.unit_price >= 0:
            sales[f"{orders[invoice]:%Y-%m}"] += r.quantity * r.unit_price

    first = {r.month_label: r for r in shop_load.load_shop_exports(wh, files).collect()}
    assert sales and {m: r.revenue_before for m, r in first.items() if r.revenue_before} == {m: v for m, v in given.items() if v}
    assert {m: r.revenue_after - r.revenue_before for m, r in first.items() if r.revenue_after != r.revenue_before} == {m: v for m, v in sales.items() if v}
    assert old_keys <= {(r.stock_code, r.product_sk) for r in wh.table("dw.dim_product").collect()}
    assert all(r.revenue_before == r.revenue_after == first[r.month_label].revenue_after for r in shop_load.load_shop_exports(wh, files).collect())
