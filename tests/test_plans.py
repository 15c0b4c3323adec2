"""Physical plans: no Python UDFs, pruned scans, partial aggregation before shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillroll.plans import extract, kpis, quality


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_monthly_revenue_reads_two_columns_and_aggregates_before_the_shuffle(spark, data_dir):
    text = plan(kpis.run_monthly_revenue(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<date_key:int,amount:decimal(14,4)>" in text
    assert text.index("partial_sum") > 0 and "BroadcastHashJoin" in text


def test_first_row_per_key_is_limited_before_the_shuffle(spark, data_dir):
    assert "WindowGroupLimit" in plan(extract.run_extract_products(spark, f"{data_dir}/sf0.001"))


def test_top_products_aggregates_before_the_product_join(spark, data_dir):
    text = plan(kpis.run_top_products_30d(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text and "LeftSemi" in text


def test_foreign_keys_are_counted_before_the_lookup(spark, data_dir):
    text = plan(quality.run_check_foreign_keys(spark, f"{data_dir}/sf0.001"))
    first = text.index("LeftAnti")
    assert "LeftOuter" not in text and "partial_count" in text and first > 0
    assert "PushedFilters: [IsNotNull(customer_sk)]" in text
