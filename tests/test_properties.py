"""Properties checked against brute-force Python versions on generated rows.

All rows are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.cleaning import is_adjustment, is_sale
from tillroll.operators.dedup import keep_first
from tillroll.operators.keys import assign_surrogate_keys

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.sampled_from(["f1.csv", "f2.csv"]),
              st.integers(1, 40), st.integers(0, 9)),
    min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_keep_first_matches_a_scan_in_file_order_whatever_the_partitioning(spark, rows, parts):
    unique = {}
    for key, f, line, value in rows:
        unique.setdefault((f, line, key), value)  # one row per position and key
    data = [(k, f, line, v) for (f, line, k), v in unique.items()]
    df = spark.createDataFrame(data, "key string, file_name string, line_number int, value int").repartition(parts)
    got = {r.key: (r.file_name, r.line_number) for r in
           keep_first(df, ["key"], [F.col("file_name"), F.col("line_number")]).collect()}
    want = {}
    for k, f, line, _ in sorted(data, key=lambda r: (r[1], r[2])):
        want.setdefault(k, (f, line))
    assert got == want


@SETTINGS
@given(keys=st.sets(st.text("abcdef", min_size=1, max_size=4), min_size=1, max_size=60),
       start=st.integers(0, 10_000), buckets=st.sampled_from([1, 3, 64]))
def test_surrogate_keys_are_unique_and_above_start(spark, keys, start, buckets):
    df = spark.createDataFrame([(k,) for k in keys], "code string")
    got = [r.sk for r in assign_surrogate_keys(df, ["code"], "sk", F.lit(start), buckets).collect()]
    assert len(got) == len(set(got)) == len(keys) and min(got) > start


prices = st.one_of(st.none(), st.decimals(-50, 50, places=2, allow_nan=False, allow_infinity=False))


@SETTINGS
@given(lines=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), prices), min_size=1, max_size=30))
def test_every_priced_line_lands_in_exactly_one_fact(spark, lines):
    df = spark.createDataFrame([(c, p) for c, p in lines], "stock_code string, unit_price decimal(12,4)")
    routed = df.select(F.coalesce(is_sale(), F.lit(False)).alias("s"),
                       F.coalesce(is_adjustment(), F.lit(False)).alias("a")).collect()
    for (code, price), r in zip(lines, routed):
        assert r.s == (price is not None and price >= 0 and code != "B")
        assert r.a == ((price is not None and price < 0) or code == "B")
        assert not (r.s and r.a)


batches = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["1", "2"]), st.sampled_from(["A", "B"]),
              st.sampled_from(["0", "1", "2", "5", "6.0", None])),
    min_size=1, max_size=25)


def _apply_in_order(rows):
    """Brute force: apply each batch in batch_id order, rejecting a batch with any bad value or conflict."""
    staged = {}
    for b in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == b]
        if any(q is not None and not q.lstrip("+-").isdigit() for _, _, _, q in mine):
            continue
        positive = {}
        conflict = False
        for _, inv, code, q in mine:
            if q is not None and int(q) > 0:
                if positive.get((inv, code), int(q)) != int(q):
                    conflict = True
                positive[(inv, code)] = int(q)
        if conflict:
            continue
        for _, inv, code, _ in mine:
            staged.pop((inv, code), None)
        staged.update(positive)
    return staged


@SETTINGS
@given(amounts=st.lists(st.tuples(st.sampled_from([20240105, 20240210, 20240211, 20240399]),
                                  st.decimals(-100, 100, places=4, allow_nan=False, allow_infinity=False)),
                        min_size=1, max_size=30))
def test_monthly_revenue_sums_to_the_dated_fact_total(spark, amounts):
    from tillroll.plans.kpis import monthly_revenue

    days = [(20240105, dt.date(2024, 1, 5)), (20240210, dt.date(2024, 2, 10)), (20240211, dt.date(2024, 2, 11))]
    dim = spark.createDataFrame([(k, d, d.year, d.month, d.day, d.strftime("%b")) for k, d in days], schemas.DIM_DATE)
    facts = spark.createDataFrame([(i, "1", i, 1, 1, k, 1, a, a, 1, T0) for i, (k, a) in enumerate(amounts)],
                                  schemas.FACT_SALES)
    total = sum(r.revenue for r in monthly_revenue(facts, dim).collect())
    assert total == sum((a for k, a in amounts if k != 20240399), Decimal(0))
