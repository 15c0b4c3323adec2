"""Repeated keys are counted exactly, whatever range they lie in."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillroll.plans.quality import check_unique_keys


def test_repeats_at_the_edges_of_key_ranges(spark):
    keys = [-32769, -32768, -1, 0, 1, 32767, 32768, 32769, 65536, 65537, 10**12, None]
    rows = keys + [-32768, 0, 0, 32768, 32769, 10**12, None]
    table = spark.createDataFrame([(k,) for k in rows], "sales_sk long").unionByName(spark.range(200_000, 300_000).select(F.col("id").alias("sales_sk")))
    want = sum(n > 1 for k, n in Counter(rows).items() if k is not None)
    assert check_unique_keys({"fact_sales": table}, (("fact_sales", ("sales_sk",)),)).first().n_violations == want
    assert check_unique_keys({"fact_sales": table.where("false")}, (("fact_sales", ("sales_sk",)),)).first().n_violations == 0
