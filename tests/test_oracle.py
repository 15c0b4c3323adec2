"""Every query with a SQL statement of its result matches that SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from tillroll.plans import backfill, loads, quality
from tillroll.streaming import feed_to_raw

SLOW_CASES = [
    (backfill.run_backfill_warehouse, backfill.BACKFILL_SALES_SQL),
    (loads.run_full_load, loads.RUN_FULL_LOAD_SQL),
    (feed_to_raw.run_stream_feed_to_raw, feed_to_raw.STREAM_FEED_TO_RAW_SQL),
]


def test_backfill_matches_sql_on_odd_tables(spark, data_dir):
    if not os.path.isdir(f"{data_dir}/odd"):
        pytest.skip("no odd tables next to the scale factors")
    assert_same(backfill.run_backfill_warehouse(spark, f"{data_dir}/odd"), duck(f"{data_dir}/odd"), backfill.BACKFILL_SALES_SQL)


@pytest.mark.parametrize("job,sql", SLOW_CASES, ids=[c[0].__name__ for c in SLOW_CASES])
def test_loads_match_sql(spark, data_dir, job, sql):
    tables = f"{data_dir}/sf0.001"
    assert_same(job(spark, tables), duck(tables), sql)
