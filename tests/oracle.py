"""Compare a query's rows with the same query in SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def assert_same(df, con, sql: str) -> None:
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    if got != want:
        extra, missing = Counter(got) - Counter(want), Counter(want) - Counter(got)
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in the query {list(extra)[:5]}; "
                             f"only in the SQL {list(missing)[:5]}")
