"""Feed CSV reading, resent-file detection and the warehouse commit log.

The feed rows are made up for the tests.
"""

from __future__ import annotations

import os

from tillroll import schemas
from tillroll.plans.extract import resent_feed_files
from tillroll.sources.feed import read_feed_csv
from tillroll.sources.warehouse import Warehouse

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def test_latin1_file_is_reread_and_quotes_survive(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "wb") as f:
        f.write(HEADER.encode() + '1,A,"7"" x, y",1,1/2/2011 8:00,1.0,11, France \n'.encode()
                + "2,B,CAF\xc9,1,1/2/2011 8:00,1.0,11,France\n".encode("latin-1"))
    with open(f"{scratch}/in/b.csv", "wb") as f:
        f.write(HEADER.encode() + "3,C,CAFÉ,1,1/2/2011 8:00,1.0,11,France\n".encode())
    rows = {(os.path.basename(r.file_name), r.line_number): r
            for r in read_feed_csv(spark, [f"{scratch}/in/a.csv", f"{scratch}/in/b.csv"]).collect()}
    assert rows[("a.csv", 1)].Description == '7" x, y'
    assert rows[("a.csv", 1)].Country == " France "
    assert rows[("a.csv", 2)].Description == "CAFÉ"
    assert rows[("b.csv", 1)].Description == "CAFÉ"


def test_line_numbers_follow_the_file_across_splits(spark, scratch):
    os.makedirs(f"{scratch}/big")
    lines = [f"{i},A,d{i},1,1/2/2011 8:00,1.0,11,France\n" for i in range(1, 20001)]
    with open(f"{scratch}/big/f.csv", "w") as f:
        f.write(HEADER + "".join(lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_feed_csv(spark, [f"{scratch}/big/f.csv"])
        assert df.rdd.getNumPartitions() >= 1
        got = {r.line_number: r.InvoiceNo for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 20000 and all(got[i] == str(i) for i in range(1, 20001))


def test_resent_files_need_identical_lines(spark):
    base = [("1", "A", None, "1", "d", "1.0", "11", "UK"), ("2", "B", "x", "2", "d", None, None, "UK")]
    rows = ([("a.csv", i + 1, *r) for i, r in enumerate(base)]
            + [("a_resend.csv", i + 1, *r) for i, r in enumerate(base)]
            + [("a_resend.csv", 2, *base[1])]
            + [("c.csv", i + 1, *r) for i, r in enumerate(base[:1] + [base[1][:5] + ("1.0",) + base[1][6:]])]
            + [("d.csv", i + 1, *r) for i, r in enumerate(reversed(base))])
    df = spark.createDataFrame(rows, schemas.FEED_LINES)
    assert [tuple(r) for r in resent_feed_files(df).collect()] == [("a_resend.csv", "a.csv")]


def test_every_pair_of_several_copies_is_listed(spark):
    rows = [(f, i, str(i), None, None, None, None, None, None, None) for f in "abcdx" for i in range(1, 4 + (f == "x"))]
    pairs = resent_feed_files(spark.createDataFrame(rows, schemas.FEED_LINES)).collect()
    assert sorted(map(tuple, pairs)) == [("b", "a"), ("c", "a"), ("c", "b"), ("d", "a"), ("d", "b"), ("d", "c")]


def test_commit_log_reopens_the_latest_state(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    df = spark.createDataFrame([("1", None, None, 5, None)], schemas.RAW_ORDERS)
    wh.commit({"raw.orders": wh.write_landing("raw.orders", df)})
    wh.commit({"raw.orders": wh.write_landing("raw.orders", df.withColumn("batch_id", df.batch_id + 1))})
    again = Warehouse(spark, f"{scratch}/wh")
    assert sorted(again.parts("raw.orders")) == [5, 6]
    assert again.batches("raw.orders", [6]).count() == 1
    assert again.table("raw.orders").count() == 2


def test_a_half_written_commit_record_is_ignored(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    df = spark.createDataFrame([("1", None, None, 5, None)], schemas.RAW_ORDERS)
    wh.commit({"raw.orders": wh.write_landing("raw.orders", df)})
    os.makedirs(f"{scratch}/wh/_log/version=2")  # as left by a writer that died mid-commit
    again = Warehouse(spark, f"{scratch}/wh")
    assert again.table("raw.orders").count() == 1
    assert again.commit({"raw.orders": again.write_landing("raw.orders", df)}) == 3
    assert Warehouse(spark, f"{scratch}/wh").table("raw.orders").count() == 2


def test_numbering_lines_does_not_shuffle_them(spark, scratch):
    """Lines that come twice, an empty line and a line without values keep their place in the file."""
    os.makedirs(f"{scratch}/odd")
    line = "1,A,a,1,1/2/2011 8:00,1.0,11,France\n"
    with open(f"{scratch}/odd/f.csv", "w") as f:
        f.write(HEADER + line + line + "\n" + ",,,,,,,\n" + line.replace("1,A", "2,B"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = read_feed_csv(spark, [f"{scratch}/odd/f.csv"])
        plan = feed._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r.line_number, r.InvoiceNo) for r in feed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows == [(1, "1"), (2, "1"), (3, None), (4, "2")]
