"""Shops' exported CSV files: encodings, quoting, missing values and date orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.sources import exports
from tillroll.sources.exports import read_exports, run_read_csv_exports
from tillroll.sources.feed import read_feed_csv

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
FILES = "file_name string, day_first boolean, content binary"


def read(spark, *files):
    rows = [(name, day_first, bytearray(content)) for name, day_first, content in files]
    return {(r.file_name, r.record_no): tuple(r)[2:] for r in read_exports(spark.createDataFrame(rows, FILES)).collect()}


def test_fields_as_written(spark):
    # Made-up records, some of them odd on purpose.
    text = (f'{HEADER}\r\n001, A1,"two\nlines, ""quoted""",-2,3/4/2023 9:05,1.00005,NA,"NULL"\r\n\r\n'
            '2,b2,na,,2023-04-03 10:00:01,N/A,17001.0\r\n2,b2, NA ,7,31/02/2023 10:00,2,,n/a')
    got = read(spark, ("a", None, text.encode()), ("b", False, (HEADER + "\n1,x,café,1,3/4/2023 9:05,2,3,FR\n").encode("latin-1")),
               ("c", True, HEADER.encode()), ("d", True, b""))
    assert got == {
        ("a", 1): ("001", " A1", 'two\nlines, "quoted"', -2, dt.datetime(2023, 4, 3, 9, 5), Decimal("1.0001"), None, None),
        ("a", 2): ("2", "b2", "na", None, dt.datetime(2023, 4, 3, 10, 0, 1), None, "17001.0", None),
        ("a", 3): ("2", "b2", " NA ", 7, None, Decimal("2.0000"), None, None),
        ("b", 1): ("1", "x", "café", 1, dt.datetime(2023, 3, 4, 9, 5), Decimal("2.0000"), "3", "FR")}


@pytest.mark.parametrize("record", ["1,a,b,x,,1,2,c", "1,a,b,1,,1;5,2,c", "1,a,b,1,,1,2,c,d"])
def test_broken_records_fail(spark, record):
    with pytest.raises(Exception, match="malformed|fields"):
        read(spark, ("a", True, f"{HEADER}\n{record}\n".encode()))


def test_numbers_run_through_large_files(spark):
    got = read(spark, ("a", True, (HEADER + "\n" + "1,a,b,1,,1,2,c\n" * 12001).encode()))
    assert sorted(n for _, n in got) == list(range(1, 12002))


def test_reads_every_file_of_a_folder(spark, data_dir):
    files = f"{data_dir}/sf0.01"
    assert run_read_csv_exports(spark, files).select("file_name").distinct().count() == spark.read.parquet(f"{files}/feed_files.parquet").count()


def test_feed_files_with_line_breaks_in_quotes(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write(f'{HEADER}\n1,a,"two\nlines",1,1/2/2023 9:00,1,2,c\n2,b,x,1,1/2/2023 9:00,1,2,c\n')
    rows = read_feed_csv(spark, [f"{scratch}/a.csv"], quoted_breaks=True).collect()
    assert sorted((r.line_number, r.Description) for r in rows) == [(1, "two\nlines"), (2, "x")]


def test_files_are_cut_between_records_only():
    """Made-up records with line breaks, quotes and empty lines, cut at every size."""
    fields = ["x", '"a\nb"', '"say ""hi""\n\n"', '""', "é", '",\r\n,"']
    text = "".join([HEADER + "\r\n", *(",".join(fields[i % 6:] + fields[:i % 6]) + ("\r\n\r\n" if i % 4 else "\n\n") for i in range(40))]).rstrip()
    whole = list(exports.csv_records(text.encode(), True))[1:]
    for size in (1, 40, 333, 10**6):
        pieces = list(exports.cut_file(text.encode(), size))
        records = [list(exports.csv_records(piece, True)) for _, piece in pieces]
        assert sum(records, []) == whole and (size > 1 or len(pieces) >= 40) and (size < 10**6 or len(pieces) == 1)
        assert [first for first, _ in pieces] == [1 + sum(map(len, records[:i])) for i in range(len(records))]
    stray = (HEADER + '\n1,5" pipe,x,1,,1,2,c\n2,b,x,1,,1,2,c\n').encode()
    assert len(list(exports.cut_file(stray, 1))) == 1 and not list(exports.cut_file(b"")) and not list(exports.cut_file(HEADER.encode()))


def test_a_large_file_with_line_breaks_in_quotes_is_read_by_several_tasks(spark, scratch):
    """Made-up rows of which some go on over two line breaks, one of them exactly where a split ends or begins."""
    with open(f"{scratch}/a.csv", "wb") as f:
        f.write((HEADER + "\r\n").encode() + b"".join(
            (f'{i},a,"two\nlines, ""{i}""\n",1,1/2/2023 9:00,1,2,c\r\n' if i % 3 else f"{i},b,caf\xe9,1,1/2/2023 9:00,1,,c\n\n").encode("latin-1")
            for i in range(1, 3001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(f"{scratch}/a.csv").rdd.getNumPartitions() > 3
        rows = read_feed_csv(spark, [f"{scratch}/a.csv"], quoted_breaks=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r.line_number, r.InvoiceNo, r.Description, r.CustomerID, r.Country) for r in rows)
    assert got == [(i, str(i), f'two\nlines, "{i}"\n' if i % 3 else "caf\xe9", "2" if i % 3 else None, "c") for i in range(1, 3001)]
