"""CSV files as the shops export them, held whole in a table with one row per file.

Shops differ in encoding, in words for missing values and in the order of day
and month. Quoted fields hold line breaks, so a file can be cut only at line ends
with an even number of quotes before them. The task that holds a file counts its quotes
and cuts it there; the pieces are then spread over all tasks and parsed.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.cleaning import parse_feed_date, strict_price, strict_quantity
from tillroll.session import configure
from tillroll.sources.tables import TableFolder

#: Field contents that mean "no value", besides an empty field.
MISSING_WORDS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                 "NULL", "NaN", "None", "n/a", "nan", "null")

_RECORDS_AT_ONCE = 5000

#: Bytes of a file that are parsed at once.
PIECE_BYTES = 4_000_000


def cut_file(content: bytes, piece_bytes: int | None = None) -> Iterator[tuple[int, bytes]]:
    """The records of a file in pieces, without its header; each piece with the number of its first record, from 1."""
    data = np.frombuffer(content, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    ends = np.flatnonzero(data == ord("\n"))
    ends = ends[np.searchsorted(quotes, ends) % 2 == 0] + 1
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    begins = np.append(0, ends[:-1])
    # Lines with nothing but a line end are no records.
    held = ends - begins - (data[np.maximum(ends - 1, 0)] == ord("\n")) if len(data) else np.zeros(1, np.int64)
    records = (held > 1) | (held == 1) & (data[np.minimum(begins, max(len(data) - 1, 0))] != ord("\r")) if len(data) else held > 0
    before = np.append(0, np.cumsum(records))
    at = int(np.searchsorted(before, 1))
    # A quote inside an unquoted field would be no opening one, and then only the whole file can be parsed.
    opening = quotes[::2]
    safe = np.isin(data[np.maximum(opening - 1, 0)], np.frombuffer(b',\n"', np.uint8)) | (opening == 0)
    while at < len(ends):
        last = int(np.searchsorted(ends, begins[at] + (piece_bytes or PIECE_BYTES))) + 1 if safe.all() else len(ends)
        last = min(last, len(ends))
        yield int(before[at]), content[begins[at]:ends[last - 1]]
        at = last


def csv_records(content: bytes, utf8: bool) -> Iterator[list[str]]:
    """Records without empty lines; too many fields in one are an error."""
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8" if utf8 else "iso-8859-1", newline="\n")
    width = len(schemas.FEED_HEADERS)
    for record in filter(None, csv.reader(lines)):
        if len(record) > width:
            raise ValueError(f"a record has {len(record)} fields instead of {width}: {record[:3]}")
        yield record + [""] * (width - len(record))


def read_exports(files: DataFrame, missing: tuple[str, ...] = MISSING_WORDS) -> DataFrame:
    """Every record of every file, typed, numbered from 1 within its file.

    ``files`` has ``file_name``, ``content`` and ``day_first`` (NULL: true). A file that is not
    valid UTF-8 is ISO-8859-1. Malformed numbers fail the job; other dates than the feed's are NULL.
    """
    fields = list(schemas.FEED_HEADERS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for first, piece in cut_file(batch.column("content")[i].as_py() or b""):
                    yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(i, 1) for c in ("file_name", "day_first", "utf8")],
                                                      pa.array([first], pa.int64()), pa.array([piece], pa.binary())],
                                                     ["file_name", "day_first", "utf8", "first", "content"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, day_first, utf8, done, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records = csv_records(content, utf8)
                while some := list(islice(records, _RECORDS_AT_ONCE)):
                    columns = [pa.array(c, pa.string()) for c in zip(*some)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(some), pa.string()), pa.array([day_first] * len(some), pa.bool_()),
                         pa.array(range(done, done + len(some)), pa.int64()), *columns], ["file_name", "day_first", "record_no", *fields])
                    done += len(some)

    held = files.select("file_name", F.coalesce("day_first", F.lit(True)).alias("day_first"),
                        F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(True)).alias("utf8"), "content")
    spread = held.mapInArrow(cut, "file_name string, day_first boolean, utf8 boolean, first long, content binary").hint("rebalance")
    text = spread.mapInArrow(parse, "file_name string, day_first boolean, record_no bigint, " + ", ".join(f"{f} string" for f in fields))
    value = {f: F.when(~F.col(f).isin("", *missing), F.col(f)) for f in fields}
    return (text.withColumns(value).withColumnsRenamed(schemas.FEED_RENAMES)
                .select("file_name", "record_no", "invoice_no", "stock_code", "description", strict_quantity("quantity").alias("quantity"),
                        parse_feed_date("invoice_date", F.col("day_first")).alias("invoice_date"),
                        strict_price("unit_price").alias("unit_price"), "customer_id", "country"))


def run_read_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the shops' exported files."""
    configure(spark)
    return read_exports(TableFolder(spark, tables_dir).feed_files)
