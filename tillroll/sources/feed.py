"""The flat invoice-line feed: read it from CSV files or from a landed feed table.

A feed row is identified by its file and 1-based line number, which together
give the file order that "first row wins" rules depend on. DataFrames have no
row order of their own, so the order is carried as explicit columns from the
scan onwards.

CSV files are read as UTF-8; a file that is not valid UTF-8 is read again as a
whole in Latin-1. Files are classified in parallel (one aggregate over the
raw lines), so no file is ever pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.cleaning import (PRICE_TYPE, parse_feed_date, strict_price, strict_quantity,
                                         try_price, try_quantity)

def rename_feed(feed_lines: DataFrame) -> DataFrame:
    """CSV headers to snake_case, every value still text."""
    return feed_lines.withColumnsRenamed(schemas.FEED_RENAMES)


def type_feed(feed: DataFrame, strict: bool = True, day_first: bool = True, missing: Sequence[str] = ()) -> DataFrame:
    """Type quantity (int), unit_price (decimal(12,4), half-up) and invoice_date.

    Dates with slashes are read day-first, or month-first with ``day_first=False``.
    Fields that are one of the ``missing`` words, such as NA, are NULL.

    A malformed quantity or price fails the job (``strict=False``: becomes
    NULL); a date that does not parse is NULL. Text columns are kept exactly as
    exported (no trimming, case kept).
    """
    qty = strict_quantity if strict else try_quantity
    price = strict_price if strict else try_price
    if missing:
        feed = feed.withColumns({c: F.when(~F.col(c).isin(*missing), F.col(c)) for c in schemas.FEED_RENAMES.values()})
    return feed.select(
        "file_name", "line_number", "invoice_no", "stock_code", "description",
        qty("quantity").alias("quantity"),
        parse_feed_date("invoice_date", day_first).alias("invoice_date"),
        price("unit_price").cast(PRICE_TYPE).alias("unit_price"),
        "customer_id", "country",
    )


def read_feed(feed_lines: DataFrame, strict: bool = True, day_first: bool = True, missing: Sequence[str] = ()) -> DataFrame:
    """The typed feed: one row per landed feed row, repeats included, in renamed columns."""
    return type_feed(rename_feed(feed_lines), strict, day_first, missing)


def utf8_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file_path, is_utf8) per CSV file: whether every line of it is valid UTF-8.

    The text source keeps each line's bytes as they are, so validity is checked
    on the raw bytes, in parallel, with one row per file reaching the driver.
    """
    lines = spark.read.text(list(paths))
    return (lines.select(F.col("_metadata.file_path").alias("file_path"),
                         F.is_valid_utf8(F.col("value")).alias("ok"))
                 .groupBy("file_path").agg(F.bool_and("ok").alias("is_utf8")))


def _read_csv(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame | None:
    if not paths:
        return None
    df = (spark.read.schema(schemas.FEED_CSV).options(header=True, encoding=encoding, escape='"', mode="FAILFAST").csv(paths))
    return df.select("*", F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id"))


def _with_total_before(lines: DataFrame, amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier lines of a line's file.

    Lines are summed inside each file split, and the splits' sums in a small table of splits.
    """
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    split = ["file_name", "_block"]
    sums = lines.groupBy(*split).agg(F.sum(amount).alias("_sum"))
    before = sums.select(*split, F.coalesce(F.sum("_sum").over(earlier(Window.partitionBy("file_name").orderBy("_block"))), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum(amount).over(earlier(Window.partitionBy(*split).orderBy("_id"))), F.lit(0))
    return lines.withColumn(name, inside).join(before, split).withColumn(name, F.col(name) + F.col("_before")).drop("_before")


def _quoted_records(spark: SparkSession, paths: Sequence[str], latin: list[str]) -> DataFrame:
    """``(file_name, line_number, record)`` for files whose quoted fields hold line breaks, read by as many tasks as they have splits.

    A line begins a record exactly when an even number of quotes stands before it in its
    file. Only the lines of records that go on over a line break are brought together.
    """
    raw = spark.read.option("lineSep", "\n").text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))
    text = F.when(F.col("file_name").isin(latin), F.decode(F.col("value").cast("binary"), "ISO-8859-1")).otherwise(F.col("value"))
    lines = raw.withColumn("value", text).withColumn("_quotes", F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit(""))))
    lines = _with_total_before(lines, F.col("_quotes"), "_open").withColumn("_open", F.col("_open") % 2 == 1)
    begins = ~F.col("_open") & ~F.col("value").isin("", "\r")
    lines = _with_total_before(lines.withColumn("_begins", begins.cast("long")), F.col("_begins"), "_earlier")
    # The header is record 0; a line inside quotes belongs to the record before it.
    lines = lines.withColumn("line_number", F.col("_earlier") + F.col("_begins") - 1).where(F.col("_begins").cast("boolean") | F.col("_open"))
    whole = ~F.col("_open") & (F.col("_quotes") % 2 == 0)
    joined = (lines.where(~whole).groupBy("file_name", "line_number")
              .agg(F.array_sort(F.collect_list(F.struct("_block", "_id", "value"))).alias("_lines"))
              .select("file_name", "line_number", F.array_join("_lines.value", "\n").alias("record")))
    return (lines.where(whole).select("file_name", "line_number", F.col("value").alias("record")).unionByName(joined)
            .where("line_number > 0").withColumn("record", F.regexp_replace("record", "\r$", "")))


def number_file_lines(rows: DataFrame) -> DataFrame:
    """1-based line numbers within each file, without sending a whole file to one task.

    Rows of one file split (file_name, _block) are read by one task in order,
    so their ``_id`` values are consecutive. Each split's first id and row count
    form a small table (one row per split); a running count over the splits of
    a file gives each split's offset, and a row's line number is its offset plus
    its position inside the split. The table is as short as the list of splits that
    a scan is planned from, so it is broadcast and the rows stay where they were read.
    """
    splits = rows.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"),
                                                     F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (rows.join(F.broadcast(offsets), ["file_name", "_block"])
                .withColumn("line_number", (F.col("_offset") + F.col("_id") - F.col("_first") + 1)
                            .cast("long")))


def csv_batch_as_feed(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rows read from feed CSV files as UTF-8 (with ``file_name`` and ``_block`` from the scan) as
    ``feed_lines``; files that are not valid UTF-8 are read again whole as Latin-1.

    Undecodable bytes show up as U+FFFD after UTF-8 decoding; only the files that
    contain it are checked byte by byte, so valid files are read once.
    """
    fields = list(schemas.FEED_HEADERS)
    suspects = [r.file_name for r in rows.where(F.exists(F.array(*fields), lambda v: v.contains("\ufffd")))
                .select("file_name").distinct().collect()]
    invalid = [r.file_path for r in utf8_files(spark, suspects).collect() if not r.is_utf8] if suspects else []
    good = rows.where(~F.col("file_name").isin(invalid)) if invalid else rows
    feed = number_file_lines(good.withColumn("_id", F.monotonically_increasing_id()))
    feed = feed.select("file_name", "line_number", *fields)
    if invalid:
        feed = feed.unionByName(read_feed_csv(spark, invalid))
    return feed


def csv_scan_columns(df: DataFrame) -> DataFrame:
    """Add the file and split columns that line numbering needs to a CSV scan."""
    return df.select("*", F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"))


def read_feed_csv(spark: SparkSession, paths: Sequence[str], quoted_breaks: bool = False) -> DataFrame:
    """Feed CSV files (with header) as ``feed_lines``: file_name, line_number and the eight fields.

    UTF-8 by default; a file that is not valid UTF-8 is reread whole as Latin-1.
    With ``quoted_breaks`` quoted fields may hold line breaks. Either way a large file is
    read by several tasks.
    """
    kinds = utf8_files(spark, paths).collect()
    utf8 = [r.file_path for r in kinds if r.is_utf8]
    latin = [r.file_path for r in kinds if not r.is_utf8]
    if not kinds:
        return spark.createDataFrame([], schemas.FEED_LINES)
    if quoted_breaks:
        fields = F.from_csv("record", schemas.FEED_CSV.simpleString()[7:-1].replace(":", " "), {"escape": '"', "mode": "FAILFAST"})
        return _quoted_records(spark, paths, latin).select("file_name", "line_number", fields.alias("f")).select(
            "file_name", "line_number", *[F.col(f"f.{c}") for c in schemas.FEED_HEADERS])
    df = reduce(DataFrame.unionByName, filter(None, (_read_csv(spark, utf8, "UTF-8"), _read_csv(spark, latin, "ISO-8859-1"))))
    return number_file_lines(df).select("file_name", "line_number", *schemas.FEED_HEADERS)
