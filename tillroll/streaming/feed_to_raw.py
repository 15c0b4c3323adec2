"""Land feed files into RAW as they arrive: each file is its own batch, landed exactly once.

The feed is read as a file stream. Each micro-batch may carry rows of many
feed files; every file_name not landed before gets the next batch id (one that
grew since keeps its own and is landed anew), its four extracts (taken within the file, in line order, on untrimmed keys) are
appended to RAW, and a registry row (file, batch, entity counts) is written.
The RAW landings and the registry are made current by one commit, so a stop
at any point either landed a file completely and registered it, or did
neither; a restarted stream replays the micro-batch, skips registered files
and lands the rest.

Rows of one feed file can arrive in several Parquet files. A table tells which
hold rows of which feed file, so a micro-batch reads again only those it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.extract import extract_all
from tillroll.plans.loads import RAW, as_raw_text, batch_stamp, create_layers, in_parallel, utc_now
from tillroll.session import configure, new_run_dir, utc_literal
from tillroll.sources.feed import csv_batch_as_feed, csv_scan_columns, read_feed
from tillroll.sources.files import stream_source
from tillroll.sources.warehouse import Warehouse

REGISTRY, SOURCES = "raw.feed_files", "raw.feed_sources"
COUNT_COLUMNS = {"customers": "n_customers", "products": "n_products", "orders": "n_orders",
                 "order_items": "n_order_items"}


def sources_of(wh: Warehouse, arrived: DataFrame) -> DataFrame:
    """``(file_name, source)`` for the feed files of a micro-batch ``(file_name, source)``: all that hold rows of them so far."""
    new = wh.spark.createDataFrame(arrived.select("file_name", "source").distinct().collect(), "file_name string, source string")
    known = wh.table(SOURCES).select("file_name", "source").join(new, "file_name", "left_semi")
    return known.unionByName(new).distinct()


def land_files(wh: Warehouse, feed_lines: DataFrame, ingestion_time: dt.datetime, every_line: DataFrame | None = None,
               sources: DataFrame | None = None) -> int:
    """Land the feed files that ``feed_lines`` has rows of; returns how many.

    A file's rows may arrive in several pieces. ``every_line`` holds all rows that
    have arrived so far (default: ``feed_lines`` is complete): a file that has grown
    since it was landed is extracted again as a whole and replaces its batch under
    the same id, and one that has not is left alone. ``sources`` tells the arrived
    files that hold them, and is kept for later pieces.
    """
    spark = wh.spark
    touched = (feed_lines if sources is None else sources).select("file_name").distinct()
    lines = feed_lines if every_line is None else every_line
    whole = lines if every_line is None else lines.join(touched, "file_name", "left_semi")
    known = wh.table(REGISTRY).select("file_name", "batch_id", F.col("n_rows").alias("landed"))
    grown = (whole.groupBy("file_name").agg(F.count("*").alias("n_rows")).join(known, "file_name", "left")
             .where(~F.col("n_rows").eqNullSafe(F.col("landed"))).orderBy("file_name").collect())
    if not grown:
        return 0
    last = wh.table(REGISTRY).agg(F.max("batch_id")).first()[0] or 0
    base = max(last, batch_stamp(ingestion_time) * 1000)
    new_ids = {r.file_name: r.batch_id or base + i + 1 for i, r in enumerate(grown)}
    ids = spark.createDataFrame([(r.file_name, new_ids[r.file_name], r.n_rows) for r in grown],
                                "file_name string, batch_id long, n_rows long")
    feed = read_feed(lines, strict=False).join(F.broadcast(ids.select("file_name", "batch_id")), "file_name")
    # Rows are brought together by batch before they are written, or every task would write a file for every batch.
    extracts = {e: df.hint("rebalance", "batch_id") for e, df in extract_all(feed, per=("batch_id",)).items()}
    stamp = utc_literal(ingestion_time)
    changes = in_parallel({
        RAW[entity]: (lambda entity=entity, df=df: wh.write_landing(
            RAW[entity], as_raw_text(entity, df, keep=("batch_id",)).withColumn("ingestion_time", stamp),
            replaced=new_ids.values()))
        for entity, df in extracts.items()})
    counts = ids
    for entity, entry in changes.items():
        landed = wh.table(entity, new_ids.values(), entry).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias(COUNT_COLUMNS[entity.split(".")[1]]))
        counts = counts.join(landed, "batch_id", "left")
    counts = counts.fillna(0, subset=list(COUNT_COLUMNS.values()))
    registry = wh.table(REGISTRY).join(ids, "file_name", "left_anti").unionByName(counts.select(*schemas.FEED_FILES.fieldNames()))
    changes[REGISTRY] = wh.write_state(REGISTRY, registry)
    if sources is not None:
        held = sources.join(ids.select("file_name", "batch_id"), "file_name")
        changes[SOURCES] = wh.write_state(SOURCES, wh.table(SOURCES).join(ids, "file_name", "left_anti").unionByName(held, allowMissingColumns=True))
    wh.commit(changes)
    return len(grown)


def start_landing(spark: SparkSession, source: str, root: str, checkpoint: str, glob: str = "*.parquet",
                  files_per_trigger: int = 1000, available_now: bool = True, fmt: str = "parquet"):
    """Start the landing stream over feed files under ``source``; returns the StreamingQuery.

    ``fmt="parquet"`` reads landed feed tables (file_name, line_number and the
    eight fields); ``fmt="csv"`` reads the exported CSV files themselves (with
    header, UTF-8, Latin-1 for files that are not valid UTF-8), each file being
    one feed file.
    """
    configure(spark)
    # Every batch has a folder of its own. Spark would list each in a task of its own, which costs more than the listing.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    wh = Warehouse(spark, root)
    create_layers(wh)
    if not wh.has(REGISTRY):
        wh.commit({REGISTRY: {}, SOURCES: {}})
    reader = (spark.readStream.option("pathGlobFilter", glob).option("maxFilesPerTrigger", files_per_trigger))
    if fmt == "csv":
        stream = csv_scan_columns(reader.schema(schemas.FEED_CSV)
                                  .options(header=True, escape='"', encoding="UTF-8").csv(source))
    else:
        stream = reader.schema(schemas.FEED_LINES).parquet(source).select("file_name", F.col("_metadata.file_path").alias("source"))

    def process(batch: DataFrame, epoch_id: int) -> None:
        if fmt == "csv":
            land_files(Warehouse(spark, root), csv_batch_as_feed(spark, batch), utc_now())
        else:
            wh = Warehouse(spark, root)
            sources = spark.createDataFrame(sources_of(wh, batch).collect(), "file_name string, source string")
            needed = sorted({r.source for r in sources.select("source").distinct().collect()})
            if needed:
                land_files(wh, batch, utc_now(), spark.read.schema(schemas.FEED_LINES).parquet(*needed), sources)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landed feed file: its four entity counts."""
    return Warehouse(spark, root).table(REGISTRY).select(
        "file_name", "n_customers", "n_products", "n_orders", "n_order_items")


def run_stream_feed_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's feed table into a new warehouse, one batch per feed file; per-file counts."""
    run = new_run_dir(spark, "feed-stream")
    source, glob = stream_source(spark, f"{tables_dir.rstrip('/')}/feed_lines.parquet")
    query = start_landing(spark, source, f"{run}/warehouse", f"{run}/checkpoint", glob=glob)
    query.awaitTermination()
    return landed_files(spark, f"{run}/warehouse")


# --- the same result in SQL, over tables registered under their names ------------------------

STREAM_FEED_TO_RAW_SQL = """
WITH files AS (SELECT DISTINCT file_name FROM feed_lines),
c AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT file_name, CustomerID, Country FROM feed_lines
                                             WHERE CustomerID IS NOT NULL) GROUP BY 1),
p AS (SELECT file_name, count(DISTINCT StockCode) AS n FROM feed_lines GROUP BY 1),
o AS (SELECT file_name, count(DISTINCT InvoiceNo) AS n FROM feed_lines WHERE CustomerID IS NOT NULL GROUP BY 1),
l AS (SELECT file_name, count(*) AS n FROM (
        SELECT DISTINCT file_name, InvoiceNo, StockCode FROM feed_lines
        WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL
          AND regexp_full_match(trim(Quantity), '[+-]?[0-9]+') AND try_cast(trim(Quantity) AS INTEGER) > 0)
      GROUP BY 1)
SELECT f.file_name, coalesce(c.n, 0) AS n_customers, coalesce(p.n, 0) AS n_products,
       coalesce(o.n, 0) AS n_orders, coalesce(l.n, 0) AS n_order_items
FROM files f LEFT JOIN c USING (file_name) LEFT JOIN p USING (file_name) LEFT JOIN o USING (file_name)
LEFT JOIN l USING (file_name)
"""
