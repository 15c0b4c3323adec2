"""Keep monthly sales revenue current while fact rows are appended.

Fact files are read as a stream and joined to the date dimension (a
stream-static join against a table of one row per day). The running
aggregate keeps one state row per month, whatever the fact volume, and each
trigger writes the complete, current table of months to a fresh folder; the
newest complete folder is the current report. Progress and state live in
the checkpoint folder, so a restarted query counts every row exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.cleaning import month_label
from tillroll.session import configure, new_run_dir
from tillroll.sources.files import exists, stream_source, subfolders
from tillroll.sources.tables import TableFolder


def revenue_by_month(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Running revenue per month of a (streaming) fact DataFrame; dated rows only."""
    return (facts.select("date_key", "amount")
                 .join(dim_date.select("date_key", "year", "month", "full_date"), "date_key")
                 .groupBy("year", "month", month_label("full_date").alias("month_label"))
                 .agg(F.sum("amount").cast("decimal(24,4)").alias("revenue")))


def start_revenue(spark: SparkSession, source: str, dim_date: DataFrame, out: str, checkpoint: str,
                  glob: str = "*.parquet", files_per_trigger: int | None = None, available_now: bool = True):
    """Start the running monthly revenue over Parquet fact files under ``source``.

    A trigger takes all files that wait, unless ``files_per_trigger`` says fewer: its fixed cost (state, log
    and report) is far above that of a file's rows, and tasks share the files however many they are.
    """
    configure(spark)
    stream = spark.readStream.schema(schemas.FACT_SALES).option("pathGlobFilter", glob)
    facts = (stream.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else stream).parquet(source)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/e{epoch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = (revenue_by_month(facts, dim_date).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_revenue(spark: SparkSession, out: str) -> DataFrame:
    """The newest completely written report, in month order."""
    done = [f for f in subfolders(spark, out) if exists(spark, f"{out}/{f}/_SUCCESS")]
    schema = "year int, month int, month_label string, revenue decimal(24,4)"
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/{max(done)}").orderBy("year", "month")


def run_stream_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's sales fact through the running aggregate; the final monthly revenue."""
    run = new_run_dir(spark, "revenue-stream")
    tables = TableFolder(spark, tables_dir)
    source, glob = stream_source(spark, tables.path("fact_sales"))
    query = start_revenue(spark, source, tables.dim_date, f"{run}/reports", f"{run}/checkpoint", glob=glob)
    query.awaitTermination()
    return current_revenue(spark, f"{run}/reports")
