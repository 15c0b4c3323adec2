"""Apply RAW batches to staging continuously as they land, restarting after the last applied batch.

The four RAW tables are read as file streams; a micro-batch only tells which
batch ids arrived. Their rows are then read from the RAW tables with a
batch filter (partition pruning on a batch-partitioned layout), validated
per batch, and applied to all four staging tables together with a registry
of applied batches, in one commit. Batches of one micro-batch are applied in
batch_id order in a single declarative step (per key, the latest accepted
batch wins), and only the months holding a changed key are rewritten. A batch older than one already applied (a late landing) makes
the step rebuild staging from the applied history plus the new batches, so
the result never depends on arrival order. Replaying a micro-batch after a
restart finds its batches registered and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import staging
from tillroll.plans.loads import STG, create_layers, in_parallel, replace_keys
from tillroll.session import configure, new_run_dir
from tillroll.sources.files import stream_source
from tillroll.sources.tables import TableFolder
from tillroll.sources.warehouse import Warehouse, month_of_batch

REGISTRY = "stg.applied_batches"


def batch_changes(raw_new: dict[str, DataFrame], accepted: DataFrame) -> dict[str, tuple]:
    """What applying the given accepted batches in batch_id order does to each staging table:
    (keys to delete, key columns, rows to insert)."""
    new = staging.replay_history(raw_new, accepted)
    mentioned = (staging.clean_order_items(raw_new["order_items"], strict=False)
                 .join(accepted, "batch_id", "left_semi").select(*staging.LINE_KEY).distinct())
    keys = {"customers": ["customer_id"], "products": ["stock_code"], "orders": staging.ORDER_KEY}
    out = {e: (new[e].select(*k), k, new[e]) for e, k in keys.items()}
    out["order_items"] = (mentioned, staging.LINE_KEY, new["order_items"])
    return out


def apply_arrived(wh: Warehouse, raw: dict[str, DataFrame], arrived: DataFrame) -> int:
    """Apply the batches that rows arrived for; returns how many.

    A batch that was applied before, or is older than one that was, makes the known
    history be applied again in order, so rows may land in any order and more than once.
    """
    spark = wh.spark
    applied = wh.table(REGISTRY)
    ids = sorted(r.batch_id for r in arrived.select("batch_id").distinct().collect())
    if not ids:
        return 0
    done = [r.batch_id for r in applied.select("batch_id").collect()]
    late = bool(done) and min(ids) <= max(done)
    scope = {e: df.where(F.col("batch_id").isin(sorted({*done, *ids}) if late else ids)) for e, df in raw.items()}
    ok = {r.batch_id for r in staging.accepted_batches(scope).collect()}
    accepted = staging.resolved(spark, sorted(ok))
    if late:
        states = staging.replay_history(scope, accepted)
        tasks = {STG[e]: (lambda e=e, df=df: wh.write_state(STG[e], df)) for e, df in states.items()}
    else:
        tasks = {STG[e]: (lambda e=e, c=c: replace_keys(wh, STG[e], *c, month_of_batch(max(ids))))
                 for e, c in batch_changes(scope, accepted).items()}
    verdicts = spark.createDataFrame([(i, i in ok) for i in ids], "batch_id bigint, accepted boolean")
    tasks[REGISTRY] = lambda: wh.write_state(REGISTRY, applied.where(~F.col("batch_id").isin(ids)).unionByName(verdicts))
    wh.commit(in_parallel(tasks))
    return len(ids)


def start_staging(spark: SparkSession, raw_source: str, root: str, checkpoint: str,
                  sources: dict[str, tuple[str, str]] | None = None, available_now: bool = True):
    """Start the staging stream over RAW Parquet files under ``raw_source``; returns the StreamingQuery.

    ``sources`` gives each RAW table's folder and file-name filter (default
    ``raw_<entity>*.parquet`` under ``raw_source``). The files are listed anew for
    every micro-batch, so a running stream sees what landed since it started.
    """
    configure(spark)
    wh = Warehouse(spark, root)
    create_layers(wh)
    if not wh.has(REGISTRY):
        wh.commit({REGISTRY: {}})
    sources = sources or {e: (raw_source, f"raw_{e}*.parquet") for e in schemas.ENTITIES}
    streams = [spark.readStream.schema(schemas.LAYERS["raw"][e]).option("pathGlobFilter", g)
               .parquet(folder).select("batch_id") for e, (folder, g) in sources.items()]
    arrivals = streams[0]
    for s in streams[1:]:
        arrivals = arrivals.unionByName(s)

    def process(batch: DataFrame, epoch_id: int) -> None:
        raw_tables = {e: spark.read.schema(schemas.LAYERS["raw"][e]).option("pathGlobFilter", g).parquet(folder)
                      for e, (folder, g) in sources.items()}
        apply_arrived(Warehouse(spark, root), raw_tables, batch)

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staged_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).table(STG["orders"])


def run_stream_raw_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's RAW tables into staging of a new warehouse; the resulting staged orders."""
    run = new_run_dir(spark, "staging-stream")
    sources = {e: stream_source(spark, TableFolder(spark, tables_dir).path(f"raw_{e}")) for e in schemas.ENTITIES}
    query = start_staging(spark, tables_dir, f"{run}/warehouse", f"{run}/checkpoint", sources)
    query.awaitTermination()
    return staged_orders(spark, f"{run}/warehouse")
