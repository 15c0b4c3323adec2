"""End-to-end loads over a warehouse folder: land, stage, model, check, publish.

* ``land_feed``          feed → four extracts → CSV files → RAW, one new batch.
* ``refresh_staging``    the newest RAW batch → all four staging tables, or none.
* ``refresh_warehouse``  staging → dimensions → facts per invoice → gate → views.
* ``full_load``          all of the above on an empty warehouse.

Each step writes the parts of the tables that it changes and makes them current
at once (see ``sources.warehouse``), so a failed step changes no table and a rerun of the same batch
converges to the same business columns. Only batch ids, month lists and
small reports ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.keys import FACT_BUCKETS, assign_surrogate_keys, current_max
from tillroll.plans import kpis, quality, staging, star
from tillroll.plans.extract import extract_all
from tillroll.session import configure, new_run_dir, shared_dir, utc_literal
from tillroll.sources.feed import read_feed
from tillroll.sources.tables import TableFolder
from tillroll.sources.warehouse import PART, Warehouse, month_of, month_of_batch

RAW = {e: f"raw.{e}" for e in schemas.ENTITIES}
STG = {e: f"stg.{e}" for e in schemas.ENTITIES}
FACTS = {"dw.fact_sales": "sales_sk", "dw.fact_adjustments": "adj_sk"}
VIEWS = ("v_monthly_revenue", "v_aov_by_month", "v_top_products_30d")
VIEW_TABLES = ("fact_sales", "dim_date", "dim_product")

log = logging.getLogger(__name__)


class StagingKeyError(RuntimeError):
    """New staging tables would break a declared key; nothing was published."""


def in_parallel(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions (e.g. writes of different tables) as concurrent jobs.

    Each task is submitted from its own thread, so the scheduler can run the
    jobs' stages side by side instead of leaving executors idle between them.
    """
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def batch_stamp(now: dt.datetime) -> int:
    """A batch id from its landing time: yyyyMMddHHmmss as an integer."""
    return int(now.strftime("%Y%m%d%H%M%S"))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


# --- layers -------------------------------------------------------------------------------


def create_layers(wh: Warehouse) -> DataFrame:
    """Create the raw, stg and dw tables that are missing (empty, typed); never touch existing ones.

    Returns one row per table: namespace, table_name, n_columns (read back from the table).
    """
    missing = {f"{ns}.{name}": {} for ns, tables in schemas.LAYERS.items() for name in tables
               if not wh.has(f"{ns}.{name}")}
    if missing:
        wh.commit(missing)
    rows = [(ns, name, len(wh.table(f"{ns}.{name}").columns))
            for ns, tables in schemas.LAYERS.items() for name in tables]
    return wh.spark.createDataFrame(rows, "namespace string, table_name string, n_columns int")


def catalog_layers(spark: SparkSession, location: str, existing: dict[str, str]) -> DataFrame:
    """Create the missing namespaces and tables of the session's catalog, so that SQL finds ``dw.fact_sales``.

    A missing table is created over its ``existing`` Parquet path, or else empty under
    ``location``; a table that the catalog knows keeps its place and rows. Returns one
    row per table: namespace, table_name, n_columns (read back from the catalog).
    """
    rows = []
    for ns, tables in schemas.LAYERS.items():
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{location}/{ns}'")
        for name, schema in tables.items():
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
            path = existing.get(f"{ns}.{name}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{name} ({columns}) USING parquet" + (f" LOCATION '{path}'" if path else ""))
            rows.append((ns, name, len(spark.table(f"{ns}.{name}").columns)))
    return spark.createDataFrame(rows, "namespace string, table_name string, n_columns int")


# --- feed → RAW ------------------------------------------------------------------------------


def as_raw_text(entity: str, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """An extract's business columns as RAW text (dates as yyyy-MM-dd HH:mm:ss), plus ``keep``."""
    fields = schemas.LAYERS["raw"][entity].fieldNames()[:-2]
    out = [F.col(k) for k in keep]
    for c in fields:
        if c == "invoice_date":
            out.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)


def write_entity_csv(extracts: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each extract as UTF-8 CSV with a header into its own new folder."""
    paths = {}
    for entity, df in extracts.items():
        path = f"{folder}/{entity}"
        (df.write.mode("errorifexists")
           .options(header=True, escape='"', encoding="UTF-8", ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False)
           .csv(path))
        paths[entity] = path
    return paths


def read_entity_csv(spark: SparkSession, entity: str, path: str) -> DataFrame:
    schema = schemas.LAYERS["raw"][entity]
    text_schema = ", ".join(f"{c} string" for c in schema.fieldNames()[:-2])
    return (spark.read.schema(text_schema)
                 .options(header=True, escape='"', encoding="UTF-8", multiLine=True,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                 .csv(path))


def land_extracts(wh: Warehouse, extracts: dict[str, DataFrame], batch_id: int, ingestion_time: dt.datetime) -> dict[str, dict]:
    """Add the text extracts to RAW as one batch; what to commit."""
    stamp = {"batch_id": F.lit(batch_id).cast("bigint"), "ingestion_time": utc_literal(ingestion_time)}
    return in_parallel({RAW[e]: (lambda e=e, df=df: wh.write_landing(RAW[e], df.withColumns(stamp))) for e, df in extracts.items()})


def land_feed(wh: Warehouse, feed_lines: DataFrame, batch_id: int, ingestion_time: dt.datetime,
              csv_folder: str | None = None, trimmed_keys: bool = False, stored: bool = False) -> DataFrame:
    """Extract the four entities of a feed, stamp one batch and append them to RAW.

    With ``csv_folder`` the extracts travel through CSV files (with header)
    as the hand-off format; ``trimmed_keys`` extracts on trimmed invoice and
    stock-code keys. Returns batch_id, entity and rows landed.

    The feed is read once and kept in the shared folder: numbering the lines of CSV files takes
    several scans, which each extract would repeat. A feed that is a ``stored`` table is read where it is.
    """
    if not stored:
        path = new_run_dir(wh.spark, "feed")
        feed_lines.write.parquet(path)
        feed_lines = wh.spark.read.schema(feed_lines.schema).parquet(path)
    extracts = {e: as_raw_text(e, df)
                for e, df in extract_all(read_feed(feed_lines), trimmed=trimmed_keys).items()}
    if csv_folder is not None:
        paths = in_parallel({e: (lambda e=e, df=df: write_entity_csv({e: df}, csv_folder)[e])
                             for e, df in extracts.items()})
        extracts = {e: read_entity_csv(wh.spark, e, p) for e, p in paths.items()}
    wh.commit(land_extracts(wh, extracts, batch_id, ingestion_time))
    counts = [wh.batches(RAW[e], [batch_id]).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(e).alias("entity"), "n_rows")
              for e in schemas.ENTITIES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- RAW → staging -----------------------------------------------------------------------------


def _raw(wh: Warehouse) -> dict[str, DataFrame]:
    return {e: wh.table(RAW[e]) for e in schemas.ENTITIES}


def latest_batch(wh: Warehouse) -> int:
    """The newest batch over the four RAW tables: from their parts, without reading rows, or else from the data."""
    known = wh.latest_part(RAW.values())
    return staging.latest_batch_id(_raw(wh)) if known is None else known


def batch_raw(wh: Warehouse, batch_id: int) -> dict[str, DataFrame]:
    """The four RAW tables restricted to one batch, opening only that batch's partitions."""
    return {e: wh.batches(RAW[e], [batch_id]) for e in schemas.ENTITIES}


def replace_keys(wh: Warehouse, table: str, delete_keys: DataFrame, keys: list[str], rows: DataFrame, part: Column) -> dict:
    """Replace the rows of some keys: drop all that have one of ``delete_keys``, add ``rows`` to their ``part``.

    Only the parts that lose or gain a row are written anew. They are found by a
    semi-join of the table's key columns with the keys. A table without rows has none to
    look for, so the new rows are computed only once, to be written.
    """
    if wh.is_empty(table):
        return wh.write_parts(table, rows.withColumn(PART, part.cast("long")), [])
    doomed = delete_keys.select(*keys).distinct()
    gained = rows.select(F.coalesce(part.cast("long"), F.lit(0)).alias(PART))
    lost = wh.with_parts(table).select(*keys, PART).join(doomed, keys, "left_semi").select(PART)
    touched = [r[PART] for r in lost.unionByName(gained).distinct().collect()]
    kept = wh.with_parts(table, touched).join(doomed, keys, "left_anti")
    return wh.write_parts(table, kept.unionByName(rows.withColumn(PART, part.cast("long")).select(*kept.columns)), touched)


def stage_batch(wh: Warehouse, raw: dict[str, DataFrame], batch_id: int) -> dict[str, dict]:
    """Write what one batch's RAW rows make of the four staging tables; what to commit.

    Validation and the four replacements run as concurrent jobs. The changed parts are
    then checked for key uniqueness.
    """
    changes = staging.batch_changes(raw, batch_id)
    tasks = {"validation": lambda: staging.validate_batch(raw, batch_id)}
    tasks.update({STG[e]: (lambda e=e, c=c: replace_keys(wh, STG[e], *c, month_of_batch(batch_id))) for e, c in changes.items()})
    written = {t: entry for t, entry in in_parallel(tasks).items() if t != "validation"}
    fresh = {}
    for e in changes:
        before = wh.parts(STG[e])
        new = [int(p) for p, loads in written[STG[e]]["parts"].items() if loads != before.get(int(p))]
        fresh[e] = wh.table(STG[e], new, written[STG[e]])
    broken = [r for r in _key_report(fresh, {e: tuple(c[1]) for e, c in changes.items()}) if r.duplicated]
    if broken:
        raise StagingKeyError("staging keys broken: " + ", ".join(f"stg.{r.table_name}" for r in broken))
    return written


def refresh_staging(wh: Warehouse, batch_id: int | None = None) -> DataFrame:
    """Apply one RAW batch (default: the newest) to all four staging tables, atomically.

    Customers and products are replaced by the batch's rows per key, orders
    and lines by delete-then-insert. One commit makes the new states current after
    the whole batch has passed its checks. Returns table_name and row count after the refresh,
    counted when the result is read.
    """
    b = latest_batch(wh) if batch_id is None else batch_id
    wh.commit(stage_batch(wh, batch_raw(wh, b), b))
    counts = [wh.table(STG[e]).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(e).alias("table_name"), "n_rows")
              for e in schemas.ENTITIES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _key_report(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> list:
    """Per table, in one job: its row count and how many key values occur more than once.

    Applied to the parts that a load wrote anew: all others were unique before and
    hold no key of the batch, so the new state is unique exactly when these are.
    """
    parts = []
    for name, df in tables.items():
        per_key = df.groupBy(*keys[name]).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                                 F.count_if(F.col("n") > 1).alias("duplicated"))
                            .select(F.lit(name).alias("table_name"), "n_rows", "duplicated"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.collect()


# --- staging → warehouse ------------------------------------------------------------------------


def reload_fact(wh: Warehouse, table: str, new_rows: DataFrame, invoices: DataFrame, now: Column) -> tuple[dict, int | None]:
    """Replace the batch's invoices in one fact: what to commit, and the new largest key.

    Only the months that a batch invoice leaves or enters are written anew, so a
    re-sent invoice can change lines, fact or month; a month left without rows
    disappears. New surrogate keys start above the largest key ever given, which is
    recorded with each load, so the fact isn't scanned to find it.
    """
    sk = FACTS[table]
    recorded = wh.meta(f"{table}.max_sk")
    start = F.lit(recorded) if recorded is not None else current_max(wh.table(table), sk)
    keyed = assign_surrogate_keys(new_rows, ["invoice_no", "line_no"], sk, start, FACT_BUCKETS).withColumn("loaded_at", now)
    rows = written_once(keyed)
    largest = rows.agg(F.max(sk)).first()[0]
    entry = replace_keys(wh, table, invoices, ["invoice_no"], rows, month_of())
    return entry, (largest if largest is not None else recorded)


def written_once(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, for plans that read them repeatedly."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def publish_views(spark: SparkSession, relations: dict[str, str]) -> DataFrame:
    """Register the three KPI views in the catalog, replacing older definitions; report their row counts.

    ``relations`` names what to read as fact_sales, dim_date and dim_product: SELECT statements or
    Parquet paths. The views outlast the session where the catalog does, and read the files anew for every query.
    """
    counts = []
    for view, sql in kpis.VIEW_SQL.items():
        for name, relation in relations.items():
            source = f"({relation})" if relation.startswith("SELECT ") else f"parquet.`{relation}`"
            sql = re.sub(rf"(FROM|JOIN) {name}\b", lambda m, s=source, n=name: f"{m[1]} {s} AS {n}", sql)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")
        counts.append(spark.table(view).agg(F.count("*").alias("n_rows")).select(F.lit(view).alias("view_name"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)


def refresh_warehouse(wh: Warehouse, batch_id: int | None = None, now: dt.datetime | None = None,
                      staged: dict[str, dict] | None = None) -> list:
    """Staging → dimensions and facts for one batch, then the quality gate, then the views.

    All five tables become current at once, with the ``staged`` (and RAW) tables that were
    written for the same load, so a load error changes none of them. The gate runs on the loaded
    tables and raises ``QualityGateError`` at the first failing assertion, in
    which case the views are not published and the loaded data stays in place.
    Returns the gate's nine report rows.
    """
    b = latest_batch(wh) if batch_id is None else batch_id
    ts = utc_literal(now or utc_now())
    new = dict(staged or {})
    stg = {e: wh.table(STG[e], entry=new.get(STG[e])) for e in schemas.ENTITIES}
    dims = {
        "dw.dim_date": star.load_dim_date(wh.table("dw.dim_date"), stg["orders"]),
        "dw.dim_customer": star.load_dim_customer(wh.table("dw.dim_customer"), stg["customers"], ts),
        "dw.dim_product": star.load_dim_product(wh.table("dw.dim_product"), stg["products"], ts),
    }
    new |= in_parallel({t: (lambda t=t, df=df: wh.write_state(t, df)) for t, df in dims.items()})
    facts, meta = fact_changes(wh, b, ts, new)
    wh.commit(new | facts, meta)

    report = quality.quality_report({n: wh.table(f"dw.{n}") for n in quality.DIMENSIONS},
                                    {n: wh.table(f"dw.{n}") for n in quality.FACTS})
    rows = quality.enforce_gate(report)
    publish_views(wh.spark, {t: wh.sql(f"dw.{t}") for t in VIEW_TABLES})
    return rows


def full_load(spark: SparkSession, feed_lines: DataFrame, root: str, batch_id: int | None = None,
              now: dt.datetime | None = None, csv_folder: str | None = None,
              raise_on_gate: bool = True, stored: bool = False) -> Warehouse:
    """Feed → RAW → staging → star schema → checks → views, on the warehouse at ``root``.

    Keys are trimmed before the first row per key is chosen, so a padded copy
    of an invoice or stock code cannot make the batch's staging conflict.
    A failed quality gate stops the run before the views are published; the
    loaded tables stay readable. With ``raise_on_gate=False`` the failure is
    logged and kept in ``wh.gate_error`` instead of raised. ``stored`` says that the feed is a
    table, which needs no copy (see ``land_feed``).
    """
    configure(spark)
    now = now or utc_now()
    b = batch_stamp(now) if batch_id is None else batch_id
    wh = Warehouse(spark, root)
    create_layers(wh)
    land_feed(wh, feed_lines, b, now, csv_folder, trimmed_keys=True, stored=stored)
    refresh_staging(wh, b)
    wh.gate_error = None
    try:
        refresh_warehouse(wh, b, now)
    except quality.QualityGateError as exc:
        if raise_on_gate:
            raise
        log.warning("full load of batch %s stopped before publishing views: %s", b, exc)
        wh.gate_error = exc
    return wh


# --- jobs over a folder of tables ------------------------------------------------------------

TABLE_FILES = {"raw.customers": "raw_customers", "raw.products": "raw_products", "raw.orders": "raw_orders",
               "raw.order_items": "raw_order_items", "stg.orders": "stg_orders",
               "stg.order_items": "stg_order_items", "dw.dim_customer": "dim_customer",
               "dw.dim_product": "dim_product", "dw.dim_date": "dim_date", "dw.fact_sales": "fact_sales",
               "dw.fact_adjustments": "fact_adjustments"}


def attached_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A new warehouse under the shared folder whose tables start as the folder's tables (no copy)."""
    configure(spark)
    folder = TableFolder(spark, tables_dir)
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.attach({t: folder.path(f) for t, f in TABLE_FILES.items()})
    create_layers(wh)
    return wh


def run_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed as one batch into an empty warehouse; returns monthly revenue from it.

    Revenue is read from the loaded sales fact, so it is returned even when
    the quality gate stopped the run before the views were published.
    """
    configure(spark)
    run = new_run_dir(spark, "full-load")
    feed = TableFolder(spark, tables_dir).feed_lines
    wh = full_load(spark, feed, f"{run}/warehouse", csv_folder=f"{run}/extracts", raise_on_gate=False, stored=True)
    return kpis.monthly_revenue(wh.table("dw.fact_sales"), wh.table("dw.dim_date"))


def run_extract_and_land_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed as one new batch (via CSV extracts) into an empty warehouse; rows per entity."""
    configure(spark)
    run = new_run_dir(spark, "landing")
    now = utc_now()
    wh = Warehouse(spark, f"{run}/warehouse")
    create_layers(wh)
    return land_feed(wh, TableFolder(spark, tables_dir).feed_lines, batch_stamp(now), now,
                     csv_folder=f"{run}/extracts", stored=True)


def run_refresh_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_staging(attached_warehouse(spark, tables_dir, "refresh-staging"))


def run_refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging to warehouse for the newest batch, whose customers and products are staged first.

    One row per step: the five warehouse tables with their rows (and the facts' total
    amount), the first failing assertion of the quality gate (0 if none), and the
    number of views published.
    """
    wh = attached_warehouse(spark, tables_dir, "refresh-warehouse")
    b = latest_batch(wh)
    raw = batch_raw(wh, b)
    staging.validate_batch(raw, b, ("customers", "products"))
    changes = staging.batch_changes(raw, b)
    staged = {STG[e]: replace_keys(wh, STG[e], *changes[e], month_of_batch(b)) for e in ("customers", "products")}
    failed = 0
    try:
        refresh_warehouse(wh, b, staged=staged)
    except quality.QualityGateError as error:
        failed = error.seq
    parts = []
    for t in ("dim_customer", "dim_product", "dim_date", "fact_sales", "fact_adjustments"):
        total = F.sum("amount") if t.startswith("fact") else F.lit(None)
        parts.append(wh.table(f"dw.{t}").agg(F.count("*").alias("n"), total.cast("decimal(24,4)").alias("total_amount"))
                     .select(F.lit(t).alias("step"), "n", "total_amount"))
    steps = spark.createDataFrame([("quality_gate", failed, None), ("kpi_views", 0 if failed else len(VIEWS), None)], parts[0].schema)
    return reduce(DataFrame.unionByName, [*parts, steps])


def fact_changes(wh: Warehouse, batch_id: int, now: Column, new: dict[str, dict]) -> tuple[dict[str, dict], dict]:
    """Both facts rebuilt for one batch's invoices, from staging and dimensions as they are or as ``new`` has them."""
    table = lambda t: wh.table(t, entry=new.get(t))
    invoices = star.batch_invoices(wh.table(RAW["orders"], [batch_id], new.get(RAW["orders"])), batch_id)
    lines = written_once(star.dated_lines(table(STG["order_items"]), table(STG["orders"]), invoices))
    customers, products = table("dw.dim_customer"), table("dw.dim_product")
    rows = {"dw.fact_sales": star.sales_rows(lines, customers, products, batch_id),
            "dw.fact_adjustments": star.adjustment_rows(lines, customers, products, batch_id)}
    reloaded = in_parallel({t: (lambda t=t: reload_fact(wh, t, rows[t], invoices, now)) for t in FACTS})
    return ({t: entry for t, (entry, _) in reloaded.items()},
            {f"{t}.max_sk": top for t, (_, top) in reloaded.items() if top is not None})


def reload_facts(wh: Warehouse, batch_id: int | None = None, now: dt.datetime | None = None) -> None:
    """Rebuild both facts for one batch's invoices from current staging and dimensions, at once."""
    b = latest_batch(wh) if batch_id is None else batch_id
    wh.commit(*fact_changes(wh, b, utc_literal(now or utc_now()), {}))


def run_reload_facts_by_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the newest batch's invoices in both facts of a warehouse attached to the folder's
    tables, writing anew only the months these invoices leave or enter; the sales fact read back, business columns only."""
    wh = attached_warehouse(spark, tables_dir, "reload-facts")
    reload_facts(wh)
    return wh.table("dw.fact_sales").select(*star.FACT_OUTPUT)


def run_rerun_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the newest batch to staged orders twice, each time as a new committed state, so the
    previous state stays readable until the next is complete; the result equals one application.
    An invalid batch leaves the staged orders unchanged."""
    wh = attached_warehouse(spark, tables_dir, "rerun")
    b = latest_batch(wh)
    raw = batch_raw(wh, b)
    try:
        staging.validate_batch(raw, b)
    except staging.BatchRejected:
        return wh.table(STG["orders"])
    rows = staging.batch_orders(raw["orders"], b)
    for _ in range(2):
        wh.commit({STG["orders"]: replace_keys(wh, STG["orders"], rows, staging.ORDER_KEY, rows, month_of_batch(b))})
    return wh.table(STG["orders"])


def run_replay_staging_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all four staging tables from the whole RAW history into a new warehouse; the staged
    orders read back. ``stg.applied_batches`` tells which batches were accepted or rejected."""
    wh = attached_warehouse(spark, tables_dir, "replay")
    raw = _raw(wh)
    wh.commit({"stg.applied_batches": wh.write_state("stg.applied_batches", staging.judged_batches(raw))})
    history = staging.replay_history(raw, wh.table("stg.applied_batches").where("accepted").select("batch_id"))
    wh.commit(in_parallel({STG[e]: (lambda e=e, df=df: wh.write_state(STG[e], df)) for e, df in history.items()}))
    return wh.table(STG["orders"])


def run_create_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the catalog's missing layers over the folder's tables, those it lacks empty; list them."""
    configure(spark)
    folder = TableFolder(spark, tables_dir)
    return catalog_layers(spark, new_run_dir(spark, "layers"), {t: folder.path(f) for t, f in TABLE_FILES.items()})


def run_publish_kpi_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the three KPI views over the folder's tables; one row per view with its row count."""
    configure(spark)
    folder = TableFolder(spark, tables_dir)
    return publish_views(spark, {t: folder.path(t) for t in VIEW_TABLES})



# --- the same result in SQL, over tables registered under their names ------------------------

RUN_FULL_LOAD_SQL = """
WITH items AS (
  SELECT InvoiceNo, StockCode, q, p FROM (
    SELECT InvoiceNo, StockCode, try_cast(Quantity AS INTEGER) AS q, CAST(UnitPrice AS DECIMAL(12,4)) AS p,
           row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY file_name, line_number) AS rn
    FROM (SELECT * REPLACE (nullif(trim(InvoiceNo), '') AS InvoiceNo, nullif(trim(StockCode), '') AS StockCode)
          FROM feed_lines)
    WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND try_cast(Quantity AS INTEGER) > 0)
  WHERE rn = 1),
ord AS (
  SELECT InvoiceNo, d FROM (
    SELECT InvoiceNo, try_strptime(InvoiceDate, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S',
                                                 '%Y-%m-%d %H:%M']) AS d,
           row_number() OVER (PARTITION BY InvoiceNo ORDER BY file_name, line_number) AS rn
    FROM (SELECT * REPLACE (nullif(trim(InvoiceNo), '') AS InvoiceNo) FROM feed_lines)
    WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL)
  WHERE rn = 1),
ci AS (SELECT DISTINCT nullif(trim(InvoiceNo), '') AS i, nullif(trim(StockCode), '') AS s, q, p FROM items),
co AS (SELECT DISTINCT nullif(trim(InvoiceNo), '') AS i, d FROM ord),
sales AS (SELECT co.d, ci.q * ci.p AS amount FROM ci JOIN co ON co.i = ci.i
          WHERE co.d IS NOT NULL AND ci.p >= 0 AND ci.s <> 'B')
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%Y-%m') AS month_label,
       CAST(sum(amount) AS DECIMAL(24,4)) AS revenue
FROM sales GROUP BY 1, 2, 3 ORDER BY 1, 2
"""
