"""Load the whole RAW history into an empty star schema, leaving out bad rows instead of whole batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cleaning import blank_to_null, try_numeric_id, try_price, try_quantity, try_staging_date
from tillroll.operators.dedup import keep_first
from tillroll.plans import staging, star
from tillroll.plans.loads import FACTS, STG, create_layers, in_parallel, reload_fact, utc_now
from tillroll.session import configure, new_run_dir, utc_literal
from tillroll.sources.tables import TableFolder
from tillroll.sources.warehouse import Warehouse


def _newest(rows: DataFrame, keys: list[str], others: list[str]) -> DataFrame:
    return keep_first(rows, keys, [F.col("batch_id").desc(), F.col("ingestion_time").desc_nulls_last(),
                                   *[F.col(c).asc_nulls_last() for c in others]])


def _unpriced_bad_debt() -> Column:
    return F.coalesce(blank_to_null("stock_code").isin(*star.BAD_DEBT_CODES), F.lit(False)) & blank_to_null("unit_price").isNull()


def rows_set_aside(raw: dict[str, DataFrame]) -> DataFrame:
    """RAW rows that can't be loaded, with their batch and reason."""
    unpriced = raw["order_items"].where(_unpriced_bad_debt() & blank_to_null("invoice_no").isNotNull()).select(
        "batch_id", F.lit("bad_debt_without_price").alias("reason"), F.lit("order_items").alias("table_name"),
        F.concat_ws("|", blank_to_null("invoice_no"), blank_to_null("stock_code")).alias("row_key"), F.col("unit_price").alias("value"))
    return staging.unreadable_rows(raw).withColumnRenamed("problem", "reason").unionByName(unpriced)


def readable_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaned and typed RAW rows of each entity, without those set aside."""
    readable = {"customers": {"customer_id": try_numeric_id}, "products": {"unit_price": try_price},
                "orders": {"customer_id": try_numeric_id, "invoice_date": try_staging_date},
                "order_items": {"quantity": try_quantity, "unit_price": try_price}}
    good = {e: reduce(DataFrame.where, [~staging.unconverted(c, f) for c, f in checks.items()], raw[e])
            for e, checks in readable.items()}
    good["order_items"] = good["order_items"].where(~_unpriced_bad_debt())
    landed = ("ingestion_time",)
    return {"customers": staging.clean_customers(good["customers"], False), "products": staging.clean_products(good["products"], False),
            "orders": staging.clean_orders(good["orders"], False, landed),
            "order_items": staging.clean_order_items(good["order_items"], False, landed)}


def newest_orders(orders: DataFrame, *each: str) -> DataFrame:
    """The newest readable row per invoice (and per value of the ``each`` columns)."""
    return _newest(orders, [*staging.ORDER_KEY, *each], ["invoice_date", "customer_id"])


def newest_lines(order_items: DataFrame, *each: str) -> DataFrame:
    """The newest readable row per invoice line (and per value of the ``each`` columns)."""
    return _newest(order_items, [*staging.LINE_KEY, *each], ["quantity", "unit_price"])


def newest_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per entity and key, its newest readable row over all batches: by batch, then by landing time."""
    rows = readable_rows(raw)
    return {"customers": _newest(rows["customers"], ["customer_id"], ["country"]),
            "products": _newest(rows["products"], ["stock_code"], ["description", "unit_price"]),
            "orders": newest_orders(rows["orders"]), "order_items": newest_lines(rows["order_items"]).where("quantity > 0")}


def backfill(wh: Warehouse, raw: dict[str, DataFrame]) -> None:
    """Fill the empty warehouse ``wh``: staging, dimensions and both facts.

    Left-out rows go to ``stg.set_aside`` with their batch and reason: values that do not
    convert, and bad-debt lines without a price. Fact rows carry the newest batch of the history.
    """
    create_layers(wh)
    batch, now = staging.latest_batch_id(raw), utc_literal(utc_now())
    new = {STG[e]: df for e, df in newest_rows(raw).items()}
    new["stg.set_aside"] = rows_set_aside(raw)
    done = in_parallel({t: (lambda t=t, df=df: wh.write_state(t, df)) for t, df in new.items()})

    stg = {e: wh.table(t, entry=done[t]) for e, t in STG.items()}
    dims = {"dw.dim_date": star.load_dim_date(wh.table("dw.dim_date"), stg["orders"]),
            "dw.dim_customer": star.load_dim_customer(wh.table("dw.dim_customer"), stg["customers"], now),
            "dw.dim_product": star.load_dim_product(wh.table("dw.dim_product"), stg["products"], now)}
    done |= in_parallel({t: (lambda t=t, df=df: wh.write_state(t, df)) for t, df in dims.items()})

    lines = star.dated_lines(stg["order_items"], stg["orders"])
    customers, products = (wh.table(t, entry=done[t]) for t in ("dw.dim_customer", "dw.dim_product"))
    rows = {"dw.fact_sales": star.sales_rows(lines, customers, products, batch),
            "dw.fact_adjustments": star.adjustment_rows(lines, customers, products, batch)}
    loaded = in_parallel({t: (lambda t=t: reload_fact(wh, t, rows[t], stg["orders"], now)) for t in FACTS})
    wh.commit(done | {t: entry for t, (entry, _) in loaded.items()},
              meta={f"{t}.max_sk": top for t, (_, top) in loaded.items() if top is not None})


def loaded_sales(wh: Warehouse) -> DataFrame:
    """The sales fact with its business keys and names."""
    return (wh.table("dw.fact_sales")
            .join(wh.table("dw.dim_product").select("product_sk", "stock_code", "description"), "product_sk")
            .join(wh.table("dw.dim_customer").select("customer_sk", "customer_id", "country"), "customer_sk")
            .join(wh.table("dw.dim_date").select("date_key", F.col("full_date").alias("order_day")), "date_key")
            .select("invoice_no", "stock_code", "customer_id", "country", "description", "order_day", "quantity", "unit_price", "amount"))


def run_backfill_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's RAW history into a new warehouse; its sales."""
    configure(spark)
    wh = Warehouse(spark, new_run_dir(spark, "backfill"))
    backfill(wh, TableFolder(spark, tables_dir).raw())
    return loaded_sales(wh)


# --- the same result in SQL, over tables registered under their names ------------------------

_DATE = """CASE WHEN {c} LIKE '%/%' THEN try_strptime({c}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
           ELSE try_strptime({c}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END"""

BACKFILL_SALES_SQL = f"""
WITH cu AS (
  SELECT CAST(round(try_cast(customer_id AS DECIMAL(28,8))) AS BIGINT) AS c, nullif(trim(country, ' '), '') AS country
  FROM raw_customers WHERE c IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c ORDER BY batch_id DESC, ingestion_time DESC NULLS LAST, country NULLS LAST) = 1),
pr AS (
  SELECT nullif(trim(stock_code, ' '), '') AS s, nullif(trim(description, ' '), '') AS d, nullif(trim(unit_price, ' '), '') AS t,
         try_cast(t AS DECIMAL(12,4)) AS p
  FROM raw_products WHERE s IS NOT NULL AND (t IS NULL OR p IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY s ORDER BY batch_id DESC, ingestion_time DESC NULLS LAST, d NULLS LAST, p NULLS LAST) = 1),
orders AS (
  SELECT nullif(trim(invoice_no, ' '), '') AS i, nullif(trim(invoice_date, ' '), '') AS t, {_DATE.format(c='t')} AS placed,
         nullif(trim(customer_id, ' '), '') AS n, CAST(round(try_cast(n AS DECIMAL(28,8))) AS BIGINT) AS c
  FROM raw_orders WHERE i IS NOT NULL AND (t IS NULL OR placed IS NOT NULL) AND (n IS NULL OR c IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY i ORDER BY batch_id DESC, ingestion_time DESC NULLS LAST, placed NULLS LAST, c NULLS LAST) = 1),
lines AS (
  SELECT nullif(trim(invoice_no, ' '), '') AS i, nullif(trim(stock_code, ' '), '') AS s, nullif(trim(quantity, ' '), '') AS a,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN try_cast(a AS INTEGER) END AS q, nullif(trim(unit_price, ' '), '') AS b,
         try_cast(b AS DECIMAL(12,4)) AS p
  FROM raw_order_items WHERE i IS NOT NULL AND s IS NOT NULL AND (a IS NULL OR q IS NOT NULL) AND (b IS NULL OR p IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY i, s ORDER BY batch_id DESC, ingestion_time DESC NULLS LAST, q NULLS LAST, p NULLS LAST) = 1)
SELECT i, s, c, country, d, CAST(placed AS DATE), q, lines.p, CAST(q * lines.p AS DECIMAL(14,4))
FROM lines JOIN orders USING (i) JOIN cu USING (c) JOIN pr USING (s)
WHERE q > 0 AND lines.p >= 0 AND s <> 'B' AND placed IS NOT NULL
"""
