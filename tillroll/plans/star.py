"""Staging → star schema: three dimensions and two facts for the latest batch.

Dimensions read all of staging (customers and products of the batch, every
dated order for the calendar). Facts read only the batch's invoices: the
invoice set is semi-joined first, so the lines, orders and dimension joins
only ever see the batch. Lines are routed into sales (price >= 0, not a
bad-debt code) and adjustments (negative price or bad-debt code), numbered
per invoice by stock code, then given dimension keys; a line whose customer
or product has no dimension row is dropped, leaving a gap in line numbers.

Joins on customer_id and stock_code shuffle by those keys, where a single
wholesaler or best-selling product can hold a large share of the rows;
adaptive execution splits such skewed partitions (skew join) or broadcasts a
dimension when its measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cleaning import blank_to_null, date_key, is_adjustment, is_sale, line_amount
from tillroll.operators.calendar import date_rows, date_spine
from tillroll.operators.keys import DIMENSION_BUCKETS, assign_surrogate_keys, current_max
from tillroll.operators.merge import insert_if_absent, scd1_upsert
from tillroll.operators.ranking import number_lines
from tillroll.plans.staging import (in_batch, latest_batch_id, stage_customers, stage_products,
                                    validated_latest)
from tillroll.session import configure, utc_literal
from tillroll.sources.tables import TableFolder

BAD_DEBT_CODES = ("B",)
FACT_OUTPUT = ["invoice_no", "line_no", "customer_sk", "product_sk", "date_key", "quantity", "unit_price",
               "amount", "batch_id"]

# --- date dimension ------------------------------------------------------------------------------


def date_bounds(stg_orders: DataFrame) -> DataFrame:
    """One row: the first and last UTC day of any dated order (both NULL when none is dated)."""
    dated = stg_orders.where(F.col("invoice_date").isNotNull())
    return dated.agg(F.to_date(F.min("invoice_date")).alias("min_date"),
                     F.to_date(F.max("invoice_date")).alias("max_date"))


def load_dim_date(dim_date: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """The date dimension plus every missing day between the first and last dated order."""
    return insert_if_absent(dim_date, date_rows(date_spine(date_bounds(stg_orders))), ["date_key"])


# --- type-1 dimensions -------------------------------------------------------------------------------


def load_dim_customer(dim_customer: DataFrame, staged: DataFrame, now: Column) -> DataFrame:
    """Merge staged customers into the customer dimension, keeping surrogate keys."""
    start = current_max(dim_customer, "customer_sk")
    return scd1_upsert(dim_customer, staged, "customer_id", ["country"], "customer_sk", now,
                       lambda df: assign_surrogate_keys(df, ["customer_id"], "customer_sk", start,
                                                        DIMENSION_BUCKETS))


def load_dim_product(dim_product: DataFrame, staged: DataFrame, now: Column) -> DataFrame:
    """Merge staged products into the product dimension, keeping surrogate keys."""
    start = current_max(dim_product, "product_sk")
    return scd1_upsert(dim_product, staged, "stock_code", ["description", "unit_price"], "product_sk", now,
                       lambda df: assign_surrogate_keys(df, ["stock_code"], "product_sk", start,
                                                        DIMENSION_BUCKETS))


# --- facts ----------------------------------------------------------------------------------------


def batch_invoices(raw_orders: DataFrame, batch_id: int) -> DataFrame:
    """Distinct trimmed, non-blank invoice numbers of the batch's RAW orders."""
    inv = in_batch(raw_orders, batch_id).select(blank_to_null("invoice_no").alias("invoice_no"))
    return inv.where(F.col("invoice_no").isNotNull()).distinct()


def dated_lines(stg_order_items: DataFrame, stg_orders: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """Staged lines joined to their dated order header (optionally only the given invoices)."""
    orders = stg_orders.where(F.col("invoice_date").isNotNull()).select("invoice_no", "invoice_date", "customer_id")
    items = stg_order_items
    if invoices is not None:
        orders = orders.join(invoices, "invoice_no", "left_semi")
        items = items.join(invoices, "invoice_no", "left_semi")
    return items.join(orders, "invoice_no")


def _fact_rows(routed: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, batch_id: int) -> DataFrame:
    numbered = number_lines(routed)
    return (numbered
            .join(dim_customer.select("customer_id", "customer_sk"), "customer_id")
            .join(dim_product.select("stock_code", "product_sk"), "stock_code")
            .select("invoice_no", "line_no", "customer_sk", "product_sk",
                    date_key("invoice_date").alias("date_key"), "quantity", "unit_price",
                    line_amount().alias("amount"), F.lit(batch_id).cast("bigint").alias("batch_id")))


def sales_rows(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, batch_id: int) -> DataFrame:
    """Sale fact rows: priced at zero or more and not a bad-debt code."""
    return _fact_rows(lines.where(is_sale(codes=BAD_DEBT_CODES)), dim_customer, dim_product, batch_id)


def adjustment_rows(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, batch_id: int) -> DataFrame:
    """Adjustment fact rows: negative price or bad-debt code. A bad-debt line without a price fails."""
    routed = lines.where(is_adjustment(codes=BAD_DEBT_CODES)).withColumn(
        "unit_price",
        F.when(F.col("unit_price").isNull(),
               F.raise_error(F.concat(F.lit("bad-debt line without a price on invoice "), F.col("invoice_no"))))
         .otherwise(F.col("unit_price")))
    return _fact_rows(routed, dim_customer, dim_product, batch_id)


def route_staged_lines(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Dated staged lines by route (sale, adjustment, none): lines, units and amount per route."""
    lines = dated_lines(stg_order_items, stg_orders)
    route = (F.when(is_adjustment(codes=BAD_DEBT_CODES), "adjustment")
              .when(is_sale(codes=BAD_DEBT_CODES), "sale").otherwise("none"))
    return (lines.groupBy(route.alias("route"))
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("total_quantity"),
                      F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(24,4)").alias("total_amount")))


# --- jobs over a folder of tables ------------------------------------------------------------


def run_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return date_bounds(TableFolder(spark, tables_dir).stg_orders)


def run_load_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    t = TableFolder(spark, tables_dir)
    return load_dim_date(t.dim_date, t.stg_orders)


def run_time() -> Column:
    """The run's timestamp, fixed once per job so every row it writes carries the same value."""
    return utc_literal(dt.datetime.now(dt.timezone.utc).replace(microsecond=0))


def run_load_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, raw, b = validated_latest(spark, tables_dir, ["customers"])
    return load_dim_customer(t.dim_customer, stage_customers(raw["customers"], b), run_time())


def run_load_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, raw, b = validated_latest(spark, tables_dir, ["products"])
    return load_dim_product(t.dim_product, stage_products(raw["products"], b), run_time())


def _batch_lines(spark: SparkSession, tables_dir: str) -> tuple[TableFolder, DataFrame, DataFrame, int]:
    configure(spark)
    t = TableFolder(spark, tables_dir)
    b = latest_batch_id(t.raw())
    invoices = batch_invoices(t.raw_orders, b)
    return t, dated_lines(t.stg_order_items, t.stg_orders, invoices), invoices, b


def run_build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, lines, _, b = _batch_lines(spark, tables_dir)
    return sales_rows(lines, t.dim_customer, t.dim_product, b)


def run_build_fact_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, lines, _, b = _batch_lines(spark, tables_dir)
    return adjustment_rows(lines, t.dim_customer, t.dim_product, b)


def run_route_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    t = TableFolder(spark, tables_dir)
    return route_staged_lines(t.stg_order_items, t.stg_orders)



# --- the same results in SQL, over tables registered under their names -----------------------

DATE_BOUNDS_SQL = "SELECT min(invoice_date)::DATE AS min_date, max(invoice_date)::DATE AS max_date FROM stg_orders"

ROUTE_STAGED_LINES_SQL = """
SELECT CASE WHEN i.unit_price < 0 OR i.stock_code = 'B' THEN 'adjustment'
            WHEN i.unit_price >= 0 AND i.stock_code <> 'B' THEN 'sale' ELSE 'none' END AS route,
       count(*) AS n_lines, CAST(sum(i.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(24,4)) AS total_amount
FROM stg_order_items i JOIN stg_orders o ON o.invoice_no = i.invoice_no AND o.invoice_date IS NOT NULL
GROUP BY 1
"""
