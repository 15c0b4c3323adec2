"""Monthly revenue as it stood after every load, to explain why an earlier report differs from today's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import is_sale, line_amount
from tillroll.plans.backfill import newest_lines, newest_orders, readable_rows
from tillroll.plans.kpis import REVENUE_TYPE
from tillroll.plans.staging import LINE_KEY, ORDER_KEY
from tillroll.plans.star import BAD_DEBT_CODES
from tillroll.session import configure
from tillroll.sources.tables import TableFolder


def _versions(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows of each batch with the batch from which they hold and the one that replaces them (NULL: none yet)."""
    in_order = Window.partitionBy(*keys).orderBy("batch_id")
    return rows.withColumns({f"{name}_from": F.col("batch_id"), f"{name}_to": F.lead("batch_id").over(in_order)}).drop(
        "batch_id", "ingestion_time")


def revenue_as_reported(raw: dict[str, DataFrame]) -> DataFrame:
    """One row for each month and batch that changed the month's revenue: the revenue after it, and the change.

    The history isn't loaded once per batch. A sale holds while its line and its order
    do and once its customer and product are known, so it adds its amount at
    one batch and takes it back at another. These changes are summed per
    month and batch, and add up along the batches.
    """
    rows = readable_rows(raw)
    lines = _versions(newest_lines(rows["order_items"], "batch_id"), LINE_KEY, "line")
    orders = _versions(newest_orders(rows["orders"], "batch_id"), ORDER_KEY, "order")
    customers = rows["customers"].groupBy("customer_id").agg(F.min("batch_id").alias("customer_from"))
    products = rows["products"].groupBy("stock_code").agg(F.min("batch_id").alias("product_from"))
    sales = (lines.where(is_sale(codes=BAD_DEBT_CODES) & (F.col("quantity") > 0))
                  .join(orders.where("invoice_date is not null"), ORDER_KEY)
                  .join(customers, "customer_id").join(products, "stock_code")
                  .select(F.date_format("invoice_date", "yyyy-MM").alias("month_label"), line_amount().alias("amount"),
                          F.greatest("line_from", "order_from", "customer_from", "product_from").alias("begins"),
                          F.least("line_to", "order_to").alias("ends"))
                  .where("ends is null or begins < ends"))
    steps = sales.select("month_label", F.inline(F.array(
        F.struct(F.col("begins").alias("batch_id"), F.col("amount").alias("step")),
        F.struct(F.col("ends").alias("batch_id"), (-F.col("amount")).alias("step")))))
    changes = (steps.where("batch_id is not null").groupBy("month_label", "batch_id")
                    .agg(F.sum("step").cast(REVENUE_TYPE).alias("change")).where("change <> 0"))
    so_far = Window.partitionBy("month_label").orderBy("batch_id")
    return changes.select("month_label", "batch_id", F.sum("change").over(so_far).cast(REVENUE_TYPE).alias("revenue"), "change")


def run_revenue_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return revenue_as_reported(TableFolder(spark, tables_dir).raw())
