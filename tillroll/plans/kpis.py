"""KPI reports and diagnostics over the star schema.

The monthly reports aggregate the fact by ``date_key`` before touching the
date dimension: each map task first sums its rows per day (partial
aggregation), so the shuffle carries at most one row per day per task, and
the join with the date dimension runs on a few thousand rows. The date
dimension has one row per calendar day of the data's span, so it never grows
with the volume; Spark broadcasts it on its size statistics, with a
sort-merge join as the fallback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cleaning import blank_to_null, month_label, try_numeric_id, try_staging_date
from tillroll.operators.merge import find_orphans
from tillroll.operators.ranking import top_k
from tillroll.session import configure
from tillroll.sources.tables import TableFolder

REVENUE_TYPE = "decimal(24,4)"


def _dated(dim_date: DataFrame) -> DataFrame:
    return dim_date.select("date_key", "full_date", "year", "month")


def monthly_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per (year, month): month_label, number of fact rows and exact sum of amount."""
    per_day = fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    by_month = (per_day.join(_dated(dim_date), "date_key")
                       .groupBy("year", "month", month_label("full_date").alias("month_label"))
                       .agg(F.sum("n").alias("n_lines"), F.sum("s").cast(REVENUE_TYPE).alias("total")))
    return by_month


def monthly_revenue(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales revenue per calendar month, in month order; months without sales are absent."""
    return (monthly_totals(fact_sales, dim_date)
            .select("year", "month", "month_label", F.col("total").alias("revenue"))
            .orderBy("year", "month"))


def monthly_adjustments(fact_adjustments: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Adjustment lines and their total per month: credit notes and bad debt."""
    return (monthly_totals(fact_adjustments, dim_date)
            .select("year", "month", "month_label", "n_lines", F.col("total").alias("total_amount"))
            .orderBy("year", "month"))


def monthly_revenue_by_country(fact_sales: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales revenue per calendar month and customer country (NULL when the customer is unknown).

    Facts are summed per (day, customer) map-side first, so a wholesaler with
    a large share of the rows contributes one row per day and task to the
    shuffle; the small date dimension and the customer dimension are joined
    to those sums only.
    """
    per_day = fact_sales.groupBy("date_key", "customer_sk").agg(F.sum("amount").alias("s"))
    return (per_day.join(_dated(dim_date), "date_key")
                   .join(dim_customer.select("customer_sk", "country"), "customer_sk", "left")
                   .groupBy("year", "month", month_label("full_date").alias("month_label"), "country")
                   .agg(F.sum("s").cast(REVENUE_TYPE).alias("revenue"))
                   .orderBy("year", "month", "country"))


def invoice_totals(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per invoice: total amount, earliest sale day and number of lines (dated rows only).

    Rows are pre-aggregated per (invoice, day) map-side, then the small date
    dimension filters and dates them, then a second aggregate per invoice.
    """
    per_day = (fact_sales.groupBy("invoice_no", "date_key")
                         .agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n")))
    return (per_day.join(dim_date.select("date_key", "full_date"), "date_key")
                   .groupBy("invoice_no")
                   .agg(F.sum("s").cast(REVENUE_TYPE).alias("invoice_amount"),
                        F.min("full_date").alias("order_date"),
                        F.sum("n").alias("n_lines")))


def aov_by_month(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean invoice total per month, each invoice dated by its earliest sale day."""
    inv = invoice_totals(fact_sales, dim_date)
    return (inv.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                        month_label("order_date").alias("month_label"))
               .agg(F.avg("invoice_amount").cast("decimal(28,8)").alias("aov"))
               .orderBy("year", "month"))


def trailing_days(dim_date: DataFrame, days: int = 30) -> DataFrame:
    """Date-dimension rows strictly after (last day of the dimension - ``days``).

    The cut-off is a scalar subquery, so a view built on this reads the
    dimension's current last day each time it is queried.
    """
    last_day = dim_date.select(F.max("full_date")).scalar()
    return dim_date.where(F.col("full_date") > F.date_sub(last_day, days))


def top_products(fact_sales: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                 days: int = 30, k: int = 20) -> DataFrame:
    """The k products with the most sales revenue in the last ``days`` days of the date dimension.

    Facts are semi-joined to the (at most ``days``-row) window of dates, summed
    per product_sk map-side, and only then joined to the product dimension, so
    neither join moves fact rows across the network.
    """
    window = trailing_days(dim_date, days).select("date_key")
    since = window.select(F.min("date_key")).scalar()
    per_product = (fact_sales.where(F.col("date_key") >= since).join(window, "date_key", "left_semi")
                             .groupBy("product_sk")
                             .agg(F.sum("amount").alias("s"), F.sum("quantity").alias("q")))
    named = (per_product.join(dim_product.select("product_sk", "stock_code", "description"), "product_sk")
                        .groupBy("stock_code", "description")
                        .agg(F.sum("s").cast(REVENUE_TYPE).alias("revenue_30d"),
                             F.sum("q").cast("bigint").alias("qty_30d")))
    return top_k(named, "revenue_30d", k, [F.col("stock_code").asc()])


def undated_orders(stg_orders: DataFrame) -> DataFrame:
    """Staged invoices without a date: they can never reach a fact."""
    return stg_orders.where(F.col("invoice_date").isNull()).select("invoice_no", "customer_id")


def duplicate_raw_customers(raw_customers: DataFrame) -> DataFrame:
    """Stored customer_id texts (NULL included) with more than one RAW row over all batches."""
    return (raw_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"))
                         .where(F.col("n_rows") > 1))


def raw_customers_many_countries(raw_customers: DataFrame) -> DataFrame:
    """Customers recorded under two or more countries in RAW, with the batches involved."""
    rows = (raw_customers.select(try_numeric_id(blank_to_null("customer_id")).alias("customer_id"),
                                 blank_to_null("country").alias("country"), "batch_id")
                         .where(F.col("customer_id").isNotNull()))
    return (rows.groupBy("customer_id")
                .agg(F.count_distinct("country").alias("n_countries"),
                     F.count_distinct("batch_id").alias("n_batches"))
                .where(F.col("n_countries") >= 2))


def late_invoices(raw_orders: DataFrame, min_days: int = 2) -> DataFrame:
    """Invoices that first landed ``min_days`` or more days after their invoice date, with the delay.

    Per cleaned invoice number (aggregated map-side): its earliest parseable
    date over all batches and its first ingestion time; undated invoices and
    rows without an ingestion time are left out.
    """
    rows = raw_orders.select(blank_to_null("invoice_no").alias("invoice_no"),
                             try_staging_date(blank_to_null("invoice_date")).alias("invoice_date"),
                             "ingestion_time")
    per_invoice = (rows.where(F.col("invoice_no").isNotNull())
                       .groupBy("invoice_no")
                       .agg(F.min("invoice_date").alias("invoice_date"),
                            F.min("ingestion_time").alias("first_landed")))
    delay = F.datediff(F.to_date("first_landed"), F.to_date("invoice_date"))
    return (per_invoice.where(F.col("invoice_date").isNotNull() & F.col("first_landed").isNotNull())
                       .withColumn("delay_days", delay)
                       .where(F.col("delay_days") >= min_days))


def sales_star_join(fact_sales: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                    dim_customer: DataFrame) -> DataFrame:
    """Sale lines with calendar, product and customer attributes (customer may be NULL)."""
    return (fact_sales
            .join(dim_date.select("date_key", "full_date", "year", "month"), "date_key")
            .join(dim_product.select("product_sk", "stock_code", "description"), "product_sk")
            .join(dim_customer.select("customer_sk", "customer_id", "country"), "customer_sk", "left")
            .select("invoice_no", "line_no", "full_date", "year", "month", "stock_code", "description",
                    "customer_id", "country", "quantity", "amount"))


def orphan_order_items(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Staged lines whose invoice has no staged order."""
    return find_orphans(stg_order_items, stg_orders, ["invoice_no"])


def batch_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows landed per RAW table and batch, with the batch's first ingestion time."""
    parts = [df.groupBy("batch_id")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.min("ingestion_time").alias("first_ingestion"))
               .select(F.lit(entity).alias("entity"), "batch_id", "n_rows", "first_ingestion")
             for entity, df in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs over a folder of tables ------------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    configure(spark)
    return TableFolder(spark, tables_dir)


def run_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return monthly_revenue(t.fact_sales, t.dim_date)


def run_monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return monthly_revenue_by_country(t.fact_sales, t.dim_date, t.dim_customer)


def run_aov_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return aov_by_month(t.fact_sales, t.dim_date)


def run_top_products_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return top_products(t.fact_sales, t.dim_product, t.dim_date)


def run_undated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undated_orders(_tables(spark, tables_dir).stg_orders)


def run_duplicate_raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_raw_customers(_tables(spark, tables_dir).raw_customers)


def run_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return invoice_totals(t.fact_sales, t.dim_date)


def run_late_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_invoices(_tables(spark, tables_dir).raw_orders)


def run_sales_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return sales_star_join(t.fact_sales, t.dim_date, t.dim_product, t.dim_customer)


def run_monthly_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return monthly_adjustments(t.fact_adjustments, t.dim_date)


def run_raw_customers_many_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_customers_many_countries(_tables(spark, tables_dir).raw_customers)


def run_orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return orphan_order_items(t.stg_order_items, t.stg_orders)


def run_batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_row_counts(_tables(spark, tables_dir).raw())


# --- the same results in SQL, over tables registered under their names -----------------------

MONTHLY_REVENUE_SQL = """
WITH per_day AS (SELECT date_key, sum(amount) AS amount FROM fact_sales GROUP BY date_key)
SELECT year, month, printf('%04d-%02d', year, month) AS month_label, CAST(sum(amount) AS DECIMAL(24,4)) AS revenue
FROM per_day JOIN dim_date USING (date_key)
GROUP BY year, month ORDER BY year, month
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = """
SELECT d.year, d.month, strftime(d.full_date, '%Y-%m') AS month_label, c.country,
       CAST(sum(f.amount) AS DECIMAL(24,4)) AS revenue
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN dim_customer c ON c.customer_sk = f.customer_sk
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 4
"""

INVOICE_TOTALS_SQL = """
SELECT f.invoice_no, CAST(sum(f.amount) AS DECIMAL(24,4)) AS invoice_amount,
       min(d.full_date) AS order_date, count(*) AS n_lines
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY f.invoice_no
"""

AOV_BY_MONTH_SQL = """
WITH totals AS (SELECT invoice_no, min(date_key) AS date_key, CAST(sum(amount) AS DECIMAL(24,4)) AS total
                FROM fact_sales SEMI JOIN dim_date USING (date_key) GROUP BY invoice_no)
SELECT year, month, printf('%04d-%02d', year, month) AS month_label, CAST(avg(total) AS DECIMAL(28,8)) AS aov
FROM totals JOIN dim_date USING (date_key)
GROUP BY year, month ORDER BY year, month
"""

TOP_PRODUCTS_30D_SQL = """
WITH recent AS (SELECT date_key FROM dim_date
                WHERE full_date + INTERVAL 30 DAY > (SELECT max(full_date) FROM dim_date)),
sold AS (SELECT product_sk, sum(amount) AS amount, sum(quantity) AS units
         FROM fact_sales SEMI JOIN recent USING (date_key) GROUP BY product_sk)
SELECT stock_code, description, CAST(sum(amount) AS DECIMAL(24,4)) AS revenue_30d, CAST(sum(units) AS BIGINT) AS qty_30d
FROM sold JOIN dim_product USING (product_sk)
GROUP BY stock_code, description ORDER BY revenue_30d DESC, stock_code LIMIT 20
"""

#: The KPI views' statements over the tables fact_sales, dim_date and dim_product.
VIEW_SQL = {"v_monthly_revenue": MONTHLY_REVENUE_SQL, "v_aov_by_month": AOV_BY_MONTH_SQL,
            "v_top_products_30d": TOP_PRODUCTS_30D_SQL}

UNDATED_ORDERS_SQL = "SELECT invoice_no, customer_id FROM stg_orders WHERE invoice_date IS NULL"

DUPLICATE_RAW_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS n_rows FROM raw_customers GROUP BY customer_id HAVING count(*) > 1
"""

RAW_CUSTOMERS_MANY_COUNTRIES_SQL = """
SELECT customer_id, count(DISTINCT country) AS n_countries, count(DISTINCT batch_id) AS n_batches FROM (
  SELECT CAST(try_cast(nullif(trim(customer_id), '') AS DECIMAL(38,0)) AS BIGINT) AS customer_id,
         nullif(trim(country), '') AS country, batch_id FROM raw_customers)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT country) >= 2
"""

LATE_INVOICES_SQL = """
WITH r AS (
  SELECT nullif(trim(invoice_no), '') AS invoice_no,
         CASE WHEN nullif(trim(invoice_date), '') IS NULL THEN NULL
              WHEN contains(invoice_date, '/') THEN try_strptime(trim(invoice_date),
                   ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
              ELSE try_strptime(trim(invoice_date), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END AS d,
         ingestion_time
  FROM raw_orders),
p AS (SELECT invoice_no, min(d) AS invoice_date, min(ingestion_time) AS first_landed
      FROM r WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT invoice_no, invoice_date, first_landed,
       CAST(date_diff('day', CAST(invoice_date AS DATE), CAST(first_landed AS DATE)) AS INTEGER) AS delay_days
FROM p WHERE invoice_date IS NOT NULL AND first_landed IS NOT NULL
  AND date_diff('day', CAST(invoice_date AS DATE), CAST(first_landed AS DATE)) >= 2
"""

SALES_STAR_JOIN_SQL = """
SELECT f.invoice_no, f.line_no, d.full_date, d.year, d.month, p.stock_code, p.description,
       c.customer_id, c.country, f.quantity, f.amount
FROM fact_sales f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_product p ON p.product_sk = f.product_sk
LEFT JOIN dim_customer c ON c.customer_sk = f.customer_sk
"""

MONTHLY_ADJUSTMENTS_SQL = """
SELECT d.year, d.month, strftime(d.full_date, '%Y-%m') AS month_label, count(*) AS n_lines,
       CAST(sum(f.amount) AS DECIMAL(24,4)) AS total_amount
FROM fact_adjustments f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.* FROM stg_order_items i WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.invoice_no = i.invoice_no)
"""

BATCH_ROW_COUNTS_SQL = """
SELECT 'customers' AS entity, batch_id, count(*) AS n_rows, min(ingestion_time) AS first_ingestion
FROM raw_customers GROUP BY batch_id
UNION ALL SELECT 'products', batch_id, count(*), min(ingestion_time) FROM raw_products GROUP BY batch_id
UNION ALL SELECT 'orders', batch_id, count(*), min(ingestion_time) FROM raw_orders GROUP BY batch_id
UNION ALL SELECT 'order_items', batch_id, count(*), min(ingestion_time) FROM raw_order_items GROUP BY batch_id
"""
