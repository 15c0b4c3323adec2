"""Analyses over the warehouse: returns, product history, customer loyalty, baskets and reconciliation.

Each one reduces its rows on their keys before it joins or ranks them, so a
wholesaler or best-seller with a large share of all rows costs each later task
no more than its days, months or batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import (blank_to_null, date_key, is_adjustment, is_sale, parse_feed_date, try_numeric_id,
                                         try_price, try_quantity)
from tillroll.operators.dedup import file_order, keep_first, keep_latest
from tillroll.plans.kpis import REVENUE_TYPE
from tillroll.plans.staging import clean_products, unconverted
from tillroll.plans.star import BAD_DEBT_CODES, dated_lines
from tillroll.session import configure
from tillroll.sources.tables import TableFolder


def product_history(raw_products: DataFrame) -> DataFrame:
    """Every version of a product's description and price, with the batches between which it held.

    A batch gives a product one state, chosen as staging does; a version begins
    where the state differs from the batch before that mentions the product.
    """
    rows = clean_products(raw_products.where(~unconverted("unit_price", try_price)), strict=False)
    states = keep_latest(rows, ["stock_code", "batch_id"], "ingestion_time",
                         [F.col("description").asc_nulls_last(), F.col("unit_price").asc_nulls_last()])
    in_order = Window.partitionBy("stock_code").orderBy("batch_id")
    state = F.struct("description", "unit_price")
    begins = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_order))).where(~F.col("_same"))
    return begins.select("stock_code", F.row_number().over(in_order).alias("version"), "description", "unit_price",
                         F.col("batch_id").alias("valid_from"), F.lead("batch_id").over(in_order).alias("valid_to"))


def cohort_retention(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of its customers bought, and for how much."""
    per_day = fact_sales.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk", "date_key").agg(F.sum("amount").alias("s"))
    per_month = (per_day.join(dim_date.select("date_key", "year", "month"), "date_key")
                        .groupBy("customer_sk", (F.col("year") * 12 + F.col("month") - 1).alias("t"))
                        .agg(F.sum("s").alias("s")))
    first = F.min("t").over(Window.partitionBy("customer_sk"))
    cohorts = (per_month.withColumn("first", first)
                        .groupBy("first", (F.col("t") - F.col("first")).cast("int").alias("months_since"))
                        .agg(F.count("*").alias("n_customers"), F.sum("s").cast(REVENUE_TYPE).alias("revenue")))
    size = F.max("n_customers").over(Window.partitionBy("first"))
    label = F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM")
    return cohorts.select(label.alias("cohort"), "months_since", size.alias("cohort_size"), "n_customers", "revenue")


def products_bought_together(fact_sales: DataFrame, dim_product: DataFrame, min_percent: int = 1) -> DataFrame:
    """Pairs of products found together in at least ``min_percent`` percent of all invoices.

    A product of such a pair is itself in that many invoices. Only those
    products are paired, and there are at most ``100 / min_percent`` times as many
    of them as an average invoice has products, whatever the volume.
    """
    baskets = (fact_sales.select("invoice_no", "product_sk").distinct()
                         .join(dim_product.select("product_sk", "stock_code"), "product_sk")
                         .select("invoice_no", "stock_code").distinct())
    total = baskets.select(F.count_distinct("invoice_no")).scalar()
    often = F.col("n") * 100 >= total * min_percent
    products = baskets.groupBy("stock_code").agg(F.count("*").alias("n")).where(often)
    held = (baskets.join(products.select("stock_code"), "stock_code")
                   .groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes")))
    pairs = (held.select("codes", F.posexplode("codes").alias("at", "stock_code_a"))
                 .select("stock_code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("stock_code_b"))
                 .groupBy("stock_code_a", "stock_code_b").agg(F.count("*").alias("n")).where(often))
    a = products.select(F.col("stock_code").alias("stock_code_a"), F.col("n").cast("double").alias("n_a"))
    b = products.select(F.col("stock_code").alias("stock_code_b"), F.col("n").cast("double").alias("n_b"))
    return pairs.join(a, "stock_code_a").join(b, "stock_code_b").select(
        "stock_code_a", "stock_code_b", F.col("n").alias("n_baskets"), (F.col("n") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n") / F.col("n_b")).alias("confidence_ba"), (F.col("n") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def match_returns_to_sales(feed_lines: DataFrame, fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                           dim_date: DataFrame) -> DataFrame:
    """For each returned line, the customer's latest earlier sale of the product, if there is one.

    Sales shrink to one row per customer, product and day, and then to one list of
    days per customer and product, which each return searches on its own.
    """
    rows = feed_lines.select("file_name", "line_number", blank_to_null("InvoiceNo").alias("invoice_no"),
                             blank_to_null("StockCode").alias("stock_code"), try_quantity("Quantity").alias("quantity"),
                             try_numeric_id(blank_to_null("CustomerID")).alias("customer_id"),
                             F.to_date(parse_feed_date("InvoiceDate")).alias("return_day"))
    returns = keep_first(rows.where("quantity < 0 and invoice_no is not null and stock_code is not null"),
                         ["invoice_no", "stock_code"], file_order())
    days = (fact_sales.groupBy("customer_sk", "product_sk", "date_key").agg(F.max("invoice_no").alias("invoice"))
                      .join(dim_date.select("date_key", F.col("full_date").alias("day")), "date_key")
                      .join(dim_customer.select("customer_sk", "customer_id"), "customer_sk")
                      .join(dim_product.select("product_sk", "stock_code"), "product_sk")
                      .groupBy("customer_id", "stock_code", "day").agg(F.max("invoice").alias("invoice"))
                      .groupBy("customer_id", "stock_code").agg(F.collect_list(F.struct("day", "invoice")).alias("sales")))
    sale = F.array_max(F.filter("sales", lambda s: s["day"] <= F.col("return_day")))
    return (returns.join(days, ["customer_id", "stock_code"], "left").withColumn("sale", sale)
                   .select("invoice_no", "stock_code", "customer_id", "return_day", "quantity",
                           F.col("sale.invoice").alias("sale_invoice_no"),
                           F.datediff("return_day", "sale.day").alias("days_since_sale")))


def reconcile_facts(stg_order_items: DataFrame, stg_orders: DataFrame, facts: dict[str, DataFrame], dim_customer: DataFrame,
                    dim_product: DataFrame) -> DataFrame:
    """Invoice lines on which a fact and staging disagree: missing, extra, repeated or changed.

    Both sides are stacked and grouped once per table, invoice and stock code.
    """
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(24,4)")
    table = F.when(is_adjustment(codes=BAD_DEBT_CODES), "fact_adjustments").when(is_sale(codes=BAD_DEBT_CODES), "fact_sales")
    rows = (dated_lines(stg_order_items, stg_orders)
            .select(table.alias("table_name"), "invoice_no", "stock_code", F.lit(True).alias("staged"), amount.alias("amount"),
                    F.struct("quantity", "unit_price", "customer_id", date_key("invoice_date").alias("date_key"),
                             amount.alias("amount")).alias("line"))
            .where("table_name is not null"))
    for name, fact in facts.items():
        keyed = (fact.join(dim_product.select("product_sk", "stock_code"), "product_sk", "left")
                     .join(dim_customer.select("customer_sk", "customer_id"), "customer_sk", "left")
                     .withColumn("amount", F.col("amount").cast("decimal(24,4)")))
        rows = rows.unionByName(keyed.select(F.lit(name).alias("table_name"), "invoice_no", "stock_code", F.lit(False).alias("staged"),
                                             "amount", F.struct("quantity", "unit_price", "customer_id", "date_key", "amount").alias("line")))

    def of(staged: bool, column: str) -> Column:
        return F.when(F.col("staged") == staged, F.col(column))

    groups = rows.groupBy("table_name", "invoice_no", "stock_code").agg(
        F.count(of(True, "staged")).alias("n_staged"), F.count(of(False, "staged")).alias("n_fact"),
        F.max(of(True, "line")).alias("expected"), F.max(of(False, "line")).alias("loaded"),
        F.max(of(True, "amount")).alias("staged_amount"), F.sum(of(False, "amount")).cast("decimal(24,4)").alias("fact_amount"))
    problem = (F.when(F.col("n_fact") == 0, "missing").when(F.col("n_staged") == 0, "extra").when(F.col("n_fact") > 1, "repeated")
                .when(~F.col("expected").eqNullSafe(F.col("loaded")), "changed"))
    return (groups.select("table_name", "invoice_no", "stock_code", problem.alias("problem"), "staged_amount", "fact_amount")
                  .where("problem is not null"))


# --- jobs over a folder of tables ------------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    configure(spark)
    return TableFolder(spark, tables_dir)


def run_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_history(_tables(spark, tables_dir).raw_products)


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohort_retention(t.fact_sales, t.dim_date)


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return products_bought_together(t.fact_sales, t.dim_product)


def run_match_returns_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return match_returns_to_sales(t.feed_lines, t.fact_sales, t.dim_customer, t.dim_product, t.dim_date)


def run_reconcile_facts_with_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reconcile_facts(t.stg_order_items, t.stg_orders, {"fact_sales": t.fact_sales, "fact_adjustments": t.fact_adjustments},
                           t.dim_customer, t.dim_product)


# --- the same results in SQL, over tables registered under their names -----------------------

PRODUCT_HISTORY_SQL = """
WITH cleaned AS (
  SELECT nullif(trim(stock_code, ' '), '') AS c, nullif(trim(description, ' '), '') AS d, nullif(trim(unit_price, ' '), '') AS t,
         try_cast(t AS DECIMAL(12,4)) AS p, batch_id AS b, ingestion_time AS i FROM raw_products),
states AS (
  SELECT * FROM cleaned WHERE c IS NOT NULL AND (t IS NULL OR p IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY c, b ORDER BY i DESC NULLS LAST, d NULLS LAST, p NULLS LAST) = 1),
begins AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY c ORDER BY b)
  QUALIFY lag(b) OVER w IS NULL OR lag(d) OVER w IS DISTINCT FROM d OR lag(p) OVER w IS DISTINCT FROM p)
SELECT c, row_number() OVER w, d, p, b, lead(b) OVER w FROM begins WINDOW w AS (PARTITION BY c ORDER BY b)
"""

COHORT_RETENTION_SQL = """
WITH sales AS (
  SELECT customer_sk AS c, date_trunc('month', full_date) AS m, amount FROM fact_sales JOIN dim_date USING (date_key)
  WHERE customer_sk IS NOT NULL),
firsts AS (SELECT c, min(m) AS f FROM sales GROUP BY c),
sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY f)
SELECT strftime(f, '%Y-%m'), date_diff('month', f, m), any_value(n), count(DISTINCT c), CAST(sum(amount) AS DECIMAL(24,4))
FROM sales JOIN firsts USING (c) JOIN sizes USING (f) GROUP BY f, m
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT invoice_no AS i, stock_code AS c FROM fact_sales JOIN dim_product USING (product_sk)),
total AS (SELECT count(DISTINCT i) AS t FROM held),
single AS (SELECT c, count(*) AS n FROM held GROUP BY c),
pair AS (SELECT a.c AS a, b.c AS b, count(*) AS n FROM held a JOIN held b ON a.i = b.i AND a.c < b.c GROUP BY 1, 2)
SELECT a, b, pair.n, pair.n / x.n, pair.n / y.n, pair.n * t / (x.n * y.n)
FROM pair JOIN single x ON x.c = a JOIN single y ON y.c = b, total WHERE pair.n * 100 >= t
"""

MATCH_RETURNS_TO_SALES_SQL = """
WITH returned AS (
  SELECT nullif(trim(InvoiceNo, ' '), '') AS i, nullif(trim(StockCode, ' '), '') AS s,
         CAST(round(try_cast(CustomerID AS DECIMAL(28,8))) AS BIGINT) AS c, try_cast(Quantity AS INTEGER) AS q,
         CAST(try_strptime(InvoiceDate, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS DATE) AS d
  FROM feed_lines WHERE try_cast(Quantity AS INTEGER) < 0 AND i IS NOT NULL AND s IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i, s ORDER BY file_name, line_number) = 1),
sold AS (
  SELECT customer_id AS c, stock_code AS s, full_date AS d, invoice_no AS i FROM fact_sales
  JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk) JOIN dim_date USING (date_key))
SELECT r.i, r.s, r.c, r.d, r.q, sold.i, date_diff('day', sold.d, r.d)
FROM returned r LEFT JOIN sold ON sold.c = r.c AND sold.s = r.s AND sold.d <= r.d
QUALIFY row_number() OVER (PARTITION BY r.i, r.s ORDER BY sold.d DESC NULLS LAST, sold.i DESC) = 1
"""

RECONCILE_FACTS_SQL = """
WITH loaded AS (
  SELECT t, invoice_no AS i, stock_code AS s, quantity AS q, f.unit_price AS p, customer_id AS c, date_key AS k, amount AS a
  FROM (SELECT 'fact_sales' AS t, * EXCLUDE sales_sk FROM fact_sales
        UNION ALL BY NAME SELECT 'fact_adjustments' AS t, * EXCLUDE adj_sk FROM fact_adjustments) f
  LEFT JOIN dim_product USING (product_sk) LEFT JOIN dim_customer USING (customer_sk)),
grouped AS (
  SELECT t, i, s, count(*) AS n, sum(a) AS a, any_value({'q': q, 'p': p, 'c': c, 'k': k, 'a': CAST(a AS DECIMAL(24,4))}) AS line
  FROM loaded GROUP BY ALL),
staged AS (
  SELECT CASE WHEN unit_price < 0 OR stock_code = 'B' THEN 'fact_adjustments' ELSE 'fact_sales' END AS t, invoice_no AS i,
         stock_code AS s, CAST(quantity * unit_price AS DECIMAL(24,4)) AS a,
         {'q': quantity, 'p': unit_price, 'c': customer_id, 'k': CAST(strftime(invoice_date, '%Y%m%d') AS INTEGER), 'a': a} AS line
  FROM stg_order_items JOIN stg_orders USING (invoice_no)
  WHERE invoice_date IS NOT NULL AND (unit_price IS NOT NULL OR stock_code = 'B'))
SELECT coalesce(x.t, y.t), coalesce(x.i, y.i), coalesce(x.s, y.s),
       CASE WHEN y.t IS NULL THEN 'missing' WHEN x.t IS NULL THEN 'extra' WHEN n > 1 THEN 'repeated' ELSE 'changed' END,
       x.a, CAST(y.a AS DECIMAL(24,4))
FROM staged x FULL JOIN grouped y ON x.t = y.t AND x.i = y.i AND x.s = y.s
WHERE x.t IS NULL OR y.t IS NULL OR n > 1 OR x.line IS DISTINCT FROM y.line
"""
