"""Feed → four entity extracts, plus feed audits that make silent row loss visible.

Extraction compares keys untrimmed and case-sensitively, filters before it
deduplicates, and lets the first row in file order (file_name, line_number)
win. Each ``run_*`` function is the job over a folder of tables; the other
functions are DataFrame operators that the loads reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import (blank_to_null, is_adjustment, null_safe_row_hash,
                                         parse_feed_date, try_numeric_id, try_price, try_quantity)
from tillroll.operators.dedup import distinct_rows, file_order, keep_first
from tillroll.session import configure
from tillroll.sources.feed import read_feed
from tillroll.sources.tables import TableFolder

# --- operators over the typed feed --------------------------------------------------------


def extract_customers(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Distinct (customer_id, country) text pairs of rows that have a customer ID."""
    return distinct_rows(feed.where(F.col("customer_id").isNotNull()), [*per, "customer_id", "country"])


def extract_products(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per stock code, the description and price of its first row (returns included)."""
    rows = feed.where(F.col("stock_code").isNotNull())
    return keep_first(rows, [*per, "stock_code"], file_order()).select(
        *per, "stock_code", "description", "unit_price")


def extract_orders(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per invoice, date and customer of its first row having both invoice number and customer ID."""
    rows = feed.where(F.col("invoice_no").isNotNull() & F.col("customer_id").isNotNull())
    return keep_first(rows, [*per, "invoice_no"], file_order()).select(
        *per, "invoice_no", "invoice_date", "customer_id")


def extract_order_items(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per (invoice, stock code), the first row with a positive quantity; repeats are dropped."""
    rows = feed.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull()
                      & (F.col("quantity") > 0))
    return keep_first(rows, [*per, "invoice_no", "stock_code"], file_order()).select(
        *per, "invoice_no", "stock_code", "quantity", "unit_price")


def trim_keys(feed: DataFrame) -> DataFrame:
    """Invoice and stock-code keys trimmed of spaces, blank as NULL.

    Applied before extraction, "first row in file order wins" then also
    decides between a key and its padded copy ('503016' and '503016 '),
    which would otherwise reach staging as two different rows for one key.
    """
    return feed.withColumns({"invoice_no": blank_to_null("invoice_no"),
                             "stock_code": blank_to_null("stock_code")})


def extract_all(feed: DataFrame, trimmed: bool = False, per: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The four extracts of one feed, keyed by entity name.

    ``trimmed`` extracts on trimmed keys; ``per`` extracts separately within
    each value of those columns (e.g. per feed file).
    """
    if trimmed:
        feed = trim_keys(feed)
    return {"customers": extract_customers(feed, per), "products": extract_products(feed, per),
            "orders": extract_orders(feed, per), "order_items": extract_order_items(feed, per)}


# --- audits over the landed feed ---------------------------------------------------------

LOSS_RULES = ("no_invoice_or_code", "not_positive_quantity", "repeated_line", "anonymous",
              "undated", "no_price", "adjustment")


def feed_row_loss(feed_lines: DataFrame) -> DataFrame:
    """How many feed rows each rule keeps out of the facts, each rule counted over all rows.

    Rows that are not the first of their (InvoiceNo, StockCode) number the
    rows minus the number of such keys, so the count needs only a grouped
    count (aggregated map-side) rather than a sort of the feed by key.
    """
    qty = try_quantity("Quantity")
    price = try_price("UnitPrice")
    rules = feed_lines.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("InvoiceNo").isNull() | F.col("StockCode").isNull()).alias("no_invoice_or_code"),
        F.count_if(qty.isNull() | (qty <= 0)).alias("not_positive_quantity"),
        F.count_if(F.col("CustomerID").isNull()).alias("anonymous"),
        F.count_if(parse_feed_date("InvoiceDate").isNull()).alias("undated"),
        F.count_if(F.col("UnitPrice").isNull()).alias("no_price"),
        F.count_if(F.coalesce(is_adjustment(price, F.col("StockCode")), F.lit(False))).alias("adjustment"))
    n_keys = feed_lines.groupBy("InvoiceNo", "StockCode").agg(F.lit(1).alias("_one")).select(
        F.count(F.lit(1))).scalar()
    counts = rules.withColumn("repeated_line", F.col("_rows") - n_keys)
    stack = ", ".join(f"'{r}', {r}" for r in LOSS_RULES)
    return counts.selectExpr(f"stack({len(LOSS_RULES)}, {stack}) as (rule, n_rows)")


def returns_by_month(feed_lines: DataFrame) -> DataFrame:
    """Credit notes per month of their invoice date: the returns that never reach the facts.

    Credit-note lines are feed rows whose invoice number starts with 'C'
    (the prefix filter is pushed into the scan). Rows landed twice under the
    same file and line count once, and files sent again not at all. Per year and month of the parsed date
    (undated lines are left out): credit notes, lines, units returned and
    value returned (both as positive numbers, quantity times price).
    """
    credit = (feed_lines.where(F.col("InvoiceNo").startswith("C"))
                        .dropDuplicates(["file_name", "line_number"])
                        .join(repeated_files(feed_lines), "file_name", "left_anti"))
    typed = credit.select(F.col("InvoiceNo").alias("invoice_no"),
                          parse_feed_date("InvoiceDate").alias("d"),
                          try_quantity("Quantity").alias("q"), try_price("UnitPrice").alias("p"))
    return (typed.where(F.col("d").isNotNull())
                 .groupBy(F.year("d").alias("year"), F.month("d").alias("month"),
                          F.date_format("d", "yyyy-MM").alias("month_label"))
                 .agg(F.count_distinct("invoice_no").alias("n_credit_notes"),
                      F.count(F.lit(1)).alias("n_lines"),
                      (-F.sum("q")).cast("bigint").alias("units_returned"),
                      (-F.sum(F.col("q") * F.col("p"))).cast("decimal(24,4)").alias("value_returned"))
                 .orderBy("year", "month"))


def duplicate_feed_rows(feed_lines: DataFrame) -> DataFrame:
    """(file_name, line_number) pairs landed more than once, with their number of copies."""
    return (feed_lines.groupBy("file_name", "line_number").agg(F.count(F.lit(1)).alias("copies"))
                      .where(F.col("copies") > 1))


_CONTENT = ("line_number",) + ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                               "UnitPrice", "CustomerID", "Country")


def repeated_files(feed_lines: DataFrame) -> DataFrame:
    """``(file_name, first_file)``: every file whose content an earlier name already has, with the first such name.

    A file's content is its set of (line_number, eight fields) after collapsing
    rows landed twice. A fingerprint per file (line count and two independent sums
    of row hashes) finds files that may be equal, from hashes alone. Each of them is
    then compared line by line with the first one of its fingerprint only, so k copies
    cost k reads, and equal hashes of different rows can't call two files equal.
    """
    first = null_safe_row_hash(*_CONTENT)
    hashed = feed_lines.select("file_name", "line_number", first.alias("_h1"), F.xxhash64(first, F.lit("salt")).alias("_h2")).distinct()
    prints = hashed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("s2"))
    firsts = prints.groupBy("n", "s1", "s2").agg(F.min("file_name").alias("first_file"), F.count("*").alias("files")).where("files > 1")
    candidates = prints.join(firsts, ["n", "s1", "s2"]).where("file_name > first_file").select("file_name", "first_file", "n")
    rows = feed_lines.select("file_name", *_CONTENT)
    sent = candidates.join(rows, "file_name").distinct()
    others = (rows.select(F.col("file_name").alias("o_file"), *[F.col(c).alias(f"o_{c}") for c in _CONTENT])
                  .join(firsts.select(F.col("first_file").alias("o_file")), "o_file", "left_semi").distinct())
    same_line = F.expr(" AND ".join(f"{c} <=> o_{c}" for c in _CONTENT[1:]))
    matched = sent.join(others, (F.col("first_file") == F.col("o_file"))
                        & (F.col("line_number") == F.col("o_line_number"))).where(same_line)
    return (matched.groupBy("file_name", "first_file", "n").agg(F.count(F.lit(1)).alias("same"))
                   .where(F.col("same") == F.col("n")).select("file_name", "first_file"))


def resent_feed_files(feed_lines: DataFrame) -> DataFrame:
    """Pairs of files with identical content: the later name is the re-sent copy."""
    before = Window.partitionBy("first_file").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    copies = repeated_files(feed_lines).withColumn("earlier", F.collect_list("file_name").over(before))
    return copies.select("file_name", F.explode(F.concat(F.array("first_file"), "earlier")).alias("original_file"))


def feed_customers_many_countries(feed_lines: DataFrame) -> DataFrame:
    """Customers whose feed rows name two or more distinct (trimmed, non-blank) countries."""
    rows = feed_lines.select(try_numeric_id(blank_to_null("CustomerID")).alias("customer_id"),
                             blank_to_null("Country").alias("country"))
    return (rows.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
                .groupBy("customer_id").agg(F.count_distinct("country").alias("n_countries"))
                .where(F.col("n_countries") >= 2))


# --- jobs over a folder of tables ------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_feed(TableFolder(spark, tables_dir).feed_lines)


def run_read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir)


def run_extract_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return extract_customers(TableFolder(spark, tables_dir).feed_lines.withColumnsRenamed(
        {"CustomerID": "customer_id", "Country": "country"}))


def run_extract_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_products(_feed(spark, tables_dir))


def run_extract_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_orders(_feed(spark, tables_dir))


def run_extract_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_order_items(_feed(spark, tables_dir))


def run_feed_row_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return feed_row_loss(TableFolder(spark, tables_dir).feed_lines)


def run_returns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return returns_by_month(TableFolder(spark, tables_dir).feed_lines)


def run_duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return duplicate_feed_rows(TableFolder(spark, tables_dir).feed_lines)


def run_resent_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return resent_feed_files(TableFolder(spark, tables_dir).feed_lines)


def run_feed_customers_many_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return feed_customers_many_countries(TableFolder(spark, tables_dir).feed_lines)


# --- the same results in SQL, over tables registered under their names -----------------------

FEED_DATE_SQL = ("try_strptime({c}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', "
                 "'%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])")
INT_TEXT_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN try_cast(trim({c}) AS INTEGER) END"

READ_FEED_SQL = f"""
SELECT file_name, line_number, InvoiceNo AS invoice_no, StockCode AS stock_code,
       Description AS description, {INT_TEXT_SQL.format(c='Quantity')} AS quantity,
       {FEED_DATE_SQL.format(c='InvoiceDate')} AS invoice_date,
       CAST(UnitPrice AS DECIMAL(12,4)) AS unit_price, CustomerID AS customer_id, Country AS country
FROM feed_lines
"""

EXTRACT_CUSTOMERS_SQL = """
SELECT DISTINCT CustomerID AS customer_id, Country AS country
FROM feed_lines WHERE CustomerID IS NOT NULL
"""

EXTRACT_PRODUCTS_SQL = """
SELECT stock_code, description, unit_price FROM (
  SELECT StockCode AS stock_code, Description AS description,
         CAST(UnitPrice AS DECIMAL(12,4)) AS unit_price,
         row_number() OVER (PARTITION BY StockCode ORDER BY file_name, line_number) AS rn
  FROM feed_lines WHERE StockCode IS NOT NULL) WHERE rn = 1
"""

EXTRACT_ORDERS_SQL = f"""
SELECT invoice_no, invoice_date, customer_id FROM (
  SELECT InvoiceNo AS invoice_no, {FEED_DATE_SQL.format(c='InvoiceDate')} AS invoice_date,
         CustomerID AS customer_id,
         row_number() OVER (PARTITION BY InvoiceNo ORDER BY file_name, line_number) AS rn
  FROM feed_lines WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL) WHERE rn = 1
"""

EXTRACT_ORDER_ITEMS_SQL = f"""
SELECT invoice_no, stock_code, quantity, unit_price FROM (
  SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, {INT_TEXT_SQL.format(c='Quantity')} AS quantity,
         CAST(UnitPrice AS DECIMAL(12,4)) AS unit_price,
         row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY file_name, line_number) AS rn
  FROM feed_lines
  WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND {INT_TEXT_SQL.format(c='Quantity')} > 0)
WHERE rn = 1
"""

FEED_ROW_LOSS_SQL = f"""
WITH f AS (
  SELECT *, {INT_TEXT_SQL.format(c='Quantity')} AS q, CAST(UnitPrice AS DECIMAL(12,4)) AS p,
         row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY file_name, line_number) AS rn
  FROM feed_lines)
SELECT rule, n_rows FROM (
  SELECT 'no_invoice_or_code' AS rule, count(*) FILTER (WHERE InvoiceNo IS NULL OR StockCode IS NULL) AS n_rows FROM f
  UNION ALL SELECT 'not_positive_quantity', count(*) FILTER (WHERE q IS NULL OR q <= 0) FROM f
  UNION ALL SELECT 'repeated_line', count(*) FILTER (WHERE rn > 1) FROM f
  UNION ALL SELECT 'anonymous', count(*) FILTER (WHERE CustomerID IS NULL) FROM f
  UNION ALL SELECT 'undated', count(*) FILTER (WHERE {FEED_DATE_SQL.format(c='InvoiceDate')} IS NULL) FROM f
  UNION ALL SELECT 'no_price', count(*) FILTER (WHERE UnitPrice IS NULL) FROM f
  UNION ALL SELECT 'adjustment', count(*) FILTER (WHERE p < 0 OR StockCode = 'B') FROM f)
"""

DUPLICATE_FEED_ROWS_SQL = """
SELECT file_name, line_number, count(*) AS copies
FROM feed_lines GROUP BY file_name, line_number HAVING count(*) > 1
"""

RESENT_FEED_FILES_SQL = """
WITH r AS (SELECT DISTINCT file_name, line_number, InvoiceNo, StockCode, Description, Quantity,
                  InvoiceDate, UnitPrice, CustomerID, Country FROM feed_lines),
n AS (SELECT file_name, count(*) AS n FROM r GROUP BY file_name),
same AS (
  SELECT a.file_name, b.file_name AS original_file, count(*) AS k
  FROM r a JOIN r b ON a.line_number = b.line_number AND a.file_name > b.file_name
   AND a.InvoiceNo IS NOT DISTINCT FROM b.InvoiceNo AND a.StockCode IS NOT DISTINCT FROM b.StockCode
   AND a.Description IS NOT DISTINCT FROM b.Description AND a.Quantity IS NOT DISTINCT FROM b.Quantity
   AND a.InvoiceDate IS NOT DISTINCT FROM b.InvoiceDate AND a.UnitPrice IS NOT DISTINCT FROM b.UnitPrice
   AND a.CustomerID IS NOT DISTINCT FROM b.CustomerID AND a.Country IS NOT DISTINCT FROM b.Country
  GROUP BY 1, 2)
SELECT s.file_name, s.original_file FROM same s
JOIN n na ON na.file_name = s.file_name JOIN n nb ON nb.file_name = s.original_file
WHERE s.k = na.n AND s.k = nb.n
"""

FEED_CUSTOMERS_MANY_COUNTRIES_SQL = """
SELECT customer_id, count(DISTINCT country) AS n_countries FROM (
  SELECT CAST(try_cast(nullif(trim(CustomerID), '') AS DECIMAL(38,0)) AS BIGINT) AS customer_id,
         nullif(trim(Country), '') AS country FROM feed_lines)
WHERE customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT country) >= 2
"""

RETURNS_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT InvoiceNo, {FEED_DATE_SQL.format(c='InvoiceDate')} AS d, {INT_TEXT_SQL.format(c='Quantity')} AS q,
         CAST(UnitPrice AS DECIMAL(12,4)) AS p,
         row_number() OVER (PARTITION BY file_name, line_number) AS copy
  FROM feed_lines WHERE starts_with(InvoiceNo, 'C')
    AND file_name NOT IN (SELECT file_name FROM ({RESENT_FEED_FILES_SQL}) AS resent))
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%Y-%m') AS month_label,
       count(DISTINCT InvoiceNo) AS n_credit_notes, count(*) AS n_lines,
       CAST(-sum(q) AS BIGINT) AS units_returned, CAST(-sum(q * p) AS DECIMAL(24,4)) AS value_returned
FROM c WHERE copy = 1 AND d IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""
