"""Typed schemas of every layer: the flat feed, RAW, staging and the star schema.

Schemas are always given explicitly when reading; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
PRICE = T.DecimalType(12, 4)
AMOUNT = T.DecimalType(14, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The feed as landed: file and 1-based line give the file order; the eight
# business fields are text exactly as exported.
FEED_HEADERS = ("InvoiceNo", "StockCode", "Description", "Quantity",
                "InvoiceDate", "UnitPrice", "CustomerID", "Country")

# CSV header -> snake_case column name used from extraction onwards.
FEED_RENAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

FEED_LINES = _struct(("file_name", S), ("line_number", L), *[(h, S) for h in FEED_HEADERS])
FEED_CSV = _struct(*[(h, S) for h in FEED_HEADERS])

# CSV files as the shops export them, one row per file.
SHOP_FILES = _struct(("file_name", S), ("day_first", T.BooleanType()), ("content", T.BinaryType()))

# RAW: text business columns, stamped per batch.
RAW_CUSTOMERS = _struct(("customer_id", S), ("country", S), ("batch_id", L), ("ingestion_time", TS))
RAW_PRODUCTS = _struct(("stock_code", S), ("description", S), ("unit_price", S),
                       ("batch_id", L), ("ingestion_time", TS))
RAW_ORDERS = _struct(("invoice_no", S), ("invoice_date", S), ("customer_id", S),
                     ("batch_id", L), ("ingestion_time", TS))
RAW_ORDER_ITEMS = _struct(("invoice_no", S), ("stock_code", S), ("quantity", S), ("unit_price", S),
                          ("batch_id", L), ("ingestion_time", TS))

# Staging: typed, one row per natural key.
STG_CUSTOMERS = _struct(("customer_id", L), ("country", S))
STG_PRODUCTS = _struct(("stock_code", S), ("description", S), ("unit_price", PRICE))
STG_ORDERS = _struct(("invoice_no", S), ("invoice_date", TS), ("customer_id", L))
STG_ORDER_ITEMS = _struct(("invoice_no", S), ("stock_code", S), ("quantity", I), ("unit_price", PRICE))

# Star schema.
DIM_CUSTOMER = _struct(("customer_sk", L), ("customer_id", L), ("country", S),
                       ("created_at", TS), ("updated_at", TS))
DIM_PRODUCT = _struct(("product_sk", L), ("stock_code", S), ("description", S), ("unit_price", PRICE),
                      ("created_at", TS), ("updated_at", TS))
DIM_DATE = _struct(("date_key", I), ("full_date", T.DateType()), ("year", I), ("month", I),
                   ("day", I), ("month_name", S))
FACT_COLUMNS = (("invoice_no", S), ("line_no", I), ("customer_sk", L), ("product_sk", L),
                ("date_key", I), ("quantity", I), ("unit_price", PRICE), ("amount", AMOUNT),
                ("batch_id", L), ("loaded_at", TS))
FACT_SALES = _struct(("sales_sk", L), *FACT_COLUMNS)
FACT_ADJUSTMENTS = _struct(("adj_sk", L), *FACT_COLUMNS)

TABLES: dict[str, T.StructType] = {
    "feed_lines": FEED_LINES,
    "feed_files": SHOP_FILES,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "stg_customers": STG_CUSTOMERS,
    "stg_products": STG_PRODUCTS,
    "stg_orders": STG_ORDERS,
    "stg_order_items": STG_ORDER_ITEMS,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
    "fact_adjustments": FACT_ADJUSTMENTS,
}

# The warehouse layers: namespace -> table name -> schema. RAW tables are
# partitioned by batch_id, facts by month.
LAYERS: dict[str, dict[str, T.StructType]] = {
    "raw": {"customers": RAW_CUSTOMERS, "products": RAW_PRODUCTS,
            "orders": RAW_ORDERS, "order_items": RAW_ORDER_ITEMS},
    "stg": {"customers": STG_CUSTOMERS, "products": STG_PRODUCTS,
            "orders": STG_ORDERS, "order_items": STG_ORDER_ITEMS},
    "dw": {"dim_customer": DIM_CUSTOMER, "dim_product": DIM_PRODUCT, "dim_date": DIM_DATE,
           "fact_sales": FACT_SALES, "fact_adjustments": FACT_ADJUSTMENTS},
}

# The four entities of a batch, in the order they are reported.
ENTITIES = ("customers", "products", "orders", "order_items")

# Control tables kept next to the layers by the streaming jobs: which feed
# files were landed as which batch, and which RAW batches staging applied.
FEED_FILES = _struct(("file_name", S), ("batch_id", L), ("n_customers", L), ("n_products", L),
                     ("n_orders", L), ("n_order_items", L), ("n_rows", L))
# Which arrived Parquet files hold rows of which feed file.
FEED_SOURCES = _struct(("batch_id", L), ("file_name", S), ("source", S))
APPLIED_BATCHES = _struct(("batch_id", L), ("accepted", T.BooleanType()))
# RAW rows that a load of the whole history left out, and why.
SET_ASIDE = _struct(("batch_id", L), ("reason", S), ("table_name", S), ("row_key", S), ("value", S))
CONTROL: dict[str, dict[str, T.StructType]] = {
    "raw": {"feed_files": FEED_FILES, "feed_sources": FEED_SOURCES},
    "stg": {"applied_batches": APPLIED_BATCHES, "set_aside": SET_ASIDE},
}


def table_schema(table: str) -> T.StructType:
    """Schema of a warehouse table named 'namespace.table' (layers or control tables)."""
    ns, name = table.split(".")
    return LAYERS.get(ns, {}).get(name) or CONTROL[ns][name]
