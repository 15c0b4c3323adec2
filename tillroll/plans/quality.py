"""Data-quality checks over staging and the star schema.

Each check returns rows of violation counts instead of raising, so a report
can be kept and inspected; ``enforce_gate`` turns the nine-assertion report
into a stop. Checks on one table are fused into one aggregate (one scan with
several ``count_if``), and key lookups are anti or outer joins against the
distinct keys of the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import configure
from tillroll.sources.tables import TableFolder

DIMENSIONS = ("dim_customer", "dim_product", "dim_date")
FACTS = ("fact_sales", "fact_adjustments")


class QualityGateError(RuntimeError):
    """A warehouse assertion failed; the message names the first failing one."""


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _report(table: str, check: str, n: Column) -> list[Column]:
    return [F.lit(check).alias("check"), F.lit(table).alias("table_name"), n.cast("bigint").alias("n_violations")]


def check_dims_not_empty(dims: dict[str, DataFrame]) -> DataFrame:
    """One row per dimension: 1 violation when it has no rows. Reads at most one row of each."""
    return _union([df.limit(1).agg(*_report(name, "not_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)))
                   for name, df in dims.items()])


def check_sales_price_sign(fact_sales: DataFrame) -> DataFrame:
    """Sale rows with a negative unit price (NULL does not count)."""
    return fact_sales.agg(*_report("fact_sales", "price_sign", F.count_if(F.col("unit_price") < 0)))


def check_adjustment_price_sign(fact_adjustments: DataFrame) -> DataFrame:
    """Adjustment rows with a zero or positive unit price; no code is exempt."""
    return fact_adjustments.agg(*_report("fact_adjustments", "price_sign", F.count_if(F.col("unit_price") >= 0)))


def _amount_mismatch() -> Column:
    return F.count_if(F.col("amount") != F.col("quantity") * F.col("unit_price"))


def check_amounts(facts: dict[str, DataFrame]) -> DataFrame:
    """Per fact: rows where amount differs from quantity * unit_price, exactly (NULLs skip)."""
    return _union([df.agg(*_report(name, "amount", _amount_mismatch())) for name, df in facts.items()])


def _with_date_flag(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    keys = dim_date.select("date_key").distinct().withColumn("_dated", F.lit(True))
    return fact.join(keys, "date_key", "left")


def check_date_keys(facts: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Per fact: rows whose date_key is NULL or missing from the date dimension."""
    return _union([_with_date_flag(df, dim_date).agg(*_report(name, "date_key", F.count_if(F.col("_dated").isNull())))
                   for name, df in facts.items()])


def quality_report(dims: dict[str, DataFrame], facts: dict[str, DataFrame]) -> DataFrame:
    """The nine warehouse assertions in order (seq 1..9) with their counts and pass flags.

    Each fact is scanned once: one left join with the date keys and one
    aggregate give its price-sign, amount and date-key counts together.
    """
    dim_rows = check_dims_not_empty(dims).withColumn(
        "seq", F.when(F.col("table_name") == "dim_customer", 1)
                .when(F.col("table_name") == "dim_product", 2).otherwise(3))
    sign = {"fact_sales": F.count_if(F.col("unit_price") < 0),
            "fact_adjustments": F.count_if(F.col("unit_price") >= 0)}
    seqs = {"fact_sales": (4, 6, 8), "fact_adjustments": (5, 7, 9)}
    fact_rows = []
    for name, df in facts.items():
        s_sign, s_amount, s_date = seqs[name]
        agg = _with_date_flag(df, dims["dim_date"]).agg(
            sign[name].alias("price_sign"), _amount_mismatch().alias("amount"),
            F.count_if(F.col("_dated").isNull()).alias("date_key"))
        fact_rows.append(agg.selectExpr(
            f"stack(3, {s_sign}, 'price_sign', price_sign, {s_amount}, 'amount', amount, "
            f"{s_date}, 'date_key', date_key) as (seq, check, n_violations)")
            .withColumn("table_name", F.lit(name)))
    rows = _union([dim_rows.select("seq", "check", "table_name", "n_violations")]
                  + [r.select("seq", "check", "table_name", "n_violations") for r in fact_rows])
    return (rows.select(F.col("seq").cast("int").alias("seq"), "check", "table_name",
                        F.col("n_violations").cast("bigint").alias("n_violations"),
                        (F.col("n_violations") == 0).alias("passed"))
                .orderBy("seq"))


def enforce_gate(report: DataFrame) -> list:
    """Collect the nine report rows and raise at the first failing assertion."""
    rows = sorted(report.collect(), key=lambda r: r.seq)
    for r in rows:
        if not r.passed:
            error = QualityGateError(
                f"quality gate failed at assertion {r.seq}: {r.table_name} {r.check} "
                f"({r.n_violations} violations)")
            error.seq = r.seq
            raise error
    return rows


UNIQUE_KEYS = (
    ("stg_orders", ("invoice_no",)),
    ("stg_order_items", ("invoice_no", "stock_code")),
    ("dim_customer", ("customer_sk",)),
    ("dim_customer", ("customer_id",)),
    ("dim_product", ("product_sk",)),
    ("dim_product", ("stock_code",)),
    ("dim_date", ("date_key",)),
    ("dim_date", ("full_date",)),
    ("fact_sales", ("sales_sk",)),
    ("fact_sales", ("invoice_no", "line_no")),
    ("fact_adjustments", ("adj_sk",)),
    ("fact_adjustments", ("invoice_no", "line_no")),
)


#: Keys given out without large gaps, so that a bitmap of a range of them is well filled.
DENSE_KEYS = ("customer_sk", "product_sk", "sales_sk", "adj_sk", "date_key")


def _ranges_with_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Only the rows whose range of 32,768 neighbouring keys holds some key twice.

    A range's rows are compared with the bits set in its bitmap, both summed before the
    shuffle, so keys without a repeat are never shuffled themselves.
    """
    value = F.col(key).cast("long")
    numbered = rows.withColumn("_range", F.bitmap_bucket_number(value))
    different = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(value)))
    repeats = numbered.groupBy("_range").agg(F.count("*").alias("n"), different.alias("different")).where("n > different")
    return numbered.join(repeats.select("_range"), "_range", "left_semi")


def check_unique_keys(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Per table and declared key: how many key values occur more than once (NULL keys ignored)."""
    parts = []
    for table, cols in keys:
        df = tables[table].select(*cols).where(" AND ".join(f"{c} IS NOT NULL" for c in cols))
        if len(cols) == 1 and cols[0] in DENSE_KEYS:
            df = _ranges_with_repeats(df, cols[0])
        dupes = df.groupBy(*cols).count().where(F.col("count") > 1)
        parts.append(dupes.agg(F.count(F.lit(1)).alias("n_violations"))
                          .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                                  "n_violations"))
    return _union(parts)


NOT_NULL = {
    "dim_date": ("date_key", "full_date", "year", "month", "day", "month_name"),
    "fact_sales": ("sales_sk", "invoice_no", "line_no", "customer_sk", "product_sk", "date_key",
                   "quantity", "unit_price", "amount"),
    "fact_adjustments": ("adj_sk", "invoice_no", "line_no", "customer_sk", "product_sk", "date_key",
                         "quantity", "unit_price", "amount"),
}


def check_not_null(tables: dict[str, DataFrame], required=NOT_NULL) -> DataFrame:
    """Per table and required column: rows where it is NULL (one aggregate per table)."""
    parts = []
    for table, cols in required.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n_violations)")
                        .select(F.lit(table).alias("table_name"), "column_name",
                                F.col("n_violations").cast("bigint").alias("n_violations")))
    return _union(parts)


def check_row_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Row rules: positive quantity in staged lines and both facts, non-negative sale price.

    A rule that evaluates to NULL passes, as a SQL CHECK constraint does.
    """
    def rule(table: str, name: str, cond: Column) -> DataFrame:
        return tables[table].agg(F.count_if(~cond).cast("bigint").alias("n_violations")).select(
            F.lit(name).alias("rule"), F.lit(table).alias("table_name"), "n_violations")

    return _union([
        rule("stg_order_items", "quantity_positive", F.col("quantity") > 0),
        rule("fact_sales", "quantity_positive", F.col("quantity") > 0),
        rule("fact_adjustments", "quantity_positive", F.col("quantity") > 0),
        rule("fact_sales", "price_not_negative", F.col("unit_price") >= 0),
    ])


FOREIGN_KEYS = (("customer_sk", "dim_customer"), ("product_sk", "dim_product"), ("date_key", "dim_date"))


def check_foreign_keys(facts: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact and key column: rows whose non-NULL key has no dimension row.

    Rows are counted per key before the dimension is looked up, so a customer
    with a large share of all sales is one row in the join.
    """
    parts = []
    for name, fact in facts.items():
        for key, dim in FOREIGN_KEYS:
            per_key = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
            parts.append(per_key.join(dims[dim].select(key), key, "left_anti")
                                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_violations"))
                                .select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), "n_violations"))
    return _union(parts)


# --- jobs over a folder of tables ------------------------------------------------------------


def _read(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    configure(spark)
    t = TableFolder(spark, tables_dir)
    return {n: t.read(n) for n in names}


def run_check_dims_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_dims_not_empty(_read(spark, tables_dir, DIMENSIONS))


def run_check_sales_price_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_sales_price_sign(_read(spark, tables_dir, ["fact_sales"])["fact_sales"])


def run_check_adjustment_price_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_adjustment_price_sign(_read(spark, tables_dir, ["fact_adjustments"])["fact_adjustments"])


def run_check_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_amounts(_read(spark, tables_dir, FACTS))


def run_check_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _read(spark, tables_dir, FACTS + ("dim_date",))
    return check_date_keys({n: t[n] for n in FACTS}, t["dim_date"])


def run_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-assertion report; loads call ``enforce_gate`` on it to stop at a failure."""
    t = _read(spark, tables_dir, DIMENSIONS + FACTS)
    return quality_report({n: t[n] for n in DIMENSIONS}, {n: t[n] for n in FACTS})


def run_check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique_keys(_read(spark, tables_dir, sorted({t for t, _ in UNIQUE_KEYS})))


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_not_null(_read(spark, tables_dir, NOT_NULL.keys()))


def run_check_row_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_row_rules(_read(spark, tables_dir, ("stg_order_items",) + FACTS))


def run_check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _read(spark, tables_dir, DIMENSIONS + FACTS)
    return check_foreign_keys({n: t[n] for n in FACTS}, {n: t[n] for n in DIMENSIONS})


# --- the same results in SQL, over tables registered under their names -----------------------

CHECK_DIMS_NOT_EMPTY_SQL = """
SELECT 'not_empty' AS "check", 'dim_customer' AS table_name,
       CASE WHEN (SELECT count(*) FROM dim_customer) = 0 THEN 1 ELSE 0 END::BIGINT AS n_violations
UNION ALL SELECT 'not_empty', 'dim_product', CASE WHEN (SELECT count(*) FROM dim_product) = 0 THEN 1 ELSE 0 END
UNION ALL SELECT 'not_empty', 'dim_date', CASE WHEN (SELECT count(*) FROM dim_date) = 0 THEN 1 ELSE 0 END
"""

CHECK_SALES_PRICE_SIGN_SQL = """
SELECT 'price_sign' AS "check", 'fact_sales' AS table_name, count(*) FILTER (WHERE unit_price < 0) AS n_violations
FROM fact_sales
"""

CHECK_ADJUSTMENT_PRICE_SIGN_SQL = """
SELECT 'price_sign' AS "check", 'fact_adjustments' AS table_name,
       count(*) FILTER (WHERE unit_price >= 0) AS n_violations
FROM fact_adjustments
"""

CHECK_AMOUNTS_SQL = """
SELECT 'amount' AS "check", 'fact_sales' AS table_name,
       count(*) FILTER (WHERE amount <> quantity * unit_price) AS n_violations FROM fact_sales
UNION ALL SELECT 'amount', 'fact_adjustments', count(*) FILTER (WHERE amount <> quantity * unit_price)
FROM fact_adjustments
"""

CHECK_DATE_KEYS_SQL = """
SELECT 'date_key' AS "check", 'fact_sales' AS table_name,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)) AS n_violations
FROM fact_sales f
UNION ALL SELECT 'date_key', 'fact_adjustments',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key))
FROM fact_adjustments f
"""

QUALITY_GATE_SQL = """
WITH r AS (
  SELECT 1 AS seq, 'not_empty' AS "check", 'dim_customer' AS table_name,
         CASE WHEN (SELECT count(*) FROM dim_customer) = 0 THEN 1 ELSE 0 END::BIGINT AS n_violations
  UNION ALL SELECT 2, 'not_empty', 'dim_product', CASE WHEN (SELECT count(*) FROM dim_product) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 3, 'not_empty', 'dim_date', CASE WHEN (SELECT count(*) FROM dim_date) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 4, 'price_sign', 'fact_sales', (SELECT count(*) FROM fact_sales WHERE unit_price < 0)
  UNION ALL SELECT 5, 'price_sign', 'fact_adjustments', (SELECT count(*) FROM fact_adjustments WHERE unit_price >= 0)
  UNION ALL SELECT 6, 'amount', 'fact_sales', (SELECT count(*) FROM fact_sales WHERE amount <> quantity * unit_price)
  UNION ALL SELECT 7, 'amount', 'fact_adjustments',
            (SELECT count(*) FROM fact_adjustments WHERE amount <> quantity * unit_price)
  UNION ALL SELECT 8, 'date_key', 'fact_sales', (SELECT count(*) FROM fact_sales f
            WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key))
  UNION ALL SELECT 9, 'date_key', 'fact_adjustments', (SELECT count(*) FROM fact_adjustments f
            WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)))
SELECT seq::INTEGER AS seq, "check", table_name, n_violations, n_violations = 0 AS passed FROM r ORDER BY seq
"""

_DUP_SQL = ("SELECT '{t}' AS table_name, '{k}' AS key_columns, (SELECT count(*) FROM (SELECT {k} FROM {t} "
            "WHERE {nn} GROUP BY {k} HAVING count(*) > 1)) AS n_violations")
CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL ".join(
    _DUP_SQL.format(t=t, k=",".join(k), nn=" AND ".join(f"{c} IS NOT NULL" for c in k)) for t, k in UNIQUE_KEYS)

CHECK_NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_violations FROM {t}"
    for t, cols in NOT_NULL.items() for c in cols)

CHECK_ROW_RULES_SQL = """
SELECT 'quantity_positive' AS rule, 'stg_order_items' AS table_name,
       count(*) FILTER (WHERE NOT (quantity > 0)) AS n_violations FROM stg_order_items
UNION ALL SELECT 'quantity_positive', 'fact_sales', count(*) FILTER (WHERE NOT (quantity > 0)) FROM fact_sales
UNION ALL SELECT 'quantity_positive', 'fact_adjustments', count(*) FILTER (WHERE NOT (quantity > 0)) FROM fact_adjustments
UNION ALL SELECT 'price_not_negative', 'fact_sales', count(*) FILTER (WHERE NOT (unit_price >= 0)) FROM fact_sales
"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{f}' AS table_name, '{k}' AS column_name, count(*) FILTER (WHERE f.{k} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {d} x WHERE x.{k} = f.{k})) AS n_violations FROM {f} f"
    for f in FACTS for k, d in FOREIGN_KEYS)
