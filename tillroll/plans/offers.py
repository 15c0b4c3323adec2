"""What to offer to whom: products that go with a customer's purchases, and who is likely to buy again."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.loads import written_once
from tillroll.session import configure, new_run_dir
from tillroll.sources.tables import TableFolder

# --- recommendations --------------------------------------------------------------------------


#: Likenesses and purchases that are compared in one task at about this many; small tables still give some tasks each way.
LIKENESSES, PURCHASES, LEAST_PARTS = 4_000_000, 2_000_000, 5


def _best_offers(purchases: pa.Table, alike: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of some products for each of some customers, from the rows of likenesses of what they bought."""
    lists = lambda table, name: table.column(name).combine_chunks()
    bought, others = lists(purchases, "codes"), lists(alike, "others")
    codes, place = np.unique(others.flatten().to_numpy(), return_inverse=True)
    likeness, ends = lists(alike, "likeness").flatten().to_numpy(), np.cumsum(others.value_lengths().to_numpy())
    row_of = {a: slice(start, end) for a, start, end in zip(alike.column("a").to_pylist(), [0, *ends.tolist()], ends.tolist(), strict=False)}
    found = []
    for customer, own in zip(purchases.column("customer_sk").to_pylist(), bought, strict=True):
        own = own.values.to_numpy()
        rows = [row_of[a] for a in own.tolist() if a in row_of]
        if not rows:
            continue
        score = np.bincount(np.concatenate([place[r] for r in rows]), np.concatenate([likeness[r] for r in rows]), len(codes))
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        score[at[codes[at] == own]] = 0
        some = np.flatnonzero(score)
        rounded = np.round(score[some], 9)
        if len(some) > k:
            enough = rounded >= np.partition(rounded, -k)[-k]
            some, rounded = some[enough], rounded[enough]
        some = some[np.argsort(-rounded, kind="stable")[:k]]
        found.append((np.full(len(some), customer), codes[some], score[some]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["customer_sk", "code", "score"])


def recommend_products(fact_sales: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """For each customer the ``k`` products not bought yet that are most like those bought.

    Two products are alike as far as they share invoices (cosine). Scores multiply purchases by
    likenesses, which gives far more terms than either has rows. So both are cut into parts, every task sums
    one part of the customers over one part of the products in place, and only its ``k`` best of each customer are shuffled.
    """
    products = dim_product.where(F.col("stock_code").rlike("^[0-9]")).select("product_sk", "stock_code")
    # Numbers in the order of the stock codes stand for them until the end.
    numbered = written_once(products.select("stock_code").distinct().orderBy("stock_code").withColumn("code", F.monotonically_increasing_id()))
    sold = (fact_sales.select("invoice_no", "customer_sk", "product_sk")
                      .join(products.join(numbered, "stock_code").select("product_sk", "code"), "product_sk"))
    baskets = sold.select("invoice_no", "code").distinct()
    held = baskets.groupBy("invoice_no").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    pairs = (held.select("codes", F.posexplode("codes").alias("at", "a"))
                 .select("a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
                 .groupBy("a", "b").agg(F.count("*").alias("n")))
    count = baskets.groupBy("code").agg(F.count("*").cast("double").alias("n_baskets"))
    alike = written_once(pairs.join(count.toDF("a", "n_a"), "a").join(count.toDF("b", "n_b"), "b")
                              .select("a", "b", (F.col("n") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("likeness")))
    both_ways = alike.unionByName(alike.select(F.col("b").alias("a"), F.col("a").alias("b"), "likeness"))
    bought = written_once(sold.where("customer_sk is not null").groupBy("customer_sk").agg(F.collect_set("code").alias("codes")))

    n_products = LEAST_PARTS + 2 * alike.count() // LIKENESSES
    n_customers = LEAST_PARTS + (bought.agg(F.sum(F.size("codes"))).first()[0] or 0) // PURCHASES
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda rows: rows.repartition(n_products * n_customers, "of", "to").groupBy("of", "to")
    likenesses = (both_ways.groupBy("a", part("b", n_products).alias("of")).agg(F.collect_list(F.struct("b", "likeness")).alias("row"))
                           .select("of", every(n_customers).alias("to"), "a", F.col("row.b").alias("others"), F.col("row.likeness").alias("likeness")))
    purchases = bought.select(every(n_products).alias("of"), part("customer_sk", n_customers).alias("to"), "customer_sk", "codes")
    scores = dealt(purchases).cogroup(dealt(likenesses)).applyInArrow(lambda own, rows: _best_offers(own, rows, k), "customer_sk long, code long, score double")
    best = Window.partitionBy("customer_sk").orderBy(F.round("score", 9).desc(), "code")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(numbered, "code")
                  .select("customer_sk", "rank", "stock_code", "score"))


# --- repeat purchases -------------------------------------------------------------------------

FEATURES = ["since_last", "since_first", "n_days", "n_recent", "pace", "overdue"]


def _habits(days: DataFrame, cuts: list[int], horizon: int) -> DataFrame:
    """Each customer's buying habits up to each cut-off day, and whether they bought in the ``horizon`` days after it."""
    at, day = F.col("cut"), F.col("day")
    seen = day <= at
    facts = (days.withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts]))).where(day <= at + horizon)
                 .groupBy("customer_sk", "cut")
                 .agg(F.max(F.when(seen, day)).alias("last"), F.min(F.when(seen, day)).alias("first"), F.count_if(seen).alias("n"),
                      F.count_if(seen & (day > at - horizon)).alias("recent"), F.bool_or(day > at).cast("double").alias("again"))
                 .where("n > 0"))
    usual_gap = (at - F.col("first") + horizon) / (F.col("n") + 1)
    return facts.select("customer_sk", "again", F.log1p(at - F.col("last")).alias("since_last"), F.log1p(at - F.col("first")).alias("since_first"),
                        F.log1p("n").alias("n_days"), F.log1p("recent").alias("n_recent"), F.log(usual_gap).alias("pace"),
                        F.log1p((at - F.col("last")) / usual_gap).alias("overdue"))


def score_repeat_purchases(fact_sales: DataFrame, dim_date: DataFrame, as_of: dt.date, horizon: int = 60) -> DataFrame:
    """Probability that each customer with a sale up to ``as_of`` buys again in the ``horizon`` days after it.

    Sales after ``as_of`` are never read. A logistic regression learns from earlier cut-off days, one a month, whose
    following ``horizon`` days have passed by then. With no such day, or one outcome only, the score is that
    outcome's share (0.5 if there is none).
    """
    day = F.unix_date("full_date")
    last = (as_of - dt.date(1970, 1, 1)).days
    days = (fact_sales.where("customer_sk is not null").select("customer_sk", "date_key").distinct()
                      .join(dim_date.select("date_key", day.alias("day")), "date_key").where(F.col("day") <= last)
                      .select("customer_sk", "day").distinct())
    first = days.agg(F.min("day")).first()[0]
    cuts = list(range(last - horizon, last if first is None else first, -30))
    now = _habits(days, [last], horizon)
    outcomes = share = None
    if cuts:
        past = _habits(days, cuts, horizon)
        outcomes, share = past.agg(F.count_distinct("again"), F.avg("again")).first()
    if outcomes != 2:
        return now.select("customer_sk", F.lit(0.5 if share is None else share).alias("score"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="again", regParam=0.001).fit(vector.transform(past))
    return model.transform(vector.transform(now)).select("customer_sk", vector_to_array("probability")[1].alias("score"))


# --- jobs over a folder of tables ------------------------------------------------------------


def run_recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    t = TableFolder(spark, tables_dir)
    return recommend_products(t.fact_sales, t.dim_product)


def run_score_repeat_purchases(spark: SparkSession, tables_dir: str, horizon: int = 60) -> DataFrame:
    """Scores as of ``horizon`` days before the calendar's last day, which later sales can prove.

    Scores for the days after the last one are written to the shared folder, for use.
    """
    configure(spark)
    t = TableFolder(spark, tables_dir)
    end = t.dim_date.agg(F.max("full_date")).first()[0] or dt.date(1970, 1, 1)
    score_repeat_purchases(t.fact_sales, t.dim_date, end, horizon).write.parquet(f"{new_run_dir(spark, 'repeat-purchases')}/scores")
    return score_repeat_purchases(t.fact_sales, t.dim_date, end - dt.timedelta(days=horizon), horizon)


# --- the same result in SQL, over tables registered under their names ------------------------

RECOMMEND_PRODUCTS_SQL = """
WITH sold AS (
  SELECT DISTINCT invoice_no AS i, customer_sk AS c, stock_code AS s FROM fact_sales JOIN dim_product USING (product_sk)
  WHERE regexp_matches(stock_code, '^[0-9]')),
held AS (SELECT DISTINCT i, s FROM sold),
single AS (SELECT s, count(*) AS n FROM held GROUP BY s),
alike AS (
  SELECT a.s AS a, b.s AS b, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS l
  FROM held a JOIN held b ON a.i = b.i AND a.s <> b.s JOIN single x ON x.s = a.s JOIN single y ON y.s = b.s GROUP BY 1, 2),
bought AS (SELECT DISTINCT c, s FROM sold WHERE c IS NOT NULL),
scores AS (
  SELECT c, b AS s, sum(l) AS score FROM bought JOIN alike ON a = s
  WHERE NOT EXISTS (FROM bought o WHERE o.c = bought.c AND o.s = b) GROUP BY 1, 2)
SELECT c, row_number() OVER (PARTITION BY c ORDER BY round(score, 9) DESC, s) AS r, s, score FROM scores QUALIFY r <= 10
"""
