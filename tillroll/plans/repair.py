"""Mend facts that disagree with staging by reloading only the invoices concerned."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import quality, star
from tillroll.plans.insights import RECONCILE_FACTS_SQL, reconcile_facts
from tillroll.plans.kpis import REVENUE_TYPE
from tillroll.plans.loads import FACTS, STG, attached_warehouse, in_parallel, reload_fact, utc_now, written_once
from tillroll.session import utc_literal
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _per_invoice(fact: DataFrame, invoices: DataFrame, when: str) -> DataFrame:
    return (fact.join(invoices, "invoice_no", "left_semi").groupBy("invoice_no")
                .agg(F.count("*").alias(f"lines_{when}"), F.sum("amount").alias(f"amount_{when}")))


def repair_facts(wh: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Rebuild from staging every invoice on which a fact disagrees with it; one row per fact and such invoice.

    Both facts become current at once. Only months that hold a faulty invoice are written anew, and
    rows of other invoices keep their keys. Rebuilt rows carry the newest batch id of the facts.
    A bad-debt line without a price stops the repair, as it stops a load. The quality gate
    runs on the repaired facts; what staging itself has wrong can still fail it, which is
    logged and kept in ``wh.gate_error``.
    """
    items, orders = wh.table(STG["order_items"]), wh.table(STG["orders"])
    customers, products = wh.table("dw.dim_customer"), wh.table("dw.dim_product")
    before = {t: wh.table(t) for t in FACTS}
    faulty = written_once(reconcile_facts(items, orders, {t.removeprefix("dw."): df for t, df in before.items()}, customers, products)
                          .select("table_name", "invoice_no").distinct())
    invoices = {t: faulty.where(F.col("table_name") == t.removeprefix("dw.")).select("invoice_no") for t in FACTS}
    batch = max(df.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0] for df in before.values())

    build = {"dw.fact_sales": star.sales_rows, "dw.fact_adjustments": star.adjustment_rows}
    rows = {t: build[t](star.dated_lines(items, orders, invoices[t]), customers, products, batch) for t in FACTS}
    ts = utc_literal(now or utc_now())
    reloaded = in_parallel({t: (lambda t=t: reload_fact(wh, t, rows[t], invoices[t], ts)) for t in FACTS})
    wh.commit({t: entry for t, (entry, _) in reloaded.items()},
              {f"{t}.max_sk": top for t, (_, top) in reloaded.items() if top is not None})

    wh.gate_error = None
    try:
        quality.enforce_gate(quality.quality_report({n: wh.table(f"dw.{n}") for n in quality.DIMENSIONS},
                                                    {n: wh.table(f"dw.{n}") for n in quality.FACTS}))
    except quality.QualityGateError as error:
        log.warning("facts repaired, but %s", error)
        wh.gate_error = error

    def report(t: str) -> DataFrame:
        found = (invoices[t].join(_per_invoice(before[t], invoices[t], "before"), "invoice_no", "left")
                            .join(_per_invoice(wh.table(t), invoices[t], "after"), "invoice_no", "left"))
        number = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
        money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(REVENUE_TYPE).alias(c)
        return found.select(F.lit(t.removeprefix("dw.")).alias("table_name"), "invoice_no", number("lines_before"), number("lines_after"),
                            money("amount_before"), money("amount_after"))

    return report("dw.fact_sales").unionByName(report("dw.fact_adjustments"))


def run_repair_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the facts of a warehouse attached to the folder's tables."""
    return repair_facts(attached_warehouse(spark, tables_dir, "repair"))


# --- the same result in SQL, over tables registered under their names ------------------------

REPAIR_FACTS_SQL = f"""
WITH faulty AS (SELECT DISTINCT t, i FROM ({RECONCILE_FACTS_SQL}) AS differences(t, i, s, problem, staged, loaded)),
before AS (
  SELECT 'fact_sales' AS t, invoice_no AS i, count(*) AS n, sum(amount) AS a FROM fact_sales GROUP BY ALL
  UNION ALL SELECT 'fact_adjustments', invoice_no, count(*), sum(amount) FROM fact_adjustments GROUP BY ALL),
rebuilt AS (
  SELECT CASE WHEN l.unit_price < 0 OR l.stock_code = 'B' THEN 'fact_adjustments' ELSE 'fact_sales' END AS t, l.invoice_no AS i,
         count(*) AS n, sum(l.quantity * l.unit_price) AS a
  FROM stg_order_items l JOIN stg_orders o ON o.invoice_no = l.invoice_no AND o.invoice_date IS NOT NULL
  JOIN dim_customer c ON c.customer_id = o.customer_id JOIN dim_product p ON p.stock_code = l.stock_code
  WHERE l.unit_price IS NOT NULL GROUP BY ALL)
SELECT t, i, coalesce(b.n, 0), coalesce(r.n, 0), CAST(coalesce(b.a, 0) AS DECIMAL(24,4)), CAST(coalesce(r.a, 0) AS DECIMAL(24,4))
FROM faulty LEFT JOIN before b USING (t, i) LEFT JOIN rebuilt r USING (t, i)
"""
