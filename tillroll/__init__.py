"""tillroll: a Spark-native warehouse for an online retailer's invoice lines.

A flat feed of invoice lines is split into customer, product, order and line
extracts, landed batch by batch in RAW tables, cleaned into one-row-per-key
staging tables and merged into a star schema (customer, product and date
dimensions; sales and adjustment facts). Quality checks guard every load and
three KPI views report monthly revenue, average order value and the top
products of the last 30 days.

Layout:

* ``functions``  column expressions: cleaning, casting, date parsing, keys.
* ``operators``  reusable DataFrame operators: dedup, merges, surrogate keys.
* ``sources``    table folders, the feed reader, CSV extracts, the warehouse.
* ``plans``      the jobs: extraction, staging, star loads, checks, reports.
* ``streaming``  Structured Streaming versions of landing and reporting.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
