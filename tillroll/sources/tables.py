"""A folder of Parquet tables, one per name (``<folder>/<name>.parquet``).

Tables are always read with their declared schema, so types never depend on
inference and a missing column reads as NULL instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


class TableFolder:
    """Read named tables (``feed_lines``, ``raw_orders``, ``fact_sales``, ...) from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def read_for_totals(self, name: str) -> DataFrame:
        """The table for a count, minimum or maximum of whole columns, which the files' footers answer without reading rows."""
        conf, key = self.spark.conf, "spark.sql.sources.useV1SourceList"
        conf.set("spark.sql.parquet.aggregatePushdown", "true")
        before = conf.get(key)
        # Only the newer reader can do this.
        conf.set(key, ",".join(s for s in before.split(",") if s != "parquet"))
        try:
            return self.read(name)
        finally:
            conf.set(key, before)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)

    def raw(self) -> dict[str, DataFrame]:
        """The four RAW tables keyed by entity name."""
        return {e: self.read(f"raw_{e}") for e in schemas.ENTITIES}
