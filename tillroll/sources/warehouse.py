"""The warehouse on storage: plain partitioned Parquet tables and one small pointer record.

A load never changes a file. It writes the months (or batches) it changes anew,
as partitions of the table's folder, and then points the table at them:

    <root>/<ns>/<table>/load=<id>/part=<batch_id, yyyyMM or 0>/part-*.parquet
    <root>/_log/version=<n>/part-*.txt        which load holds each part, for every table

The record is written last and in one go, so a load of several tables counts
as a whole or not at all. A stopped load leaves partitions that nothing points to and
can simply be repeated. Parts are batches in RAW tables, months of the sale in
facts and months of the batch that last wrote a row in staging; small tables
have the single part 0. Reading some parts opens only their partitions.

A table can begin as Parquet files elsewhere (``attach``). They are read where
they are, without the parts that a load has replaced since.

Nothing is ever deleted: what no record points to any more can be removed by a
retention job outside the load path.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll import schemas
from tillroll.sources.files import exists, subfolders

#: The partition column that tells a row's part.
PART = "part"


def month_of(date_key: str = "date_key") -> Column:
    """yyyyMM of a yyyyMMdd date key."""
    return (F.col(date_key) / 100).cast("int")


def month_of_batch(batch_id: int) -> Column:
    """yyyyMM of a yyyyMMddHHmmss batch id."""
    return F.lit(batch_id // 10**8)


def _part_of(table: str) -> Column:
    """The part that a row of attached files belongs to; staging rows don't tell their month."""
    part = F.col("batch_id") if table.startswith("raw.") else month_of() if table.startswith("dw.fact") else F.lit(0)
    return F.coalesce(part.cast("long"), F.lit(0))


class Warehouse:
    """The raw, stg and dw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: dict | None = None
        self.gate_error: Exception | None = None

    # --- the pointer record ---------------------------------------------------------------------

    def state(self) -> dict:
        """The latest record: ``{"version", "tables": {name: {"parts": {part: loads}, ...}}, "meta"}``."""
        if self._state is None:
            log = f"{self.root}/_log"
            versions = sorted((int(d.split("=", 1)[1]) for d in subfolders(self.spark, log) if d.startswith("version=")), reverse=True)
            complete = next((v for v in versions if exists(self.spark, f"{log}/version={v}/_SUCCESS")), None)
            self._state = {"version": 0, "tables": {}, "meta": {}}
            if complete is not None:
                self._state = json.loads(self.spark.read.text(f"{log}/version={complete}").first().value)
            # A record whose write never finished still holds its number: the next one skips it.
            self._state["version"] = max([self._state["version"], *versions[:1]])
        return self._state

    def commit(self, changes: dict[str, dict], meta: dict | None = None) -> int:
        """Point the given tables at what was written for them, all at once; returns the record's version."""
        state = self.state()
        new = {"version": state["version"] + 1, "tables": state["tables"] | changes, "meta": state["meta"] | (meta or {})}
        (self.spark.createDataFrame([(json.dumps(new),)], "value string").coalesce(1)
             .write.mode("errorifexists").text(f"{self.root}/_log/version={new['version']}"))
        self._state = new
        return new["version"]

    def meta(self, key: str):
        """A recorded fact about a table (such as 'dw.fact_sales.max_sk'), or None."""
        return self.state()["meta"].get(key)

    # --- reading ------------------------------------------------------------------------------

    def has(self, table: str) -> bool:
        return table in self.state()["tables"]

    def entry(self, table: str) -> dict:
        """What the record says about a table; may be read before it counts by passing it to ``table``."""
        return self.state()["tables"].get(table, {})

    def parts(self, table: str) -> dict[int, list[str]]:
        """The loads that hold each part."""
        return {int(p): loads for p, loads in self.entry(table).get("parts", {}).items()}

    def is_empty(self, table: str) -> bool:
        """Whether the record points to no rows of the table at all; told without reading files."""
        entry = self.entry(table)
        return not entry.get("parts") and not entry.get("attached")

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def with_parts(self, table: str, parts: Iterable[int] | None = None, entry: dict | None = None) -> DataFrame:
        """The table's rows (of some parts) and the part of each."""
        entry = self.entry(table) if entry is None else entry
        keep = None if parts is None else {int(p) for p in parts}
        schema, folder = schemas.table_schema(table), self._folder(table)
        slices = [f"{folder}/load={load}/{PART}={p}" for p, loads in entry.get("parts", {}).items()
                  if keep is None or int(p) in keep for load in loads]
        rows = []
        if entry.get("attached"):
            own = self.spark.read.schema(schema).parquet(entry["attached"]).withColumn(PART, _part_of(table))
            own = own.where(~F.col(PART).isin(entry["replaced"])) if entry["replaced"] else own
            rows.append(own if keep is None else own.where(F.col(PART).isin(sorted(keep))))
        if slices:
            full = StructType([*schema.fields, StructField(PART, LongType())])
            rows.append(self.spark.read.schema(full).option("basePath", folder).parquet(*slices))
        if not rows:
            return self.spark.createDataFrame([], schema).withColumn(PART, F.lit(0).cast("long"))
        columns = [*schema.fieldNames(), PART]
        return rows[0].select(*columns) if len(rows) == 1 else rows[0].select(*columns).unionByName(rows[1].select(*columns))

    def table(self, table: str, parts: Iterable[int] | None = None, entry: dict | None = None) -> DataFrame:
        """The table's current rows, or those of some parts (batches of a RAW table, months of a fact)."""
        return self.with_parts(table, parts, entry).drop(PART)

    def sql(self, table: str) -> str:
        """The table's current rows as a SELECT over its Parquet folders, for views in the catalog."""
        entry, schema = self.entry(table), schemas.table_schema(table)
        columns = ", ".join(schema.fieldNames())
        slices = ", ".join(f"'{load}/{p}'" for p, loads in entry.get("parts", {}).items() for load in loads)
        rows = [f"SELECT {columns} FROM parquet.`{self._folder(table)}` WHERE concat(load, '/', {PART}) IN ({slices})"] if slices else []
        if entry.get("attached"):
            part = "batch_id" if table.startswith("raw.") else "date_key div 100" if table.startswith("dw.fact") else "0"
            gone = f" WHERE coalesce({part}, 0) NOT IN ({', '.join(map(str, entry['replaced']))})" if entry["replaced"] else ""
            rows.append(f"SELECT {columns} FROM parquet.`{entry['attached']}`{gone}")
        none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
        return " UNION ALL ".join(rows) or f"SELECT {none} WHERE false"

    def batches(self, table: str, batch_ids: Iterable[int]) -> DataFrame:
        """RAW rows of the given batches."""
        return self.table(table, batch_ids)

    def latest_part(self, tables: Iterable[str]) -> int | None:
        """Largest part over the tables (0 when empty); None if only the rows can tell."""
        if any(self.entry(t).get("attached") for t in tables):
            return None
        return max([0, *[p for t in tables for p in self.parts(t)]])

    # --- writing: nothing counts before ``commit`` --------------------------------------------------

    def _write(self, table: str, rows: DataFrame, part: Column) -> dict[str, list[str]]:
        load = f"l{uuid.uuid4().hex[:12]}"
        folder = f"{self._folder(table)}/load={load}"
        (rows.select(*schemas.table_schema(table).fieldNames(), F.coalesce(part.cast("long"), F.lit(0)).alias(PART))
             .write.mode("errorifexists").partitionBy(PART).parquet(folder))
        return {d.split("=", 1)[1]: [load] for d in subfolders(self.spark, folder) if d.startswith(f"{PART}=")}

    def write_state(self, table: str, rows: DataFrame) -> dict:
        """Write a whole new state of a table."""
        return {"parts": self._write(table, rows, F.lit(0))}

    def write_landing(self, table: str, rows: DataFrame, replaced: Iterable[int] = ()) -> dict:
        """Add batches to a RAW table; earlier rows of the ``replaced`` ones are left out."""
        entry, gone = self.entry(table), {str(b) for b in replaced}
        parts = {p: loads for p, loads in entry.get("parts", {}).items() if p not in gone}
        for batch, loads in self._write(table, rows, F.col("batch_id")).items():
            parts[batch] = parts.get(batch, []) + loads
        return entry | {"parts": parts} | ({"replaced": sorted({*entry["replaced"], *map(int, gone)})} if entry.get("attached") else {})

    def write_parts(self, table: str, rows: DataFrame, parts: Iterable[int]) -> dict:
        """Write the given parts of a table anew from ``rows`` (with their ``part``); one without rows disappears."""
        entry, gone = self.entry(table), {int(p) for p in parts}
        left = {p: loads for p, loads in entry.get("parts", {}).items() if int(p) not in gone}
        new = {"parts": left | self._write(table, rows, F.col(PART))}
        if entry.get("attached"):
            new |= {"attached": entry["attached"], "replaced": sorted({*entry["replaced"], *gone})}
        return new

    def attach(self, tables: dict[str, str]) -> int:
        """Point tables at existing Parquet files (no copy)."""
        return self.commit({t: {"attached": path, "replaced": [], "parts": {}} for t, path in tables.items()})
