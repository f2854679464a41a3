"""Company tables loaded batch by batch, with a log that every load writes.

All companies share one stored table, but each company's copy has columns of its
own. A batch with a column that a company's copy lacks fails for that company:
nothing of it is loaded, the failure is logged, the column is added, and the
company's rows are tried again. Older rows read null in the new column, and no
stored file is written anew.

The log decides what counts. A load first writes its rows to a folder of its own
and then logs it; readers take the folders of logged loads alone. So a load that
dies on the way leaves the table unchanged, and one that is repeated adds nothing.
One writer at a time is assumed per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerworks.schemas import schema_of
from ledgerworks.sources.store import BatchTable

OK, ERROR = "OK", "ERROR"
_LOG = schema_of(
    "table_name string, empresa string, batch_name string, attempt int, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "status string, error_message string, missing_columns array<string>, added_columns array<string>, rows_loaded bigint, load string")


class CompanyTable:
    """One table of all companies below ``root``; ``schema`` has every column that any copy may hold."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType):
        self.spark, self.root, self.name, self.schema = spark, f"{root.rstrip('/')}/{name}", name, schema
        self._entries = BatchTable(spark, f"{self.root}/log")

    def log(self) -> DataFrame:
        """One row for each company and attempt."""
        return self._entries.read(_LOG)

    def columns(self) -> dict[str, set[str]]:
        """The columns of each company's copy; there are as many as companies."""
        added = self.log().select("empresa", F.explode("added_columns").alias("column"))
        return {r.empresa: set(r.columns) for r in added.groupBy("empresa").agg(F.collect_set("column").alias("columns")).collect()}

    def read(self) -> DataFrame:
        """All rows of logged loads."""
        loads = [r.load for r in self.log().where(F.col("status") == OK).select("load").distinct().collect()]
        if not loads:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.root}/rows")
                .parquet(*(f"{self.root}/rows/load={x}" for x in loads)).select(*self.schema.names))

    def load(self, batch: str, rows: DataFrame) -> None:
        """Loads the rows of every company that has not loaded ``batch`` yet, adding columns where a copy lacks them.

        A column without a value for a company is not in that company's batch.
        ``rows`` carry the company id in ``empresa``, trimmed and upper-cased.
        """
        names = [c for c in rows.columns if c != "empresa"]
        done = self.log().where((F.col("batch_name") == batch) & (F.col("status") == OK)).select("empresa").distinct()
        rows = rows.join(F.broadcast(done), "empresa", "left_anti").select(*self.schema.names)
        found = rows.groupBy("empresa").agg(F.count("*").alias("_rows"), *(F.max(F.col(c).isNotNull()).alias(c) for c in names)).collect()
        held, filled = self.columns(), {r.empresa: {c for c in names if r[c]} for r in found}
        lacking = {c: sorted(filled[c] - held[c]) for c in filled if c in held and filled[c] - held[c]}
        counts = {r.empresa: r["_rows"] for r in found}
        ready = [c for c in filled if c not in lacking]
        if lacking:
            now = _now()
            self._record(batch, 1, now, lacking, ERROR, missing=lacking,
                         message={c: " ".join(f"Invalid column name '{x}'." for x in names) for c, names in lacking.items()})
        self._store(batch, 1, rows, ready, counts, {c: sorted(filled[c]) for c in ready if c not in held})
        self._store(batch, 2, rows, list(lacking), counts, lacking)

    def _store(self, batch: str, attempt: int, rows: DataFrame, companies: list[str], counts: Mapping[str, int],
               added: Mapping[str, list[str]]) -> None:
        """Writes the companies' rows and logs them as loaded, or logs why that failed."""
        if not companies:
            return
        load, began = uuid.uuid4().hex, _now()
        try:
            rows.where(F.col("empresa").isin(companies)).write.partitionBy("empresa").parquet(f"{self.root}/rows/load={load}")
        except Exception as error:
            self._record(batch, attempt, began, companies, ERROR, message=dict.fromkeys(companies, str(error)[:1000]))
            raise
        self._record(batch, attempt, began, companies, OK, added=added, rows=counts, load=load)

    def _record(self, batch: str, attempt: int, began: dt.datetime, companies: Iterable[str], status: str, *,
                message: Mapping[str, str] = {}, missing: Mapping[str, list[str]] = {}, added: Mapping[str, list[str]] = {},
                rows: Mapping[str, int] = {}, load: str | None = None) -> None:
        ended = _now()
        entries = [(self.name, c, batch, attempt, began, ended, status, message.get(c), missing.get(c), added.get(c), rows.get(c, 0), load)
                   for c in companies]
        self._entries.append(self._entries.last() + 1, self.spark.createDataFrame(entries, _LOG).coalesce(1))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
