"""Continuous loading of cash-ledger lines and their daily totals.

One Structured Streaming query reads arriving files and stores each micro-batch
once, in two tables below the target folder:

- ``lines``: the lines not stored before. An exact repeat carries the load time
  of the original, so a batch is compared only with stored lines of the same
  load months (the table is partitioned by them). Nothing is dropped for
  lateness, and no row is kept in stream state.
- ``daily``: what the batch adds to the totals of each company and entry day;
  readers sum these parts, so late lines still count on their day.

The stream's progress lies in the target folder too. A batch that is replayed
after a stop finds itself stored and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from ledgerworks.schemas import SCHEMAS
from ledgerworks.sources.store import BatchTable

LINES = SCHEMAS["fund_entries"]
_STORED = StructType([*LINES.fields, StructField("load_month", DateType())])
_DAILY = "empresa string, entry_date date, lines bigint, debits decimal(18,2), credits decimal(18,2), net decimal(18,2)"


def start_incremental_load(spark: SparkSession, source: str, target: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start storing new distinct lines from ``source`` (a Parquet file, folder or pattern) below ``target``."""
    lines, daily = BatchTable(spark, f"{target}/lines"), BatchTable(spark, f"{target}/daily")

    def store(batch: DataFrame, number: int) -> None:
        if not lines.holds(number):
            arrived = (batch.withColumn("empresa", F.expr("upper(trim(empresa))"))
                       .withColumn("load_month", F.trunc("_fecha_carga", "month")).select(*_STORED.names))
            # As many months as the calendar has; Spark lists and reads only their folders.
            months = [r.load_month for r in arrived.select("load_month").distinct().collect()]
            known = lines.read(_STORED).where(F.col("load_month").isin(months)).select(*_STORED.names)
            lines.append(number, arrived.subtract(known).hint("rebalance", "load_month"), ["load_month"])
        if not daily.holds(number):
            daily.append(number, daily_totals(lines.read(_STORED, number)))

    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(c in source for c in "*?[{"):
        # Only a pattern may name a single file as well as a folder of part files.
        folder, _, name = source.rstrip("/").rpartition("/")
        source = f"{folder}/{{{name}}}"
    writer = (reader.parquet(source).writeStream.foreachBatch(store)
              .option("checkpointLocation", f"{target}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per company and entry day: lines, debits (negative sum), credits and net."""
    return lines.groupBy("empresa", F.col("cbte_fecha").alias("entry_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("importe") < 0, F.col("importe"))), F.lit(0))
        .cast("decimal(18,2)").alias("debits"),
        F.coalesce(F.sum(F.when(F.col("importe") > 0, F.col("importe"))), F.lit(0))
        .cast("decimal(18,2)").alias("credits"),
        F.coalesce(F.sum("importe"), F.lit(0)).cast("decimal(18,2)").alias("net"))


def read_lines(spark: SparkSession, target: str) -> DataFrame:
    """The lines stored below ``target``."""
    return BatchTable(spark, f"{target}/lines").read(_STORED).select(*LINES.names)


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    """The totals of each company and entry day over all lines stored below ``target``."""
    parts = BatchTable(spark, f"{target}/daily").read(StructType.fromDDL(_DAILY))
    return parts.groupBy("empresa", "entry_date").agg(
        F.sum("lines").alias("lines"),
        *(F.sum(c).cast("decimal(18,2)").alias(c) for c in ("debits", "credits", "net")))
