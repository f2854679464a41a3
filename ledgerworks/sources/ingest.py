"""Loading raw company tables into typed, company-partitioned stored tables.

Each row is checked against the table's declared schema: a value that cannot be
read as its declared type, or a missing key column, sends the row to a rejects
table with the table name and the reason instead of the loaded table. Company
ids are trimmed and upper-cased; every other value is kept as it is, and exact
repeated rows are kept (jobs de-duplicate where their rules say so).

Counts are collected with ``observe`` while the tables are written, so the
input is not read again to count it. Each load writes a new version of each
stored table (see :class:`~ledgerworks.sources.store.VersionedTable`), so a
rerun replaces the previous load and never appends to it.

Every load also notes when each table began and ended and whether it failed, see
:func:`load_log`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerworks.schemas import KEYS, SCHEMAS, schema_of
from ledgerworks.sources.store import BatchTable, VersionedTable


def _validated(raw: DataFrame, table: str) -> DataFrame:
    """``raw`` with declared types and a ``_reason`` column (null for a good row)."""
    schema = SCHEMAS[table]
    present = set(raw.columns)
    typed, checks = [], []
    for field in schema.fields:
        type_name = field.dataType.simpleString()
        if field.name not in present:
            typed.append(f"CAST(NULL AS {type_name}) AS {field.name}")
            if field.name in KEYS[table]:
                checks.append(f"'missing {field.name}'")
            continue
        expr = f"try_cast({field.name} AS {type_name})"
        if field.name == "empresa":
            expr = f"upper(trim({expr}))"
        typed.append(f"{expr} AS {field.name}")
        checks.append(f"CASE WHEN {field.name} IS NOT NULL AND try_cast({field.name} AS "
                      f"{type_name}) IS NULL THEN 'unreadable {field.name}' END")
        if field.name in KEYS[table]:
            checks.append(f"CASE WHEN {field.name} IS NULL OR ({field.name} IS NOT NULL AND "
                          f"trim(CAST({field.name} AS STRING)) = '') THEN 'missing {field.name}' END")
    reason = f"nullif(concat_ws('; ', {', '.join(checks)}), '')" if checks else "NULL"
    raw_json = "to_json(struct(*))"
    return raw.selectExpr(*typed, f"{reason} AS _reason", f"{raw_json} AS _raw")


_LOG = schema_of("table_name string, started_at timestamp_ntz, ended_at timestamp_ntz, status string, "
                 "error_message string, rows_loaded bigint")


def load_log(spark: SparkSession, target_root: str) -> DataFrame:
    """One row for every attempt to load a table below ``target_root``, failures included."""
    return BatchTable(spark, f"{target_root}/_log").read(_LOG)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def load_tables(spark: SparkSession, source_root: str, target_root: str,
                tables: Sequence[str]) -> DataFrame:
    """Load ``tables`` from ``source_root`` into versioned tables under ``target_root``.

    Returns one row per table: rows read, written and rejected. A table that
    cannot be loaded is logged and ends the load; those before it stay loaded.
    """
    entries: list[tuple] = []
    try:
        return _load_tables(spark, source_root, target_root, tables, entries)
    finally:
        log = BatchTable(spark, f"{target_root}/_log")
        log.append(log.last() + 1, spark.createDataFrame(entries, _LOG).coalesce(1))


def _load_tables(spark: SparkSession, source_root: str, target_root: str, tables: Sequence[str],
                 entries: list[tuple]) -> DataFrame:
    report = []
    rejects: list[DataFrame] = []
    for table in tables:
        began = _now()
        entries.append((table, began, None, "ERROR", None, 0))
        try:
            written, bad = _load_table(spark, source_root, target_root, table)
        except Exception as error:
            entries[-1] = (table, began, _now(), "ERROR", str(error)[:1000], 0)
            raise
        entries[-1] = (table, began, _now(), "OK", None, written.get["rows"])
        rejected = Observation(f"rejected_{table}")
        rejects.append(bad.observe(rejected, F.count(F.lit(1)).alias("rows")))
        report.append((table, written, rejected))
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    VersionedTable(spark, f"{target_root}/_rejects").write(all_rejects)
    rows = []
    for table, written, rejected in report:
        w = written.get["rows"]
        j = rejected.get["rows"]
        rows.append((table, w + j, w, j))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def _load_table(spark: SparkSession, source_root: str, target_root: str, table: str) -> tuple[Observation, DataFrame]:
    """Writes the good rows of one table; returns their count and the rejected rows."""
    checked = _validated(spark.read.parquet(f"{source_root.rstrip('/')}/{table}.parquet"), table)
    written = Observation(f"written_{table}")
    good = checked.where("_reason IS NULL").drop("_reason", "_raw").observe(written, F.count(F.lit(1)).alias("rows"))
    VersionedTable(spark, f"{target_root}/{table}").write(good, ["empresa"] if "empresa" in good.columns else [])
    return written, checked.where("_reason IS NOT NULL").selectExpr(
        f"'{table}' AS table_name", "_reason AS reason", "_raw AS row_json")


def read_loaded(spark: SparkSession, target_root: str, table: str) -> DataFrame | None:
    """The current version of a loaded table."""
    return VersionedTable(spark, f"{target_root}/{table}").read(SCHEMAS.get(table))
