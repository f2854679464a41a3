"""Load health: schema drift, load-error summary and column repairs on hand-built rows."""

import datetime as dt

from conftest import collect, data_dir, make_sources

from ledgerworks.plans import health
from ledgerworks.sources.tables import Sources

CATALOG = [  # (company, table, column, type)
    ("EMPR0001", "pay_runs", "codigo", "bigint"), ("EMPR0001", "pay_runs", "sac", "boolean"),
    ("EMPR0001", "pay_runs", "_loaded", "timestamp"),
    ("EMPR0002", "pay_runs", "codigo", "bigint"),
    ("EMPR0003", "pay_runs", "codigo", "bigint"), ("EMPR0003", "pay_runs", "sac", "boolean"),
    ("EMPR0001", "employees", "codigo", "bigint"), ("EMPR0001", "employees", "sac", "int"),
    ("EMPR0002", "employees", "codigo", "bigint"), ("EMPR0002", "employees", "sac", "int"),
    ("EMPR0003", "employees", "codigo", "bigint"), ("EMPR0003", "employees", "sac", "int"),
    ("EMPR0001", "pay_lines", "codigo", "bigint"), ("EMPR0001", "pay_lines", "sac", "int"),
]


def _catalog(spark):
    return spark.createDataFrame(
        CATALOG, "empresa string, table_name string, column_name string, data_type string")


def test_schema_drift_lists_companies_without_a_column(spark):
    got = collect(health.schema_drift(_catalog(spark)))
    # _loaded is ignored; only EMPR0002 lacks pay_runs.sac
    assert got == [("pay_runs", "sac", 2, 1, 3, "EMPR0002")]


def _log(spark):
    t = dt.datetime
    rows = [  # (table, started_at, status, message); made-up load messages
        ("EMPR0002.pay_runs", t(2026, 6, 14, 20), "ERROR", "Invalid column name 'SAC'."),
        ("EMPR0002.pay_runs", t(2026, 6, 14, 22), "ERROR", "Invalid column name 'SAC'."),
        ("EMPR0004.pay_runs", t(2026, 6, 14, 21), "error", "Invalid column name 'CIERRE2'."),
        ("EMPR0003.pay_lines", t(2026, 6, 14, 23), "ERROR", "Timeout expired"),
        ("EMPR0002.pay_runs", t(2026, 6, 13, 20), "ERROR", "Invalid column name 'OLD'."),
        ("EMPR0001.pay_runs", t(2026, 6, 14, 23), "OK", None),
    ]
    return spark.createDataFrame(
        rows, "table_name string, started_at timestamp_ntz, status string, error_message string")


def test_load_error_summary_groups_recent_errors(spark):
    got = [tuple(r) for r in health.load_error_summary(_log(spark), "2026-06-15").collect()]
    assert [(r[0], r[1], r[2]) for r in got] == [
        ("EMPR0003.pay_lines", None, 1), ("EMPR0002.pay_runs", "SAC", 2),
        ("EMPR0004.pay_runs", "CIERRE2", 1)]
    assert got[1][3] == dt.datetime(2026, 6, 14, 22)


def test_missing_column_repairs_suggest_the_most_frequent_type(spark):
    got = collect(health.missing_column_repairs(_log(spark), _catalog(spark), "2026-06-15"),
                  "table_name", "column_name", "suggested_type", "origin", "statement")
    # sac is int in four payroll copies and boolean in two
    assert got == [("pay_runs", "cierre2", "string", "default",
                    "ALTER TABLE pay_runs ADD COLUMNS (cierre2 STRING)"),
                   ("pay_runs", "sac", "int", "catalog",
                    "ALTER TABLE pay_runs ADD COLUMNS (sac INT)")]


def test_load_incidents_span_the_failed_attempts(spark):
    def at(hour):
        return dt.datetime(2026, 6, 1, hour)

    rows = [  # made-up load messages
        (1, "a.RUNS", at(1), "OK", None, ["CODIGO"]), (2, "A.runs", at(2), "ERROR", "No file 'x'", None),
        (3, "A.RUNS", at(3), "error", "In 'z': INVALID column name 'sac'. Invalid column name 'b'", ["codigo", "Old"]),
        (4, "A.RUNS", at(3), "ERROR", "Invalid column name 'Old'.", None), (5, "A.RUNS", at(4), "ok", None, None),
        (6, "A.RUNS", at(5), "ERROR", "Invalid column name ''", None), (7, "A.RUNS", None, "OK", None, None),
        (8, "A.RUNS", at(6), "SKIPPED", None, ["SAC"]), (9, "B.RUNS", at(1), "ERROR", "Invalid column name 'q'", None)]
    log = [dict(zip(("codigo", "tabla_nombre", "fecha_inicio", "estado", "mensaje_error", "columnas"), r)) for r in rows]
    got = collect(health.load_incidents(make_sources(spark, load_log=log)))
    assert got == [
        (2, "A.RUNS", at(2), 3, at(1), at(4), "OLD, SAC", "SAC"), (6, "A.RUNS", at(5), 1, at(4), None, None, None),
        (9, "B.RUNS", at(1), 1, None, None, "Q", "Q")]


def test_footers_tell_the_same_as_a_full_scan(spark, scratch):
    src, tables = Sources(spark, data_dir("sf0.001")), ("pay_runs", "employees", "purchases")
    for table in tables:
        src.table(table).write.partitionBy("empresa").parquet(f"{scratch}/{table}")
    folders = {t: f"{scratch}/{t}" for t in tables}
    assert collect(health.catalog_from_footers(spark, folders)) == collect(health.catalog_from_tables(src, tables))
    counts = {(r.empresa, r.table_name): r.rows for r in health.filled_columns(spark, folders).collect()}
    assert counts == {(r.empresa, t): r["count"] for t in tables for r in src.table(t).groupBy("empresa").count().collect()}
