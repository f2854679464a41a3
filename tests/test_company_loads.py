"""Batch loads into company tables: repaired columns, the log, failures and repeats."""

from pathlib import Path

import pytest
from conftest import collect

from ledgerworks.plans import health
from ledgerworks.schemas import schema_of
from ledgerworks.sources.company_loads import CompanyTable
from ledgerworks.sources.ingest import load_log, load_tables

SCHEMA = schema_of("codigo int, empresa string, sac boolean, cierre date")


@pytest.fixture()
def table(spark, scratch):
    return CompanyTable(spark, scratch, "pay_runs", SCHEMA)


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_a_column_that_a_copy_lacks_is_added_after_a_failed_attempt(spark, table):
    table.load("2024", rows(spark, (1, "A", None, None), (2, "B", True, None)))
    old = {p: p.stat().st_mtime_ns for p in _files(table)}
    table.load("2025", rows(spark, (3, "A", True, None), (4, "A", None, None), (5, "B", None, None), (6, "C", None, None)))
    assert collect(table.log(), "empresa", "batch_name", "attempt", "status", "missing_columns", "rows_loaded") == [
        ("A", "2024", 1, "OK", None, 1), ("A", "2025", 1, "ERROR", ["sac"], 0), ("A", "2025", 2, "OK", None, 2),
        ("B", "2024", 1, "OK", None, 1), ("B", "2025", 1, "OK", None, 1), ("C", "2025", 1, "OK", None, 1)]
    assert collect(table.read(), "codigo", "empresa", "sac") == [
        (1, "A", None), (2, "B", True), (3, "A", True), (4, "A", None), (5, "B", None), (6, "C", None)]
    assert table.columns() == {"A": {"codigo", "sac"}, "B": {"codigo", "sac"}, "C": {"codigo"}}
    assert all(p.stat().st_mtime_ns == at for p, at in old.items())
    errors = health.recent_errors(table.log(), "2000-01-01").collect()
    assert [(r.empresa, r.missing_column) for r in errors] == [("A", "sac")]


def _files(table):
    return list(Path(f"{table.root}/rows").rglob("*.parquet"))


def test_loading_a_batch_again_adds_only_companies_that_are_new_in_it(spark, table):
    table.load("2024", rows(spark, (1, "A", None, None)))
    table.load("2024", rows(spark, (1, "A", None, None), (2, "B", None, None)))
    table.load("2024", rows(spark))
    assert collect(table.read(), "codigo", "empresa") == [(1, "A"), (2, "B")]
    assert table.log().count() == 2


def test_a_failed_load_leaves_the_table_unchanged(spark, table):
    table.load("2024", rows(spark, (1, "A", None, None)))
    # Made to fail while its rows are written: the division is by zero in that step alone.
    broken = rows(spark, (2, "A", None, None)).selectExpr("if(spark_partition_id() >= 0, 1 div (codigo - 2), 0) AS codigo", "empresa", "sac", "cierre")
    with pytest.raises(Exception):
        table.load("2025", broken)
    assert collect(table.read(), "codigo") == [(1,)]
    table.load("2025", rows(spark, (3, "A", None, None)))
    assert collect(table.read(), "codigo") == [(1,), (3,)]


def test_table_loads_log_their_failures(spark, scratch):
    spark.createDataFrame([("A", 1, "one")], "empresa string, codigo int, nombre string").write.parquet(f"{scratch}/raw/cost_centers.parquet")
    with pytest.raises(Exception):
        load_tables(spark, f"{scratch}/raw", f"{scratch}/out", ["cost_centers", "pay_runs"])
    log = load_log(spark, f"{scratch}/out")
    good, bad = sorted(log.collect(), key=lambda r: r.table_name)
    assert (good.status, good.rows_loaded, bad.status) == ("OK", 1, "ERROR")
    assert "pay_runs" in bad.error_message and bad.started_at <= bad.ended_at
    assert [r.table_name for r in health.load_error_summary(log, "2000-01-01").collect()] == ["pay_runs"]
