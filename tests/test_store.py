from decimal import Decimal
from pathlib import Path

from conftest import collect, d, data_dir, make_sources

from ledgerworks.plans import refresh
from ledgerworks.schemas import PAYROLL_TABLES
from ledgerworks.sources.ingest import load_tables, read_loaded
from ledgerworks.sources.store import VersionedTable, WindowTable, add_column
from ledgerworks.sources.tables import Sources


def test_window_start():
    assert refresh.window_start("2026-06-15", 24) == "202407"
    assert refresh.window_start("2026-01-31", 1) == "202601"
    assert refresh.window_start("2026-01-31", 2) == "202512"


def test_refresh_replaces_window_and_keeps_older_periods(spark, scratch):
    target = f"{scratch}/fact"
    old = refresh.refresh_labor_cost_fact
    emp = [{"codigo": 1, "empresa": "EMPR0001", "nombre": "x"}]
    runs = [{"codigo": i, "empresa": "EMPR0001", "periodo": p, "clase": 3,
             "cierre": d(p[:4] + "-" + p[4:] + "-28"), "cerrada": True}
            for i, p in ((1, "202406"), (2, "202407"), (3, "202607"))]
    items = [{"codigo": 1, "nombre": "b", "clase1": 1}]
    lines = [{"liquidac": i, "empleado": 1, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("5.00")} for i in (1, 2, 3)]
    full = make_sources(spark, employees=emp, pay_runs=runs, pay_items=items, pay_lines=lines)
    # first store every period, with a window reaching back far enough
    table, report = old(full, target, as_of="2026-07-15", months=30)
    assert sorted(r.period for r in table.collect()) == ["202406", "202407", "202607"]
    # the source is now empty: the 24-month window empties, 202406 stays
    empty = make_sources(spark, employees=emp, pay_runs=runs, pay_items=items)
    table, report = old(empty, target, as_of="2026-06-15", months=24)
    assert report.window_start == "202407" and report.rows_written == 0
    assert sorted(r.period for r in table.collect()) == ["202406"]
    # a dry run writes nothing
    before = WindowTable(spark, target).refreshes()
    _, report = old(full, target, dry_run=True)
    assert report.dry_run and WindowTable(spark, target).refreshes() == before


def test_refresh_twice_equals_once(spark, scratch):
    src = Sources(spark, data_dir("sf0.001"))
    first, _ = refresh.refresh_labor_cost_fact(src, f"{scratch}/t")
    rows1 = collect(first)
    second, _ = refresh.refresh_labor_cost_fact(src, f"{scratch}/t")
    assert collect(second) == rows1
    assert collect(refresh.refresh_terminations(src, f"{scratch}/r")[0]) == \
        collect(refresh.refresh_terminations(src, f"{scratch}/r")[0])
    _, report = refresh.refresh_terminations(src, f"{scratch}/r")
    assert report.inserted == 0 and report.existing == report.evaluated
    preview, _ = refresh.refresh_terminations(src, f"{scratch}/r", preview=True)
    assert {r.status for r in preview.collect()} <= {"EXISTE"}


def test_loader_quarantines_bad_rows_and_replaces_on_rerun(spark, scratch):
    # a made-up raw table with an unreadable date and a missing key, stored as text columns
    raw = spark.createDataFrame(
        [("1", " empr0001 ", "2", "2024-01-05"), ("2", "EMPR0001", "3", "not a date"),
         (None, "EMPR0002", "4", "2024-02-01")],
        "empleado string, empresa string, ctrocosto string, fecha string")
    source = f"{scratch}/raw"
    raw.write.parquet(f"{source}/center_history.parquet")
    out = load_tables(spark, source, f"{scratch}/loaded", ["center_history"])
    assert collect(out) == [("center_history", 3, 1, 2)]
    loaded = read_loaded(spark, f"{scratch}/loaded", "center_history")
    assert collect(loaded, "empleado", "empresa") == [(1, "EMPR0001")]
    rejects = VersionedTable(spark, f"{scratch}/loaded/_rejects").read()
    assert sorted(r.reason for r in rejects.collect()) == ["missing empleado", "unreadable fecha"]
    load_tables(spark, source, f"{scratch}/loaded", ["center_history"])
    assert read_loaded(spark, f"{scratch}/loaded", "center_history").count() == 1


def test_loader_counts_on_sample_tables(spark, scratch):
    out = load_tables(spark, data_dir("sf0.001"), f"{scratch}/p", PAYROLL_TABLES)
    for r in out.collect():
        assert r.rows_read == r.rows_written + r.rows_rejected and r.rows_rejected == 0


def test_add_column_reads_null(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/runs")
    table.write(spark.createDataFrame([(1, "A")], "codigo int, empresa string"), ["empresa"])
    out = add_column(spark, f"{scratch}/runs", "sac", "boolean")
    assert [(r.codigo, r.sac) for r in out.collect()] == [(1, None)]


def test_window_refresh_leaves_older_periods_where_they_are(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "amount int, period string")

    table, schema = WindowTable(spark, f"{scratch}/w"), rows().schema
    assert table.read(schema).count() == 0
    table.replace_from("202401", rows((1, "202401"), (1, "202402"), (1, "202403")))
    table.replace_from("202402", rows((2, "202403"), (2, "202404")))
    assert collect(table.read(schema)) == [(1, "202401"), (2, "202403"), (2, "202404")]
    # The second refresh stored its window alone; one that never completed is not read.
    stored = spark.read.parquet(f"{scratch}/w/refresh=00000002-202402")
    assert stored.count() == 2
    rows((3, "202404")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .partitionBy("period").parquet(f"{scratch}/w/refresh=00000003-202404")
    assert collect(table.read(schema)) == [(1, "202401"), (2, "202403"), (2, "202404")]
    table.replace_from("202312", rows())
    assert table.read(schema).count() == 0


def test_added_columns_write_no_data(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/runs")
    table.write(spark.createDataFrame([(1, "A")], "codigo int, empresa string"), ["empresa"])
    before = sorted(Path(scratch).rglob("v0*/**/*.parquet"))
    add_column(spark, f"{scratch}/runs", "sac", "boolean")
    out = add_column(spark, f"{scratch}/runs", "cierre", "date")
    assert add_column(spark, f"{scratch}/runs", "SAC", "int").dtypes == out.dtypes
    assert out.dtypes[2:] == [("sac", "boolean"), ("cierre", "date")]
    assert collect(out) == [(1, "A", None, None)]
    assert sorted(Path(scratch).rglob("v0*/**/*.parquet")) == before


def test_the_register_keeps_its_files(spark, scratch):
    src = Sources(spark, data_dir("sf0.001"))
    first, report = refresh.refresh_terminations(src, f"{scratch}/r", period_to="202603")
    stored = {p: p.stat().st_mtime_ns for p in Path(f"{scratch}/r").rglob("*.parquet")}
    known = set(collect(first))
    whole, more = refresh.refresh_terminations(src, f"{scratch}/r")
    assert known <= set(collect(whole)) and report.inserted + more.inserted == whole.count()
    assert all(p.stat().st_mtime_ns == at for p, at in stored.items())
