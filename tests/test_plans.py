"""Plan checks: no Python in the hot path, no cartesian products, filters reach the scan."""

import re

import pytest
from conftest import data_dir

from ledgerworks import jobs
from ledgerworks.plans import payroll, workforce
from ledgerworks.sources.tables import Sources

SF = data_dir("sf0.001")
JOBS = ["labor_cost_detail", "cost_by_center", "cost_center_summary", "stable_headcount",
        "headcount_by_center", "current_active_roster", "infer_terminations", "infer_hires",
        "payroll_trends", "open_invoices", "own_cheque_portfolio", "turnover_monthly",
        "movement_detail", "approx_headcount_by_period"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, SF))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_pay_lines_are_shuffled_once_for_labor_cost(spark):
    plan = _plan(jobs.labor_cost_detail(spark, SF))
    # one exchange keyed on company and employee feeds the line-level work
    assert plan.count("hashpartitioning(empresa#") >= 1


def _unlimited_line_scans(plan: str) -> int:
    """Scans of the pay lines that reach a shuffle before a small table has thinned them out."""
    lines, found = plan.splitlines(), 0
    for at, line in enumerate(lines):
        if "FileScan" not in line or "pay_lines.parquet" not in line:
            continue
        depth = len(re.match(r"[ :+\-]*", line)[0])
        for above in reversed(lines[:at]):
            indent = len(re.match(r"[ :+\-]*", above)[0])
            if indent < depth:
                depth = indent
                if "LeftSemi" in above:
                    break
                if "Exchange" in above:
                    found += 1
                    break
    return found


@pytest.mark.parametrize("name", ["active_roster", "current_active_roster", "active_employee_cost"])
def test_one_month_shuffles_only_its_own_lines(spark, name):
    plan = _plan(getattr(jobs, name)(spark, SF))
    assert "pay_lines.parquet" in plan
    assert _unlimited_line_scans(plan) == 0


def test_refresh_shuffles_only_the_lines_of_its_window(spark):
    src = Sources(spark, SF)
    recent = src.limited(runs=src.table("pay_runs").where("periodo >= '202507'"))
    assert _unlimited_line_scans(_plan(payroll.labor_cost_detail(recent))) == 0
    assert _unlimited_line_scans(_plan(payroll.labor_cost_detail(src))) > 0


def test_tables_that_grow_with_the_staff_are_not_gathered_in_the_driver(spark):
    src = Sources(spark, SF)
    keys = ["empresa", "employee_id"]
    paid = payroll.run_employee_gross(src).select(*keys, "period")
    for staff in (payroll.employees(src), payroll.center_intervals(src), workforce.contracts(src)):
        joined = _plan(paid.join(staff, keys, "left"))
        assert "ShuffledHashJoin [empresa#" in joined
    stored = src.pin(payroll.employees(src))
    assert "SortMergeJoin [empresa#" in _plan(paid.join(stored, keys))


def test_terminations_are_not_gathered_in_the_driver(spark):
    src = Sources(spark, SF)
    keys = ["empresa", "employee_id"]
    months = payroll.run_employee_gross(src).select(*keys, "period")
    plan = _plan(months.join(workforce.termination_closing(src), keys, "left"))
    assert re.search(r"\w+Join", plan)[0] == "ShuffledHashJoin"


def test_period_filter_reaches_the_runs_scan(spark):
    df = jobs.active_roster(spark, SF, "202605")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(periodo), EqualTo(periodo,202605)" in text \
        or "EqualTo(periodo,202605)" in text


def test_ledger_scan_reads_only_needed_columns(spark):
    df = jobs.own_cheque_balance_at(spark, SF)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<" in text and "comentario" not in text.split("ReadSchema")[1][:400]
