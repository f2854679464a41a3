"""Every job runs over the odd sample (nulls, repeated rows and keys) with sane results."""

import pytest
from conftest import data_dir

from ledgerworks import jobs

ODD = data_dir("odd")
NAMES = ["economic_period", "center_at_month_end", "payslip_detail", "labor_cost_detail",
         "contribution_breakdown", "pay_category_matrix", "cost_by_center", "cost_center_summary",
         "roster", "job_types", "infer_terminations", "infer_hires", "active_roster",
         "latest_complete_period", "current_active_roster", "stable_headcount",
         "headcount_by_center", "approx_headcount_by_period", "headcount_fact", "cost_fact",
         "movements_by_period", "movement_detail", "payroll_trends", "payroll_kpis",
         "turnover_monthly", "turnover_by_tenant", "termination_reasons", "turnover_kpis",
         "active_breakdowns", "active_matrix", "active_employee_cost", "report_dimensions",
         "open_invoices", "supplier_ledger", "payables_kpis", "payables_by_tenant",
         "payables_aging", "top_suppliers", "payables_by_type", "payables_detail",
         "issued_deferred_cheques", "cheques_pending_at", "own_cheque_portfolio",
         "own_cheque_balance_at", "empty_tables", "schema_drift"]
KEYS = {"labor_cost_detail": ("empresa", "run_id", "employee_id"),
        "center_at_month_end": ("empresa", "employee_id", "period"),
        "infer_terminations": ("empresa", "employee_id"),
        "stable_headcount": ("empresa", "period", "employee_id"),
        "current_active_roster": ("empresa", "employee_id"),
        "open_invoices": ("invoice_id",), "own_cheque_portfolio": ("empresa", "cheque_num",
                                                                    "account_code")}


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_rows(spark, name):
    df = getattr(jobs, name)(spark, ODD)
    rows = df.collect()
    key = KEYS.get(name)
    if key:
        keys = [tuple(r[k] for k in key) for r in rows]
        assert len(keys) == len(set(keys)), f"{name} repeats a key"
