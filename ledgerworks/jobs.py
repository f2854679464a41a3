"""Ready-to-run jobs: each takes a session and the folder of input tables.

Every function here reads the whole input tables under ``root`` (one Parquet
file or folder per table, see :mod:`ledgerworks.schemas`), runs one job with
its default parameters and returns the result as a lazy DataFrame. Jobs that
write (loaders, refreshes, streams) place their stored tables under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerworks import config as C
from ledgerworks.plans import (fact, full_cost, health, payables, payroll, payslips, people, refresh, reports, sqlapi,
                               suppliers, treasury, workforce)
from ledgerworks.sources.store import VersionedTable, add_column
from ledgerworks.streaming import cash_ledger
from ledgerworks.schemas import COMPANY_TABLES, FINANCE_TABLES, PAYROLL_TABLES
from ledgerworks.sources.ingest import load_tables
from ledgerworks.session import new_work_dir
from ledgerworks.sources.sinks import export_csv, export_json
from ledgerworks.sources.tables import Sources


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


# ----------------------------------------------------------------- payroll cost

def economic_period(spark: SparkSession, root: str) -> DataFrame:
    return payroll.economic_period(_src(spark, root))


def center_at_month_end(spark: SparkSession, root: str) -> DataFrame:
    return payroll.center_at_month_end(_src(spark, root))


def payslip_detail(spark: SparkSession, root: str) -> DataFrame:
    return payroll.payslip_detail(_src(spark, root))


def labor_cost_detail(spark: SparkSession, root: str) -> DataFrame:
    return payroll.labor_cost_detail(_src(spark, root))


def labor_cost_with_union(spark: SparkSession, root: str) -> DataFrame:
    return full_cost.labor_cost_with_union(_src(spark, root))


def labor_cost_profile(spark: SparkSession, root: str) -> DataFrame:
    return full_cost.labor_cost_profile(_src(spark, root))


def employer_cost_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return full_cost.employer_cost_reconciliation(_src(spark, root))


def labor_cost_bridge(spark: SparkSession, root: str) -> DataFrame:
    return full_cost.labor_cost_bridge(_src(spark, root))


def payslip_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return payslips.payslip_reconciliation(_src(spark, root))


def site_payroll_cost(spark: SparkSession, root: str) -> DataFrame:
    return payslips.site_payroll_cost(_src(spark, root))


def labor_cost_fact(spark: SparkSession, root: str) -> DataFrame:
    return fact.labor_cost_fact(_src(spark, root))


def recurring_employer_cost(spark: SparkSession, root: str) -> DataFrame:
    return fact.recurring_employer_cost(_src(spark, root))


def contribution_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return payroll.contribution_breakdown(_src(spark, root))


def pay_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    return payroll.pay_category_matrix(_src(spark, root))


def cost_by_center(spark: SparkSession, root: str) -> DataFrame:
    return payroll.cost_by_center(_src(spark, root))


def cost_center_summary(spark: SparkSession, root: str) -> DataFrame:
    return payroll.cost_center_summary(_src(spark, root))


# ----------------------------------------------------------------- workforce

def roster(spark: SparkSession, root: str) -> DataFrame:
    return workforce.roster(_src(spark, root))


def employment_timeline(spark: SparkSession, root: str) -> DataFrame:
    return workforce.employment_timeline(_src(spark, root))


def job_types(spark: SparkSession, root: str) -> DataFrame:
    return workforce.job_types(_src(spark, root))


def infer_terminations(spark: SparkSession, root: str) -> DataFrame:
    return workforce.infer_terminations(_src(spark, root))


def infer_hires(spark: SparkSession, root: str) -> DataFrame:
    return workforce.infer_hires(_src(spark, root))


def active_roster(spark: SparkSession, root: str, period: str = "202605") -> DataFrame:
    return workforce.active_roster(_src(spark, root), period)


def latest_complete_period(spark: SparkSession, root: str) -> DataFrame:
    return workforce.latest_complete_period(_src(spark, root))


def current_active_roster(spark: SparkSession, root: str) -> DataFrame:
    return workforce.current_active_roster(_src(spark, root))


def stable_headcount(spark: SparkSession, root: str) -> DataFrame:
    return workforce.stable_headcount(_src(spark, root))


def distinct_people(spark: SparkSession, root: str) -> DataFrame:
    """Different people per span and choice, from a summary stored below the work folder."""
    return people.distinct_people(people.stored_people_summary(_src(spark, root)))


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    """The staff list, also written as JSON Lines below the work folder."""
    staff = people.staff_directory(_src(spark, root))
    export_json(staff, new_work_dir(spark, "staff_directory"))
    return staff


def headcount_by_center(spark: SparkSession, root: str) -> DataFrame:
    return workforce.headcount_by_center(_src(spark, root))


def approx_headcount_by_period(spark: SparkSession, root: str) -> DataFrame:
    return workforce.approx_headcount_by_period(_src(spark, root))


def employees_without_center(spark: SparkSession, root: str, period_from: str = "202604",
                             period_to: str = "202605") -> DataFrame:
    """The list, also written as a fully quoted CSV file below the work folder."""
    df = workforce.employees_without_center(_src(spark, root), period_from, period_to)
    export_csv(df, new_work_dir(spark, "employees_without_center"))
    return df


# ----------------------------------------------------------------- reports

def headcount_fact(spark: SparkSession, root: str) -> DataFrame:
    return reports.headcount_fact(_src(spark, root))


def cost_fact(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_fact(_src(spark, root))


def movements_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.movements_by_period(_src(spark, root))


def movement_detail(spark: SparkSession, root: str) -> DataFrame:
    return reports.movement_detail(_src(spark, root))


def payroll_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.payroll_trends(_src(spark, root))


def payroll_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.payroll_kpis(_src(spark, root))


def turnover_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.turnover_monthly(_src(spark, root))


def turnover_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return reports.turnover_by_tenant(_src(spark, root))


def termination_reasons(spark: SparkSession, root: str) -> DataFrame:
    return reports.termination_reasons(_src(spark, root))


def turnover_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.turnover_kpis(_src(spark, root))


def active_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_breakdowns(_src(spark, root))


def active_staff_cube(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_staff_cube(_src(spark, root))


def active_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_matrix(_src(spark, root))


def active_employee_cost(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_employee_cost(_src(spark, root))


def report_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_dimensions(_src(spark, root))


def payroll_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard document; per-person sections are written below the work folder."""
    return reports.payroll_snapshot(_src(spark, root), new_work_dir(spark, "payroll_snapshot"))


# ----------------------------------------------------------------- payables

def supplier_master(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_master(_src(spark, root))


def open_invoices(spark: SparkSession, root: str) -> DataFrame:
    return payables.open_invoices(_src(spark, root))


def supplier_ledger(spark: SparkSession, root: str) -> DataFrame:
    return payables.supplier_ledger(_src(spark, root))


def payables_kpis(spark: SparkSession, root: str) -> DataFrame:
    return payables.payables_kpis(_src(spark, root))


def payables_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return payables.payables_by_tenant(_src(spark, root))


def payables_aging(spark: SparkSession, root: str) -> DataFrame:
    return payables.payables_aging(_src(spark, root))


def top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return payables.top_suppliers(_src(spark, root))


def payables_by_type(spark: SparkSession, root: str) -> DataFrame:
    return payables.payables_by_type(_src(spark, root))


def payables_detail(spark: SparkSession, root: str) -> DataFrame:
    return payables.payables_detail(_src(spark, root))


def payables_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard document; voucher rows are written below the work folder."""
    return payables.payables_snapshot(_src(spark, root), new_work_dir(spark, "payables_snapshot"))


# ----------------------------------------------------------------- treasury

def issued_deferred_cheques(spark: SparkSession, root: str) -> DataFrame:
    return treasury.issued_deferred_cheques(_src(spark, root))


def cheques_pending_at(spark: SparkSession, root: str) -> DataFrame:
    return treasury.cheques_pending_at(_src(spark, root))


def own_cheque_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return treasury.own_cheque_portfolio(_src(spark, root))


def own_cheque_balance_at(spark: SparkSession, root: str) -> DataFrame:
    return treasury.own_cheque_balance_at(_src(spark, root))


# ----------------------------------------------------------------- loads and refreshes

def load_payroll_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine payroll tables into a new stored area; returns the per-table counts."""
    return load_tables(spark, root, new_work_dir(spark, "payroll_load"), PAYROLL_TABLES)


def load_finance_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load purchases, payment links and cash-ledger lines; returns the per-table counts."""
    return load_tables(spark, root, new_work_dir(spark, "finance_load"), FINANCE_TABLES)


def refresh_labor_cost_fact(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new stored labour-cost table for the trailing 24 months; returns the table."""
    table, _ = refresh.refresh_labor_cost_fact(_src(spark, root),
                                               new_work_dir(spark, "labor_cost_fact"))
    return table


def refresh_wide_cost_fact(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new stored wide cost table for the trailing 24 months; returns the table."""
    table, _ = refresh.refresh_wide_cost(_src(spark, root), new_work_dir(spark, "wide_cost"))
    return table


def refresh_terminations(spark: SparkSession, root: str) -> DataFrame:
    """Register this year's detected terminations in a new register; returns the register."""
    table, _ = refresh.refresh_terminations(_src(spark, root),
                                            new_work_dir(spark, "terminations"))
    return table


# ----------------------------------------------------------------- load health

def empty_tables(spark: SparkSession, root: str) -> DataFrame:
    return health.empty_tables(_src(spark, root))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift among the companies' copies of each table, loaded below the work folder and read from its footers."""
    target = new_work_dir(spark, "company_copies")
    load_tables(spark, root, target, COMPANY_TABLES)
    folders = {t: VersionedTable(spark, f"{target}/{t}").current_path() for t in COMPANY_TABLES}
    return health.schema_drift(health.catalog_from_footers(spark, folders))


def load_incidents(spark: SparkSession, root: str) -> DataFrame:
    return health.load_incidents(_src(spark, root))


def load_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load errors of the last day and since, by table and missing column."""
    return health.load_error_summary(health.stored_log(_src(spark, root)), C.AS_OF)


def missing_column_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Statements that add the columns which those errors name."""
    src = _src(spark, root)
    return health.missing_column_repairs(health.stored_log(src), health.catalog_from_tables(src), C.AS_OF)


def schema_add_column(spark: SparkSession, root: str, name: str = "observaciones",
                      type_name: str = "string") -> DataFrame:
    """Store the pay runs by company, then add a nullable column to that stored table."""
    target = new_work_dir(spark, "pay_runs")
    VersionedTable(spark, target).write(_src(spark, root).table("pay_runs"), ["empresa"])
    return add_column(spark, target, name, type_name)


# ----------------------------------------------------------------- SQL

def sql_active_roster_function(spark: SparkSession, root: str, period: str = "202605") -> DataFrame:
    """Register the active-roster SQL table function and call it for ``period``."""
    name = sqlapi.register_active_roster_function(spark, _src(spark, root))
    return spark.sql(f"SELECT * FROM {name}(:period)", args={"period": period})


def sql_report(spark: SparkSession, root: str, cutoff: str = "2026-05-31") -> DataFrame:
    """The pending deferred-cheque report by company, as parameterised SQL over a view."""
    import datetime
    return sqlapi.sql_report(
        spark, _src(spark, root), sqlapi.PENDING_CHEQUES_BY_COMPANY,
        {"cutoff": datetime.date.fromisoformat(cutoff)},
        {"issued_deferred_cheques": treasury.issued_deferred_cheques})


def pending_cheques_report_by_account(spark: SparkSession, root: str, cutoff: str = "2026-05-31",
                                      company: str | None = None, account: int | None = None) -> DataFrame:
    """The pending deferred-cheque screen, cheque by cheque, as parameterised SQL."""
    import datetime
    return sqlapi.sql_report(
        spark, _src(spark, root), sqlapi.PENDING_CHEQUES_BY_ACCOUNT,
        {"cutoff": datetime.date.fromisoformat(cutoff), "company": company, "account": account},
        {"issued_cheque_lines": treasury.issued_cheque_lines})


def cash_commitments_calendar(spark: SparkSession, root: str) -> DataFrame:
    return treasury.cash_commitments_calendar(_src(spark, root))


def third_party_cheque_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Received third-party cheques in portfolio."""
    return treasury.third_party_cheque_portfolio(_src(spark, root).table("received_cheques"))


# ----------------------------------------------------------------- streaming

def fund_entries_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the cash-ledger lines into a stored table; returns the table when caught up."""
    target = new_work_dir(spark, "fund_entries_stream")
    cash_ledger.start_incremental_load(spark, f"{root}/fund_entries.parquet", target).awaitTermination()
    return cash_ledger.read_lines(spark, target)


def daily_cash_movement(spark: SparkSession, root: str) -> DataFrame:
    """Stream the lines and keep their daily totals; returns the totals when caught up."""
    target = new_work_dir(spark, "daily_cash_movement")
    cash_ledger.start_incremental_load(spark, f"{root}/fund_entries.parquet", target).awaitTermination()
    return cash_ledger.read_daily(spark, target)
