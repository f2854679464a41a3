"""SQL access to the jobs: named views, a table function and parameterised reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.plans import workforce
from ledgerworks.sources.tables import Sources

ACTIVE_ROSTER_COLUMNS = ("empresa STRING, period STRING, employee_id BIGINT, "
                         "employee_name STRING, cuil STRING, contract_no INT, "
                         "start_date DATE, end_date DATE")


def register_views(spark: SparkSession, src: Sources,
                   jobs: Mapping[str, Callable[[Sources], DataFrame]]) -> list[str]:
    """Register each job's result as a temporary view under its name."""
    for name, job in jobs.items():
        job(src).createOrReplaceTempView(name)
    return list(jobs)


def register_active_roster_function(spark: SparkSession, src: Sources,
                                    name: str = "active_roster") -> str:
    """Make ``name(period)`` a SQL table function returning that month's active roster.

    The function filters a view of the roster over all periods; the period
    filter is pushed down to the runs, so only that month is computed.
    """
    view = f"{name}_all_periods"
    workforce.active_roster_all(src).createOrReplaceTempView(view)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p STRING) "
              f"RETURNS TABLE ({ACTIVE_ROSTER_COLUMNS}) "
              f"RETURN SELECT empresa, period, employee_id, employee_name, cuil, contract_no, "
              f"start_date, end_date FROM {view} WHERE period = p")
    return name


def active_roster_for_periods(spark: SparkSession, src: Sources, periods: DataFrame,
                              column: str = "period", name: str = "active_roster") -> DataFrame:
    """The active roster of every period listed in ``periods[column]``.

    The registered table function is applied to each parameter row with a
    ``LATERAL`` join, which Spark turns into an ordinary join on the period.
    """
    register_active_roster_function(spark, src, name)
    params = f"{name}_params"
    periods.select(F.col(column).alias("p")).distinct().createOrReplaceTempView(params)
    return spark.sql(f"SELECT r.* FROM {params} AS q, LATERAL {name}(q.p) AS r")


def sql_report(spark: SparkSession, src: Sources, text: str,
               params: Mapping[str, object] | None = None,
               jobs: Mapping[str, Callable[[Sources], DataFrame]] | None = None) -> DataFrame:
    """Run parameterised SQL (``:name`` markers) over job results registered as views."""
    if jobs:
        register_views(spark, src, jobs)
    return spark.sql(text, args=dict(params or {}))


# The pending deferred-cheque screen: every cheque to be paid after the cutoff.
PENDING_CHEQUES_BY_ACCOUNT = """
SELECT empresa, account_code, account_name, entry_date, cheque_date, due_date,
       datediff(due_date, :cutoff) AS days_remaining, cheque_num, payee, supplier, cuit,
       voucher_type, voucher_point, voucher_number, amount, reconciled, comment,
       CAST(sum(amount) OVER (PARTITION BY empresa, account_code) AS DECIMAL(18,2)) AS account_total
FROM issued_cheque_lines
WHERE due_date > :cutoff AND (reconciled IS NULL OR reconciled > :cutoff)
  AND (:company IS NULL OR empresa = upper(trim(:company)))
  AND (:account IS NULL OR account_code = :account)
ORDER BY empresa, account_code, due_date, supplier
"""

# A report replicating the ERP's pending deferred-cheque screen, by company.
PENDING_CHEQUES_BY_COMPANY = """
SELECT empresa, count(*) AS cheques, sum(amount) AS amount, min(due_date) AS first_due,
       max(due_date) AS last_due
FROM issued_deferred_cheques
WHERE due_date > :cutoff AND (reconciled IS NULL OR reconciled > :cutoff)
GROUP BY empresa
"""
