"""ledgerworks: back-office analytics for a group of companies, on Spark.

Payroll cost by point-in-time cost centre, headcount, hires, terminations and
turnover, supplier invoice ageing, cheque portfolios and load-health checks,
written as lazy DataFrame jobs over company-tagged tables.

Entry points:

* :class:`ledgerworks.sources.tables.Sources` reads the input tables and
  normalises company ids.
* :mod:`ledgerworks.plans` holds the jobs (payroll, workforce, reports,
  payables, treasury, health, sql).
* :mod:`ledgerworks.streaming` holds the continuously running cash-ledger jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
