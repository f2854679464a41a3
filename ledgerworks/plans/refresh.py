"""Refreshing stored tables: the labour-cost window and the termination register.

A refresh either becomes visible whole or not at all, and rerunning it gives the
same table. Only the window's pay lines are read and written; older periods are
not copied. Counts are collected with ``observe`` during the write.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.plans import full_cost, payroll, workforce
from ledgerworks.sources.store import BatchTable, WindowTable
from ledgerworks.sources.tables import Sources


def window_start(as_of: str, months: int) -> str:
    """First period of a trailing window of ``months`` months ending in ``as_of``'s month."""
    year, month = int(as_of[:4]), int(as_of[5:7])
    index = year * 12 + (month - 1) - (months - 1)
    return f"{index // 12:04d}{index % 12 + 1:02d}"


@dataclass
class RefreshReport:
    window_start: str
    rows_written: int | None = None
    max_period: str | None = None
    dry_run: bool = False


def refresh_labor_cost_fact(src: Sources, target: str, as_of: str = C.AS_OF,
                            months: int = 24, dry_run: bool = False
                            ) -> tuple[DataFrame | None, RefreshReport]:
    """Replace every period from the window start on with freshly computed labour cost.

    The window has no upper bound. Stored periods before it stay as they were;
    in-window periods that get no new rows disappear. A dry run only reports the
    window start and writes nothing.
    """
    return _replace_window(src, payroll.labor_cost_detail, target, as_of, months, dry_run)


def refresh_wide_cost(src: Sources, target: str, as_of: str = C.AS_OF, months: int = 24,
                      dry_run: bool = False) -> tuple[DataFrame | None, RefreshReport]:
    """Like :func:`refresh_labor_cost_fact`, for the wide cost table over cost-centre names."""
    return _replace_window(src, lambda s: full_cost.wide_cost(s, as_of), target, as_of, months, dry_run)


def _replace_window(src: Sources, job: Callable[[Sources], DataFrame], target: str, as_of: str,
                    months: int, dry_run: bool) -> tuple[DataFrame | None, RefreshReport]:
    start = window_start(as_of, months)
    if dry_run:
        return None, RefreshReport(start, dry_run=True)
    table = WindowTable(src.spark, target)
    recent = src.limited(runs=src.table("pay_runs").where(F.col("periodo") >= start))
    fresh = job(recent).where(F.col("period") >= start)
    obs = Observation("refreshed_window")
    table.replace_from(start, fresh.observe(obs, F.count(F.lit(1)).alias("rows"),
                                            F.max("period").alias("max_period")))
    metrics = obs.get
    return table.read(fresh.schema), RefreshReport(start, metrics["rows"], metrics["max_period"])


@dataclass
class RegisterReport:
    inserted: int
    existing: int
    evaluated: int


def refresh_terminations(src: Sources, target: str, as_of: str = C.AS_OF,
                         period_from: str | None = None, period_to: str | None = None,
                         preview: bool = False) -> tuple[DataFrame, RegisterReport | None]:
    """Add detected terminations of employees not yet in the register; never update one.

    The new ones are appended to the stored register, whose files stay as they are.

    The range defaults to January to December of ``as_of``'s year. A preview
    returns the candidates labelled ``NUEVA`` or ``EXISTE`` and writes nothing.
    """
    year = as_of[:4]
    period_from = period_from or f"{year}01"
    period_to = period_to or f"{year}12"
    store = BatchTable(src.spark, target)
    candidates = workforce.infer_terminations(src, period_from, period_to)
    schema = candidates.schema
    registered = store.read(schema)
    keys = registered.select("empresa", "employee_id").distinct().withColumn("_known", F.lit(True))
    labelled = (candidates.join(keys, ["empresa", "employee_id"], "left")
                .withColumn("status", F.expr("CASE WHEN _known THEN 'EXISTE' ELSE 'NUEVA' END"))
                .drop("_known"))
    if preview:
        return labelled, None
    obs = Observation("refresh_terminations")
    counted = labelled.observe(obs, F.count(F.lit(1)).alias("evaluated"),
                               F.count_if(F.col("status") == "NUEVA").alias("inserted"))
    new = counted.where(F.col("status") == "NUEVA").drop("status")
    store.append(store.last() + 1, new)
    m = obs.get
    report = RegisterReport(m["inserted"], m["evaluated"] - m["inserted"], m["evaluated"])
    return store.read(schema), report
