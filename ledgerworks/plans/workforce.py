"""Workforce jobs: roster, job types, active staff, terminations, hires and headcount.

Every window here is partitioned by company and employee (or company and CUIL),
never by company alone: one company holds a large share of the staff, and a
per-company window would put all of it in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.text import classify
from ledgerworks.operators.asof import asof_join
from ledgerworks.operators.core import latest_per_key
from ledgerworks.plans import payroll
from ledgerworks.sources.tables import Sources

MONEY = "decimal(18,2)"


def job_type_expr(position_name: str) -> Column:
    """Job type of a position name column (``OTROS`` for null)."""
    return classify(position_name, C.JOB_TYPE_RULES, C.JOB_TYPE_DEFAULT)


# --------------------------------------------------------------------------- assignments

def latest_position(src: Sources) -> DataFrame:
    """Each employee's latest site and position (future dates count, null dates last)."""
    def build() -> DataFrame:
        ph = payroll.per_employee(src.table("position_history").selectExpr(
            "empresa", "empleado AS employee_id", "establecim AS site_code",
            "puesto AS position_code", "puestonom AS position_name", "fecha"))
        return latest_per_key(ph, ["empresa", "employee_id"],
                              [F.col("fecha").desc_nulls_last(), F.col("position_code").desc(),
                               F.col("site_code").desc(), F.col("position_name").desc()]
                              ).drop("fecha")
    return src.memo("latest_position", build)


def latest_center(src: Sources) -> DataFrame:
    """Each employee's latest cost centre and its name (null when not in the catalog)."""
    def build() -> DataFrame:
        ch = src.table("center_history").selectExpr(
            "empresa", "empleado AS employee_id", "ctrocosto AS center_code", "fecha")
        top = latest_per_key(ch, ["empresa", "employee_id"],
                             [F.col("fecha").desc_nulls_last(), F.col("center_code").desc()]
                             ).drop("fecha")
        cat = (src.table("cost_centers").dropDuplicates(["empresa", "codigo"])
               .selectExpr("empresa", "codigo AS center_code", "nombre AS center_name"))
        return payroll.per_employee(top.join(cat, ["empresa", "center_code"], "left"))
    return src.memo("latest_center", build)


def contracts(src: Sources) -> DataFrame:
    """Distinct contract rows."""
    return src.memo("contracts", lambda: payroll.per_employee(src.table("contracts").distinct().selectExpr(
        "empresa", "empleado AS employee_id", "contrato AS contract_no", "ingreso AS start_date",
        "egreso AS end_date", "causabaja AS end_cause")))


def top_contract(src: Sources) -> DataFrame:
    """Each employee's highest-numbered contract; ties by later start, then later end (open first)."""
    return src.memo("top_contract", lambda: latest_per_key(
        contracts(src), ["empresa", "employee_id"],
        [F.col("contract_no").desc(), F.col("start_date").desc_nulls_last(),
         F.col("end_date").desc_nulls_first()]))


def current_contract(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """Each employee's latest-started contract that has not ended before ``as_of``, ties by higher number."""
    return src.memo(f"current_contract:{as_of}", lambda: latest_per_key(
        contracts(src).where(f"end_date IS NULL OR end_date >= DATE'{as_of}'"), ["empresa", "employee_id"],
        [F.col("start_date").desc_nulls_last(), F.col("contract_no").desc()]))


# --------------------------------------------------------------------------- roster

def roster(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """One row per contract (or per employee without one), with latest assignments and status.

    ``Activo`` when the contract has no end or ends after ``as_of``; ``Baja``
    otherwise (a contract ending on ``as_of`` is over). Days run from the start
    to the earlier of the end and ``as_of`` and may be negative.
    """
    emp = payroll.employees(src).select("empresa", "employee_id", "employee_name", "cuil")
    out = (emp.join(contracts(src), ["empresa", "employee_id"], "left")
           .join(latest_position(src), ["empresa", "employee_id"], "left")
           .join(latest_center(src), ["empresa", "employee_id"], "left"))
    return out.selectExpr(
        "empresa", "employee_id", "employee_name", "cuil", "contract_no", "start_date",
        "end_date", "end_cause", "position_code", "position_name", "site_code", "center_code",
        "center_name",
        f"CASE WHEN contract_no IS NULL THEN 'SinContrato' "
        f"WHEN end_date IS NULL OR end_date > DATE'{as_of}' THEN 'Activo' ELSE 'Baja' END AS status",
        f"CAST(datediff(least(coalesce(end_date, DATE'{as_of}'), DATE'{as_of}'), start_date) AS INT)"
        " AS contract_days")


def employment_timeline(src: Sources) -> DataFrame:
    """Unbroken stretches in which an employee kept contract, cost centres, position and site.

    Covers the days on which a contract is in force, from its start to the day
    before its end; the highest-numbered one counts. Centres are those of
    :func:`payroll.center_at_month_end` on that day, position and site those of
    the latest dated assignment. ``valid_to`` is null while the stretch goes on.

    All dates on which anything may change cut an employee's time into pieces;
    neighbouring pieces with equal values are then joined again.
    """
    key = ["empresa", "employee_id"]
    signed = contracts(src).where("end_date IS NULL OR end_date > start_date").join(payroll.employees(src), key, "left_semi")
    centers = payroll.center_intervals(src)
    places = (src.table("position_history").where("fecha IS NOT NULL").groupBy("empresa", F.col("empleado").alias("employee_id"), F.col("fecha").alias("valid_from"))
              .agg(F.max(F.struct("puesto", "establecim")).alias("place"))
              .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))))
    dates = (signed.select(*key, F.explode(F.array("start_date", "end_date")).alias("day"))
             .unionByName(centers.select(*key, F.col("valid_from").alias("day"))).unionByName(places.select(*key, F.col("valid_from").alias("day")))
             .where("day IS NOT NULL").distinct())
    order = Window.partitionBy(*key).orderBy("day")
    pieces = dates.withColumn("next_day", F.lead("day").over(order)).alias("p")
    held = (pieces.join(signed.alias("c"), (F.col("p.empresa") == F.col("c.empresa")) & (F.col("p.employee_id") == F.col("c.employee_id"))
                        & (F.col("c.start_date") <= F.col("p.day")) & (F.col("c.end_date").isNull() | (F.col("p.day") < F.col("c.end_date"))))
            .groupBy("p.empresa", "p.employee_id", "p.day", "p.next_day").agg(F.max("contract_no").alias("contract_no")))
    placed = asof_join(asof_join(held, centers, key, "day").drop("valid_from"), places, key, "day")
    codes, _, _ = payroll.center_labels("centers")
    valued = placed.withColumn("centers", payroll.known_centers()).withColumn(
        "held", F.struct("contract_no", codes.alias("center_codes"), "place.puesto", "place.establecim"))
    goes_on = F.lag("held").over(order).eqNullSafe(F.col("held")) & (F.lag("next_day").over(order) == F.col("day"))
    numbered = valued.withColumn("begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("stretch", F.sum("begins").over(order))
    return (numbered.groupBy(*key, "stretch", "held").agg(F.min("day").alias("valid_from"), F.max(F.struct("day", "next_day")).alias("last"))
            .select(*key, "valid_from", F.date_sub("last.next_day", 1).alias("valid_to"), "held.contract_no", "held.center_codes",
                    F.col("held.puesto").alias("position_code"), F.col("held.establecim").alias("site_code")))


def job_types(src: Sources) -> DataFrame:
    """Every distinct position name (case and blanks kept) with its job type."""
    names = (src.table("position_history").where("puestonom IS NOT NULL")
             .selectExpr("puestonom AS position_name").distinct())
    return names.select("position_name", job_type_expr("position_name").alias("job_type"))


# --------------------------------------------------------------------------- terminations

def _termination_candidates(src: Sources) -> DataFrame:
    """Per company, run and known employee: final-settlement total and the named amounts."""
    def build() -> DataFrame:
        emp = payroll.employees(src).select("empresa", "employee_id", "cuil")
        ln = payroll.run_lines(src).join(emp, ["empresa", "employee_id"], "inner")
        aggs = [F.expr(f"coalesce(sum(CASE WHEN category = '{C.FINAL_SETTLEMENT_CATEGORY}' "
                       "THEN amount END), 0)").alias("settlement_total")]
        for key, name in C.TERMINATION_ITEMS.items():
            test = (f"item_norm LIKE '{name}%'" if key in C.TERMINATION_PREFIX_ITEMS
                    else f"item_norm = '{name}'")
            aggs.append(F.expr(f"coalesce(sum(CASE WHEN {test} THEN amount END), 0)").alias(key))
        return (ln.groupBy("empresa", "employee_id", "cuil", "run_id", "period",
                           "economic_period", "closing_date")
                .agg(*aggs).where("settlement_total > 0"))
    return src.memo("termination_candidates", build)


def infer_terminations(src: Sources, period_from: str | None = None,
                       period_to: str | None = None) -> DataFrame:
    """Terminations read from final-settlement pay lines, one per employee.

    The latest qualifying run wins (by economic period, then run id). The
    reason follows the amounts: death, then force majeure (Art 248), then
    dismissal (Art 245 or 247), else resignation or mutual agreement.
    """
    def build() -> DataFrame:
        cand = _termination_candidates(src)
        if period_from:
            cand = cand.where(F.col("economic_period") >= period_from)
        if period_to:
            cand = cand.where(F.col("economic_period") <= period_to)
        top = latest_per_key(cand, ["empresa", "employee_id"],
                             [F.col("economic_period").desc(), F.col("run_id").desc()])
        return top.selectExpr(
            "empresa", "employee_id", "cuil", "economic_period AS termination_period",
            "period AS admin_period", "run_id",
            "CASE WHEN death > 0 THEN 'FALLECIMIENTO' WHEN art248 > 0 THEN 'FUERZA_MAYOR' "
            "WHEN art245 > 0 OR art247 > 0 THEN 'DESPIDO_SIN_CAUSA' "
            "ELSE 'RENUNCIA_O_MUTUO' END AS reason",
            *[f"CAST({k} AS {MONEY}) AS {k}"
              for k in ("art245", "art247", "art248", "notice", "month", "vng", "sac_vng")],
            f"CAST(art245 + art247 + art248 + notice + month AS {MONEY}) AS indemnity_total",
            f"CAST(settlement_total AS {MONEY}) AS settlement_total")
    return src.memo(f"terminations:{period_from}:{period_to}", build)


def termination_closing(src: Sources) -> DataFrame:
    """All-period terminations with the closing date of the termination run."""
    return src.memo("termination_closing", lambda: payroll.per_employee(infer_terminations(src).join(
        payroll.runs(src).select("empresa", "run_id", "closing_date"), ["empresa", "run_id"],
        "left")))


# --------------------------------------------------------------------------- hires

def paid_people(src: Sources) -> DataFrame:
    """Distinct (company, CUIL digits, period) in which a person's records were paid."""
    def build() -> DataFrame:
        emp = (payroll.employees(src)
               .selectExpr("empresa", "employee_id", "regexp_replace(cuil, '[^0-9]', '') AS cuil")
               .where("cuil <> ''"))
        return (payroll.run_lines(src).select("empresa", "employee_id", "period")
                .join(emp, ["empresa", "employee_id"], "inner")
                .select("empresa", "cuil", "period").distinct())
    return src.memo("paid_people", build)


def infer_hires(src: Sources) -> DataFrame:
    """Hires per person: the first paid month, and every paid month after a gap.

    A person is a company and CUIL digits; several employee records with the
    same CUIL are one person.
    """
    def build() -> DataFrame:
        w = Window.partitionBy("empresa", "cuil").orderBy("period")
        idx = "(CAST(substr({0}, 1, 4) AS INT) * 12 + CAST(substr({0}, 5, 2) AS INT))"
        seq = paid_people(src).withColumn("previous_period", F.lag("period").over(w))
        gap = f"{idx.format('period')} - {idx.format('previous_period')} - 1"
        return seq.selectExpr(
            "empresa", "cuil", "period",
            f"CASE WHEN previous_period IS NULL THEN '{C.HIRE_NEW}' "
            f"WHEN {gap} >= 1 THEN '{C.HIRE_REHIRE}' END AS hire_type",
            f"CAST(CASE WHEN previous_period IS NULL THEN 0 ELSE {gap} END AS INT) AS gap_months",
            "previous_period").where("hire_type IS NOT NULL")
    return src.memo("hires", build)


# --------------------------------------------------------------------------- active staff

def monthly_paid(src: Sources) -> DataFrame:
    """Known employees with a line in a monthly (class 3) run, per company and period."""
    def build() -> DataFrame:
        emp = payroll.employees(src).select("empresa", "employee_id", "employee_name", "cuil")
        paid = (payroll.run_lines(src).where(F.col("run_class") == C.RUN_CLASS_MONTHLY)
                .select("empresa", "employee_id", "period").distinct())
        return paid.join(emp, ["empresa", "employee_id"], "inner")
    return src.memo("monthly_paid", build)


def settlement_months(src: Sources) -> DataFrame:
    """Each terminated employee's ``termination_period``, as in :func:`infer_terminations`.

    Only the lines of final-settlement items are shuffled.
    """
    def build() -> DataFrame:
        final = src.table("pay_items").where(F.col("categoria") == C.FINAL_SETTLEMENT_CATEGORY)
        return (payroll.run_lines(src.limited(items=final))
                .groupBy("empresa", "employee_id", "run_id", "economic_period").agg(F.sum("amount").alias("settled"))
                .where("settled > 0").groupBy("empresa", "employee_id")
                .agg(F.max("economic_period").alias("termination_period")))
    return src.memo("settlement_months", build)


def _still_active(src: Sources, paid: DataFrame) -> DataFrame:
    """``paid`` less the employees terminated by then, with their highest contract."""
    term = settlement_months(src).select(
        F.col("empresa").alias("t_empresa"), F.col("employee_id").alias("t_employee"), "termination_period")
    active = paid.join(term, (paid.empresa == term.t_empresa) & (paid.employee_id == term.t_employee)
                       & (term.termination_period <= paid.period), "left_anti")
    top = top_contract(src).select("empresa", "employee_id", "contract_no", "start_date", "end_date")
    return (active.join(top, ["empresa", "employee_id"], "left")
            .select("empresa", "period", "employee_id", "employee_name", "cuil", "contract_no", "start_date", "end_date"))


def active_roster_all(src: Sources) -> DataFrame:
    """Active employees for every period: paid in a monthly run and not yet terminated."""
    return src.memo("active_roster_all", lambda: _still_active(src, monthly_paid(src)))


def active_roster_in(src: Sources, runs: DataFrame) -> DataFrame:
    """:func:`active_roster_all` for the periods of the given ``pay_runs`` rows, reading their lines alone."""
    monthly = runs.where(F.col("clase") == C.RUN_CLASS_MONTHLY)
    return _still_active(src, monthly_paid(src.limited(runs=monthly)))


def active_roster(src: Sources, period: str) -> DataFrame:
    """Employees active in ``period`` with their highest contract."""
    return active_roster_in(src, src.table("pay_runs").where(F.col("periodo") == period))


def latest_complete_period(src: Sources, quorum: int = 5) -> DataFrame:
    """The latest period in which at least ``quorum`` companies have a monthly run (or no row)."""
    return (src.table("pay_runs").where(F.col("clase") == C.RUN_CLASS_MONTHLY)
            .groupBy("periodo").agg(F.count_distinct("empresa").alias("companies"))
            .where(F.col("companies") >= quorum)
            .agg(F.max("periodo").alias("period")).where("period IS NOT NULL"))


def latest_complete_runs(src: Sources, quorum: int = 5) -> DataFrame:
    """The pay runs of the latest complete period."""
    period = latest_complete_period(src, quorum).withColumnRenamed("period", "periodo")
    return src.table("pay_runs").join(F.broadcast(period), "periodo", "left_semi")


def with_assignments(df: DataFrame, src: Sources) -> DataFrame:
    """Add latest site, position, job type and current centre (latest, not as of the row)."""
    return (df.join(latest_position(src), ["empresa", "employee_id"], "left")
            .join(latest_center(src), ["empresa", "employee_id"], "left")
            .withColumn("job_type", job_type_expr("position_name")))


def current_active_roster(src: Sources, quorum: int = 5) -> DataFrame:
    """The active roster at the latest complete period, with site, job type and current centre.

    The period is joined as a one-row table rather than collected, so the whole
    job stays one plan.
    """
    def build() -> DataFrame:
        act = active_roster_in(src, latest_complete_runs(src, quorum))
        return with_assignments(act, src).select(
            "empresa", "period", "employee_id", "employee_name", "cuil", "contract_no",
            "site_code", "position_code", "position_name", "job_type", "center_code",
            "center_name")
    return src.memo(f"current_active_roster:{quorum}", build)


# --------------------------------------------------------------------------- headcount

def stable_headcount_arrays(src: Sources, min_days: int = 5) -> DataFrame:
    """Stable monthly headcount with the month-end centre array (internal form)."""
    def build() -> DataFrame:
        paid = monthly_paid(src).select("empresa", "employee_id", "cuil", "period")
        start = top_contract(src).select("empresa", "employee_id", "start_date")
        term = termination_closing(src).selectExpr(
            "empresa", "employee_id", "termination_period AS period", "closing_date")
        rows = (paid.join(start, ["empresa", "employee_id"], "left")
                .join(term, ["empresa", "employee_id", "period"], "left"))
        short_exit = f"datediff(closing_date, start_date) < {min_days}"
        late_hire = (f"date_format(start_date, 'yyyyMM') = period AND "
                     f"datediff(last_day(to_date(period, 'yyyyMM')), start_date) < {min_days}")
        kept = rows.where(f"NOT coalesce({short_exit}, false) AND NOT coalesce({late_hire}, false)")
        cen = payroll.centers_in_force(src)
        out = with_assignments(kept.drop("closing_date", "start_date"), src)
        return out.join(cen, ["empresa", "employee_id", "period"], "left")
    return src.memo(f"stable_headcount:{min_days}", build)


def stable_headcount(src: Sources, min_days: int = 5) -> DataFrame:
    """Who counts in each month's headcount: paid in a monthly run, minus too-short months.

    A termination month is dropped when the termination run closed fewer than
    ``min_days`` days after the latest contract started; a hire month is dropped
    when the latest contract started fewer than ``min_days`` days before the
    month's end. Null dates never drop a row.
    """
    codes, names, _ = payroll.center_labels("centers")
    return stable_headcount_arrays(src, min_days).select(
        "empresa", "period", "employee_id", "cuil", "site_code", "position_name", "job_type",
        codes.alias("center_codes"), names.alias("center_names"))


def headcount_by_center(src: Sources, min_days: int = 5) -> DataFrame:
    """Stable headcount repeated once per centre in force (``Sin asignar`` when none)."""
    def build() -> DataFrame:
        rows = stable_headcount_arrays(src, min_days).select(
            "empresa", "period", "employee_id", "job_type",
            F.explode_outer("centers").alias("c"))
        return rows.selectExpr(
            "empresa", "period", "employee_id",
            f"coalesce(CAST(c.code AS STRING), '{C.UNASSIGNED}') AS center_code",
            f"CASE WHEN c.code IS NULL THEN '{C.UNASSIGNED}' ELSE c.name END AS center_name",
            "job_type")
    return src.memo(f"headcount_by_center:{min_days}", build)


def employees_without_center(src: Sources, period_from: str = "202604",
                             period_to: str = "202605") -> DataFrame:
    """Distinct employees paid in the range with no cost centre in force."""
    return (payroll.payslip_detail(src)
            .where(F.col("period").between(period_from, period_to)
                   & (F.col("center_codes") == C.UNASSIGNED))
            .select("empresa", "employee_id", "employee_name", "cuil").distinct())


def approx_headcount_by_period(src: Sources, lg_k: int = 14) -> DataFrame:
    """Approximate distinct people paid per company and month, from mergeable sketches.

    HLL sketches with ``2**lg_k`` buckets hold small groups exactly (their list
    and set modes) and large ones within about 0.8% standard error; they merge
    across partitions, so no group is ever materialised in one task.
    """
    runs = payroll.runs(src).select("empresa", "run_id", "period")
    ln = src.table("pay_lines").selectExpr("empresa", "liquidac AS run_id", "empleado")
    return (ln.join(runs, ["empresa", "run_id"], "inner")
            .groupBy("empresa", "period")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("empleado", lg_k)).alias("people")))
