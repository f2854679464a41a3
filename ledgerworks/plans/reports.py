"""Payroll and turnover reports built on the workforce and cost jobs.

Reports aggregate first and join afterwards: the inputs are per-employee facts,
the outputs are per period, company, centre or job type. Windows without a
partition run only over such aggregated rows, whose count is bounded by the
calendar and the catalogs (periods, companies, centres), never by staff size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.money import div_round, from_units
from ledgerworks.functions.text import search_any
from ledgerworks.plans import payroll, workforce
from ledgerworks.sources.tables import Sources

MONEY = "decimal(18,2)"
FROM_PERIOD = "202401"


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Put side by side DataFrames of one row each (global aggregates).

    Joined on a constant key so each step is a hash join of one-row tables.
    """
    out = frames[0].withColumn("_one", F.lit(1))
    for other in frames[1:]:
        out = out.join(F.broadcast(other.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def _in(col: str, values: Sequence | None) -> Column:
    """An optional list filter: an empty or missing list matches everything."""
    return F.col(col).isin(list(values)) if values else F.lit(True)


def _rate(numerator: Column, denominator: Column, scale: int = 2,
          precision: str = "decimal(9,2)") -> Column:
    """``round(100 * n / d, scale)`` half away from zero, exactly; 0 when d is 0."""
    units = div_round(numerator.cast("decimal(38,0)") * F.lit(100 * 10 ** scale),
                      denominator.cast("decimal(38,0)"))
    return F.when(denominator > 0, from_units(units, scale, 38)).otherwise(F.lit(0)) \
        .cast(precision)


# --------------------------------------------------------------------------- facts

def headcount_fact(src: Sources, from_period: str = FROM_PERIOD) -> DataFrame:
    """Distinct employees per period, company, centre name and job type."""
    return (workforce.headcount_by_center(src).where(F.col("period") >= from_period)
            .groupBy("period", "empresa", "center_name", "job_type")
            .agg(F.count_distinct("employee_id").alias("employees")))


def cost_fact(src: Sources, from_period: str = FROM_PERIOD) -> DataFrame:
    """Cost per period, company, centre name, job type and category, rounded after summing."""
    jt = workforce.latest_position(src).select(
        "empresa", "employee_id", workforce.job_type_expr("position_name").alias("job_type"))
    cbc = payroll.cost_by_center(src).where(F.col("period") >= from_period)
    return (cbc.join(jt, ["empresa", "employee_id"], "left")
            .withColumn("job_type", F.coalesce("job_type", F.lit(C.JOB_TYPE_DEFAULT)))
            .groupBy("period", "empresa", "center_name", "job_type", "category")
            .agg(F.round(F.sum("amount"), 2).cast(MONEY).alias("amount")))


# --------------------------------------------------------------------------- movements

def movements_by_period(src: Sources, from_period: str = FROM_PERIOD) -> DataFrame:
    """Hire and termination counts per month (0 where a month has only the other)."""
    hires = (workforce.infer_hires(src).where(F.col("period") >= from_period)
             .groupBy("period").agg(F.count("*").alias("hires")))
    exits = (workforce.infer_terminations(src).where(F.col("termination_period") >= from_period)
             .groupBy(F.col("termination_period").alias("period"))
             .agg(F.count("*").alias("terminations")))
    return (hires.join(exits, "period", "full")
            .selectExpr("period", "coalesce(hires, 0) AS hires",
                        "coalesce(terminations, 0) AS terminations"))


# People are the same if their CUIL digits are; without digits, only the employee record counts.
_PERSON = "coalesce(nullif(regexp_replace(cuil, '[^0-9]', ''), ''), concat('#', employee_id)) AS person"


def _headcount_by_person(src: Sources) -> DataFrame:
    """The centres and job types a person counts in, once each however many records they have."""
    emp = payroll.employees(src).selectExpr("empresa", "employee_id", _PERSON)
    return (workforce.headcount_by_center(src)
            .join(emp, ["empresa", "employee_id"], "inner")
            .select("empresa", "person", "period", "center_name", "job_type").distinct())


def movement_detail(src: Sources, from_period: str = FROM_PERIOD) -> DataFrame:
    """Hire (``ALTA``) and termination (``BAJA``) rows with the person's centre and job type.

    A movement repeats once per centre the person counts in that month, and has
    null dimensions when the person is not in that month's headcount.
    """
    hires = (workforce.infer_hires(src).where(F.col("period") >= from_period)
             .selectExpr("'ALTA' AS kind", "empresa", "cuil", "period", "hire_type AS reason",
                         "cuil AS person"))
    exits = (workforce.infer_terminations(src).where(F.col("termination_period") >= from_period)
             .selectExpr("'BAJA' AS kind", "empresa", "regexp_replace(cuil, '[^0-9]', '') AS cuil",
                         "termination_period AS period", "reason", _PERSON))
    moves = hires.unionByName(exits)
    return (moves.join(_headcount_by_person(src), ["empresa", "person", "period"], "left")
            .select("kind", "empresa", "cuil", "period", "reason", "center_name", "job_type"))


# --------------------------------------------------------------------------- trends

def payroll_trends(src: Sources, companies: Sequence[str] | None = None,
                   centers: Sequence[str] | None = None,
                   job_types: Sequence[str] | None = None,
                   period_from: str | None = None, period_to: str | None = None,
                   from_period: str = FROM_PERIOD) -> DataFrame:
    """Monthly headcount, cost by category, hires and terminations under optional filters.

    A person in two centres counts twice in ``people``. Hires and terminations
    are not filtered by centre or job type.
    """
    def filt(df: DataFrame) -> DataFrame:
        cond = _in("empresa", companies) & _in("center_name", centers) & _in("job_type", job_types)
        if period_from:
            cond = cond & (F.col("period") >= period_from)
        if period_to:
            cond = cond & (F.col("period") <= period_to)
        return df.where(cond)
    people = (filt(headcount_fact(src, from_period)).groupBy("period")
              .agg(F.sum("employees").alias("people")))
    cost = filt(cost_fact(src, from_period)).groupBy("period").agg(
        F.sum("amount").alias("cost"),
        *[F.coalesce(F.sum(F.when(F.col("category") == cat, F.col("amount"))), F.lit(0))
          .alias(cat.lower()) for cat in payroll.COST_CATEGORIES])
    moves = movements_by_period(src, from_period)
    return (people.join(cost, "period", "full").join(moves, "period", "left")
            .selectExpr("period", "CAST(coalesce(people, 0) AS BIGINT) AS people",
                        f"CAST(coalesce(cost, 0) AS {MONEY}) AS cost",
                        *[f"CAST(coalesce({c.lower()}, 0) AS {MONEY}) AS {c.lower()}"
                          for c in payroll.COST_CATEGORIES],
                        "coalesce(hires, 0) AS hires", "coalesce(terminations, 0) AS terminations"))


def payroll_kpis(src: Sources, **filters) -> DataFrame:
    """Latest headcount and cost with the change from the previous month present; movement sums."""
    # One row per month: computed once, then read by the three figures below.
    trends = src.pin(payroll_trends(src, **filters))
    w = Window.orderBy("period")

    def latest(measure: str) -> DataFrame:
        series = trends.where(F.col(measure) > 0).select("period", measure)
        with_prev = series.withColumn("prev", F.lag(measure).over(w))
        return with_prev.agg(
            F.max_by(measure, "period").alias(f"latest_{measure}"),
            F.max_by(F.col(measure) - F.col("prev"), "period").alias(f"{measure}_change"))

    sums = trends.agg(F.sum("hires").alias("hires"), F.sum("terminations").alias("terminations"))
    out = one_row_join(latest("people"), latest("cost"), sums)
    return out.selectExpr(
        "CAST(latest_people AS BIGINT) AS latest_people",
        "CAST(people_change AS BIGINT) AS people_change",
        f"CAST(latest_cost AS {MONEY}) AS latest_cost", f"CAST(cost_change AS {MONEY}) AS cost_change",
        "CAST(coalesce(hires, 0) AS BIGINT) AS hires",
        "CAST(coalesce(terminations, 0) AS BIGINT) AS terminations")


# --------------------------------------------------------------------------- turnover

def _hire_counts(src: Sources) -> DataFrame:
    return workforce.infer_hires(src).groupBy("empresa", "period").agg(
        F.count_if(F.col("hire_type") == C.HIRE_NEW).alias("new_hires"),
        F.count_if(F.col("hire_type") == C.HIRE_REHIRE).alias("rehires"))


def _exit_counts(src: Sources) -> DataFrame:
    return (workforce.infer_terminations(src)
            .groupBy("empresa", F.col("termination_period").alias("period"))
            .agg(F.count("*").alias("exits")))


def _monthly_company(src: Sources) -> DataFrame:
    """Per company and month with stable headcount: heads, hires, rehires and exits."""
    heads = (workforce.stable_headcount_arrays(src)
             .groupBy("empresa", "period").agg(F.count_distinct("employee_id").alias("heads")))
    return (heads.join(_hire_counts(src), ["empresa", "period"], "left")
            .join(_exit_counts(src), ["empresa", "period"], "left")
            .fillna(0, ["new_hires", "rehires", "exits"]))


def turnover_monthly(src: Sources) -> DataFrame:
    """Per month: headcount, new hires, rehires, exits, net change and exit rate."""
    heads = (workforce.stable_headcount_arrays(src)
             .groupBy("period").agg(F.count_distinct("empresa", "employee_id").alias("headcount")))
    hires = _hire_counts(src).groupBy("period").agg(F.sum("new_hires").alias("new_hires"),
                                                    F.sum("rehires").alias("rehires"))
    exits = _exit_counts(src).groupBy("period").agg(F.sum("exits").alias("exits"))
    out = (heads.join(hires, "period", "left").join(exits, "period", "left")
           .selectExpr("period", "headcount", "CAST(coalesce(new_hires, 0) AS BIGINT) AS new_hires",
                       "CAST(coalesce(rehires, 0) AS BIGINT) AS rehires",
                       "CAST(coalesce(exits, 0) AS BIGINT) AS exits"))
    return out.select("period", "headcount", "new_hires", "rehires", "exits",
                      (F.col("new_hires") + F.col("rehires") - F.col("exits")).alias("net"),
                      _rate(F.col("exits"), F.col("headcount")).alias("exit_rate_pct"))


def turnover_by_tenant(src: Sources, period_from: str = "202601",
                       period_to: str = "202605") -> DataFrame:
    """Per company over a range: mean headcount, hires, exits, net and exit rate."""
    m = _monthly_company(src).where(F.col("period").between(period_from, period_to))
    agg = m.groupBy("empresa").agg(
        F.count("*").cast("int").alias("months"), F.sum("heads").alias("headcount_sum"),
        F.sum(F.col("new_hires") + F.col("rehires")).alias("hires_in"),
        F.sum("exits").alias("exits_in"))
    hires = (workforce.infer_hires(src).where(F.col("period").between(period_from, period_to))
             .groupBy("empresa").agg(F.count("*").alias("hires")))
    exits = (workforce.infer_terminations(src)
             .where(F.col("termination_period").between(period_from, period_to))
             .groupBy("empresa").agg(F.count("*").alias("exits")))
    out = (agg.join(hires, "empresa", "left").join(exits, "empresa", "left")
           .fillna(0, ["hires", "exits"]))
    mean = from_units(div_round(F.col("headcount_sum").cast("decimal(38,0)") * F.lit(10),
                                F.col("months")), 1, 9)
    return out.select(
        "empresa", "months", F.col("headcount_sum").cast("bigint").alias("headcount_sum"),
        mean.alias("mean_headcount"), F.col("hires").cast("bigint").alias("hires"),
        F.col("exits").cast("bigint").alias("exits"),
        (F.col("hires") - F.col("exits")).cast("bigint").alias("net"),
        _rate(F.col("exits"), F.col("headcount_sum")).alias("exit_rate_pct"))


def termination_reasons(src: Sources) -> DataFrame:
    """Exits per month and reason, every reason present in every month that has exits."""
    names = [r.lower() for r in C.TERMINATION_REASONS]
    wide = (workforce.infer_terminations(src).groupBy(F.col("termination_period").alias("period"))
            .agg(*[F.count_if(F.col("reason") == r).alias(n)
                   for r, n in zip(C.TERMINATION_REASONS, names)]))
    stack = ", ".join(f"'{r}', {n}" for r, n in zip(C.TERMINATION_REASONS, names))
    return wide.selectExpr("period",
                           f"stack({len(names)}, {stack}) AS (reason, exits)") \
        .selectExpr("period", "reason", "CAST(exits AS BIGINT) AS exits")


def turnover_kpis(src: Sources, period_from: str = "202601", period_to: str = "202605") -> DataFrame:
    """Totals over a range, mean headcount rounded to a whole number, cumulative exit rate."""
    m = turnover_monthly(src).where(F.col("period").between(period_from, period_to))
    agg = m.agg(F.sum(F.col("new_hires") + F.col("rehires")).alias("hires"),
                F.sum("exits").alias("exits"), F.sum("headcount").alias("hc_sum"),
                F.count("*").alias("months"))
    mean = F.when(F.col("months") > 0, div_round(F.col("hc_sum"), F.col("months"))) \
        .otherwise(F.lit(0)).cast("bigint")
    out = agg.select(F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
                     F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
                     mean.alias("mean_headcount"))
    return out.select("hires", "exits", (F.col("hires") - F.col("exits")).alias("net"),
                      "mean_headcount", _rate(F.col("exits"), F.col("mean_headcount"))
                      .alias("exit_rate_pct"))


# --------------------------------------------------------------------------- active staff

def active_staff(src: Sources, company: str | None = None, center: str | None = None,
                 job_type: str | None = None) -> DataFrame:
    """The current active roster under optional filters; company ids are compared ignoring case.

    ``center`` is a centre's name as stored, or ``Sin asignar`` for staff without one.
    """
    act = workforce.current_active_roster(src)
    if company:
        act = act.where(F.col("empresa") == company.strip().upper())
    if center:
        act = act.where(_name_or_unassigned("center_name") == center)
    if job_type:
        act = act.where(F.col("job_type") == job_type)
    return act


def _name_or_unassigned(name: str) -> Column:
    return F.when(F.trim(name) != "", F.col(name)).otherwise(F.lit(C.UNASSIGNED))


def active_breakdowns(src: Sources, company: str | None = None, center: str | None = None,
                      job_type: str | None = None) -> DataFrame:
    """Active counts by job type (with share), centre, centre and job type, position and job type, total.

    The filters are those of :func:`active_staff`.
    """
    act = active_staff(src, company, center, job_type).withColumns({
        n: F.coalesce(n, F.lit(C.UNASSIGNED)) for n in ("center_name", "position_name")})
    sets = [[F.col("job_type")], [F.col("center_name")], [F.col("center_name"), F.col("job_type")],
            [F.col("position_name"), F.col("job_type")], []]
    g = act.groupingSets(sets, "job_type", "center_name", "position_name").agg(
        F.count("*").alias("employees"),
        F.grouping_id("job_type", "center_name", "position_name").alias("_gid"))
    label = F.expr("CASE _gid WHEN 3 THEN 'job_type' WHEN 5 THEN 'center' WHEN 1 THEN 'center_job' "
                   "WHEN 2 THEN 'position_job' WHEN 7 THEN 'total' END")
    out = g.withColumn("grouping", label)
    total = F.sum(F.when(F.col("grouping") == "total", F.col("employees"))).over(Window.partitionBy())
    share = F.when(F.col("grouping") == "job_type",
                   div_round(F.col("employees") * F.lit(100), total)).cast("int")
    return out.select("grouping", "center_name", "position_name", "job_type", "employees",
                      share.alias("share_pct"))


def active_staff_cube(src: Sources) -> DataFrame:
    """Active employees under every choice of company, centre, position and job type.

    A null means that the dimension is left open; the row of four nulls holds the
    total. Staff without a centre or position count under ``Sin asignar``.
    """
    act = workforce.current_active_roster(src).withColumns({
        n: _name_or_unassigned(n) for n in ("center_name", "position_name")})
    return act.cube("empresa", "center_name", "position_name", "job_type").agg(F.count("*").alias("employees"))


def active_matrix(src: Sources, by: str = "center", company: str | None = None,
                  center: str | None = None, job_type: str | None = None) -> DataFrame:
    """Centre (or position) by the three job types, largest total first, with the rank.

    The filters are those of :func:`active_staff`.
    """
    act = active_staff(src, company, center, job_type).withColumn(
        "label", _name_or_unassigned("center_name" if by == "center" else "position_name"))
    counts = act.groupBy("label").agg(
        *[F.count_if(F.col("job_type") == jt).alias(jt.lower()) for jt in C.JOB_TYPES])
    total = sum((F.col(jt.lower()) for jt in C.JOB_TYPES), F.lit(0))
    out = counts.withColumn("total", total)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("label").asc()))
    return out.select("label", "cocina", "servicio", "otros", "total", rank.cast("int").alias("rank"))


def active_employee_cost(src: Sources, query: str = "", company: str | None = None) -> DataFrame:
    """Active employees with their labour cost in the evaluated month, in whole units."""
    act = active_staff(src, company)
    cost = (payroll.labor_cost_detail(src.limited(runs=workforce.latest_complete_runs(src)))
            .groupBy("empresa", "employee_id", "period").agg(F.sum("total_cost").alias("cost")))
    out = act.join(cost, ["empresa", "employee_id", "period"], "left")
    out = out.where(search_any(["employee_name", "cuil", "center_name", "position_name"], query))
    return out.select("empresa", "employee_id", "employee_name", "cuil", "center_name",
                      "position_name", "job_type",
                      F.coalesce(F.round("cost", 0), F.lit(0)).cast("bigint").alias("cost"))


def report_dimensions(src: Sources, from_period: str = FROM_PERIOD) -> DataFrame:
    """Filter values: periods with a monthly run, centre names and companies."""
    periods = (src.table("pay_runs")
               .where((F.col("clase") == C.RUN_CLASS_MONTHLY) & (F.col("periodo") >= from_period))
               .selectExpr("'period' AS kind", "periodo AS value"))
    hc = workforce.headcount_by_center(src).where(F.col("period") >= from_period) \
        .select("empresa", "center_name")
    act = workforce.current_active_roster(src).select("empresa", "center_name")
    both = hc.unionByName(act)
    centers = (both.where(F.col("center_name").isNotNull()
                          & (F.col("center_name") != C.UNASSIGNED))
               .selectExpr("'center' AS kind", "center_name AS value"))
    companies = both.selectExpr("'company' AS kind", "empresa AS value")
    return periods.unionByName(centers).unionByName(companies).distinct()


# --------------------------------------------------------------------------- snapshot

def payroll_snapshot(src: Sources, out_dir: str, as_of: str = C.AS_OF,
                     from_period: str = FROM_PERIOD) -> DataFrame:
    """The payroll dashboard document.

    The filter values (periods, centres, companies) and the headline figures are
    nested into one row: they are bounded by the calendar and the catalogs. The
    monthly headcount and cost facts and the per-person sections (active roster,
    movements) are written as JSON Lines under ``out_dir`` and referenced from
    the document by path and row count, so no section is gathered into one task.
    """
    # The sections share these results: each is computed once, upstream first,
    # and kept in the checkpoint folder for the rest of the job.
    src.pin(payroll.centers_in_force(src))
    src.pin(workforce.infer_terminations(src))
    src.pin(workforce.headcount_by_center(src))
    src.pin(workforce.current_active_roster(src))
    src.pin(payroll.cost_by_center(src))
    dims = report_dimensions(src, from_period)
    active = workforce.current_active_roster(src)
    sections = {
        "nominaMensual": headcount_fact(src, from_period),
        "costoMensual": cost_fact(src, from_period),
        "nominaActiva": active,
        "altasBajas": movement_detail(src, from_period),
    }
    counts = []
    for name, df in sections.items():
        obs = Observation(name)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").json(
            f"{out_dir}/{name}", ignoreNullFields=False)
        counts.append(F.struct(F.lit(f"{out_dir}/{name}").alias("path"),
                               F.lit(obs.get["rows"]).cast("bigint").alias("rows")).alias(name))

    def values(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("value"))))

    doc = dims.agg(values("period").alias("periodos"), values("center").alias("centrosCosto"),
                   values("company").alias("empresas"))
    act = active.agg(F.max("period").alias("periodoEvaluado"), F.count("*").alias("totalActivos"))
    return (one_row_join(doc, act)
            .select(F.lit(as_of).alias("lastUpdated"), "periodoEvaluado", "totalActivos",
                    "periodos", "centrosCosto", "empresas", *counts))
