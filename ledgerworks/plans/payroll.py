"""Payroll cost jobs: economic month, month-end cost centres, payslips and labour cost.

The pay lines are the one large input. They are de-duplicated (a double load
must count once) in a single shuffle keyed on company and employee; every
later join and aggregation in this module is keyed on company and employee
(plus run or period), so Spark reuses that partitioning instead of shuffling
the lines again. Runs, items and cost centres are catalogs whose size is bounded
by the calendar and the companies' charts (one run per company, month and
class); Spark broadcasts them by their file size, so the lines never move for
them. Per-period totals are an aggregate of the lines whose size Spark cannot
estimate; they have at most one row per run, and are broadcast back to the
employee rows only while the counted runs are under the broadcast bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.money import cents, div_round, from_units
from ledgerworks.functions.periods import period_end
from ledgerworks.operators.asof import asof_intervals, asof_join
from ledgerworks.operators.core import pivot_sum, unpivot_nonzero
from ledgerworks.sources.tables import Sources

MONEY = "decimal(18,2)"


# --------------------------------------------------------------------------- runs

def _month_rule(comment: str) -> Column:
    """Month number read from a comment: first matching rule, not first position."""
    text = f"lower({comment})"
    cases = [f"WHEN instr({text}, '{name}') > 0 THEN {month}" for name, month in C.MONTH_NAMES_FULL]
    cases += [f"WHEN {text} RLIKE '{name}({C.MONTH_SHORT_FOLLOWERS}|$)' THEN {month}"
              for name, month in C.MONTH_NAMES_SHORT]
    return F.expr("CASE " + " ".join(cases) + " END")


def _with_economic_period(runs: DataFrame) -> DataFrame:
    """``pay_runs`` rows with the parsed year and month, the economic period and the shift flag."""
    year = F.expr("CAST(regexp_substr(comentario, '20[0-9][0-9]') AS INT)")
    month = _month_rule("comentario")
    is_final = F.expr("coalesce(instr(lower(comentario), 'final') > 0, false)")
    parsed = runs.withColumns({"parsed_year": year, "parsed_month": month, "_final": is_final})
    econ = F.expr(
        "CASE WHEN _final AND parsed_year IS NOT NULL AND parsed_month IS NOT NULL "
        "THEN format_string('%04d%02d', parsed_year, parsed_month) "
        f"WHEN clase = {C.RUN_CLASS_FINAL} "
        "THEN date_format(add_months(to_date(periodo, 'yyyyMM'), -1), 'yyyyMM') "
        "ELSE periodo END")
    shifted = F.expr(f"economic_period <> periodo OR coalesce(clase = {C.RUN_CLASS_FINAL}, false)")
    return (parsed.withColumns({"economic_period": econ})
            .withColumns({"shifted": shifted})
            .drop("_final"))


def economic_period(src: Sources) -> DataFrame:
    """Each pay run with the month it economically belongs to.

    Final settlements for a month are booked in the next month: as class 5, or
    as a monthly run whose comment names the month (``Liq. finales Abr-2026``).
    A comment containing ``final`` with a year and a month read from it gives
    that month; otherwise a class-5 run moves to the previous month; otherwise
    the run keeps its own period. ``shifted`` flags a moved run and every
    class-5 run.
    """
    return src.memo("economic_period", lambda: _with_economic_period(src.table("pay_runs")).select(
        "empresa", F.col("codigo").alias("run_id"), F.col("periodo").alias("period"),
        F.col("clase").alias("run_class"), F.col("comentario").alias("comment"),
        "parsed_year", "parsed_month", "economic_period", "shifted"))


def runs(src: Sources) -> DataFrame:
    """Pay runs with their economic period (a small catalog).

    One projection of ``pay_runs``, so Spark sizes it from the file and
    broadcasts it to the joins with the lines while it is under the broadcast
    threshold; past it the join falls back to a shuffled one.
    """
    return src.memo("runs", lambda: _with_economic_period(src.table("pay_runs")).selectExpr(
        "empresa", "codigo AS run_id", "periodo AS period", "clase AS run_class",
        "cierre AS closing_date", "fechapago AS pay_date", "economic_period"))


# --------------------------------------------------------------------------- lines

def lines(src: Sources) -> DataFrame:
    """Pay lines with exact repeats removed, partitioned by company and employee."""
    def build() -> DataFrame:
        raw = src.table("pay_lines").where(
            "liquidac IS NOT NULL AND empleado IS NOT NULL AND empresa IS NOT NULL")
        return raw.repartition("empresa", "empleado").dropDuplicates()
    return src.memo("lines", build)


def per_employee(df: DataFrame) -> DataFrame:
    """``df``, a table that grows with the staff, to be joined partition by partition.

    Spark would judge it by its compressed file and gather up to ten times as much
    in the driver to broadcast it, for several joins at once. The lines are
    partitioned by company and employee already and need no sort for a hash join.
    """
    return df.hint("shuffle_hash")


def employees(src: Sources) -> DataFrame:
    """Employee records keyed by company and id."""
    return src.memo("employees", lambda: per_employee(src.table("employees").selectExpr(
        "empresa", "codigo AS employee_id", "nombre AS employee_name", "cuil", "fchantig",
        "sexo", "sindicato")))


def items(src: Sources) -> DataFrame:
    """Pay-item catalog, shared by all companies."""
    # A fixed list of items shared by all companies: Spark broadcasts it by its file size.
    return src.memo("items", lambda: src.table("pay_items").selectExpr(
        "codigo AS item_id", "nombre AS item_name", "clase1 AS item_class1",
        "categoria AS category", "nombrenormalizado AS item_norm"))


def run_lines(src: Sources) -> DataFrame:
    """De-duplicated lines of existing runs, with run facts and the item's class and category."""
    def build() -> DataFrame:
        ln = lines(src).selectExpr("empresa", "liquidac AS run_id", "empleado AS employee_id",
                                   "concepto AS item_id", "cantidad", "vunitario",
                                   "valortotal AS amount")
        r = runs(src)
        it = items(src)
        return (ln.join(r, ["empresa", "run_id"], "inner")
                .join(it, "item_id", "left"))
    return src.memo("run_lines", build)


# --------------------------------------------------------------------------- centres

def _center_catalog(src: Sources) -> DataFrame:
    # A per-company catalog of cost centres: bounded by the companies' org charts.
    cat = src.table("cost_centers").dropDuplicates(["empresa", "codigo"])
    return cat.selectExpr("empresa", "codigo AS code", "nombre AS name", "true AS _in_catalog")


def paid_months(src: Sources) -> DataFrame:
    """Distinct (company, employee, period) with a line in a run of that period.

    Read from the per-run totals (one row per run and employee) rather than
    from the lines.
    """
    return src.memo("paid_months", lambda: run_employee_gross(src).select(
        "empresa", "employee_id", "period").distinct())


def center_intervals(src: Sources) -> DataFrame:
    """Each employee's cost-centre assignments as intervals with the centres starting together.

    Codes missing from the catalog keep their place, so that no older assignment
    is taken for the one in force.
    """
    def build() -> DataFrame:
        history = src.table("center_history").selectExpr(
            "empresa", "empleado AS employee_id", "ctrocosto AS code", "fecha")
        named = history.join(_center_catalog(src), ["empresa", "code"], "left")
        return per_employee(asof_intervals(named, ["empresa", "employee_id"], "fecha",
                                           ["code", "name", "_in_catalog"], out="assigned"))
    return src.memo("center_intervals", build)


def known_centers() -> Column:
    """The (code, name) pairs of ``assigned`` that the catalog knows."""
    return F.expr("transform(filter(coalesce(assigned, array()), c -> c._in_catalog), c -> named_struct('code', c.code, 'name', c.name))")


def with_month_end_centers(src: Sources, rows: DataFrame) -> DataFrame:
    """``rows`` (with company, employee and period) plus ``centers`` in force at month end.

    ``centers`` is the array of (code, name) of the latest assignment date on or
    before the period's last day, codes ascending; codes missing from the
    catalog drop out (no older assignment takes their place); empty when none.
    The names are in the history already, so the rows meet it in one as-of join
    keyed on company and employee.
    """
    probe = rows.withColumn("_month_end", period_end("period"))
    hit = asof_join(probe, center_intervals(src), ["empresa", "employee_id"], "_month_end")
    return hit.withColumn("centers", known_centers()).drop("_month_end", "valid_from", "assigned")


def centers_in_force(src: Sources) -> DataFrame:
    """Per paid employee-month, the array of (code, name) centres in force at month end."""
    return src.memo("centers_in_force", lambda: with_month_end_centers(src, paid_months(src)))


def center_labels(centers: str | None = None) -> tuple[Column, Column, Column]:
    """Codes and names joined by ``' / '`` (codes ascending), and the count.

    With no centre both texts are ``Sin asignar`` and the count is 0.
    """
    c = "centers" if centers is None else centers
    none = f"coalesce(size({c}), 0) = 0"
    return (F.expr(f"CASE WHEN {none} THEN '{C.UNASSIGNED}' "
                   f"ELSE array_join(transform({c}, x -> CAST(x.code AS STRING)), ' / ') END"),
            F.expr(f"CASE WHEN {none} THEN '{C.UNASSIGNED}' "
                   f"ELSE array_join(transform({c}, x -> x.name), ' / ') END"),
            F.expr(f"CAST(coalesce(size({c}), 0) AS INT)"))


def center_at_month_end(src: Sources) -> DataFrame:
    """Cost centres in force at the end of every month an employee is paid."""
    codes, names, n = center_labels("centers")
    return centers_in_force(src).select(
        "empresa", "employee_id", "period", codes.alias("center_codes"),
        names.alias("center_names"), n.alias("n_centers"))


# --------------------------------------------------------------------------- payslips

def payslip_detail(src: Sources) -> DataFrame:
    """One enriched row per pay line of an existing run, employee and pay item."""
    ln = run_lines(src).where(F.col("item_name").isNotNull())
    emp = employees(src).select("empresa", "employee_id", "employee_name", "cuil")
    codes, names, _ = center_labels("centers")
    cen = centers_in_force(src).select("empresa", "employee_id", "period",
                                       codes.alias("center_codes"),
                                       names.alias("center_names"))
    return (ln.join(emp, ["empresa", "employee_id"], "inner")
            .join(cen, ["empresa", "employee_id", "period"], "left")
            .select("empresa", "period", "run_id", "run_class", "closing_date", "employee_id",
                    "employee_name", "cuil", "item_id", "item_name", "item_class1", "category",
                    F.col("cantidad").alias("quantity"), F.col("vunitario").alias("unit_value"),
                    "amount",
                    F.coalesce("center_codes", F.lit(C.UNASSIGNED)).alias("center_codes"),
                    F.coalesce("center_names", F.lit(C.UNASSIGNED)).alias("center_names")))


# --------------------------------------------------------------------------- labour cost

def run_employee_gross(src: Sources) -> DataFrame:
    """Per company, run and employee (known or not): both grosses, in existing runs.

    Only positive lines count towards the grosses; unknown items add nothing.
    The lines are summed in integer cents (64-bit sums, no wide-decimal
    arithmetic per line) on the narrow key (company, employee, run), which the
    lines' partitioning already satisfies, before the run's facts are joined to
    the much smaller result.
    """
    def build() -> DataFrame:
        ln = lines(src).selectExpr("empresa", "liquidac AS run_id", "empleado AS employee_id",
                                   "concepto AS item_id", "valortotal AS amount")
        it = items(src).select("item_id", "item_class1")
        cents = F.expr("CAST(amount * 100 AS BIGINT)")
        pos = F.col("amount") > 0
        rem = F.when(pos & F.col("item_class1").isin(*C.CONTRIBUTORY_CLASSES), cents)
        nonrem = F.when(pos & F.col("item_class1").isin(*C.NON_CONTRIBUTORY_CLASSES), cents)
        sums = (ln.join(it, "item_id", "left")
                .groupBy("empresa", "employee_id", "run_id")
                .agg(F.coalesce(F.sum(rem), F.lit(0)).alias("rem_c"),
                     F.coalesce(F.sum(nonrem), F.lit(0)).alias("nonrem_c")))
        out = sums.join(runs(src), ["empresa", "run_id"], "inner").select(
            "empresa", "employee_id", "run_id", "period", "economic_period", "run_class",
            "closing_date", "pay_date",
            (F.col("rem_c").cast("decimal(20,0)") / 100).cast("decimal(28,2)").alias("gross_rem"),
            (F.col("nonrem_c").cast("decimal(20,0)") / 100).cast("decimal(28,2)")
            .alias("gross_nonrem"))
        return out
    return src.memo("run_employee_gross", build)


def declaration_pools(src: Sources) -> DataFrame:
    """Per company and period, each declared contribution part summed over rectifications."""
    def build() -> DataFrame:
        dec = src.table("declarations")
        parts = [F.sum(F.coalesce(F.col(p), F.lit(0))).alias(p) for p in C.DECLARATION_PARTS]
        agg = dec.groupBy("empresa", F.col("periodo").alias("period")).agg(*parts)
        return agg.withColumn("pool", sum((F.col(p) for p in C.DECLARATION_PARTS), F.lit(0)))
    return src.memo("declaration_pools", build)


def _period_base(src: Sources) -> DataFrame:
    """Contributory gross per company and period, over all lines (unknown employees too).

    One row per company and month with a run; adaptive execution broadcasts it
    back to the employee rows if its measured size allows.
    """
    def build() -> DataFrame:
        base = (run_employee_gross(src).groupBy("empresa", "period")
                .agg(F.sum("gross_rem").alias("base")))
        pools = declaration_pools(src)
        return base.join(pools, ["empresa", "period"], "left")
    return src.memo("period_base", build)


def cost_rows(src: Sources) -> DataFrame:
    """Run-employee grosses of known employees with the period's base and pools."""
    def build() -> DataFrame:
        emp = employees(src).selectExpr("empresa", "employee_id", "cuil", "sindicato AS union_code")
        g = run_employee_gross(src).join(emp, ["empresa", "employee_id"], "inner")
        b = _period_base(src)
        out = g.join(b, ["empresa", "period"], "left")
        fill = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("base", "pool", *C.DECLARATION_PARTS)}
        return out.withColumns(fill)
    return src.memo("cost_rows", build)


def with_cents(rows: DataFrame) -> DataFrame:
    """Integer-cent columns for the cost formulas (computed once, referenced by name)."""
    return rows.withColumns({
        "gr_c": F.expr("CAST(gross_rem * 100 AS DECIMAL(38,0))"),
        "gn_c": F.expr("CAST(gross_nonrem * 100 AS DECIMAL(38,0))"),
        "base_c": F.expr("CAST(base * 100 AS DECIMAL(38,0))"),
        "pool_c": F.expr("CAST(pool * 100 AS DECIMAL(38,0))"),
        "ss_c": F.expr("CAST((ss_contrib + os_contrib + renatre_co) * 100 AS DECIMAL(38,0))"),
        "lrt_c": F.expr("CAST(lrt_apagar * 100 AS DECIMAL(38,0))"),
        "life_c": F.expr("CAST(scvo_apag * 100 AS DECIMAL(38,0))")})


def labor_cost_rows(src: Sources) -> DataFrame:
    """Labour cost per run and employee with the month-end ``centers`` array."""
    def build() -> DataFrame:
        rows = with_month_end_centers(src, with_cents(cost_rows(src)))
        social = F.when(F.col("base_c") > 0,
                        div_round(F.col("gr_c") * F.col("pool_c"), F.col("base_c"))
                        ).otherwise(F.lit(0))
        total = F.when(F.col("base_c") > 0,
                       div_round((F.col("gr_c") + F.col("gn_c")) * F.col("base_c")
                                 + F.col("gr_c") * F.col("pool_c"), F.col("base_c"))
                       ).otherwise(F.col("gr_c") + F.col("gn_c"))
        return rows.select("empresa", "period", "run_id", "employee_id", "cuil",
                           F.col("gross_rem").cast(MONEY).alias("gross_rem"),
                           F.col("gross_nonrem").cast(MONEY).alias("gross_nonrem"),
                           from_units(social, 2).alias("social_cost"),
                           F.lit(0).cast(MONEY).alias("union_cost"),
                           from_units(total, 2).alias("total_cost"), "centers")
    return src.memo("labor_cost_rows", build)


def labor_cost_detail(src: Sources) -> DataFrame:
    """What each employee cost in each pay run, with month-end cost centres.

    ``social_cost`` is the employee's share of the company's declared employer
    contributions for the period, in proportion to contributory gross:
    ``round(gross_rem / base * pool, 2)``. ``total_cost`` rounds the exact sum
    (the unrounded share). ``union_cost`` is 0: there is no union-cost input.
    """
    def build() -> DataFrame:
        codes, names, _ = center_labels("centers")
        return labor_cost_rows(src).select(
            "empresa", "period", "run_id", "employee_id", "cuil", "gross_rem", "gross_nonrem",
            "social_cost", "union_cost", "total_cost", codes.alias("center_codes"),
            names.alias("center_names"))
    return src.memo("labor_cost_detail", build)


def contribution_breakdown(src: Sources) -> DataFrame:
    """Each run-employee's share of contributory gross and its employer contributions by part.

    Each part is ``round(gross_rem / base * part, 2)`` with the exact share; the
    total rounds the exact sum, so rounded parts need not add up to it.
    """
    rows = with_cents(cost_rows(src))

    def part(units: Column, scale: int = 2) -> Column:
        return from_units(F.when(F.col("base_c") > 0, units).otherwise(F.lit(0)), scale)

    def share_of(pool: str) -> Column:
        return part(div_round(F.col("gr_c") * F.col(pool), F.col("base_c")))

    return rows.select(
        "empresa", "period", "run_id", "employee_id",
        F.col("gross_rem").cast(MONEY).alias("gross_rem"),
        F.col("gross_nonrem").cast(MONEY).alias("gross_nonrem"),
        part(div_round(F.col("gr_c") * F.lit(10 ** 8), F.col("base_c")), 8).alias("pct_share"),
        share_of("ss_c").alias("contrib_ss"), share_of("lrt_c").alias("contrib_work_risk"),
        share_of("life_c").alias("contrib_life"), F.lit(0).cast(MONEY).alias("contrib_union"),
        share_of("pool_c").alias("contrib_total"))


def pay_category_matrix(src: Sources) -> DataFrame:
    """Per run and employee, payslip amounts summed by pay-item category (all signs)."""
    emp = employees(src).select("empresa", "employee_id")
    ln = run_lines(src).join(emp, ["empresa", "employee_id"], "left_semi")
    names = [c.lower() for c in C.PAY_CATEGORIES]
    out = pivot_sum(ln, ["empresa", "run_id", "employee_id"], "category", "amount",
                    C.PAY_CATEGORIES, names, other="uncategorised",
                    zero=F.lit(0).cast(MONEY))
    return out.select("empresa", "run_id", "employee_id",
                      *[F.col(c).cast(MONEY).alias(c) for c in names + ["uncategorised"]])


# --------------------------------------------------------------------------- by centre

COST_CATEGORIES = ("BRUTO_REMUNERATIVO", "BRUTO_NO_REMUNERATIVO", "CONTRIBUCION_PATRONAL")


def cost_by_center(src: Sources) -> DataFrame:
    """Each run-employee cost split equally over the centres in force, per cost category.

    An employee with no centre gets one pseudo-centre ``Sin asignar``. Amounts
    are the exact 1/N share rounded to six places; names are kept whole.
    """
    def build() -> DataFrame:
        lcd = labor_cost_rows(src).select(
            "empresa", "period", "run_id", "employee_id",
            F.col("gross_rem").alias("BRUTO_REMUNERATIVO"),
            F.col("gross_nonrem").alias("BRUTO_NO_REMUNERATIVO"),
            (F.col("social_cost") + F.col("union_cost")).alias("CONTRIBUCION_PATRONAL"),
            "centers")
        unassigned = F.array(F.struct(F.lit(None).cast("int").alias("code"),
                                      F.lit(None).cast("string").alias("name")))
        rows = (lcd
                .withColumn("centers", F.when(F.coalesce(F.size("centers"), F.lit(0)) > 0,
                                              F.col("centers")).otherwise(unassigned))
                .withColumn("n", F.size("centers")))
        long = unpivot_nonzero(rows, ["empresa", "period", "run_id", "employee_id", "centers",
                                      "n"], list(COST_CATEGORIES))
        exploded = long.select("empresa", "period", "run_id", "employee_id", "n", "category",
                               "amount", F.explode("centers").alias("c"))
        amount = from_units(div_round(cents("amount") * F.lit(10 ** 4), F.col("n")), 6, 38)
        return exploded.select(
            "empresa", "period", "run_id", "employee_id",
            F.coalesce(F.col("c.code").cast("string"), F.lit(C.UNASSIGNED)).alias("center_code"),
            F.when(F.col("c.code").isNull(), F.lit(C.UNASSIGNED)).otherwise(F.col("c.name"))
            .alias("center_name"),
            "category", amount.alias("amount"))
    return src.memo("cost_by_center", build)


def cost_center_summary(src: Sources) -> DataFrame:
    """Per company, period and centre: employees, gross pays, employer and total cost."""
    cbc = cost_by_center(src)
    def part(cat: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("category") == cat, F.col("amount"))),
                          F.lit(0).cast("decimal(38,6)"))
    agg = cbc.groupBy("empresa", "period", "center_code", "center_name").agg(
        F.count_distinct("employee_id").alias("employees"),
        part("BRUTO_REMUNERATIVO").alias("rem"), part("BRUTO_NO_REMUNERATIVO").alias("nonrem"),
        part("CONTRIBUCION_PATRONAL").alias("contrib"))
    total = F.col("rem") + F.col("nonrem") + F.col("contrib")
    avg = from_units(div_round((total * F.lit(10 ** 6)).cast("decimal(38,0)"),
                               F.col("employees") * F.lit(10 ** 4)), 2)
    return agg.select(
        "empresa", "period", "center_code", "center_name", "employees",
        F.round("rem", 2).cast(MONEY).alias("gross_rem"),
        F.round("nonrem", 2).cast(MONEY).alias("gross_nonrem"),
        F.round("contrib", 2).cast(MONEY).alias("employer_cost"),
        F.round(total, 2).cast(MONEY).alias("total_cost"),
        avg.alias("avg_cost_per_employee"))
