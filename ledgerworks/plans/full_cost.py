"""Labour cost with the employer's union cost, and what it was spent on.

A company owes each union an amount for a month and a number of heads; every
member bears the cost per head in each of the month's runs. All amounts are kept
as exact fractions of integer cents until they are rounded once, so the parts of
a cost never add rounding errors to its total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.money import div_round, from_units
from ledgerworks.functions.text import decode_labels
from ledgerworks.operators.core import latest_per_key
from ledgerworks.plans import payroll, workforce
from ledgerworks.sources.tables import Sources

MONEY = "decimal(18,2)"
KEYS = ["empresa", "run_id", "employee_id"]
GENDER_LABELS = {1: "Masculino", 2: "Femenino"}

# Columns of the wide table, each the sum of the pay items of that normalised
# name in lower case with spaces as underscores.
ITEM_COLUMNS = (
    "sueldo_basico", "falta_injustificada", "dias_no_trabajados", "complemento_servicio",
    "asistencia_perfecta", "adicional_alimentacion", "desc_adicional_alimentacion",
    "dias_enfermedad", "feriados", "antiguedad", "dias_vacaciones", "sancion_disciplinaria",
    "suma_rem_no_al_basico", "grat_extraord_no_rem", "bono_productividad", "redondeo",
    "segundo_sac", "jubilacion", "inssjp", "obra_social", "cuota_sindical", "seguro_vida_sepelio",
)


def _union_totals(src: Sources) -> DataFrame:
    """Per company, period and union: what is owed in cents, and for how many heads."""
    return (src.table("union_costs").groupBy("empresa", F.col("periodo").alias("period"),
                                             F.col("sindicato").alias("union_code"))
            .agg(F.expr("CAST(sum(coalesce(total, 0)) * 100 AS DECIMAL(38,0))").alias("union_c"),
                 F.expr("CAST(sum(coalesce(empleados, 0)) AS DECIMAL(38,0))").alias("heads")))


def cost_fractions(src: Sources) -> DataFrame:
    """Per run and employee: gross pay in cents and both employer costs as fractions, with ``centers``.

    Social cost is ``gr_c * pool_c / social_d`` and union cost ``union_c / heads``;
    a cost that does not apply has numerator 0 and denominator 1.
    """
    def build() -> DataFrame:
        per_head = _union_totals(src).where("heads > 0")
        rows = payroll.with_month_end_centers(src, payroll.with_cents(payroll.cost_rows(src)))
        charged = F.col("base_c") > 0
        zero, one = (F.lit(n).cast("decimal(38,0)") for n in (0, 1))
        return rows.join(per_head, ["empresa", "period", "union_code"], "left").withColumns({
            "social_d": F.when(charged, F.col("base_c")).otherwise(one),
            **{c: F.when(charged, F.col(c)).otherwise(zero) for c in ("pool_c", "ss_c", "lrt_c", "life_c")},
            "union_c": F.coalesce("union_c", zero), "heads": F.coalesce("heads", one)})
    return src.memo("cost_fractions", build)


def _part(numerator: str, denominator: str = "1") -> Column:
    """A fraction of cents as money, rounded half away from zero."""
    return from_units(div_round(F.expr(numerator), F.expr(denominator)), 2)


def cost_amounts(shares: str = "1") -> dict[str, Column]:
    """The amounts of :func:`cost_fractions`, each divided by ``shares`` before it is rounded."""
    return {
        "gross_rem": _part("gr_c", shares), "gross_nonrem": _part("gn_c", shares),
        "social_cost": _part("gr_c * pool_c", f"social_d * {shares}"),
        "contrib_ss": _part("gr_c * ss_c", f"social_d * {shares}"),
        "contrib_work_risk": _part("gr_c * lrt_c", f"social_d * {shares}"),
        "contrib_life": _part("gr_c * life_c", f"social_d * {shares}"),
        "union_cost": _part("union_c", f"heads * {shares}"),
        "total_cost": _part("(gr_c + gn_c) * social_d * heads + gr_c * pool_c * heads + union_c * social_d",
                            f"social_d * heads * {shares}")}


def labor_cost_with_union(src: Sources) -> DataFrame:
    """Labour cost per run and employee with the union's cost per head in the total.

    An employee without a union, or whose union has no heads declared for the
    month, bears none; one with two runs in a month bears it twice.
    """
    amounts = cost_amounts()
    codes, names, _ = payroll.center_labels("centers")
    return cost_fractions(src).select(
        "empresa", "period", "run_id", "employee_id", "cuil",
        *(amounts[c].alias(c) for c in ("gross_rem", "gross_nonrem", "social_cost", "union_cost", "total_cost")),
        codes.alias("center_codes"), names.alias("center_names"))


def employer_cost_reconciliation(src: Sources) -> DataFrame:
    """Per company and month: employer costs declared, charged to employees, and the gap between them."""
    social = payroll.declaration_pools(src).selectExpr("empresa", "period", "pool AS social_declared")
    union = _union_totals(src).selectExpr("empresa", "period", "union_c / 100 AS union_declared")
    charged = labor_cost_with_union(src).selectExpr(
        "empresa", "period", "social_cost AS social_charged", "union_cost AS union_charged")
    both = (social.unionByName(union, allowMissingColumns=True)
            .unionByName(charged, allowMissingColumns=True))
    sums = both.groupBy("empresa", "period").agg(*(
        F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c)
        for c in ("social_declared", "social_charged", "union_declared", "union_charged")))
    return sums.selectExpr(
        "empresa", "period", "social_declared", "social_charged",
        f"CAST(social_declared - social_charged AS {MONEY}) AS social_gap", "union_declared",
        "union_charged", f"CAST(union_declared - union_charged AS {MONEY}) AS union_gap")


def labor_cost_bridge(src: Sources) -> DataFrame:
    """Why each company's labour cost changed since its month before: joiners, leavers, pay and employer charges.

    The month before is the company's latest earlier one with cost. Every
    employee's cost of a month is set beside that of the month before by moving
    it to the next month, so no table is joined with itself.
    """
    per_employee = (labor_cost_with_union(src).groupBy("empresa", "period", "employee_id")
                    .agg(F.sum(F.col("gross_rem") + F.col("gross_nonrem")).alias("pay"), F.sum("total_cost").alias("cost")))
    months = Window.partitionBy("empresa").orderBy("period")
    calendar = per_employee.select("empresa", "period").distinct().withColumns(
        {"previous_period": F.lag("period").over(months), "next_period": F.lead("period").over(months)})
    before = (per_employee.join(calendar, ["empresa", "period"]).where("next_period IS NOT NULL")
              .selectExpr("empresa", "next_period AS period", "employee_id", "pay AS old_pay", "cost AS old_cost"))
    both = (per_employee.unionByName(before, allowMissingColumns=True).groupBy("empresa", "period", "employee_id")
            .agg(*(F.sum(c).alias(c) for c in ("pay", "cost", "old_pay", "old_cost"))))
    joined, left, stayed = "old_cost IS NULL", "cost IS NULL", "cost IS NOT NULL AND old_cost IS NOT NULL"

    def total(test: str, amount: str) -> Column:
        return F.expr(f"CAST(coalesce(sum(CASE WHEN {test} THEN {amount} END), 0) AS {MONEY})")

    bridge = both.groupBy("empresa", "period").agg(
        total("true", "old_cost").alias("previous_cost"),
        *(F.count_if(F.expr(test)).alias(f"{name}_people") for name, test in (("joined", joined), ("left", left), ("stayed", stayed))),
        total(joined, "cost").alias("joined_cost"), total(left, "-old_cost").alias("left_cost"),
        total(stayed, "pay - old_pay").alias("pay_change"),
        total(stayed, "cost - pay - old_cost + old_pay").alias("charges_change"), total("true", "cost").alias("cost"))
    return (bridge.join(calendar.where("previous_period IS NOT NULL"), ["empresa", "period"])
            .select("empresa", "period", "previous_period", "previous_cost", "joined_people", "left_people", "stayed_people",
                    "joined_cost", "left_cost", "pay_change", "charges_change",
                    F.expr(f"CAST(cost - previous_cost AS {MONEY})").alias("change"), "cost"))


def with_people(src: Sources, rows: DataFrame, as_of: str = C.AS_OF) -> DataFrame:
    """``rows`` (with company and employee) plus the person's name, gender, position and contract."""
    gender = decode_labels("sexo", GENDER_LABELS, "'No especificado'")
    people = payroll.employees(src).select(
        "empresa", "employee_id", "employee_name", gender.alias("gender"),
        F.col("sindicato").alias("union_code"), F.col("fchantig").alias("seniority_date"))
    position = workforce.latest_position(src).select("empresa", "employee_id", "position_code", "position_name")
    contract = workforce.current_contract(src, as_of).select("empresa", "employee_id", "contract_no")
    for described in (people, position, contract):
        rows = rows.join(described, ["empresa", "employee_id"], "left")
    return rows


def labor_cost_profile(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """:func:`labor_cost_with_union` with who it was spent on, and whether they were hired or left that month.

    Hires and terminations belong to a person, known by company and CUIL digits,
    and show on all of the person's runs of that month; an employee without
    CUIL digits matches none.
    """
    digits = "nullif(regexp_replace(cuil, '[^0-9]', ''), '')"
    leavers = latest_per_key(
        workforce.termination_closing(src).selectExpr(
            "empresa", f"{digits} AS person", "termination_period AS period", "true AS is_termination",
            "reason AS termination_reason", "closing_date AS termination_date", "settlement_total",
            "run_id", "employee_id").where("person IS NOT NULL"),
        ["empresa", "person", "period"], [F.col("run_id").desc(), F.col("employee_id").desc()]
    ).drop("run_id", "employee_id")
    hires = workforce.infer_hires(src).selectExpr(
        "empresa", "cuil AS person", "period", "true AS is_hire", "hire_type", "gap_months", "previous_period")
    cost = labor_cost_with_union(src)
    rows = with_people(src, cost.withColumn("person", F.expr(digits)), as_of)
    return (rows.join(leavers, ["empresa", "person", "period"], "left")
            .join(hires, ["empresa", "person", "period"], "left")
            .select(*cost.columns, "employee_name", "gender", "union_code", "seniority_date", "position_code",
                    "position_name", "contract_no", F.coalesce("is_termination", F.lit(False)).alias("is_termination"),
                    "termination_reason", "termination_date", "settlement_total",
                    F.coalesce("is_hire", F.lit(False)).alias("is_hire"), "hire_type", "gap_months",
                    "previous_period"))


def _item_cents(src: Sources) -> DataFrame:
    """Per run and employee, the cents of each of ``ITEM_COLUMNS``."""
    lines = payroll.run_lines(src).select(*KEYS, "amount", F.expr("lower(replace(item_norm, ' ', '_'))").alias("item"))
    return lines.where(F.col("item").isin(*ITEM_COLUMNS)).groupBy(*KEYS).agg(*(
        F.sum(F.when(F.col("item") == c, F.expr("CAST(amount * 100 AS BIGINT)"))).alias(c) for c in ITEM_COLUMNS))


def center_parts(centers: str = "centers") -> Column:
    """The names of ``centers`` cut at each ``/``, trimmed, each with its centre's code.

    Without any name there is one part, ``Sin asignar``.
    """
    parts = (f"flatten(transform(filter({centers}, c -> c.name IS NOT NULL), c -> transform(split(c.name, '/'), "
             "t -> named_struct('code', CAST(c.code AS STRING), 'name', trim(t)))))")
    none = f"array(named_struct('code', '{C.UNASSIGNED}', 'name', '{C.UNASSIGNED}'))"
    return F.expr(f"CASE WHEN size({parts}) > 0 THEN {parts} ELSE {none} END")


def wide_cost(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """Labour cost with people and pay items, shared equally over the parts of the centres' names."""
    amounts = cost_amounts("shares")
    rows = cost_fractions(src).drop("union_code").withColumn("parts", center_parts())
    rows = with_people(src, rows.join(_item_cents(src), KEYS, "left"), as_of)
    spread = (rows.withColumn("shares", F.size("parts").cast("decimal(38,0)"))
              .withColumn("part", F.explode("parts")))
    return spread.select(
        "empresa", "period", "run_id", "employee_id", F.col("part.code").alias("center_code"),
        F.col("part.name").alias("center_name"), "employee_name", "cuil", "gender", "union_code",
        "position_code", "position_name", "contract_no", "seniority_date",
        F.expr("CAST(substr(period, 1, 4) AS INT) - year(seniority_date)").alias("seniority_years"),
        *(_part(f"coalesce({c}, 0)", "shares").alias(c) for c in ITEM_COLUMNS),
        *(amounts[c].alias(c) for c in ("gross_rem", "gross_nonrem", "contrib_ss", "contrib_work_risk",
                                        "contrib_life", "union_cost", "total_cost")))
