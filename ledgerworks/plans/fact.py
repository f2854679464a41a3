"""The wide labour-cost fact and the recurring employer cost.

The fact has one row per company, run, employee and cost-centre token: the
month-end centre names are split on ``/``, each part keeping its centre's code,
and each measure is shared equally over the parts, each share rounded to cents (ratios to 8 places). Everything
is computed per run and employee first, in one aggregation over the pay lines
that stays on their company-and-employee partitioning, and only then split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.money import div_round, from_units
from ledgerworks.functions.text import decode_labels
from ledgerworks.plans import payroll, workforce
from ledgerworks.plans.full_cost import GENDER_LABELS, center_parts, cost_amounts, cost_fractions, labor_cost_with_union
from ledgerworks.sources.tables import Sources

MONEY = "decimal(18,2)"

# The 22 pay-item columns of the fact and the normalised item name each one sums.
FACT_ITEMS = (
    ("sueldo_basico", "Sueldo Basico"), ("falta_injustificada", "Falta Injustificada"),
    ("dias_no_trabajados", "Dias No Trabajados"), ("complemento_servicio", "Complemento Servicio"),
    ("asistencia_perfecta", "Asistencia Perfecta"),
    ("adicional_alimentacion", "Adicional Alimentacion"),
    ("desc_adicional_alimentacion", "Desc Adicional Alimentacion"),
    ("dias_enfermedad", "Dias Enfermedad"), ("feriados", "Feriados"), ("antiguedad", "Antiguedad"),
    ("dias_vacaciones", "Dias Vacaciones"), ("sancion_disciplinaria", "Sancion Disciplinaria"),
    ("suma_rem_no_al_basico", "Suma Rem No Al Basico"),
    ("grat_extraord_no_rem", "Grat Extraord No Rem"), ("bono_productividad", "Bono Productividad"),
    ("redondeo", "Redondeo"), ("segundo_sac", "Segundo SAC"), ("jubilacion", "Jubilacion"),
    ("inssjp", "INSSJP"), ("obra_social", "Obra Social"), ("desc_uthgra", "Desc UTHGRA"),
    ("seguro_vida_sepelio", "Seguro Vida Sepelio"),
)
INCOME_TAX_ITEM = "Impuesto Ganancias"

PAYSLIP = ("payslip_gross", "deductions", "income_tax", "net_pay")
CONTRIB = ("contrib_ss", "contrib_work_risk", "contrib_life", "contrib_union")


def _payslip_sums(src: Sources) -> DataFrame:
    """Per run and employee, in cents: the 22 item sums and the payslip totals (all signs).

    Every line touches every sum, so the sums are 64-bit integers.
    """
    def total(test: str) -> Column:
        return F.expr(f"coalesce(sum(CASE WHEN {test} THEN cents END), 0)")

    aggs = [total(f"item_norm = '{name}'").alias(col) for col, name in FACT_ITEMS]
    aggs += [total("item_class1 IN (1, 2, 4)").alias("payslip_gross"), total("item_class1 = 3").alias("deductions"),
             total(f"item_norm = '{INCOME_TAX_ITEM}'").alias("income_tax")]
    lines = payroll.run_lines(src).withColumn("cents", F.expr("CAST(amount * 100 AS BIGINT)"))
    out = lines.groupBy("empresa", "employee_id", "run_id").agg(*aggs)
    return out.withColumn("net_pay", F.col("payslip_gross") - F.col("deductions"))


def _split(c: str, scale: int = 2) -> Column:
    """``c / n_tokens`` rounded half away from zero, for ``c`` in integer units of ``10**-scale``."""
    share = f"(2 * abs({c}) + n_tokens) div (2 * n_tokens)"
    return from_units(F.expr(f"CASE WHEN {c} < 0 THEN -({share}) ELSE {share} END"), scale)


def labor_cost_fact(src: Sources, loaded_at: str = C.AS_OF) -> DataFrame:
    """One row per run, employee and slash-separated centre token with the fact's measures."""
    amounts = cost_amounts()
    charged = F.when(F.col("base_c") > 0, div_round(F.col("gr_c") * F.lit(10 ** 8), F.col("base_c"))).otherwise(F.lit(0))
    cost = cost_fractions(src).select(
        "empresa", "period", "run_id", "employee_id", "cuil", "centers", from_units(charged, 8).alias("pct_share"),
        *(amounts[c].alias(c) for c in ("gross_rem", "gross_nonrem", *CONTRIB[:3])), amounts["union_cost"].alias("contrib_union"))
    runs = payroll.runs(src).select("empresa", "run_id", "run_class", "pay_date")
    emp = payroll.employees(src).select("empresa", "employee_id", "employee_name", "fchantig",
                                        "sexo", "sindicato")
    pos = workforce.latest_position(src).select("empresa", "employee_id", "site_code",
                                                "position_code", "position_name")
    top = workforce.current_contract(src).select("empresa", "employee_id", "contract_no")
    keys = ["empresa", "run_id", "employee_id"]
    rows = (cost.join(_payslip_sums(src), keys, "left")
            .join(runs, ["empresa", "run_id"], "left")
            .join(emp, ["empresa", "employee_id"], "left")
            .join(pos, ["empresa", "employee_id"], "left")
            .join(top, ["empresa", "employee_id"], "left"))
    rows = rows.withColumn("parts", center_parts()).withColumn("n_tokens", F.size("parts"))
    rows = rows.withColumn("part", F.explode("parts"))
    money_cols = ([c for c, _ in FACT_ITEMS] + list(PAYSLIP) + ["gross_rem", "gross_nonrem"]
                  + list(CONTRIB))
    units = {"pct_share": 10 ** 8, **dict.fromkeys(["gross_rem", "gross_nonrem", *CONTRIB], 100)}
    filled = rows.withColumns({c: F.expr(f"coalesce(CAST({c} * {units.get(c, 1)} AS BIGINT), 0)")
                               for c in money_cols + ["pct_share"]})
    filled = filled.withColumns({
        "contrib_total_exact": F.expr(" + ".join(CONTRIB)),
        "total_exact": F.expr("payslip_gross + " + " + ".join(CONTRIB))})
    run_label = decode_labels("run_class", C.RUN_CLASS_LABELS,
                              "concat('Clase ', CAST(coalesce(run_class, 0) AS STRING))")
    gender = decode_labels("sexo", GENDER_LABELS, "'No especificado'")
    return filled.select(
        "empresa", "period", F.expr("CAST(substr(period, 1, 4) AS INT)").alias("year"),
        F.expr("CAST(substr(period, 5, 2) AS INT)").alias("month"), run_label.alias("run_label"),
        "run_id", "pay_date", "site_code", F.col("part.code").alias("center_code"),
        F.col("part.name").alias("center_token"), "position_code",
        "position_name", "contract_no", F.col("sindicato").alias("union_code"), "employee_id",
        "employee_name", "cuil", gender.alias("gender"), F.col("fchantig").alias("seniority_date"),
        F.expr("year(last_day(to_date(period, 'yyyyMM'))) - year(fchantig)")
        .alias("seniority_years"),
        *[_split(c).alias(c) for c in money_cols],
        _split("pct_share", 8).cast("decimal(18,8)").alias("pct_share"),
        _split("contrib_total_exact").alias("contrib_total"),
        _split("total_exact").alias("total_cost"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"))


def employer_contribution_lines(src: Sources) -> DataFrame:
    """Per-employee employer contributions of each run, ``(empresa, run_id, employee_id, amount)``.

    The companies' declared contributions prorated to each employee by
    contributory gross, and the union's cost per head; runs with neither give no
    line.
    """
    amount = F.col("social_cost") + F.col("union_cost")
    return labor_cost_with_union(src).where(amount != 0).select("empresa", "run_id", "employee_id", amount.alias("amount"))


def recurring_employer_cost(src: Sources, contributions: DataFrame | None = None) -> DataFrame:
    """Recurring monthly cost per employee, line by line.

    Pay lines of ordinary categories (earnings, 13th-month pay, non-contributory
    pay) in their run's month, less the non-contributory agreement item from the
    employee's termination month on, plus the employer contribution lines
    (``empresa, run_id, employee_id, amount``) of non-final runs in their economic
    month, with the centres of that month. Without a ``contributions`` table the
    declared contributions prorated per employee stand in for it
    (:func:`employer_contribution_lines`). Contribution lines carry no name, CUIL
    or item. Site, position and job type are the employee's latest.
    """
    if contributions is None:
        contributions = employer_contribution_lines(src)
    emp = payroll.employees(src).select("empresa", "employee_id", "employee_name", "cuil")
    term = workforce.infer_terminations(src).select("empresa", "employee_id",
                                                    "termination_period")
    ln = (payroll.run_lines(src).where(F.col("category").isin(*C.RECURRING_CATEGORIES))
          .join(emp, ["empresa", "employee_id"], "inner")
          .join(term, ["empresa", "employee_id"], "left")
          .where(~F.coalesce((F.col("item_norm") == C.NON_CONTRIBUTORY_AGREEMENT)
                             & (F.col("termination_period") <= F.col("period")), F.lit(False)))
          .select("empresa", "period", "employee_id", "employee_name", "cuil", "category",
                  "item_name", "amount"))
    runs = payroll.runs(src).select("empresa", "run_id", "run_class", "economic_period")
    extra = (contributions.join(runs, ["empresa", "run_id"], "inner")
             .where(F.coalesce("run_class", F.lit(C.RUN_CLASS_MONTHLY)) != C.RUN_CLASS_FINAL)
             .selectExpr("empresa", "economic_period AS period", "employee_id",
                         "CAST(NULL AS STRING) AS employee_name",
                         "CAST(NULL AS STRING) AS cuil",
                         "'CONTRIBUCION_PATRONAL' AS category",
                         "CAST(NULL AS STRING) AS item_name",
                         "CAST(amount AS DECIMAL(18,2)) AS amount"))
    ln = ln.unionByName(extra)
    codes, names, _ = payroll.center_labels("centers")
    cen = payroll.centers_in_force(src).select("empresa", "employee_id", "period",
                                               codes.alias("center_codes"),
                                               names.alias("center_names"))
    pos = workforce.latest_position(src).select(
        "empresa", "employee_id", "site_code", "position_name",
        workforce.job_type_expr("position_name").alias("job_type"))
    return (ln.join(cen, ["empresa", "employee_id", "period"], "left")
            .join(pos, ["empresa", "employee_id"], "left")
            .select("empresa", "period", "employee_id", "employee_name", "cuil",
                    F.coalesce("center_codes", F.lit(C.UNASSIGNED)).alias("center_codes"),
                    F.coalesce("center_names", F.lit(C.UNASSIGNED)).alias("center_names"),
                    "category", "item_name", "site_code", "position_name",
                    F.coalesce("job_type", F.lit(C.JOB_TYPE_DEFAULT)).alias("job_type"),
                    "amount"))
