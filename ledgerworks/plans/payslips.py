"""Payslip totals against their lines, and what each site's staff costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.money import cents, div_round, from_units
from ledgerworks.plans import payroll, workforce
from ledgerworks.sources.tables import Sources

MONEY = "decimal(18,2)"
INCOME_TAX_ITEM = "Impuesto Ganancias"
PARTS = ("gross", "deductions", "tax", "net")
# Pay-item categories of a site's cost and the columns that hold them.
SITE_COSTS = {"HABER_REMUN": "ordinary_pay", "SAC": "thirteenth_month", "NO_REMUN": "noncontributory_pay"}


def payslips(src: Sources) -> DataFrame:
    """Payslip totals with exact repeats removed."""
    return src.memo("payslips", lambda: src.table("payslips").distinct().withColumnsRenamed(
        {"liquidac": "run_id", "empleado": "employee_id"}))


def payslip_reconciliation(src: Sources) -> DataFrame:
    """Every payslip's stored totals beside the sums of its lines, and whether they agree.

    All runs and employees count, known or not. Lines of unknown items add
    nothing. Different rows of one payslip are added up. A side without rows is
    null, and a net pay that was never stored is not compared.
    """
    keys = ["empresa", "run_id", "employee_id"]
    kind = F.when(F.col("item_class1").isNull(), None).when(F.col("item_class1") != 3, "gross").when(
        F.coalesce(F.col("item_norm") == INCOME_TAX_ITEM, F.lit(False)), "tax").otherwise("deductions")
    lines = payroll.lines(src).selectExpr("empresa", "liquidac AS run_id", "empleado AS employee_id", "concepto AS item_id", "valortotal AS amount")
    summed = (lines.join(payroll.items(src), "item_id", "left").withColumn("kind", kind).groupBy(*keys)
              .agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("amount"))), F.lit(0)).cast(MONEY).alias(f"lines_{k}") for k in PARTS[:3]))
              .withColumn("lines_net", F.expr(f"CAST(lines_gross - lines_deductions - lines_tax AS {MONEY})")))
    stored = payslips(src).groupBy(*keys).agg(
        F.sum("sueldobrto").cast(MONEY).alias("slip_gross"), F.sum("descuentos").cast(MONEY).alias("slip_deductions"),
        F.sum(F.coalesce("retengcias", F.lit(0))).cast(MONEY).alias("slip_tax"), F.sum("sueldoneto").cast(MONEY).alias("slip_net"))
    differs = " OR ".join(f"coalesce(slip_{p} <> lines_{p}, false)" for p in PARTS)
    status = F.expr("CASE WHEN slip_tax IS NULL THEN 'no payslip' WHEN lines_gross IS NULL THEN 'no lines' "
                    f"WHEN {differs} THEN 'differs' ELSE 'ok' END")
    return stored.join(summed, keys, "full").select(
        *keys, *(f"slip_{p}" for p in PARTS), *(f"lines_{p}" for p in PARTS), status.alias("status"))


def site_payroll_cost(src: Sources) -> DataFrame:
    """Recurring staff cost of every company, month and site: pay, 13th-month pay, contributions and cost per person.

    Pay lines count in their run's month; from an employee's termination month on,
    those of unnamed items and of the non-contributory agreement are left out.
    Contributions stand on the payslips and count in the run's economic month,
    except those of final settlements. The site is the employee's latest.
    """
    person = ["empresa", "period", "employee_id"]
    after_exit = (F.col("termination_period") <= F.col("period")) & F.coalesce(F.col("item_norm") == C.NON_CONTRIBUTORY_AGREEMENT, F.lit(True))
    pay = (payroll.run_lines(src).where(F.col("category").isin(*SITE_COSTS))
           .join(payroll.employees(src), ["empresa", "employee_id"], "left_semi")
           .join(workforce.settlement_months(src), ["empresa", "employee_id"], "left")
           .where(~F.coalesce(after_exit, F.lit(False)))
           .select(*person, *(F.when(F.col("category") == k, F.col("amount")).alias(c) for k, c in SITE_COSTS.items())))
    runs = payroll.runs(src).select("empresa", "run_id", "economic_period", "run_class")
    charges = (payslips(src).where("montocontr IS NOT NULL").join(runs, ["empresa", "run_id"], "left")
               .where(F.coalesce("run_class", F.lit(C.RUN_CLASS_MONTHLY)) != C.RUN_CLASS_FINAL)
               .select("empresa", F.coalesce("economic_period", "periodo").alias("period"), "employee_id", F.col("montocontr").alias("contributions")))
    amounts = [*SITE_COSTS.values(), "contributions"]
    people = pay.unionByName(charges, allowMissingColumns=True).groupBy(*person).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in amounts))
    sites = people.join(workforce.latest_position(src).select("empresa", "employee_id", "site_code"), ["empresa", "employee_id"], "left")
    summed = (sites.groupBy("empresa", "period", "site_code").agg(F.count("*").alias("people"), *(F.sum(c).cast(MONEY).alias(c) for c in amounts))
              .withColumn("total_cost", F.expr(f"CAST({' + '.join(amounts)} AS {MONEY})")))
    return summed.withColumn("cost_per_person", from_units(div_round(cents("total_cost"), F.col("people")), 2)).select(
        "empresa", "period", "site_code", "people", *amounts, "total_cost", "cost_per_person")
