import re
from decimal import Decimal

from conftest import collect, d, make_sources

from ledgerworks.plans import fact, full_cost, payroll

ITEMS = [
    {"codigo": 1, "nombre": "Basico", "clase1": 1, "categoria": "HABER_REMUN",
     "nombrenormalizado": "Sueldo Basico"},
    {"codigo": 5, "nombre": "Horas extra", "clase1": 2, "categoria": "HABER_REMUN"},
    {"codigo": 10, "nombre": "Acuerdo", "clase1": 4, "categoria": "NO_REMUN"},
    {"codigo": 20, "nombre": "Jubilacion", "clase1": 3, "categoria": "APORTE"},
]


def _run(codigo, periodo, clase=3, comentario=None, empresa="EMPR0001"):
    return {"codigo": codigo, "empresa": empresa, "periodo": periodo, "clase": clase,
            "cierre": d(periodo[:4] + "-" + periodo[4:] + "-28"), "comentario": comentario,
            "cerrada": True}


def test_economic_period_cases(spark):
    runs = [_run(1, "202605", 3, "Liq. finales Abr-2026"), _run(2, "202601", 5, None),
            _run(3, "202605", 5, "final mayo 2026"), _run(4, "202605", 3, "Ajuste abril 2026"),
            _run(5, "202605", 3, "final pago 2026"), _run(6, "202605", 3, "final marzo y enero 2026"),
            _run(7, "202605", 3, "LIQ FINAL ENE 2026"), _run(8, "202605", 3, "mayor 2026 final"),
            _run(9, "202605", 3, "Liq final (abr) 2026"), _run(10, "202605", 3, "final abr+ 2026"),
            _run(11, "202605", 3, "final abr. 2026")]
    src = make_sources(spark, pay_runs=runs)
    got = {r.run_id: (r.economic_period, r.shifted)
           for r in payroll.economic_period(src).collect()}
    assert got == {1: ("202604", True), 2: ("202512", True), 3: ("202605", True),
                   4: ("202605", False), 5: ("202608", True), 6: ("202601", True),
                   7: ("202601", True), 8: ("202605", False), 9: ("202605", False),
                   10: ("202605", False), 11: ("202604", True)}


def test_center_as_of_keeps_same_day_ties_and_drops_unknown(spark):
    hist = [{"empleado": 1, "empresa": "EMPR0001", "ctrocosto": 1, "fecha": d("2026-01-10")},
            {"empleado": 1, "empresa": "EMPR0001", "ctrocosto": 10, "fecha": d("2026-02-28")},
            {"empleado": 1, "empresa": "EMPR0001", "ctrocosto": 2, "fecha": d("2026-02-28")},
            {"empleado": 1, "empresa": "EMPR0001", "ctrocosto": 2, "fecha": d("2026-02-28")},
            {"empleado": 1, "empresa": "EMPR0001", "ctrocosto": 3, "fecha": d("2026-03-01")},
            {"empleado": 1, "empresa": "EMPR0001", "ctrocosto": 999, "fecha": d("2026-04-01")},
            {"empleado": 1, "empresa": "EMPR0001", "ctrocosto": 3, "fecha": None}]
    centers = [{"empresa": "EMPR0001", "codigo": c, "nombre": f"C{c}"} for c in (1, 2, 3, 10)]
    runs = [_run(i, p) for i, p in enumerate(["202512", "202601", "202602", "202603", "202604"], 1)]
    lines = [{"liquidac": i, "empleado": 1, "empresa": "Empr0001", "concepto": 1,
              "valortotal": Decimal("10.00")} for i in range(1, 6)]
    src = make_sources(spark, center_history=hist, cost_centers=centers, pay_runs=runs,
                       pay_lines=lines)
    got = collect(payroll.center_at_month_end(src), "period", "center_codes", "center_names",
                  "n_centers")
    assert got == [("202512", "Sin asignar", "Sin asignar", 0), ("202601", "1", "C1", 1),
                   ("202602", "2 / 10", "C2 / C10", 2), ("202603", "3", "C3", 1),
                   ("202604", "Sin asignar", "Sin asignar", 0)]


def test_labor_cost_prorates_pool_on_positive_contributory_gross(spark):
    # A: contributory 600 and -50, non-contributory 100; B: contributory 400; pool 250.
    runs = [_run(1, "202605")]
    emps = [{"codigo": c, "empresa": "EMPR0001", "nombre": n, "cuil": "20111111112"}
            for c, n in ((1, "A"), (2, "B"))]
    lines = [{"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("600.00")},
             {"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 5,
              "valortotal": Decimal("-50.00")},
             {"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 10,
              "valortotal": Decimal("100.00")},
             {"liquidac": 1, "empleado": 2, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("400.00")},
             # an exact repeat counts once
             {"liquidac": 1, "empleado": 2, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("400.00")}]
    decl = [{"empresa": "EMPR0001", "periodo": "202605", "ss_contrib": Decimal("200.00"),
             "os_contrib": Decimal("50.00")}]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS,
                       declarations=decl)
    got = collect(payroll.labor_cost_detail(src), "employee_id", "gross_rem", "gross_nonrem",
                  "social_cost", "total_cost")
    assert got == [(1, Decimal("600.00"), Decimal("100.00"), Decimal("150.00"), Decimal("850.00")),
                   (2, Decimal("400.00"), Decimal("0.00"), Decimal("100.00"), Decimal("500.00"))]


def test_total_rounds_exact_sum_not_rounded_parts(spark):
    # gross 1/3 of base with pool 0.01: exact social 0.00333..., total rounds the exact sum
    runs = [_run(1, "202605")]
    emps = [{"codigo": c, "empresa": "EMPR0001", "nombre": "x"} for c in (1, 2)]
    lines = [{"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("1.00")},
             {"liquidac": 1, "empleado": 2, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("2.00")}]
    decl = [{"empresa": "EMPR0001", "periodo": "202605", "ss_contrib": Decimal("0.02"),
             "os_contrib": Decimal("0.00")}]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS,
                       declarations=decl)
    got = collect(payroll.labor_cost_detail(src), "employee_id", "social_cost", "total_cost")
    assert got == [(1, Decimal("0.01"), Decimal("1.01")), (2, Decimal("0.01"), Decimal("2.01"))]


def test_cost_by_center_reconciles_with_labor_cost(spark):
    from conftest import data_dir
    from ledgerworks.sources.tables import Sources
    from pyspark.sql import functions as F
    src = Sources(spark, data_dir("sf0.001"))
    lcd = payroll.labor_cost_detail(src)
    cbc = payroll.cost_by_center(src)
    per_row = cbc.groupBy("empresa", "run_id", "employee_id").agg(
        F.sum("amount").alias("s"), F.count_distinct("center_code").alias("n"))
    joined = lcd.join(per_row, ["empresa", "run_id", "employee_id"], "left").select(
        "s", "n", (F.col("gross_rem") + F.col("gross_nonrem") + F.col("social_cost")
                   + F.col("union_cost")).alias("t"))
    for r in joined.collect():
        if r.t == 0:
            assert r.s is None
        else:
            assert abs(r.s - r.t) <= Decimal("0.000001") * 3 * r.n


def test_recurring_cost_adds_contributions_in_their_economic_month(spark):
    # Run 1 is May's monthly run; run 2 (class 5) settles May in June; run 3 is June's.
    # Pay lines stay in their run's month; contribution lines of final runs are left out.
    runs = [_run(1, "202605"), _run(2, "202606", 5), _run(3, "202606")]
    emps = [{"codigo": 1, "empresa": "EMPR0001", "nombre": "A", "cuil": "20111111112"}]
    lines = [{"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("600.00")},
             {"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 20,
              "valortotal": Decimal("66.00")},
             {"liquidac": 2, "empleado": 1, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("100.00")},
             {"liquidac": 3, "empleado": 1, "empresa": "EMPR0001", "concepto": 10,
              "valortotal": Decimal("50.00")}]
    contrib = spark.createDataFrame(
        [("EMPR0001", 1, 1, Decimal("120.00")), ("EMPR0001", 2, 1, Decimal("20.00")),
         ("EMPR0001", 3, 1, Decimal("7.50"))],
        "empresa string, run_id bigint, employee_id bigint, amount decimal(18,2)")
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS)
    got = collect(fact.recurring_employer_cost(src, contrib), "period", "category", "cuil",
                  "amount")
    assert got == [("202605", "CONTRIBUCION_PATRONAL", None, Decimal("120.00")),
                   ("202605", "HABER_REMUN", "20111111112", Decimal("600.00")),
                   ("202606", "CONTRIBUCION_PATRONAL", None, Decimal("7.50")),
                   ("202606", "HABER_REMUN", "20111111112", Decimal("100.00")),
                   ("202606", "NO_REMUN", "20111111112", Decimal("50.00"))]


def test_recurring_cost_prorates_declarations_without_a_contribution_table(spark):
    runs = [_run(1, "202605")]
    emps = [{"codigo": c, "empresa": "EMPR0001", "nombre": n, "cuil": "20111111112"}
            for c, n in ((1, "A"), (2, "B"))]
    lines = [{"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("300.00")},
             {"liquidac": 1, "empleado": 2, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("100.00")}]
    decl = [{"empresa": "EMPR0001", "periodo": "202605", "ss_contrib": Decimal("40.00"),
             "os_contrib": Decimal("0.00")}]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS,
                       declarations=decl)
    got = collect(fact.recurring_employer_cost(src).where("category = 'CONTRIBUCION_PATRONAL'"),
                  "employee_id", "amount")
    assert got == [(1, Decimal("30.00")), (2, Decimal("10.00"))]


def test_labor_cost_fact_splits_measures_over_centre_name_tokens(spark):
    runs = [_run(1, "202605")]
    emps = [{"codigo": 1, "empresa": "EMPR0001", "nombre": "A", "cuil": "20111111112",
             "fchantig": d("2020-03-01")}]
    lines = [{"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 1,
              "valortotal": Decimal("100.01")}]
    hist = [{"empleado": 1, "empresa": "EMPR0001", "ctrocosto": 7, "fecha": d("2026-01-01")}]
    centers = [{"empresa": "EMPR0001", "codigo": 7, "nombre": "Cocina/ Salon "}]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS,
                       center_history=hist, cost_centers=centers)
    got = collect(fact.labor_cost_fact(src), "center_token", "sueldo_basico", "gross_rem",
                  "total_cost", "seniority_years")
    # 100.01 / 2 = 50.005 rounds half away from zero in each token's row
    assert got == [("Cocina", Decimal("50.01"), Decimal("50.01"), Decimal("50.01"), 6),
                   ("Salon", Decimal("50.01"), Decimal("50.01"), Decimal("50.01"), 6)]


def test_wide_cost_pairs_each_name_part_with_its_centre_and_takes_the_running_contract(spark):
    emps = [{"codigo": 1, "empresa": "EMPR0001", "nombre": "A", "sindicato": 5}]
    lines = [{"liquidac": 1, "empleado": 1, "empresa": "EMPR0001", "concepto": 1, "valortotal": Decimal("90.00")}]
    hist = [{"empleado": 1, "empresa": "EMPR0001", "ctrocosto": c, "fecha": d("2026-01-01")} for c in (1, 2, 9)]
    centers = [{"empresa": "EMPR0001", "codigo": 1, "nombre": "Bar/Deck"},
               {"empresa": "EMPR0001", "codigo": 2, "nombre": "Hall"}]
    contracts = [{"empleado": 1, "empresa": "EMPR0001", "contrato": 8, "ingreso": d("2020-01-01"), "egreso": d("2021-01-01")},
                 {"empleado": 1, "empresa": "EMPR0001", "contrato": 3, "ingreso": d("2022-01-01")}]
    unions = [{"empresa": "Empr0001", "periodo": "202605", "sindicato": 5, "empleados": 2, "total": Decimal("30.00")}]
    src = make_sources(spark, pay_runs=[_run(1, "202605")], employees=emps, pay_lines=lines, pay_items=ITEMS,
                       center_history=hist, cost_centers=centers, contracts=contracts, union_costs=unions)
    got = collect(full_cost.wide_cost(src), "center_code", "center_name", "contract_no", "gross_rem",
                  "union_cost", "total_cost")
    amounts = (3, Decimal("30.00"), Decimal("5.00"), Decimal("35.00"))
    assert got == [("1", "Bar", *amounts), ("1", "Deck", *amounts), ("2", "Hall", *amounts)]
    codes = collect(fact.labor_cost_fact(src), "center_code", "center_token", "contract_no", "contrib_union", "total_cost")
    shares = (3, Decimal("5.00"), Decimal("35.00"))
    assert codes == [("1", "Bar", *shares), ("1", "Deck", *shares), ("2", "Hall", *shares)]


def test_month_end_centres_are_joined_on_the_employee_not_the_company_alone(spark):
    src = make_sources(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = payroll.labor_cost_detail(src)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"SortMergeJoin(?:\(skew=true\))? \[empresa#\d+\], ", plan)
