from decimal import Decimal

from conftest import collect, d, make_sources

from ledgerworks.plans import reports, workforce

ITEMS = [
    {"codigo": 1, "nombre": "Basico", "clase1": 1, "categoria": "HABER_REMUN"},
    {"codigo": 40, "nombre": "Art 245", "clase1": 4, "categoria": "LIQUIDACION_FINAL",
     "nombrenormalizado": "Indemnizacion Art 245 LCT"},
    {"codigo": 42, "nombre": "Art 248", "clase1": 4, "categoria": "LIQUIDACION_FINAL",
     "nombrenormalizado": "Indemnizacion Art 248 LCT"},
    {"codigo": 47, "nombre": "Fallecimiento", "clase1": 4, "categoria": "LIQUIDACION_FINAL",
     "nombrenormalizado": "Indemnizacion Fallecimiento"},
]


def _run(codigo, periodo, clase=3, empresa="EMPR0001", cierre=None):
    return {"codigo": codigo, "empresa": empresa, "periodo": periodo, "clase": clase,
            "cierre": cierre or d(periodo[:4] + "-" + periodo[4:] + "-28"), "cerrada": True}


def _line(run, emp, item=1, amount="100.00", empresa="EMPR0001"):
    return {"liquidac": run, "empleado": emp, "empresa": empresa, "concepto": item,
            "valortotal": Decimal(amount)}


def test_termination_reason_and_totals(spark):
    runs = [_run(1, "202605", 5)]
    emps = [{"codigo": 7, "empresa": "EMPR0001", "nombre": "x", "cuil": "20-1"}]
    lines = [_line(1, 7, 40, "100.00"), _line(1, 7, 47, "50.00")]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS)
    (row,) = workforce.infer_terminations(src).collect()
    assert (row.reason, row.indemnity_total, row.settlement_total, row.termination_period) == \
        ("FALLECIMIENTO", Decimal("100.00"), Decimal("150.00"), "202604")


def test_latest_settlement_wins_and_zero_settlement_ignored(spark):
    runs = [_run(1, "202603", 5), _run(2, "202605", 5), _run(3, "202606", 5)]
    emps = [{"codigo": 7, "empresa": "EMPR0001", "nombre": "x"}]
    lines = [_line(1, 7, 42, "10.00"), _line(2, 7, 40, "20.00"),
             _line(3, 7, 40, "5.00"), _line(3, 7, 42, "-5.00")]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS)
    (row,) = workforce.infer_terminations(src).collect()
    assert (row.run_id, row.reason) == (2, "DESPIDO_SIN_CAUSA")


def test_hires_and_rehire_gap(spark):
    runs = [_run(1, "202601"), _run(2, "202602"), _run(3, "202605")]
    emps = [{"codigo": 1, "empresa": "EMPR0001", "nombre": "x", "cuil": "20-11111111-2"},
            {"codigo": 2, "empresa": "EMPR0001", "nombre": "x", "cuil": "20111111112"},
            {"codigo": 3, "empresa": "EMPR0001", "nombre": "y", "cuil": "  "}]
    lines = [_line(1, 1), _line(2, 1), _line(3, 2), _line(1, 3), _line(3, 3)]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS)
    got = collect(workforce.infer_hires(src), "cuil", "period", "hire_type", "gap_months",
                  "previous_period")
    assert got == [("20111111112", "202601", "ALTA_NUEVA", 0, None),
                   ("20111111112", "202605", "REINGRESO", 2, "202602")]


def test_stable_headcount_drops_short_hire_month(spark):
    runs = [_run(1, "202605")]
    emps = [{"codigo": c, "empresa": "EMPR0001", "nombre": "x"} for c in (1, 2, 3)]
    contracts = [{"empleado": 1, "empresa": "EMPR0001", "contrato": 1, "ingreso": d("2026-05-26")},
                 {"empleado": 2, "empresa": "EMPR0001", "contrato": 1, "ingreso": d("2026-05-27")}]
    lines = [_line(1, c) for c in (1, 2, 3)]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS,
                       contracts=contracts)
    got = collect(workforce.stable_headcount(src), "employee_id")
    assert got == [(1,), (3,)]


def test_active_roster_excludes_terminated_and_picks_highest_contract(spark):
    runs = [_run(1, "202604"), _run(2, "202605"), _run(3, "202605", 5)]
    emps = [{"codigo": c, "empresa": "EMPR0001", "nombre": "x"} for c in (1, 2)]
    contracts = [{"empleado": 1, "empresa": "EMPR0001", "contrato": 1, "ingreso": d("2020-01-01")},
                 {"empleado": 1, "empresa": "EMPR0001", "contrato": 2, "ingreso": d("2024-01-01")},
                 {"empleado": 1, "empresa": "EMPR0001", "contrato": 2, "ingreso": d("2024-01-01")}]
    lines = [_line(1, 1), _line(2, 1), _line(1, 2), _line(2, 2), _line(3, 2, 40, "9.00")]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS,
                       contracts=contracts)
    assert collect(workforce.active_roster(src, "202605"), "employee_id", "contract_no") == [(1, 2)]
    assert collect(workforce.active_roster(src, "202604"), "employee_id") == [(1,)]


def test_latest_complete_period_quorum(spark):
    runs = [_run(i, "202605", 3, f"EMPR000{i}") for i in range(1, 6)]
    runs.append(_run(9, "202606", 3, "EMPR0001"))
    src = make_sources(spark, pay_runs=runs)
    assert [r.period for r in workforce.latest_complete_period(src).collect()] == ["202605"]
    assert workforce.latest_complete_period(src, quorum=6).collect() == []


def test_roster_status_on_as_of_date(spark):
    emps = [{"codigo": 1, "empresa": "EMPR0001", "nombre": "x"},
            {"codigo": 2, "empresa": "EMPR0001", "nombre": "y"}]
    contracts = [{"empleado": 1, "empresa": "EMPR0001", "contrato": 1, "ingreso": d("2026-06-20"),
                  "egreso": d("2026-06-15")}]
    src = make_sources(spark, employees=emps, contracts=contracts)
    got = collect(workforce.roster(src, "2026-06-15"), "employee_id", "status", "contract_days")
    assert got == [(1, "Baja", -5), (2, "SinContrato", None)]


def test_sql_table_function_applied_to_each_period(spark):
    from ledgerworks.plans import sqlapi
    runs = [_run(1, "202604"), _run(2, "202605"), _run(3, "202605", 5)]
    emps = [{"codigo": c, "empresa": "EMPR0001", "nombre": "x"} for c in (1, 2)]
    lines = [_line(1, 1), _line(2, 1), _line(1, 2), _line(2, 2), _line(3, 2, 40, "9.00")]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS)
    periods = spark.createDataFrame([("202604",), ("202605",), ("202605",), ("202612",)],
                                    "period string")
    got = sqlapi.active_roster_for_periods(spark, src, periods, name="roster_fn_test")
    # employee 2's final settlement (run 3) belongs to April, so they are not active in April
    assert collect(got, "period", "employee_id") == [("202604", 1), ("202605", 1)]
    single = spark.sql("SELECT employee_id FROM roster_fn_test('202605')")
    assert collect(single) == [(1,)]


def test_movements_match_their_own_person_once_per_centre(spark):
    # Made-up staff: 1 and 2 have no CUIL digits, 3 and 4 are one person with two records.
    runs = [_run(k, f"2026{k:02d}") for k in range(1, 5)] + [_run(9, "202605", 5)]
    emps = [{"codigo": k, "empresa": "EMPR0001", "nombre": "x", "cuil": c}
            for k, c in ((1, "-"), (2, " "), (3, "20-11111111-2"), (4, "20111111112"))]
    lines = [_line(k, e) for k in range(1, 5) for e in (1, 2, 3, 4)] + [_line(9, 1, 40), _line(9, 3, 40)]
    centres = [{"empleado": e, "empresa": "EMPR0001", "ctrocosto": c, "fecha": d("2025-01-01")}
               for e, c in ((1, 1), (2, 2), (2, 3), (3, 1), (4, 1))]
    names = [{"empresa": "EMPR0001", "codigo": c, "nombre": f"C{c}"} for c in (1, 2, 3)]
    src = make_sources(spark, pay_runs=runs, employees=emps, pay_lines=lines, pay_items=ITEMS,
                       center_history=centres, cost_centers=names)
    got = collect(reports.movement_detail(src).where("kind = 'BAJA'"), "cuil", "period", "center_name")
    counted = {(r.employee_id, r.center_name) for r in workforce.headcount_by_center(src).where("period = '202604'").collect()}
    assert len(counted) == 5
    assert got == [("", "202604", "C1"), ("20111111112", "202604", "C1")]
