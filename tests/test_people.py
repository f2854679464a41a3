"""People counts for any choice, the staff list, one id per supplier and employment stretches, against plain Python."""

import datetime as dt
import itertools
import random
import re
from collections import defaultdict

from conftest import data_dir, make_sources

from ledgerworks.plans import people, suppliers, workforce
from ledgerworks.sources.tables import Sources


def test_stored_summary_answers_lists_and_ranges(spark):
    src = Sources(spark, data_dir("sf0.001"))
    summary = people.stored_people_summary(src)
    cuils = {(r.empresa, r.codigo): re.sub("[^0-9]", "", r.cuil or "") or (r.empresa, r.codigo) for r in src.table("employees").collect()}
    rows = [(r.period, r.empresa, r.center_name if (r.center_name or "").strip() else "Sin asignar", r.job_type, cuils[r.empresa, r.employee_id])
            for r in workforce.headcount_by_center(src).collect()]
    rnd = random.Random(1)
    for _ in range(6):
        start, end = sorted(rnd.choices([r[0] for r in rows], k=2))
        lists = [rnd.choice([None, rnd.choices([r[k] for r in rows], k=3)]) for k in (1, 2, 3)]
        direct = {r[4] for r in rows if start <= r[0] <= end and all(x is None or r[k + 1] in x for k, x in enumerate(lists))}
        assert people.count_people(summary, start, end, *lists) == len(direct)
    assert people.count_people(summary, "190001", "190012") == 0


def test_staff_is_listed_in_spanish_order(spark):
    names = ["Ana", "ana", "Benítez", "Álvarez", "Munro", "Muñoz", "Muntaner", "alvarez"]
    wanted = ["alvarez", "Álvarez", "ana", "Ana", "Benítez", "Munro", "Muntaner", "Muñoz"]
    runs = [{"codigo": k, "empresa": f"E{k}", "periodo": "202605", "clase": 3} for k in range(5)]
    src = make_sources(spark, pay_runs=runs, employees=[{"codigo": k, "empresa": "E1", "nombre": n} for k, n in enumerate(names)],
                       pay_lines=[{"liquidac": 1, "empleado": k, "empresa": "E1", "concepto": 1, "valortotal": 1.0} for k in range(len(names))])
    got = sorted(people.staff_directory(src).collect())
    assert [(r.list_position, r.employee_name) for r in got] == list(enumerate(wanted, 1))


def test_suppliers_are_joined_over_any_number_of_vouchers(spark):
    rnd = random.Random(5)
    rows = [{"codigo": k, "empresa": rnd.choice(["a", "A ", "B"]), "proveedor": rnd.randrange(60), "ctacte": float(k),
             "cuit": rnd.choice([None, "", " - ", f"30-{rnd.randrange(40)}", f"30{rnd.randrange(40)}"]),
             "razonsocial": rnd.choice(["", f" Sol {rnd.randrange(60)} ", f"SOL {rnd.randrange(60)}"])} for k in range(1, 160)]
    # A chain far longer than any step of the search.
    rows += [{"codigo": 1000 + k, "empresa": "C", "proveedor": k // 2, "cuit": str(900 + (k + 1) // 2), "razonsocial": "x", "ctacte": 1.0} for k in range(120)]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    def signs(r):
        digits, name = re.sub("[^0-9]", "", r["cuit"] or ""), r["razonsocial"].strip().lower()
        return [(r["empresa"].strip().upper(), r["proveedor"])] + ([digits] if digits else [("name", name)] if name else [])

    for (i, a), (j, b) in itertools.combinations(enumerate(map(signs, rows)), 2):
        if set(a) & set(b):
            root[find(i)] = find(j)
    groups = defaultdict(list)
    for k, r in enumerate(rows):
        groups[find(k)].append(r)
    expected = {(*signs(r)[0], min(x["codigo"] for x in g), max(x["razonsocial"].strip() for x in g),
                 len({re.sub("[^0-9]", "", x["cuit"] or "") for x in g} - {""}), len({signs(x)[0][0] for x in g}), len(g), sum(x["ctacte"] for x in g))
                for g in groups.values() for r in g}
    assert {tuple(r) for r in suppliers.supplier_master(make_sources(spark, purchases=rows)).collect()} == expected


def test_employment_stretches_equal_a_look_at_every_day(spark):
    rnd, first = random.Random(8), dt.date(2026, 1, 1)

    def day(span=40):
        return first + dt.timedelta(rnd.randrange(span))

    who = [("a", k) for k in range(12)]
    signed = [{"empresa": e, "empleado": k, "contrato": rnd.randrange(1, 4), "ingreso": day(), "egreso": rnd.choice([None, day()])} for e, k in who * 2]
    centers = [{"empresa": e, "empleado": k, "ctrocosto": rnd.choice([1, 2, 999]), "fecha": rnd.choice([None, day(), day()])} for e, k in who * 3]
    places = [{"empresa": e, "empleado": k, "puesto": rnd.randrange(2), "establecim": rnd.randrange(2), "fecha": rnd.choice([None, day()])} for e, k in who * 3]
    src = make_sources(spark, employees=[{"empresa": "A", "codigo": k} for k in range(11)], contracts=signed + signed[:3], center_history=centers + centers[:3],
                       position_history=places, cost_centers=[{"empresa": "A", "codigo": 1, "nombre": "x"}, {"empresa": "A", "codigo": 2}])
    expected = []
    for employee in range(11):
        own = [[r for r in t if r["empleado"] == employee] for t in (signed, centers, places)]
        before = None
        for at in (first + dt.timedelta(k) for k in range(42)):
            held = [r["contrato"] for r in own[0] if r["ingreso"] <= at and (r["egreso"] is None or at < r["egreso"])]
            dated = [[r for r in t if r["fecha"] and r["fecha"] <= at] for t in own[1:]]
            latest = [[r for r in t if r["fecha"] == max(x["fecha"] for x in t)] for t in dated]
            codes = sorted({r["ctrocosto"] for r in latest[0]} - {999})
            place = max(((r["puesto"], r["establecim"]) for r in latest[1]), default=(None, None))
            now = (max(held), " / ".join(map(str, codes)) or "Sin asignar", *place) if held else None
            if now and now == before:
                expected[-1][3] = at
            elif now:
                expected.append(["A", employee, at, at, *now])
            before = now
    last = first + dt.timedelta(41)
    expected = [tuple(None if k == 3 and x == last else x for k, x in enumerate(r)) for r in expected]
    assert {tuple(r) for r in workforce.employment_timeline(src).collect()} == set(expected)
