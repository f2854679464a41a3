from decimal import Decimal

from conftest import collect, d, make_sources

from ledgerworks.plans import payables


def _voucher(codigo, ctacte, vence="2026-06-01", cuit="20-11111111-2", empresa="EMPR0001",
             comprob=1):
    return {"codigo": codigo, "empresa": empresa, "proveedor": 1, "razonsocial": f"S{codigo}",
            "cuit": cuit, "comprob": comprob, "ptoemisor": 3, "numero": 45, "fecha": d("2026-05-01"),
            "vence": d(vence) if vence else None, "total": Decimal("10.00"),
            "ctacte": Decimal(ctacte), "moneda": 1, "tipocambio": Decimal("1"), "periodo": "202605"}


def test_open_invoices_link_rules(spark):
    purchases = [_voucher(1, "10.00"), _voucher(2, "10.00"), _voucher(3, "10.00"),
                 _voucher(4, "-10.00"), _voucher(5, "0.00")]
    links = [{"compra": 1, "empresa": "EMPR0001", "fondo": "0"},
             {"compra": 2, "empresa": "empr0001", "fondo": None},
             {"compra": 3, "empresa": "EMPR0001", "fondo": " 7 "}]
    src = make_sources(spark, purchases=purchases, payment_links=links)
    got = collect(payables.open_invoices(src), "invoice_id", "document_number", "days_overdue")
    assert got == [(1, "0003-00000045", 14), (2, "0003-00000045", 14), (4, "0003-00000045", 14)]


def test_ledger_buckets_and_views(spark):
    purchases = [_voucher(1, "10.00", "2026-06-15"), _voucher(2, "20.00", "2026-06-14"),
                 _voucher(3, "30.00", "2025-06-14"), _voucher(4, "40.00", None, cuit=None),
                 _voucher(5, "-5.00"), _voucher(6, "50.00", "2026-03-17", comprob=77)]
    src = make_sources(spark, purchases=purchases)
    got = collect(payables.supplier_ledger(src), "invoice_id", "bucket")
    assert got == [(1, "A Vencer"), (2, "1-30 días"), (3, "Más de 1 año"), (4, "A Vencer"),
                   (6, "61-90 días")]
    aging = collect(payables.payables_aging(src), "position", "bucket", "vouchers")
    assert aging == [(1, "A Vencer", 2), (2, "1-30 días", 1), (4, "61-90 días", 1),
                     (7, "Más de 1 año", 1)]
    (k,) = payables.payables_kpis(src).collect()
    assert (k.balance, k.vouchers, k.suppliers, k.overdue_vouchers) == \
        (Decimal("150.00"), 5, 1, 3)
    types = collect(payables.payables_by_type(src), "voucher_name", "share_pct")
    assert types == [("77", 33), ("Factura A", 67)]
    detail = payables.payables_detail(src, limit=2, years=None)
    assert collect(detail, "position", "invoice_id", "status", "matches") == \
        [(1, 3, "vencida", 5), (2, 6, "reciente", 5)]
    # a year filter leaves out vouchers without a due date
    assert payables.payables_kpis(src, years=[2026]).collect()[0].vouchers == 3


def test_snapshot_sections_share_one_date(spark, scratch):
    src = make_sources(spark, purchases=[_voucher(1, "10.00", "2026-06-01"), _voucher(2, "20.00", "2026-04-01")])
    for as_of, overdue in (("2026-05-01", 1), ("2026-07-01", 2)):
        doc = payables.payables_snapshot(src, f"{scratch}/{as_of}", as_of).collect()[0]
        rows = spark.read.json(doc.facturas.path)
        assert doc.totales.overdue_vouchers == rows.where("days_overdue > 0").count() == overdue
        assert {(r.bucket, r.vouchers) for r in doc.porAntiguedad} == {tuple(r) for r in rows.groupBy("bucket").count().collect()}
        assert doc.facturas.rows == 2 and [r.balance for r in doc.porEmpresa] == [Decimal("30.00")]
