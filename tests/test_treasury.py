import datetime as dt
from decimal import Decimal

from conftest import data_dir, collect, d, make_sources
from pyspark.sql import functions as F

from ledgerworks.operators.core import global_rank
from ledgerworks.plans import treasury


def _line(entry, cheque, amount, account=211300, name="Cheques Diferidos a Pagar",
          voucher="OPAGO", fecha="2026-05-01", due="2026-07-01", conc=None):
    return {"lbrfondos": entry, "empresa": "EMPR0001", "cbte_fecha": d(fecha),
            "cheque_pag": d(due) if due else None, "cheque_num": cheque, "cheque_ord": "p",
            "nombre": "s", "cuenta_cod": account, "cuenta_nom": name, "cbte_nombr": voucher,
            "cbte_ptoem": 1, "cbte_numer": entry, "importe": Decimal(amount),
            "conciliado": d(conc) if conc else None,
            "_fecha_carga": dt.datetime(2026, 5, 2, 3, 0)}


def test_portfolio_nets_cheques(spark):
    lines = [_line(1, 10, "-100.00"), _line(2, 10, "100.00", voucher="DEBITO"),
             _line(3, 11, "-100.00"), _line(4, 11, "40.00", voucher="DEBITO"),
             _line(4, 11, "40.00", voucher="DEBITO")]  # an exact repeat counts once
    src = make_sources(spark, fund_entries=lines)
    got = collect(treasury.own_cheque_portfolio(src), "cheque_num", "net_amount", "bucket")
    assert got == [(11, Decimal("-60.00"), "5. 16-30 dias")]


def test_balance_at_cutoff_counts_later_cancellation(spark):
    lines = [_line(1, 10, "-100.00", fecha="2026-05-01", due="2026-07-01"),
             _line(2, 10, "100.00", voucher="DEBITO", fecha="2026-06-10", due="2026-07-01")]
    src = make_sources(spark, fund_entries=lines)
    assert collect(treasury.own_cheque_balance_at(src, "2026-05-31"), "cheque_num",
                   "net_amount") == [(10, Decimal("-100.00"))]
    assert treasury.own_cheque_portfolio(src).count() == 0


def test_pending_at_cutoff(spark):
    lines = [_line(1, 10, "-1.00", name="Valores Pago Diferido", due="2026-06-05"),
             _line(2, 11, "-2.00", name="Valores Pago Diferido", due="2026-05-30"),
             _line(3, 12, "-3.00", name="Valores Pago Diferido", due="2026-06-05", conc="2026-05-20"),
             _line(4, 13, "-4.00", name="Valores Pago Diferido", due="2026-06-01", voucher="OPAGO ")]
    src = make_sources(spark, fund_entries=lines)
    got = collect(treasury.cheques_pending_at(src, "2026-05-31"), "rank", "cheque_num",
                  "days_remaining")
    assert got == [(1, 13, 1), (2, 10, 5)]


def test_global_rank_matches_a_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), "id")
    ranked = global_rank(df.repartition(7), [F.col("k"), F.col("id")], "r")
    got = [r.k for r in ranked.orderBy("r").collect()]
    assert got == sorted(got)
    assert [r.r for r in ranked.orderBy("r").collect()] == list(range(1, 5001))


def test_third_party_portfolio_keeps_positive_cheques_and_labels_issuers(spark):
    received = spark.createDataFrame(
        [(" empr0003", 1, "Banco Uno SA", "B1", "001", 11, Decimal("100.00"), d("2026-06-01"),
          d("2026-06-15"), dt.datetime(2026, 6, 2)),
         ("EMPR0003", 2, "   ", "B1", "001", 12, Decimal("50.00"), d("2026-06-10"),
          d("2026-06-20"), dt.datetime(2026, 6, 11)),
         ("EMPR0003", 3, None, "B2", "002", 13, Decimal("70.00"), d("2026-05-01"),
          d("2026-05-31"), dt.datetime(2026, 5, 2)),
         ("EMPR0003", 4, "X", "B2", "002", 14, Decimal("-70.00"), d("2026-05-01"),
          d("2026-09-30"), dt.datetime(2026, 5, 2))],
        "empresa string, codigo bigint, emisor string, banco string, sucursal string, "
        "numero bigint, importe decimal(18,2), fecha date, vencim date, _fecha_carga timestamp_ntz")
    got = collect(treasury.third_party_cheque_portfolio(received, "2026-06-15"),
                  "empresa", "cheque_id", "issuer", "due_period", "days_to_maturity",
                  "days_held", "term_days", "bucket")
    assert got == [("EMPR0003", 1, "Banco Uno SA", "202606", 0, 14, 14, "2. Vence hoy"),
                   ("EMPR0003", 2, "(SIN EMISOR)", "202606", 5, 5, 10, "3. 1-7 dias"),
                   ("EMPR0003", 3, None, "202605", -15, 45, 30, "1. Vencido")]


def test_pending_cheque_screen_takes_values_as_data(spark):
    from ledgerworks import jobs

    rows = jobs.pending_cheques_report_by_account(spark, data_dir("sf0.001")).collect()
    totals = {}
    for r in rows:
        totals[r.empresa, r.account_code] = totals.get((r.empresa, r.account_code), 0) + r.amount
    assert rows and all(r.account_total == totals[r.empresa, r.account_code] and r.days_remaining > 0 for r in rows)
    company = rows[0].empresa
    one = jobs.pending_cheques_report_by_account(spark, data_dir("sf0.001"), company=company.lower()).collect()
    assert len(one) == sum(r.empresa == company for r in rows)
    assert not jobs.pending_cheques_report_by_account(spark, data_dir("sf0.001"), company="' OR '1'='1").collect()
