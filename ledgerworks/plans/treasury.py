"""Treasury jobs: own deferred cheques (issued, pending, outstanding) and received cheques.

Cash-ledger lines are de-duplicated once (a repeated load counts once). An own
cheque is a signed ledger: issuing is a negative line on a deferred-cheque
account, cashing or voiding a positive line on the same account and cheque
number. Cheques are netted with one grouped sum per company, cheque and
account, a partial (map-side) aggregation with small groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.text import bucketize
from ledgerworks.operators.core import global_rank
from ledgerworks.plans import payables
from ledgerworks.sources.tables import Sources


def fund_lines(src: Sources) -> DataFrame:
    """Cash-ledger lines with exact repeats removed."""
    return src.memo("fund_lines", lambda: src.table("fund_entries").distinct())


def issued_deferred_cheques(src: Sources) -> DataFrame:
    """Deferred cheques issued in payment orders (negative lines on a ``diferido`` account)."""
    return issued_cheque_lines(src).drop("voucher_type", "voucher_point", "voucher_number", "comment")


def issued_cheque_lines(src: Sources) -> DataFrame:
    """:func:`issued_deferred_cheques` with the ledger line's voucher and comment."""
    return (fund_lines(src)
            .where(f"upper(trim(cbte_nombr)) = '{C.PAYMENT_ORDER_VOUCHER}' AND cheque_num > 0 "
                   "AND importe < 0 AND lower(cuenta_nom) LIKE '%diferido%'")
            .selectExpr("empresa", "lbrfondos AS entry_id", "cbte_fecha AS entry_date",
                        "cheque_fec AS cheque_date", "cheque_pag AS due_date", "cheque_num",
                        "cheque_ord AS payee", "nombre AS supplier", "cuit",
                        "cuenta_cod AS account_code", "cuenta_nom AS account_name",
                        "importe AS amount", "conciliado AS reconciled", "cbte_nombr AS voucher_type",
                        "cbte_ptoem AS voucher_point", "cbte_numer AS voucher_number", "comentario AS comment"))


def cheques_pending_at(src: Sources, cutoff: str = "2026-05-31",
                       company: str | None = None) -> DataFrame:
    """Issued deferred cheques due after ``cutoff`` and not reconciled by then, ranked by due date."""
    df = issued_deferred_cheques(src).where(
        f"due_date > DATE'{cutoff}' AND (reconciled IS NULL OR reconciled > DATE'{cutoff}')")
    if company:
        df = df.where(F.col("empresa") == company.strip().upper())
    df = df.withColumn("days_remaining", F.expr(f"datediff(due_date, DATE'{cutoff}')"))
    order = [F.col(c).asc_nulls_last() for c in
             ("due_date", "supplier", "cheque_num", "entry_id", "empresa", "account_code",
              "amount", "payee", "entry_date", "reconciled")]
    ranked = global_rank(df, order, "rank")
    return ranked.select("empresa", "cheque_num", "entry_date", "due_date", "payee", "supplier",
                         "amount", "reconciled", "days_remaining", "rank")


def _deferred_payable(src: Sources) -> DataFrame:
    cond = " OR ".join(f"lower(cuenta_nom) LIKE '{p}'" for p in C.DEFERRED_PAYABLE_PATTERNS)
    return fund_lines(src).where(f"cheque_num > 0 AND ({cond})")


def own_cheque_portfolio(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """Own deferred cheques still owed: net per company, cheque and account, kept when negative.

    Dates take the earliest non-null value and text the greatest, each on its own.
    """
    agg = (_deferred_payable(src)
           .groupBy("empresa", "cheque_num", F.col("cuenta_cod").alias("account_code"))
           .agg(F.sum("importe").alias("net_amount"),
                F.max("cuenta_nom").alias("account_name"),
                F.min(F.when(F.col("importe") < 0, F.col("cbte_fecha"))).alias("first_entry_date"),
                F.min("cheque_fec").alias("cheque_date"), F.min("cheque_pag").alias("due_date"),
                F.max("cheque_ord").alias("payee"), F.max("nombre").alias("supplier"),
                F.max("cuit").alias("cuit"), F.max("conciliado").alias("reconciled"))
           .where(F.col("net_amount") < 0))
    out = agg.withColumns({
        "due_period": F.expr("date_format(due_date, 'yyyyMM')"),
        "days_to_maturity": F.expr(f"datediff(due_date, DATE'{as_of}')")})
    return out.select("empresa", "cheque_num", "account_code", "account_name", "first_entry_date",
                      "cheque_date", "due_date", "due_period", "payee", "supplier", "cuit",
                      F.col("net_amount").cast("decimal(18,2)").alias("net_amount"), "reconciled",
                      "days_to_maturity",
                      bucketize("days_to_maturity", C.MATURITY_BUCKETS).alias("bucket"))


def own_cheque_balance_at(src: Sources, cutoff: str = "2026-05-31",
                          account: int = C.DEFERRED_CHEQUE_ACCOUNT) -> DataFrame:
    """What was owed on one deferred-cheque account at ``cutoff``, per cheque.

    Lines posted by the cutoff for cheques due after it; a cheque issued before
    the cutoff and cancelled after it still counts.
    """
    return (fund_lines(src)
            .where(f"cuenta_cod = {int(account)} AND cbte_fecha <= DATE'{cutoff}' "
                   f"AND cheque_num > 0 AND cheque_pag > DATE'{cutoff}'")
            .groupBy("empresa", "cheque_num").agg(F.sum("importe").alias("net"))
            .where("net < 0")
            .selectExpr("empresa", "cheque_num", "CAST(net AS DECIMAL(18,2)) AS net_amount"))


def third_party_cheque_portfolio(received: DataFrame, as_of: str = C.AS_OF) -> DataFrame:
    """Received cheques in portfolio, with maturity and days held.

    ``received`` has ``empresa, codigo, emisor, banco, sucursal, numero, importe,
    fecha, vencim, _fecha_carga``. Only positive amounts are in portfolio. A
    blank issuer reads ``(SIN EMISOR)``; a null one stays null, others are trimmed.
    """
    df = received.withColumn("empresa", F.expr("upper(trim(empresa))")).where("importe > 0")
    out = df.selectExpr(
        "empresa", "codigo AS cheque_id",
        "CASE WHEN trim(emisor) = '' THEN '(SIN EMISOR)' ELSE trim(emisor) END AS issuer",
        "banco AS bank_code", "sucursal AS branch", "numero AS cheque_num", "importe AS amount",
        "fecha AS issue_date", "vencim AS due_date",
        "date_format(vencim, 'yyyyMM') AS due_period",
        f"datediff(vencim, DATE'{as_of}') AS days_to_maturity",
        f"datediff(DATE'{as_of}', fecha) AS days_held",
        "datediff(vencim, fecha) AS term_days", "_fecha_carga AS loaded_at")
    return (out.withColumn("bucket", bucketize("days_to_maturity", C.MATURITY_BUCKETS))
            .select(*out.columns[:-1], "bucket", "loaded_at"))


def cash_commitments_calendar(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """Per company and month due: invoices and own cheques to pay, received cheques to collect, running net.

    Overdue amounts stay in the month they were due; amounts without a due date
    form the company's last row. Invoice balances are taken as stored, without
    exchange rates.
    """
    parts = {"invoices_due": (payables.supplier_ledger(src, as_of), "balance"),
             "own_cheques_due": (own_cheque_portfolio(src, as_of), "-net_amount"),
             "cheques_to_collect": (third_party_cheque_portfolio(src.table("received_cheques"), as_of), "amount")}
    due = reduce(DataFrame.unionByName, (
        df.selectExpr("empresa", "date_format(due_date, 'yyyyMM') AS due_period",
                      *(f"CAST({amount if name == part else 0} AS DECIMAL(18,2)) AS {name}" for name in parts))
        for part, (df, amount) in parts.items()))
    months = (due.groupBy("empresa", "due_period")
              .agg(*(F.sum(name).cast("decimal(18,2)").alias(name) for name in parts))
              .withColumn("net", F.expr("CAST(cheques_to_collect - invoices_due - own_cheques_due AS DECIMAL(18,2))")))
    # One row per company and month: the window is bounded by the calendar.
    so_far = (Window.partitionBy("empresa").orderBy(F.col("due_period").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("running_net", F.sum("net").over(so_far).cast("decimal(18,2)"))
