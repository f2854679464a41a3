"""Payables jobs: open supplier vouchers, the ageing ledger and its dashboard views.

The vouchers are joined once to the payment links (an anti join on company and
voucher id, both sides shuffled on that key); everything after works on the
open vouchers, which are aggregated to per-company, per-bucket, per-type or
per-supplier rows before any ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.money import div_round
from ledgerworks.functions.text import bucketize, decode_labels, search_any
from ledgerworks.plans.reports import one_row_join
from ledgerworks.sources.tables import Sources

MONEY = "decimal(18,2)"
AGING_ORDER = (C.NOT_DUE_BUCKET,) + tuple(label for _, label in C.OVERDUE_BUCKETS)


def open_invoices(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """Vouchers with a non-zero balance that no cash voucher has paid.

    A payment link counts only when its trimmed ``fondo`` is set and is not the
    placeholder ``'0'``; any such link closes the whole voucher. A company with
    no links keeps all its vouchers.
    """
    def build() -> DataFrame:
        pur = src.table("purchases").where(F.col("ctacte") != 0)
        paid = (src.table("payment_links")
                .where("fondo IS NOT NULL AND trim(fondo) <> '0'")
                .selectExpr("empresa", "compra AS codigo"))
        open_ = pur.join(paid, ["empresa", "codigo"], "left_anti")
        voucher = decode_labels("comprob", C.VOUCHER_TYPES, "CAST(comprob AS STRING)")
        return open_.select(
            "empresa", F.col("codigo").alias("invoice_id"),
            F.col("proveedor").alias("supplier_code"), F.col("razonsocial").alias("supplier_name"),
            "cuit", F.col("comprob").alias("voucher_type"), voucher.alias("voucher_name"),
            F.expr("concat(right(concat('0000', CAST(ptoemisor AS STRING)), 4), '-', "
                   "right(concat('00000000', CAST(numero AS STRING)), 8))")
            .alias("document_number"),
            F.col("fecha").alias("date"), F.col("vence").alias("due_date"), "total",
            F.col("ctacte").alias("balance"), F.col("moneda").alias("currency"),
            F.expr(f"datediff(DATE'{as_of}', vence)").alias("days_overdue"),
            F.col("periodo").alias("period"), F.col("comentario").alias("comment"))
    return src.memo(f"open_invoices:{as_of}", build)


LEDGER_COLUMNS = ("empresa", "invoice_id", "supplier_name", "cuit", "voucher_type",
                  "document_number", "date", "due_date", "balance", "days_overdue", "bucket",
                  "comment")


def supplier_ledger(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """The payables ledger: open vouchers with a positive balance and their ageing bucket."""
    return ledger_rows(src, as_of).select(*LEDGER_COLUMNS)


def ledger_rows(src: Sources, as_of: str = C.AS_OF) -> DataFrame:
    """Ledger rows with every open-voucher column (the dashboard views read these)."""
    def build() -> DataFrame:
        inv = open_invoices(src, as_of).where(F.col("balance") > 0)
        bucket = F.expr("CASE WHEN days_overdue IS NULL OR days_overdue <= 0 "
                        f"THEN '{C.NOT_DUE_BUCKET}' END")
        return inv.withColumn(
            "bucket", F.coalesce(bucket, bucketize("days_overdue", C.OVERDUE_BUCKETS)))
    return src.memo(f"supplier_ledger:{as_of}", build)


def filtered_ledger(src: Sources, companies: Sequence[str] | None = None,
                    voucher_types: Sequence[int] | None = None,
                    years: Sequence[int] | None = None, as_of: str = C.AS_OF) -> DataFrame:
    """The ledger under optional company, voucher-type and due-year filters.

    An empty filter matches everything; a year filter leaves out vouchers with
    no due date.
    """
    df = ledger_rows(src, as_of)
    if companies:
        df = df.where(F.col("empresa").isin([c.strip().upper() for c in companies]))
    if voucher_types:
        df = df.where(F.col("voucher_type").isin(list(voucher_types)))
    if years:
        df = df.where(F.year("due_date").isin(list(years)))
    return df


def payables_kpis(src: Sources, **filters) -> DataFrame:
    """Balance, vouchers, suppliers, companies, overdue balance and count, mean days late."""
    df = filtered_ledger(src, **filters)
    over = F.col("days_overdue") > 0
    return df.agg(
        F.coalesce(F.sum("balance"), F.lit(0)).cast(MONEY).alias("balance"),
        F.count("*").alias("vouchers"),
        F.count_distinct(F.expr("nullif(regexp_replace(cuit, '[^0-9]', ''), '')"))
        .alias("suppliers"),
        F.count_distinct("empresa").alias("companies"),
        F.coalesce(F.sum(F.when(over, F.col("balance"))), F.lit(0)).cast(MONEY)
        .alias("overdue_balance"),
        F.count_if(over).alias("overdue_vouchers"),
        F.avg(F.when(over, F.col("days_overdue"))).cast("double").alias("mean_days_overdue"))


def _ranked(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Rank aggregated rows (one per company, bucket or type: a catalog-bounded count)."""
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def payables_by_tenant(src: Sources, **filters) -> DataFrame:
    """Voucher count and balance per company, largest balance first."""
    agg = filtered_ledger(src, **filters).groupBy("empresa").agg(
        F.count("*").alias("vouchers"), F.sum("balance").cast(MONEY).alias("balance"))
    return _ranked(agg, [F.col("balance").desc(), F.col("empresa").asc()])


def payables_aging(src: Sources, **filters) -> DataFrame:
    """Voucher count and balance per ageing bucket, least overdue first; empty buckets omitted."""
    agg = filtered_ledger(src, **filters).groupBy("bucket").agg(
        F.count("*").alias("vouchers"), F.sum("balance").cast(MONEY).alias("balance"))
    position = decode_labels("bucket", {b: i + 1 for i, b in enumerate(AGING_ORDER)})
    return agg.select("bucket", position.cast("int").alias("position"), "vouchers", "balance")


def top_suppliers(src: Sources, k: int = C.TOP_SUPPLIERS, **filters) -> DataFrame:
    """The ``k`` suppliers (by CUIT digits) with the largest open balance across companies."""
    df = (filtered_ledger(src, **filters)
          .withColumn("cuit_digits", F.expr("regexp_replace(cuit, '[^0-9]', '')"))
          .where("cuit_digits IS NOT NULL AND cuit_digits <> ''"))
    agg = df.groupBy(F.col("cuit_digits").alias("cuit")).agg(
        F.max(F.trim("supplier_name")).alias("name"),
        F.count_distinct("empresa").alias("companies"), F.count("*").alias("vouchers"),
        F.sum("balance").cast(MONEY).alias("balance"))
    order = [F.col("balance").desc(), F.col("cuit").asc()]
    top = agg.orderBy(*order).limit(k)
    return _ranked(top, order)


def payables_by_type(src: Sources, k: int | None = None, **filters) -> DataFrame:
    """Voucher count, balance and share of balance per voucher type."""
    agg = (filtered_ledger(src, **filters)
           .withColumn("voucher_name", F.coalesce("voucher_name", F.lit(C.UNCLASSIFIED_VOUCHER)))
           .groupBy("voucher_name").agg(F.count("*").alias("vouchers"),
                                        F.sum("balance").cast(MONEY).alias("balance")))
    if k is not None:
        agg = agg.orderBy(F.col("balance").desc(), F.col("voucher_name")).limit(k)
    total = F.sum("balance").over(Window.partitionBy())
    share = F.when(total != 0, div_round((F.col("balance") * 100).cast("decimal(38,2)") * 100,
                                         (total * 100).cast("decimal(38,0)"))).otherwise(F.lit(0))
    return agg.select("voucher_name", "vouchers", "balance", share.cast("int").alias("share_pct"))


def payables_detail(src: Sources, query: str = "", limit: int = C.DETAIL_LIMIT,
                    years: Sequence[int] | None = C.DETAIL_YEARS, **filters) -> DataFrame:
    """Matching open vouchers, most overdue first, the first ``limit`` with the full match count.

    ``limit`` is the page size of the list; ``matches`` counts every matching row.
    """
    df = filtered_ledger(src, years=years, **filters).where(
        search_any(["supplier_name", "cuit", "document_number", "comment"], query))
    order = [F.col("days_overdue").desc_nulls_last(), F.col("balance").desc(),
             F.col("invoice_id").asc()]
    page = df.orderBy(*order).limit(limit)
    page = page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    status = F.expr(f"CASE WHEN days_overdue > {C.STATUS_OVERDUE_DAYS} THEN 'vencida' "
                    "WHEN days_overdue > 0 THEN 'reciente' ELSE 'vigente' END")
    counted = one_row_join(page, df.agg(F.count("*").alias("matches")))
    return counted.select("position", "empresa", "invoice_id", "supplier_name", "cuit",
                          "document_number", "due_date", "balance", "days_overdue", "bucket",
                          status.alias("status"), "matches")


def payables_snapshot(src: Sources, out_dir: str, as_of: str = C.AS_OF) -> DataFrame:
    """The payables dashboard document.

    Aggregated sections are nested in one row (their size is bounded by the
    number of companies, buckets, types and ``k``). The voucher rows are written
    as JSON Lines under ``out_dir`` and referenced by path and count.
    """
    ledger = supplier_ledger(src, as_of)
    rows_path = f"{out_dir}/facturas"
    ledger.write.mode("errorifexists").json(rows_path, ignoreNullFields=False)

    def nest(df: DataFrame, name: str, order: str) -> DataFrame:
        cols = [order] + [c for c in df.columns if c != order]
        return df.agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))

    totals = payables_kpis(src, as_of=as_of).select(F.struct("*").alias("totales"))
    doc = one_row_join(
        totals, nest(payables_by_tenant(src, as_of=as_of), "porEmpresa", "rank"),
        nest(payables_aging(src, as_of=as_of), "porAntiguedad", "position"),
        nest(top_suppliers(src, as_of=as_of), "topProveedores", "rank"),
        nest(payables_by_type(src, as_of=as_of), "porTipo", "voucher_name"),
        ledger.agg(F.count("*").alias("_rows")))
    return doc.select(F.lit(as_of).alias("lastUpdated"), "totales", "porEmpresa", "porAntiguedad",
                      "topProveedores", "porTipo",
                      F.struct(F.lit(rows_path).alias("path"), F.col("_rows").alias("rows"))
                      .alias("facturas"))
