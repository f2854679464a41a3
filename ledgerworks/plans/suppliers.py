"""One id for each supplier, whichever company, code, spelling or tax id its vouchers carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.operators.components import connected_components, stored
from ledgerworks.sources.tables import Sources


def supplier_master(src: Sources) -> DataFrame:
    """Every company's supplier codes with the supplier they belong to and its totals over all companies.

    Two vouchers belong to one supplier if they share company and code, or the
    digits of a CUIT, or, where both lack CUIT digits, the name without outer
    spaces and case; and so on from voucher to voucher. Vouchers are first merged
    into codes, and all codes with one CUIT or name are linked to the first of
    them, so there are never more links than distinct pairs of code and CUIT or
    name. ``supplier_id`` is the supplier's smallest voucher id.
    """
    code = ["empresa", "proveedor"]
    digits = F.regexp_replace("cuit", "[^0-9]", "")
    vouchers = src.table("purchases").select(*code, "codigo", "ctacte", F.trim("razonsocial").alias("name"), F.nullif(digits, F.lit("")).alias("digits"))
    codes = stored(vouchers.groupBy(*code).agg(
        F.min("codigo").alias("node"), F.max("name").alias("name"), F.count("*").alias("vouchers"), F.sum("ctacte").alias("balance")), "supplier-codes")
    sign = F.when(F.col("digits").isNotNull(), F.struct(F.lit("cuit").alias("kind"), F.col("digits").alias("value"))).when(
        F.col("name") != "", F.struct(F.lit("name").alias("kind"), F.lower("name").alias("value")))
    signs = stored(vouchers.select(*code, sign.alias("sign")).where("sign IS NOT NULL").distinct()
                   .join(codes.select(*code, "node"), code).select("sign", "node"), "supplier-signs")
    links = signs.join(signs.groupBy("sign").agg(F.min("node").alias("first")), "sign").where("node <> first")
    groups = connected_components(links, "node", "first")
    owned = codes.join(groups, "node", "left").withColumn("supplier_id", F.coalesce("component", "node"))
    cuits = (signs.where("sign.kind = 'cuit'").join(owned.select("node", "supplier_id"), "node")
             .select("supplier_id", "sign.value").distinct().groupBy("supplier_id").agg(F.count("*").alias("cuits")))
    totals = owned.groupBy("supplier_id").agg(
        F.max("name").alias("name"), F.count_distinct("empresa").alias("companies"), F.sum("vouchers").alias("vouchers"),
        F.sum("balance").cast("decimal(18,2)").alias("balance"))
    return (owned.select(*code, "supplier_id").join(totals, "supplier_id").join(cuits, "supplier_id", "left")
            .select("empresa", F.col("proveedor").alias("supplier_code"), "supplier_id", "name",
                    F.coalesce("cuits", F.lit(0)).alias("cuits"), "companies", "vouchers", "balance"))
