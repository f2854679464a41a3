"""Per-company table copies read as one tagged table; company discovery from a catalog."""

import os

import pytest

from ledgerworks.sources.tenants import tenant_discovery, tenant_scan


def test_tenant_scan_tags_companies_and_fills_missing_columns(spark, scratch):
    a = spark.createDataFrame([(1, "x", 10), (2, "y", 20)], "codigo bigint, nombre string, sac int")
    b = spark.createDataFrame([(3, "z")], "codigo bigint, nombre string")
    a.write.parquet(os.path.join(scratch, "EMPR0001", "pay_runs.parquet"))
    b.write.parquet(os.path.join(scratch, "empr0002", "pay_runs.parquet"))
    # another table in the same folders must not be read
    b.write.parquet(os.path.join(scratch, "EMPR0001", "pay_items.parquet"))
    got = sorted(tuple(r) for r in tenant_scan(spark, scratch, "pay_runs")
                 .select("empresa", "codigo", "nombre", "sac").collect())
    assert got == [("EMPR0001", 1, "x", 10), ("EMPR0001", 2, "y", 20), ("EMPR0002", 3, "z", None)]
    only = tenant_scan(spark, scratch, "pay_runs", tenants=["empr0002"]).select("empresa", "codigo")
    assert [tuple(r) for r in only.collect()] == [("EMPR0002", 3)]


def test_tenant_discovery(spark):
    cat = spark.createDataFrame(
        [("EMPR0001", "pay_runs"), ("empr0002 ", "PAY_RUNS"), ("EMPR0003", "pay_items"),
         ("EMPR0001", "pay_runs")], "empresa string, table_name string")
    assert sorted(r.empresa for r in tenant_discovery(cat, "pay_run%").collect()) == [
        "EMPR0001", "EMPR0002"]
    with pytest.raises(LookupError):
        tenant_discovery(cat, "fund%")
