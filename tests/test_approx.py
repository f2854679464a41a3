"""The approximate headcount against exact distinct counts."""

from conftest import data_dir, make_sources
from pyspark.sql import functions as F

from ledgerworks.plans import workforce
from ledgerworks.sources.tables import Sources


def _check(approx, exact):
    got = {(r.empresa, r.period): r.people for r in approx.collect()}
    want = {(r.empresa, r.period): r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    for key, n in want.items():
        if n <= 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_approx_headcount_within_five_percent_on_sample_data(spark):
    src = Sources(spark, data_dir("sf0.01"))
    runs = src.table("pay_runs").selectExpr("empresa", "codigo AS liquidac", "periodo AS period")
    exact = (src.table("pay_lines").join(runs, ["empresa", "liquidac"])
             .groupBy("empresa", "period").agg(F.count_distinct("empleado").alias("n")))
    _check(workforce.approx_headcount_by_period(src), exact)


def test_approx_headcount_large_group(spark):
    # one company-month with 60,000 distinct employees, each on three lines
    runs = [{"codigo": 1, "empresa": "EMPR0001", "periodo": "202605", "clase": 3},
            {"codigo": 2, "empresa": "EMPR0002", "periodo": "202605", "clase": 3}]
    src = make_sources(spark, pay_runs=runs)
    lines = (spark.range(180_000)
             .selectExpr("CAST(1 AS BIGINT) AS liquidac", "id % 60000 AS empleado",
                         "'EMPR0001' AS empresa", "CAST(1 AS INT) AS concepto",
                         "CAST(1 AS DECIMAL(18,2)) AS valortotal")
             .unionByName(spark.range(37).selectExpr(
                 "CAST(2 AS BIGINT) AS liquidac", "id AS empleado", "'empr0002' AS empresa",
                 "CAST(1 AS INT) AS concepto", "CAST(1 AS DECIMAL(18,2)) AS valortotal")))
    src = Sources(spark, frames={**{n: src.raw(n) for n in ("pay_runs",)}, "pay_lines": lines})
    exact = spark.createDataFrame([("EMPR0001", "202605", 60000), ("EMPR0002", "202605", 37)],
                                  "empresa string, period string, n bigint")
    _check(workforce.approx_headcount_by_period(src), exact)
