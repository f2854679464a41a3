from decimal import Decimal

from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.functions.money import div_round, from_units, share_of_pool
from ledgerworks.functions.text import bucketize, document_number, job_type


def test_div_round_half_away_from_zero(spark):
    pairs = [("7", "2"), ("-7", "2"), ("5", "3"), ("-5", "3"), ("1", "3"), (str(10**20), "3")]
    df = spark.createDataFrame(pairs, "n string, d string").selectExpr(
        "CAST(n AS DECIMAL(38,0)) n", "CAST(d AS DECIMAL(38,0)) d")
    got = [r.q for r in df.select(div_round(F.col("n"), F.col("d")).alias("q")).collect()]
    assert [int(x) for x in got] == [4, -4, 2, -2, 0, 33333333333333333333]


def test_div_round_is_exact_around_the_64_bit_bound(spark):
    edge = 2 ** 61
    pairs = [(sign * (edge + step), d) for step in (-1, 0, 1) for sign in (1, -1) for d in (1, 2, 7, edge - 1, edge, edge + 1)]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string").selectExpr(
        "CAST(n AS DECIMAL(38,0)) n", "CAST(d AS DECIMAL(38,0)) d")
    got = df.select("n", "d", div_round(F.col("n"), F.col("d")).alias("q")).collect()
    assert len(got) == len(pairs)
    for n, d, q in ((int(r.n), int(r.d), int(r.q)) for r in got):
        assert q == (2 * abs(n) + d) // (2 * d) * (1 if n >= 0 else -1)


def test_from_units_keeps_every_fractional_digit(spark):
    df = spark.range(1).select(
        from_units(F.lit(4174083).cast("decimal(38,0)"), 8).alias("pct"),
        from_units(F.lit(-123456789012).cast("decimal(38,0)"), 6, 38).alias("share"),
        from_units(F.lit(-5).cast("decimal(38,0)"), 2).alias("money"))
    row = df.first()
    assert row.pct == Decimal("0.04174083")
    assert row.share == Decimal("-123456.789012")
    assert row.money == Decimal("-0.05")
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "decimal(18,8)", "decimal(38,6)", "decimal(18,2)"]


def test_share_of_pool_exact_and_zero_base(spark):
    # three equal weights share 100.00; then a zero base gives 0
    df = spark.createDataFrame([("1.00", "3.00", "100.00"), ("0.00", "0.00", "100.00"),
                                ("600.00", "1000.00", "250.00")], "w string, t string, p string")
    df = df.selectExpr("CAST(w AS DECIMAL(18,2)) w", "CAST(t AS DECIMAL(18,2)) t",
                       "CAST(p AS DECIMAL(18,2)) p")
    got = [r.s for r in df.select(share_of_pool("w", "t", "p").alias("s")).collect()]
    assert got == [Decimal("33.33"), Decimal("0.00"), Decimal("150.00")]


def test_document_number_keeps_rightmost_digits(spark):
    df = spark.createDataFrame([(3, 45), (12345, 1), (None, 7)], "a int, b bigint")
    got = [r.x for r in df.select(document_number("a", "b").alias("x")).collect()]
    assert got == ["0003-00000045", "2345-00000001", None]


def test_maturity_buckets_edges(spark):
    df = spark.createDataFrame([(-1,), (0,), (7,), (8,), (90,), (91,), (None,)], "n int")
    got = [r.b for r in df.select(bucketize("n", C.MATURITY_BUCKETS).alias("b")).collect()]
    assert [g[:1] for g in got] == ["1", "2", "3", "4", "7", "8", "8"]


def test_job_type_rules(spark):
    names = [("Cajero de cocina",), ("At. al cliente",), ("Comis",), ("Maître",), (None,),
             ("Atencion al cliente",), ("ENCARGADO/A DE SECTOR",)]
    df = spark.createDataFrame(names, "name string")
    got = [r.j for r in df.select(job_type("name").alias("j")).collect()]
    assert got == ["COCINA", "SERVICIO", "OTROS", "OTROS", "OTROS", "SERVICIO", "SERVICIO"]


def test_shuffle_conf_scales_with_input():
    from ledgerworks.session import shuffle_conf
    small = shuffle_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = shuffle_conf(100 << 40, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    mid = shuffle_conf(1 << 40, cores=800)
    assert mid["spark.sql.shuffle.partitions"] == "4096"


def test_zip_explode_pairs_by_position_and_drops_unmatched(spark):
    from ledgerworks.operators import zip_explode
    df = spark.createDataFrame(
        [(1, "10 / 20 / 30", "Cocina / Salon"), (2, "7", "Barra"), (3, None, "X")],
        "id int, codes string, names string")
    got = sorted(tuple(r) for r in zip_explode(df, "codes", "names").select("id", "code", "name")
                 .collect())
    assert got == [(1, "10", "Cocina"), (1, "20", "Salon"), (2, "7", "Barra")]
