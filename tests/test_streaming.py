import os

import pytest
from conftest import collect, data_dir
from pyspark.sql import functions as F

from ledgerworks import jobs
from ledgerworks.streaming import cash_ledger


def _expected(lines):
    return lines.withColumn("empresa", F.expr("upper(trim(empresa))")).distinct()


def test_older_loads_and_repeats_after_a_restart(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "fund_entries.parquet"))
    landing, target = f"{scratch}/landing", f"{scratch}/t"
    micros = F.expr("unix_micros(CAST(_fecha_carga AS TIMESTAMP))")
    (cut,) = lines.select(micros.alias("u")).approxQuantile("u", [0.5], 0.0)
    # The newer loads arrive first, the older ones after a stop, with a repeated load.
    lines.where(micros > cut).repartition(3).write.parquet(f"{landing}/a")
    cash_ledger.start_incremental_load(spark, f"{landing}/*", target, max_files_per_trigger=1).awaitTermination()
    first = cash_ledger.read_lines(spark, target).count()
    lines.where(micros <= cut).repartition(2).write.parquet(f"{landing}/b")
    lines.limit(50).coalesce(1).write.parquet(f"{landing}/c")
    cash_ledger.start_incremental_load(spark, f"{landing}/*", target).awaitTermination()
    stored, expected = cash_ledger.read_lines(spark, target), _expected(lines)
    assert 0 < first < stored.count()
    assert collect(stored) == collect(expected.select(*stored.columns))
    assert collect(cash_ledger.read_daily(spark, target)) == collect(cash_ledger.daily_totals(expected))


@pytest.mark.parametrize("files", [1, 4])
def test_table_may_be_a_file_or_a_folder(spark, scratch, files):
    source = os.path.join(data_dir("sf0.001"), "fund_entries.parquet")
    lines, root = spark.read.parquet(source), data_dir("sf0.001")
    if files > 1:
        root = scratch
        lines.repartition(files).write.parquet(f"{root}/fund_entries.parquet")
    assert jobs.fund_entries_incremental_load(spark, root).count() == _expected(lines).count()
    assert collect(jobs.daily_cash_movement(spark, root)) == collect(cash_ledger.daily_totals(_expected(lines)))
