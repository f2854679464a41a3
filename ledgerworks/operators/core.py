"""Top-1 per key, zero-filled pivots, non-zero unpivots, paired list explode and ranked top-k."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (``ROW_NUMBER() = 1``).

    Spark plans this with a group limit below the window, so each key keeps one
    row before the sort. The order must break ties for a deterministic result.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the first row under ``order``, as one aggregation.

    ``min_by`` over a struct sort key is a partial (map-side) aggregate, so a
    large key group never has to be sorted in one task.
    """
    sort_key = F.struct(*order)
    return df.groupBy(*keys).agg(
        *[F.min_by(F.col(v), sort_key).alias(v) for v in values])


def pivot_sum(df: DataFrame, keys: Sequence[str], by: str, value: str,
              categories: Sequence[str], names: Sequence[str] | None = None,
              other: str | None = None, zero: Column | None = None) -> DataFrame:
    """Sum ``value`` per key into one column per category, 0 when a category is absent.

    Written as conditional sums rather than ``pivot`` so the category list is fixed
    in the plan and no extra job is needed to discover it. Rows whose category is
    not listed (or null) go to ``other`` when it is given.
    """
    names = list(names or [c.lower() for c in categories])
    zero = zero if zero is not None else F.lit(0)
    aggs = [F.coalesce(F.sum(F.when(F.col(by) == F.lit(cat), F.col(value))), zero).alias(name)
            for cat, name in zip(categories, names)]
    if other:
        listed = F.col(by).isin(list(categories))
        aggs.append(F.coalesce(F.sum(F.when(listed.isNull() | ~listed, F.col(value))), zero)
                    .alias(other))
    return df.groupBy(*keys).agg(*aggs)


def unpivot_nonzero(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                    name: str = "category", value: str = "amount") -> DataFrame:
    """Measures become (category, amount) rows; zero and null amounts drop out."""
    long = df.unpivot(list(ids), list(measures), name, value)
    return long.where(F.col(value).isNotNull() & (F.col(value) != 0))


def zip_explode(df: DataFrame, codes: str, names: str, sep: str = " / ",
                code_col: str = "code", name_col: str = "name") -> DataFrame:
    """One row per position of two packed lists (``"1 / 2"`` and ``"A / B"``), trimmed.

    Items are paired by position; positions beyond the shorter list drop out
    (``arrays_zip`` alone would pad them with null). A null list gives no rows.
    """
    pattern = r"\s*" + re.escape(sep.strip()) + r"\s*"
    a = F.split(F.trim(F.col(codes)), pattern)
    b = F.split(F.trim(F.col(names)), pattern)
    pairs = F.slice(F.arrays_zip(a.alias("c"), b.alias("n")), 1, F.least(F.size(a), F.size(b)))
    return (df.withColumn("_pair", F.explode(pairs))
            .withColumn(code_col, F.trim(F.col("_pair.c")))
            .withColumn(name_col, F.trim(F.col("_pair.n")))
            .drop("_pair"))


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int | None,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    ``order`` must be a total order. With ``k`` the plan is a take-ordered
    (top-k per partition, then a final merge of k rows each); without it, a
    global sort.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """A 1-based position over the whole DataFrame under ``order``, computed in parallel.

    The rows are range-partitioned by ``order`` and tagged with an increasing id
    whose high bits are the partition index; the tagged rows are stored in a new
    folder below the session's checkpoint folder and read back, so the ids are
    fixed. Per-partition row counts (one row per partition) give each
    partition's offset. No step gathers the rows into one task.
    """
    from ledgerworks.session import new_work_dir

    spark = df.sparkSession
    path = new_work_dir(spark, "ranked")
    (df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
     .write.mode("errorifexists").parquet(path))
    ided = spark.read.parquet(path)
    part = F.shiftright(F.col("_id"), 33)
    counts = ided.groupBy(part.alias("_p")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (ided.withColumn("_p", part)
            .join(F.broadcast(offsets.select("_p", "_off")), "_p")
            .withColumn(rank_col, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_p", "_off", "_id"))
