"""Backward as-of join over effective-dated history that keeps ties.

An assignment history has a start date and no end date, and several values may
start on the same day (an employee in two cost centres). ``row_number`` would
keep only one of them, so instead:

1. the history is grouped by key and start date, collecting every value that
   starts that day;
2. ``lead(start)`` over the key closes each group's interval;
3. the probe joins on the key with ``start <= at < end`` (end may be open).

Each probe row matches at most one interval. The join is an equi-join on the
key plus a range filter, so Spark runs it as a sort-merge or hash join, never a
nested loop; per-key partitions are small (one employee's history).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_intervals(history: DataFrame, keys: Sequence[str], start: str,
                   values: Sequence[str], out: str = "values") -> DataFrame:
    """Intervals ``[valid_from, valid_to)`` with the array of distinct value structs.

    Rows with a null start are ignored; exact repeats do not matter.
    """
    grouped = (history.where(F.col(start).isNotNull())
               .groupBy(*keys, start)
               .agg(F.array_sort(F.collect_set(F.struct(*values))).alias(out)))
    w = Window.partitionBy(*keys).orderBy(start)
    return (grouped.withColumn("valid_to", F.lead(start).over(w))
            .withColumnRenamed(start, "valid_from"))


def asof_join(probe: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str,
              how: str = "left") -> DataFrame:
    """Attach the interval in force at ``probe[at]`` (inclusive start, open end)."""
    p = probe.alias("p")
    i = intervals.alias("i")
    cond = [F.col(f"p.{k}") == F.col(f"i.{k}") for k in keys]
    cond.append(F.col("i.valid_from") <= F.col(f"p.{at}"))
    cond.append(F.col("i.valid_to").isNull() | (F.col(f"p.{at}") < F.col("i.valid_to")))
    joined = p.join(i, cond, how)
    extra = [F.col(f"i.{c}") for c in intervals.columns
             if c not in keys and c not in ("valid_from", "valid_to")]
    return joined.select("p.*", F.col("i.valid_from").alias("valid_from"), *extra)
