"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(df: DataFrame, group: str, identity: Sequence[str], name: str,
                     cells: int = 1024) -> DataFrame:
    """Adds ``name``: 0, 1, 2... within each value of ``group``, without a gap.

    A group is dealt over ``cells`` by a hash of the ``identity`` columns; rows
    are numbered inside each cell, and each cell starts where the counts of the
    cells before it end. So a group may hold any share of all rows without
    meeting in one task; raise ``cells`` with the rows of the largest group.
    ``df`` is read twice and must give the same rows both times. Rows equal in
    all identity columns take neighbouring numbers in either order.
    """
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*identity), F.lit(cells)).cast("int"))
    sizes = dealt.groupBy(group, "_cell").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_cell").alias("_at"),
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_cell").orderBy(*identity)
    return (dealt.withColumn("_place", F.row_number().over(inside))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")))
            .withColumn(name, (F.col("_start") + F.col("_place") - 1).cast("bigint"))
            .drop("_cell", "_place", "_group", "_at", "_start"))
