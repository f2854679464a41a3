"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back.

    Cuts the lineage and lets several readers share one computation; the files
    outlive any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with a link to another node.

    ``component`` is the smallest node that can be reached. Links with a null
    end and links of a node to itself count for nothing; a node without other
    links is absent from the result.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do (large star and
    small star). The number of links never grows, a few rounds suffice also for
    long chains, and each round is stored, so a lost executor costs no more
    than the current one. Minima are pre-aggregated, and hubs are joined with
    the adaptive skew handling; no node's neighbours are gathered in one task.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.greatest(a, b) != F.least(a, b)))
                   .distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    lowest = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return lowest.unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = (edges.join(lowest, "u").where("v > low")
             .select(F.col("v").alias("u"), F.col("low").alias("v")))
    return moved.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()
