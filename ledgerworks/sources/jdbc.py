"""Reading tables or query results from the source relational database.

A thin use of Spark's JDBC source: give ``partition_column`` with bounds to read
in parallel ranges (one connection per partition), otherwise one connection
reads everything. ``fetchsize`` batches rows per round trip.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str,
              properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetchsize: int = 10_000) -> DataFrame:
    """A table name, or a ``SELECT`` (sent as a subquery), as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetchsize)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        reader = reader.option("dbtable", f"({text}) AS q")
    else:
        reader = reader.option("dbtable", text)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def jdbc_write(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               truncate: bool = False, batchsize: int = 5_000) -> None:
    """Append to (or truncate and load) a table, mapping columns by name, in batches."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batchsize))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if truncate:
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()
