"""Stored tables that are replaced all or nothing.

Plain Parquet folders have no transactions: an overwrite first deletes, and a
failed job can leave half a table. A :class:`VersionedTable` instead writes
every new state of the table as a complete version in its own sub-folder
(``v00000001``, ``v00000002``...). Spark's job commit writes the ``_SUCCESS``
marker only after all files are in place, so a version without it never
becomes visible; readers take the newest committed version. Nothing is deleted:
a failed write leaves the previous version current, and old versions are left
to the operator's retention policy.

One writer at a time is assumed per table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_PREFIX = "v"
_DIGITS = 8


class VersionedTable:
    """A table under ``root`` kept as numbered complete versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- listing ---------------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path, path.getFileSystem(conf)

    def _listed(self) -> list[tuple[int, bool]]:
        jvm, path, fs = self._fs()
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((int(name[1:]), bool(done)))
        return sorted(out)

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return [v for v, done in self._listed() if done]

    def path_of(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:0{_DIGITS}d}"

    def current_path(self) -> str | None:
        committed = self.versions()
        return self.path_of(committed[-1]) if committed else None

    # -- reading and writing ----------------------------------------------------
    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """The current version, or an empty table of ``schema`` (None without one)."""
        path = self.current_path()
        if path is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(path)
        stored = self.spark.read.parquet(path)
        present = {c.lower() for c in stored.columns}
        return stored.withColumns({r.name: F.lit(None).cast(r.type) for r in self.added_columns().orderBy("place").collect()
                                   if r.name.lower() not in present})

    def added_columns(self) -> DataFrame:
        """``place, name, type`` of the columns added since the table was first written."""
        return BatchTable(self.spark, f"{self.root}/columns").read(StructType.fromDDL("place int, name string, type string"))

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the next version; it becomes current when the job commits."""
        listed = self._listed()
        version = (listed[-1][0] + 1) if listed else 1
        path = self.path_of(version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


class BatchTable:
    """A table under ``root`` that grows by numbered batches, each stored exactly once.

    A batch is written to a folder of its own and counts once Spark's job commit
    has marked it complete. A batch that is offered again after a restart is
    skipped if it is complete; an incomplete attempt is never read. Nothing is
    replaced or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self, batch: str = "*") -> list[str]:
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch={batch}/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or [])

    def holds(self, batch: int) -> bool:
        return bool(self._complete(f"{batch:010d}-*"))

    def last(self) -> int:
        """The number of the latest complete batch, 0 if there is none."""
        return max((int(re.search(r"batch=(\d+)-[^/]*$", p)[1]) for p in self._complete()), default=0)

    def append(self, batch: int, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        path = f"{self.root}/batch={batch:010d}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(path)

    def read(self, schema: StructType, batch: int | None = None) -> DataFrame:
        """The complete batches, or one of them; ``schema`` includes the partition columns."""
        paths = self._complete("*" if batch is None else f"{batch:010d}-*")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(StructType([*schema.fields, StructField("batch", StringType())]))
                .option("basePath", self.root).parquet(*paths).drop("batch"))


class WindowTable:
    """A table under ``root`` whose latest periods are replaced together.

    Each refresh writes only its own window, every period from ``start`` on, to a
    folder of its own that carries the start in its name. Readers take a period
    from the newest complete refresh whose window reaches it, so older periods
    stay where they were written, and a period that a refresh left empty is gone.
    A failed refresh is never read. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _found(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().toString() for s in fs.globStatus(path) or [])

    def refreshes(self) -> list[str]:
        """Names of the complete refreshes (number and window start), oldest first."""
        return [path.split("/")[-2].removeprefix("refresh=") for path in self._found("refresh=*/_SUCCESS")]

    def read(self, schema: StructType) -> DataFrame:
        """The current rows; ``schema`` includes the column ``period``."""
        paths, end = [], None
        for refresh in reversed(self.refreshes()):
            start = refresh.split("-")[1]
            if end is None or start < end:
                paths += [p for p in self._found(f"refresh={refresh}/period=*")
                          if end is None or p.rsplit("=", 1)[1] < end]
                end = start
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, StructField("refresh", StringType())])
        return (self.spark.read.schema(stored).option("basePath", self.root).parquet(*paths)
                .select(*schema.fieldNames()))

    def replace_from(self, start: str, df: DataFrame) -> None:
        """Replace every period from ``start`` on with ``df``, which holds no earlier one."""
        number = max((int(re.search(r"refresh=(\d+)-[^/]*$", p)[1]) for p in self._found("refresh=*")), default=0) + 1
        df.write.partitionBy("period").parquet(f"{self.root}/refresh={number:08d}-{start}")


def add_column(spark: SparkSession, root: str, name: str, type_name: str) -> DataFrame:
    """Add a nullable column to a stored table; every existing row reads null in it.

    The column is noted beside the data, and no data file is written. Versions
    written later hold it like any other column.
    """
    table = VersionedTable(spark, root)
    current = table.read()
    if current is None:
        raise FileNotFoundError(f"no committed version under {root}")
    if name.lower() in (c.lower() for c in current.columns):
        return current
    journal = BatchTable(spark, f"{table.root}/columns")
    place = journal.last() + 1
    journal.append(place, spark.createDataFrame([(place, name, type_name)], "place int, name string, type string").coalesce(1))
    return table.read()
