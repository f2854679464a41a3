"""Reading the input tables.

:class:`Sources` gives every job the same view of the inputs: declared columns
only, company ids trimmed and upper-cased (the ERP writes ``EMPR0002`` and
``Empr0002`` for the same company), and small dimension tables broadcast only
to joins by Spark's planner, which checks their size first.

Broadcasts are left to Spark: at planning time from file sizes
(``spark.sql.autoBroadcastJoinThreshold``) and at run time from the measured
size of each shuffle stage (adaptive execution), so nothing that grows with the
data is forced into executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.schemas import SCHEMAS


def company(c: str | Column = "empresa") -> Column:
    """Company id as compared everywhere: trimmed and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


class Sources:
    """The input tables of one data set, read lazily.

    ``root`` is a folder holding one Parquet file (or folder) per table, named
    after the table. ``frames`` lets callers supply DataFrames instead, for
    example tables read from a catalog or built in a test.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})
        self._memo: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no folder given and no frame supplied for {name!r}")
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The table as stored, read with its declared schema.

        Passing the schema skips footer inference; a column a stored copy lacks
        reads as null.
        """
        schema = SCHEMAS.get(name)
        if name in self._frames:
            df = self._frames[name]
            if schema is None:
                return df
            present = set(df.columns)
            return df.selectExpr(*[
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" if f.name in present
                else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in schema.fields])
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        """The table with company ids normalised."""
        return self.memo(f"table:{name}", lambda: self._normalised(name))

    def _normalised(self, name: str) -> DataFrame:
        df = self.raw(name)
        if "empresa" in df.columns:
            df = df.withColumns({"empresa": F.expr("upper(trim(empresa))")})
        return df

    def limited(self, runs: DataFrame | None = None, items: DataFrame | None = None) -> Sources:
        """The same inputs with the pay lines of the given ``pay_runs`` or ``pay_items`` rows alone.

        Both catalogs are small, so Spark sends them to the scan of the lines, and
        lines of other runs and items are never shuffled.
        """
        frames, lines = dict(self._frames), self.table("pay_lines")
        if runs is not None:
            frames["pay_runs"] = runs
            lines = lines.join(runs.select("empresa", F.col("codigo").alias("liquidac")), ["empresa", "liquidac"], "left_semi")
        if items is not None:
            frames["pay_items"] = items
            lines = lines.join(items.select(F.col("codigo").alias("concepto")), "concepto", "left_semi")
        return Sources(self.spark, self.root, {**frames, "pay_lines": lines})

    def pin(self, df: DataFrame) -> DataFrame:
        """Store ``df`` once and use the stored copy wherever this object hands it out later.

        For jobs that read one intermediate result several times: it is computed
        once, written as Parquet to a new folder below the session's checkpoint
        folder (shared storage, so a lost executor does not lose it) and read
        back; frames built afterwards start from it instead of recomputing its
        lineage. Writing through the DataFrame writer keeps the adaptive plan of
        the computation, unlike an RDD checkpoint. Stored results compress so well
        that their file size says little; they are merge-joined, never broadcast.
        """
        from ledgerworks.session import new_work_dir

        path = new_work_dir(self.spark, "pinned")
        df.write.mode("errorifexists").parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path).hint("merge")
        for key, value in list(self._memo.items()):
            if value is df:
                self._memo[key] = kept
        return kept

    def memo(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a derived DataFrame once per :class:`Sources`, so jobs share one plan."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]


def open_sources(spark: SparkSession, root: str) -> Sources:
    """Convenience constructor for a folder of Parquet tables."""
    return Sources(spark, root)
