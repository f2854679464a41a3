"""Load-health jobs: empty company tables, schema drift, load errors and column repairs.

The catalog is data: one row per company, table, column and type. It can come
from a database's information schema; :func:`catalog_from_tables` derives it
from the loaded tables themselves, counting a column as present in a company's
copy when that company has at least one value in it. Company lists per table are
collected with ``collect_set``: their size is bounded by the number of
companies, never by row counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.schemas import COMPANY_TABLES, FINANCE_TABLES, PAYROLL_TABLES
from ledgerworks.sources.tables import Sources

PAYROLL_COMPANY_TABLES = tuple(t for t in PAYROLL_TABLES if t != "pay_items")


def catalog_from_tables(src: Sources, tables: Sequence[str] = COMPANY_TABLES) -> DataFrame:
    """``(empresa, table_name, column_name, data_type)`` for every column a company fills."""
    parts = []
    for table in tables:
        df = src.table(table)
        cols = [c for c in df.columns if c != "empresa"]
        flags = df.groupBy("empresa").agg(
            *[F.max(F.col(c).isNotNull()).alias(c) for c in cols])
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        stack = ", ".join(f"'{c}', '{types[c]}', `{c}`" for c in cols)
        long = flags.selectExpr("empresa", f"stack({len(cols)}, {stack}) AS "
                                "(column_name, data_type, present)")
        parts.append(long.where("present").selectExpr(
            "empresa", f"'{table}' AS table_name", "column_name", "data_type"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filled_columns(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """``empresa, table_name, column_name, data_type, filled, rows`` of tables stored in one folder per company.

    ``folders`` maps table names to their folders. Row and value counts come from
    the Parquet footers, read in parallel by Spark, and no column is read. The
    result has one row for each company and column.
    """
    # The setting that answers counts from footers holds for this reader alone.
    reader = spark.newSession()
    reader.conf.set("spark.sql.sources.useV1SourceList", "")
    reader.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    found = []
    for table, folder in folders.items():
        stored = reader.read.parquet(folder)
        types = {c: t for c, t in stored.dtypes if c != "empresa"}
        for row in stored.groupBy("empresa").agg(F.count("*").alias("_rows"), *(F.count(c).alias(c) for c in types)).collect():
            found += [(row.empresa, table, c, t, row[c], row["_rows"]) for c, t in types.items()]
    return spark.createDataFrame(found, "empresa string, table_name string, column_name string, data_type string, filled bigint, rows bigint")


def catalog_from_footers(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """:func:`catalog_from_tables` for tables stored in one folder per company."""
    return filled_columns(spark, folders).where("filled > 0").drop("filled", "rows")


def empty_tables(src: Sources) -> DataFrame:
    """Company tables with no rows for a company that has other data.

    Payroll companies are those with pay runs; finance companies those with
    purchases or cash-ledger lines. The last load of an empty table always
    reads ``(sin carga)``.
    """
    def companies(tables: Sequence[str]) -> DataFrame:
        out = None
        for t in tables:
            d = src.table(t).select("empresa").distinct()
            out = d if out is None else out.unionByName(d)
        return out.distinct()

    def missing(tables: Sequence[str], owners: DataFrame) -> DataFrame:
        parts = []
        for t in tables:
            present = src.table(t).select("empresa").distinct()
            parts.append(owners.join(present, "empresa", "left_anti")
                         .selectExpr(f"'{t}' AS table_name", "empresa"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    payroll = missing(PAYROLL_COMPANY_TABLES, companies(["pay_runs"]))
    finance = missing(FINANCE_TABLES, companies(["purchases", "fund_entries"]))
    return payroll.unionByName(finance).withColumn("last_load", F.lit(C.NO_LOAD))


def schema_drift(catalog: DataFrame) -> DataFrame:
    """Columns that some owners of a table lack, worst first.

    Owners of a table are the companies with any column of it. Columns whose
    name starts with ``_`` are ignored.
    """
    cat = catalog.where(~F.col("column_name").startswith("_"))
    owners = cat.groupBy("table_name").agg(F.collect_set("empresa").alias("owners"))
    having = cat.groupBy("table_name", "column_name").agg(
        F.collect_set("empresa").alias("with_col"))
    out = (having.join(owners, "table_name")
           .withColumn("without", F.array_sort(F.array_except("owners", "with_col"))))
    return (out.where(F.size("without") > 0)
            .select("table_name", "column_name",
                    F.size("with_col").cast("bigint").alias("companies_with"),
                    F.size("without").cast("bigint").alias("companies_without"),
                    F.size("owners").cast("bigint").alias("companies_total"),
                    F.array_join("without", ", ").alias("missing_in"))
            .orderBy(F.col("companies_without").desc(), "table_name", "column_name"))


def stored_log(src: Sources) -> DataFrame:
    """The companies' load log in the columns of :func:`recent_errors`."""
    return src.table("load_log").selectExpr(
        "tabla_nombre AS table_name", "fecha_inicio AS started_at", "estado AS status", "mensaje_error AS error_message")


def load_incidents(src: Sources) -> DataFrame:
    """Every time a company table stopped loading: since when, until when, and the columns it lacked.

    An incident is an unbroken series of failed attempts at one table.
    ``missing_columns`` are the columns its messages name, and ``to_add`` those
    that the stored table still lacks by the last known list of its columns.
    Attempts without a start or with another status than OK and ERROR do not
    count; table and column names are compared ignoring case.
    """
    log = src.table("load_log").selectExpr(
        "codigo AS load_id", "upper(tabla_nombre) AS table_name", "fecha_inicio AS started_at", "upper(estado) AS status",
        "upper(regexp_extract(mensaje_error, \"(?is)invalid column name[^']*'([^']*)'\", 1)) AS missing",
        "transform(columnas, c -> upper(c)) AS columns").where("status IN ('OK', 'ERROR') AND started_at IS NOT NULL")
    times = Window.partitionBy("table_name").orderBy("started_at", "load_id")
    before, after = times.rowsBetween(Window.unboundedPreceding, -1), times.rowsBetween(1, Window.unboundedFollowing)
    good = F.when(F.col("status") == "OK", F.col("started_at"))
    placed = log.withColumns({"good_before": F.coalesce(F.count(good).over(before), F.lit(0)),
                              "last_good_at": F.last(good, ignorenulls=True).over(before),
                              "mended_at": F.first(good, ignorenulls=True).over(after)})
    latest = (log.where("columns IS NOT NULL").groupBy("table_name")
              .agg(F.max_by("columns", F.struct("started_at", "load_id")).alias("columns")))
    incidents = placed.where("status = 'ERROR'").groupBy("table_name", "good_before").agg(
        F.min(F.struct("started_at", "load_id")).alias("first"), F.count("*").alias("attempts"),
        F.first("last_good_at").alias("last_good_at"), F.first("mended_at").alias("mended_at"),
        F.array_sort(F.collect_set(F.when(F.col("missing") != "", F.col("missing")))).alias("missing"))

    def listed(names: str) -> str:
        return f"nullif(array_join({names}, ', '), '')"

    return incidents.join(latest, "table_name", "left").selectExpr(
        "first.load_id AS first_load_id", "table_name", "first.started_at", "attempts", "last_good_at", "mended_at",
        f"{listed('missing')} AS missing_columns",
        f"{listed('array_except(missing, coalesce(columns, array()))')} AS to_add")


def recent_errors(log: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """ERROR rows of the load log started in the ``hours`` before ``as_of``.

    ``log`` has ``table_name`` (``company.table``), ``started_at``, ``status`` and
    ``error_message``. ``missing_column`` is the quoted name after
    ``Invalid column name`` (null for other errors).
    """
    start = f"TIMESTAMP_NTZ'{as_of} 00:00:00' - INTERVAL {int(hours)} HOURS"
    return (log.where(f"upper(status) = 'ERROR' AND started_at >= {start}")
            .withColumn("missing_column", F.expr(
                "regexp_substr(error_message, \"(?<=Invalid column name ')[^']+\")")))


def load_error_summary(log: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Recent load errors per table and missing column: count, last time, message head."""
    return (recent_errors(log, as_of, hours)
            .groupBy("table_name", "missing_column")
            .agg(F.count("*").alias("errors"), F.max("started_at").alias("last_error"),
                 F.left(F.max("error_message"), F.lit(250)).alias("message"))
            .orderBy(F.col("last_error").desc(), "table_name", "missing_column"))


def missing_column_repairs(log: DataFrame, catalog: DataFrame, as_of: str,
                           hours: int = 24, default_type: str = "string") -> DataFrame:
    """For each column the loads reported missing, a type and an add-column statement.

    The type is the most frequent one for that column name among the payroll
    tables' copies (the lowest name on a tie), else ``default_type``.
    """
    errs = (recent_errors(log, as_of, hours).where("missing_column IS NOT NULL")
            .select(F.split("table_name", r"\.").getItem(1).alias("table"),
                    F.lower("missing_column").alias("column_name"))
            .distinct())
    freq = (catalog.where(F.col("table_name").isin(list(PAYROLL_TABLES)))
            .groupBy(F.lower("column_name").alias("column_name"), "data_type")
            .agg(F.count("*").alias("n")))
    best = freq.groupBy("column_name").agg(
        F.min_by("data_type", F.struct(-F.col("n"), F.col("data_type"))).alias("suggested"))
    out = errs.join(best, "column_name", "left")
    return out.select(
        F.col("table").alias("table_name"), "column_name",
        F.coalesce("suggested", F.lit(default_type)).alias("suggested_type"),
        F.when(F.col("suggested").isNull(), F.lit("default")).otherwise(F.lit("catalog"))
        .alias("origin"),
        F.format_string("ALTER TABLE %s ADD COLUMNS (%s %s)", F.col("table"),
                        F.col("column_name"),
                        F.upper(F.coalesce("suggested", F.lit(default_type))))
        .alias("statement"))
