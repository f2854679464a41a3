"""Tables kept as one copy per company, read as one company-tagged table.

Source systems often keep a table once per company (a schema or folder per
company). :func:`tenant_scan` reads every copy in one distributed scan: the
company comes from each file's folder, and columns that some copies lack read
as null. :func:`tenant_discovery` lists the companies owning a table from a
catalog DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def tenant_scan(spark: SparkSession, root: str, table: str,
                tenants: Sequence[str] | None = None,
                schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<company>/<table>.parquet`` for every (or each given) company.

    The copies are read together with schema merging (a declared ``schema``
    skips the merge), so a column missing in one company's copy is null there.
    ``empresa`` is the company folder's name, trimmed and upper-cased.
    """
    root = root.rstrip("/")
    if tenants:
        paths = [f"{root}/{t}/{table}.parquet" for t in tenants]
    else:
        paths = [f"{root}/*/{table}.parquet"]
    reader = spark.read
    reader = reader.schema(schema) if schema is not None else reader.option("mergeSchema", "true")
    df = reader.parquet(*paths)
    folder = rf"/([^/]+)/{re.escape(table)}\.parquet(/|$)"
    company = F.upper(F.trim(F.regexp_extract(F.col("_metadata.file_path"), folder, 1)))
    return df.withColumn("empresa", company)


def tenant_discovery(catalog: DataFrame, table_pattern: str) -> DataFrame:
    """Companies owning a table whose name matches ``table_pattern`` (SQL ``LIKE``, any case).

    ``catalog`` has ``empresa`` and ``table_name`` (one row per company table, as
    from an information schema or :func:`ledgerworks.plans.health.catalog_from_tables`).
    Raises ``LookupError`` when no company owns such a table.
    """
    owners = (catalog.where(F.col("table_name").ilike(table_pattern))
              .select(F.upper(F.trim("empresa")).alias("empresa")).distinct())
    if owners.isEmpty():
        raise LookupError(f"no company has a table like {table_pattern!r}")
    return owners
