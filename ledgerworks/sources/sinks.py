"""Writers: quoted CSV and JSON Lines exports.

Exports never replace an existing folder: the caller names a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str) -> str:
    """CSV with a header and every field quoted (quotes inside fields doubled)."""
    (df.write.mode("errorifexists")
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .csv(path))
    return path


def export_json(df: DataFrame, path: str) -> str:
    """JSON Lines with null fields kept."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path
