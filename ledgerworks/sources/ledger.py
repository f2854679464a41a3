"""Loading the cash-ledger DBF files (entry headers and lines) into stored tables.

Both files are read with the ``dbf`` source and brought to their declared
layouts: the header keeps its 13 fields and the detail its 29 fields except
``LIQTARJETA``, whose type the ERP does not document. Unreadable numbers and
dates are already null from the reader. Every row gets the load time and a
load id, constant for one load, and each table is written as a new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.sources.dbf import dbf_scan
from ledgerworks.sources.store import VersionedTable

# Declared layouts: (field, type, length, decimals), in record order.
HEADER_LAYOUT = (
    ("CODIGO", "I", 4, 0), ("FECHA", "D", 8, 0), ("COMPROB", "I", 4, 0),
    ("PTOEMISOR", "N", 5, 0), ("NUMERO", "N", 8, 0), ("ENTIDAD", "I", 4, 0),
    ("ENTEESTABL", "I", 4, 0), ("COBRADOR", "I", 4, 0), ("COMENTARIO", "C", 80, 0),
    ("TOTAL", "N", 15, 2), ("CERRADO", "L", 1, 0), ("FIRMA", "C", 16, 0), ("ARCHIVO", "I", 4, 0),
)
DETAIL_LAYOUT = (
    ("LBRFONDOS", "I", 4, 0), ("CLASEFONDO", "I", 4, 0), ("CUENTA", "I", 4, 0),
    ("CENTRO", "I", 4, 0), ("CHQTERCERO", "I", 4, 0), ("CHQFECHA", "D", 8, 0),
    ("CHQVENCE", "D", 8, 0), ("CHQNUMERO", "N", 8, 0), ("CHQORDEN", "C", 50, 0),
    ("RETFECHA", "D", 8, 0), ("RETEMISOR", "N", 5, 0), ("RETNUMERO", "N", 8, 0),
    ("RETIMPUES", "N", 1, 0), ("RETREGIM", "I", 4, 0), ("RETBASE", "N", 15, 2),
    ("RETTASA", "N", 6, 2), ("TARJETA", "I", 4, 0), ("TARJLOTE", "N", 4, 0),
    ("TARJCUPON", "N", 8, 0), ("TARJCUOTAS", "N", 2, 0), ("COMENTARIO", "C", 50, 0),
    ("CONCILIADO", "D", 8, 0), ("REFERENCIA", "I", 4, 0), ("LIBROBANCO", "I", 4, 0),
    ("LIQTARJETA", "I", 4, 0), ("IMPORTE", "N", 15, 2), ("MONEDA", "I", 4, 0),
    ("TIPOCAMBIO", "N", 15, 6), ("IMPORTEME", "N", 15, 2),
)
SKIPPED_DETAIL_FIELDS = ("LIQTARJETA",)


def _loaded(spark: SparkSession, paths: str, layout, skip=(), load_id: str = "",
            loaded_at: str = "") -> DataFrame:
    names = [name for name, *_ in layout if name not in skip]
    df = dbf_scan(spark, paths, names)
    return df.select(*[F.col(n).alias(n.lower()) for n in names],
                     F.lit(loaded_at).cast("timestamp_ntz").alias("_fecha_carga"),
                     F.lit(load_id).alias("_id_carga"))


def ledger_ingest(spark: SparkSession, header_paths: str, detail_paths: str, target: str,
                  load_id: str | None = None, loaded_at: str | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Load header and detail files into ``target/header`` and ``target/detail``.

    Returns the stored header and detail tables after the load.
    """
    load_id = load_id or str(uuid.uuid4())
    if loaded_at is None:
        loaded_at = spark.sql("SELECT CAST(localtimestamp() AS STRING) AS t").first().t
    header = _loaded(spark, header_paths, HEADER_LAYOUT, (), load_id, loaded_at)
    detail = _loaded(spark, detail_paths, DETAIL_LAYOUT, SKIPPED_DETAIL_FIELDS, load_id,
                     loaded_at)
    head_store = VersionedTable(spark, f"{target}/header")
    det_store = VersionedTable(spark, f"{target}/detail")
    head_store.write(header)
    det_store.write(detail)
    return head_store.read(), det_store.read()
