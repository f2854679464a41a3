"""Declared schemas of the input tables.

Column names are the ERP's, lower-cased. Money is ``decimal(18,2)``, periods are
``yyyyMM`` strings. ``KEYS`` lists the columns a row cannot lack; the loaders
quarantine rows that miss one.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

_MONEY = "decimal(18,2)"

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
    "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType(), "array<string>": ArrayType(StringType()),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def schema_of(ddl: str) -> StructType:
    """``"a int, b decimal(18,2)"`` to a StructType (nullable fields), without a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.split()
        fields.append(StructField(name, _type(type_name), True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "employees": schema_of(
        "codigo bigint, empresa string, nombre string, cuil string, fchnacim date, "
        "fchantig date, fchjubilac date, sexo int, estcivil int, sindicato int, obrasocial int, "
        f"condicion int, modalidad int, basico {_MONEY}"),
    "contracts": schema_of(
        "empleado bigint, empresa string, contrato int, ingreso date, egreso date, "
        "causabaja string, proporcion decimal(9,4), proporcsac decimal(9,4)"),
    "center_history": schema_of(
        "empleado bigint, empresa string, ctrocosto int, fecha date"),
    "position_history": schema_of(
        "empleado bigint, empresa string, establecim int, puesto int, puestonom string, fecha date"),
    "cost_centers": schema_of("empresa string, codigo int, nombre string"),
    "pay_runs": schema_of(
        "codigo bigint, empresa string, periodo string, clase int, cierre date, fechapago date, "
        "comentario string, cerrada boolean, sac boolean"),
    "pay_items": schema_of(
        "codigo int, nombre string, clase1 int, clase2 int, clase3 int, codigoafip string, "
        "remunera1 boolean, categoria string, nombrenormalizado string"),
    "pay_lines": schema_of(
        "liquidac bigint, empleado bigint, empresa string, concepto int, cantidad decimal(18,4), "
        f"vunitario {_MONEY}, valortotal {_MONEY}"),
    "declarations": schema_of(
        f"empresa string, periodo string, ss_contrib {_MONEY}, os_contrib {_MONEY}, "
        f"renatre_co {_MONEY}, lrt_apagar {_MONEY}, scvo_apag {_MONEY}"),
    "union_costs": schema_of(
        f"empresa string, periodo string, sindicato int, empleados int, total {_MONEY}"),
    "purchases": schema_of(
        "codigo bigint, empresa string, proveedor int, razonsocial string, cuit string, "
        "comprob int, ptoemisor int, numero bigint, fecha date, vence date, "
        f"total {_MONEY}, ctacte {_MONEY}, moneda int, tipocambio decimal(18,6), "
        "periodo string, comentario string"),
    "payment_links": schema_of("compra bigint, empresa string, fondo string"),
    "fund_entries": schema_of(
        "lbrfondos bigint, empresa string, cbte_fecha date, cheque_fec date, cheque_pag date, "
        "cheque_num bigint, cheque_ord string, nombre string, cuit string, cuenta_cod int, "
        "cuenta_nom string, cbte_nombr string, cbte_ptoem int, cbte_numer bigint, "
        f"importe {_MONEY}, conciliado date, comentario string, _fecha_carga timestamp_ntz"),
    "payslips": schema_of(
        f"liquidac bigint, empleado bigint, empresa string, periodo string, sueldobrto {_MONEY}, "
        f"descuentos {_MONEY}, retengcias {_MONEY}, sueldoneto {_MONEY}, montocontr {_MONEY}"),
    "load_log": schema_of(
        "codigo bigint, tabla_nombre string, fecha_inicio timestamp_ntz, fecha_fin timestamp_ntz, "
        "estado string, mensaje_error string, filas bigint, columnas array<string>"),
}

# Columns a row must have for it to be loaded at all.
KEYS: dict[str, tuple[str, ...]] = {
    "employees": ("codigo", "empresa"),
    "contracts": ("empleado", "empresa", "contrato"),
    "center_history": ("empleado", "empresa", "ctrocosto"),
    "position_history": ("empleado", "empresa"),
    "cost_centers": ("empresa", "codigo"),
    "pay_runs": ("codigo", "empresa", "periodo"),
    "pay_items": ("codigo",),
    "pay_lines": ("liquidac", "empleado", "empresa", "concepto"),
    "declarations": ("empresa", "periodo"),
    "purchases": ("codigo", "empresa"),
    "payment_links": ("compra", "empresa"),
    "fund_entries": ("lbrfondos", "empresa"),
}

PAYROLL_TABLES = ("employees", "contracts", "center_history", "position_history",
                  "cost_centers", "pay_runs", "pay_items", "pay_lines", "declarations")
FINANCE_TABLES = ("purchases", "payment_links", "fund_entries")

# Tables that carry a company column (``pay_items`` is shared by all companies).
COMPANY_TABLES = tuple(t for t in PAYROLL_TABLES + FINANCE_TABLES if t != "pay_items")
