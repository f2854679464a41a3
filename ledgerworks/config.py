"""Business rules and label values used by the jobs.

These values must match the source ERP's conventions exactly (labels are shown
to users and compared by downstream reports), so they are kept as plain text.
Every job takes them as defaults and lets callers override them.
"""

from __future__ import annotations

AS_OF = "2026-06-15"  # reference date of the sample data

# Pay-run classes: 1 and 2 half-month, 3 monthly, 4 special / 13th month, 5 final settlement.
RUN_CLASS_MONTHLY = 3
RUN_CLASS_FINAL = 5
RUN_CLASS_LABELS = {1: "1ra Quincena", 2: "2da Quincena", 3: "Mensual", 4: "Especial / SAC"}

# Pay-item classes (clase1): 1, 2 contributory earnings, 3 deductions, 4 non-contributory.
CONTRIBUTORY_CLASSES = (1, 2)
NON_CONTRIBUTORY_CLASSES = (4,)

# Pay-item categories, in the order the category matrix lists them.
PAY_CATEGORIES = ("HABER_REMUN", "SAC", "NO_REMUN", "APORTE", "RETENCION", "AJUSTE",
                  "ANTICIPO", "LIQUIDACION_FINAL")
FINAL_SETTLEMENT_CATEGORY = "LIQUIDACION_FINAL"
RECURRING_CATEGORIES = ("HABER_REMUN", "SAC", "NO_REMUN")
NON_CONTRIBUTORY_AGREEMENT = "Acuerdo No Remunerativo"

# Declaration columns that make up the employer social-security pool.
DECLARATION_PARTS = ("ss_contrib", "os_contrib", "renatre_co", "lrt_apagar", "scvo_apag")

UNASSIGNED = "Sin asignar"

# Month names read from pay-run comments. Full names first, in calendar order
# (both spellings of September), then three-letter abbreviations in calendar
# order, which must be followed by a space, one of - . , / a digit or the end.
MONTH_NAMES_FULL = (
    ("enero", 1), ("febrero", 2), ("marzo", 3), ("abril", 4), ("mayo", 5), ("junio", 6),
    ("julio", 7), ("agosto", 8), ("septiembre", 9), ("setiembre", 9), ("octubre", 10),
    ("noviembre", 11), ("diciembre", 12),
)
MONTH_NAMES_SHORT = (
    ("ene", 1), ("feb", 2), ("mar", 3), ("abr", 4), ("may", 5), ("jun", 6), ("jul", 7),
    ("ago", 8), ("sep", 9), ("set", 9), ("oct", 10), ("nov", 11), ("dic", 12),
)
MONTH_SHORT_FOLLOWERS = "[ .,/0-9-]"
MONTH_LABELS = ("Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic")

# Job-type keyword rules: the first group with a keyword found in the lower-cased
# position name wins. Keywords are LIKE patterns ('%' means any text).
JOB_TYPE_RULES = (
    ("COCINA", ("cocin", "cocinero", "bacher", "lavacop", "pastel", "panad")),
    ("SERVICIO", ("camarer", "sommel", "cajer", "maitre", "hostess", "mozo", "runner",
                  "encargado de sector", "encargado/a de sector", "jefe de servicio",
                  "at.%cliente", "atencion%cliente", "barra", "bartender", "coctel")),
)
JOB_TYPE_DEFAULT = "OTROS"
JOB_TYPES = ("COCINA", "SERVICIO", "OTROS")

# Termination amounts by normalised pay-item name; art248 is a prefix match.
TERMINATION_ITEMS = {
    "art245": "Indemnizacion Art 245 LCT",
    "art247": "Indemnizacion Art 247",
    "art248": "Indemnizacion Art 248",
    "notice": "Indemnizacion Sustitutiva Preaviso",
    "month": "Integracion Mes Despido",
    "vng": "Vacaciones No Gozadas",
    "sac_vng": "SAC sobre Vacaciones No Gozadas",
    "death": "Indemnizacion Fallecimiento",
}
TERMINATION_PREFIX_ITEMS = ("art248",)
TERMINATION_REASONS = ("FALLECIMIENTO", "FUERZA_MAYOR", "DESPIDO_SIN_CAUSA", "RENUNCIA_O_MUTUO")

HIRE_NEW = "ALTA_NUEVA"
HIRE_REHIRE = "REINGRESO"

# Voucher types of the purchase ledger.
VOUCHER_TYPES = {
    1: "Factura A", 2: "Nota Debito A", 3: "Nota Credito A", 6: "Factura B", 11: "Factura C",
    51: "Factura M", 81: "Tique Factura A", 1001: "Ajuste CtaCte(+)", 1002: "Ajuste CtaCte(-)",
}
UNCLASSIFIED_VOUCHER = "Sin clasificar"

# Ageing of open supplier vouchers by days overdue: (inclusive upper bound, label).
NOT_DUE_BUCKET = "A Vencer"
OVERDUE_BUCKETS = (
    (30, "1-30 días"), (60, "31-60 días"), (90, "61-90 días"), (180, "91-180 días"),
    (365, "181d-1 año"), (None, "Más de 1 año"),
)

# Maturity of cheques by days to due date: (inclusive upper bound, label).
MATURITY_BUCKETS = (
    (-1, "1. Vencido"), (0, "2. Vence hoy"), (7, "3. 1-7 dias"), (15, "4. 8-15 dias"),
    (30, "5. 16-30 dias"), (60, "6. 31-60 dias"), (90, "7. 61-90 dias"), (None, "8. +90 dias"),
)

# Own deferred-cheque accounts, matched on the account name ignoring case.
DEFERRED_PAYABLE_PATTERNS = ("%diferido%pagar%", "%pago diferido%")
PAYMENT_ORDER_VOUCHER = "OPAGO"
DEFERRED_CHEQUE_ACCOUNT = 211300

# Invoice status shown in the detail list.
STATUS_OVERDUE_DAYS = 90

# Payables dashboard defaults.
TOP_SUPPLIERS = 30
DETAIL_LIMIT = 500
DETAIL_YEARS = (2025, 2026)

# Placeholder shown as the last load of an empty table.
NO_LOAD = "(sin carga)"
