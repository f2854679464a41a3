"""Month arithmetic on ``yyyyMM`` period strings, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerworks.config import MONTH_LABELS


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(p: str | Column) -> Column:
    """First day of the period."""
    return F.to_date(_c(p), "yyyyMM")


def period_end(p: str | Column) -> Column:
    """Last day of the period."""
    return F.last_day(period_start(p))


def to_period(d: str | Column) -> Column:
    """The ``yyyyMM`` period of a date."""
    return F.date_format(_c(d), "yyyyMM")


def shift_period(p: str | Column, months: int | Column) -> Column:
    """The period ``months`` months later (earlier when negative)."""
    n = months if isinstance(months, Column) else F.lit(months)
    return to_period(F.add_months(period_start(p), n))


def period_index(p: str | Column) -> Column:
    """Months since year 0, so that differences of periods are month counts."""
    col = _c(p)
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 5, 2).cast("int")


def period_from_parts(year: str | Column, month: str | Column) -> Column:
    """``yyyyMM`` from a year and a month number."""
    return F.format_string("%04d%02d", _c(year), _c(month))


def period_label(p: str | Column) -> Column:
    """Display label such as ``Ene 2026``."""
    col = _c(p)
    names = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.concat(F.element_at(names, F.substring(col, 5, 2).cast("int")), F.lit(" "),
                    F.substring(col, 1, 4))


def year_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar years crossed between two dates (31 Dec to 31 Jan counts as one)."""
    return F.year(_c(end)) - F.year(_c(start))
