"""Label decoding, keyword classification, bucketing and text search expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerworks.config import JOB_TYPE_DEFAULT, JOB_TYPE_RULES


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(value) -> str:
    """A Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def decode_labels(c: str, labels: Mapping, fallback: str | None = None) -> Column:
    """Map a code column to its label; ``fallback`` (a SQL expression) for codes not listed."""
    cases = " ".join(f"WHEN {_lit(k)} THEN {_lit(v)}" for k, v in labels.items())
    return F.expr(f"CASE {c} {cases} ELSE {fallback or 'NULL'} END")


def classify(c: str, rules: Sequence[tuple[str, Iterable[str]]], default: str) -> Column:
    """First rule with a LIKE pattern found anywhere in the lower-cased text wins.

    ``c`` is a column name or SQL expression; null text gets ``default``.
    """
    text = f"lower({c})"
    cases = []
    for label, patterns in rules:
        cond = " OR ".join(f"{text} LIKE {_lit('%' + p + '%')}" for p in patterns)
        cases.append(f"WHEN {cond} THEN {_lit(label)}")
    return F.expr(f"CASE {' '.join(cases)} ELSE {_lit(default)} END")


def job_type(position_name: str) -> Column:
    """``COCINA``, ``SERVICIO`` or ``OTROS`` from a position name (null gives ``OTROS``)."""
    return classify(position_name, JOB_TYPE_RULES, JOB_TYPE_DEFAULT)


def bucketize(c: str, bounds: Sequence[tuple[int | None, str]],
              null_label: str | None = None) -> Column:
    """Label of the first bucket whose inclusive upper bound holds the value.

    A bound of ``None`` closes the list. A null value gets ``null_label``, or
    the last label when that is not given.
    """
    cases = []
    last = None
    for bound, label in bounds:
        last = label
        if bound is None:
            break
        cases.append(f"WHEN {c} <= {bound} THEN {_lit(label)}")
    null = null_label if null_label is not None else last
    return F.expr(f"CASE WHEN {c} IS NULL THEN {_lit(null)} {' '.join(cases)} "
                  f"ELSE {_lit(last)} END")


def digits(c: str | Column) -> Column:
    """Only the digits of a text (a tax id written with or without dashes)."""
    return F.regexp_replace(_c(c), r"[^0-9]", "")


def blank_to_null(c: str | Column) -> Column:
    return F.when(F.trim(_c(c)) == "", F.lit(None)).otherwise(_c(c))


def search_any(cols: Sequence[str | Column], query: str | None) -> Column:
    """True when the trimmed, lower-cased query is a literal substring of any column.

    Nulls count as empty text; an empty query matches every row.
    """
    q = (query or "").strip().lower()
    if not q:
        return F.lit(True)
    cond = None
    for c in cols:
        hit = F.locate(q, F.lower(F.coalesce(_c(c).cast("string"), F.lit("")))) > 0
        cond = hit if cond is None else (cond | hit)
    return cond


def right_digits(c: str | Column, width: int) -> Column:
    """Zero-padded and keeping the rightmost ``width`` digits (null stays null)."""
    text = F.concat(F.lit("0" * width), _c(c).cast("string"))
    return F.substring(text, -width, width)


def document_number(point_of_sale: str | Column, number: str | Column) -> Column:
    """``0000-00000000``: the rightmost 4 and 8 digits; null if either part is null."""
    return F.concat(right_digits(point_of_sale, 4), F.lit("-"), right_digits(number, 8))
