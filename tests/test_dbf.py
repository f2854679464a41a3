"""DBF reading: a file built here (made-up rows) round-trips at several split sizes."""

import datetime as dt
import struct
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, LongType

from ledgerworks.sources.dbf import Field, Header, dbf_catalog, dbf_scan, decode_records, union_schema

LAYOUT = (("ID", "I", 4, 0), ("NAME", "C", 10, 0), ("AMOUNT", "N", 10, 2), ("QTY", "N", 5, 0),
          ("DAY", "D", 8, 0), ("OK", "L", 1, 0), ("RATE", "B", 8, 0), ("CASH", "Y", 8, 0),
          ("STAMP", "T", 8, 0), ("NOTE", "M", 10, 0))


def _cell(value, ftype, length, decimals):
    if ftype == "I":
        return struct.pack("<i", value)
    if ftype == "B":
        return struct.pack("<d", value)
    if ftype == "Y":
        return struct.pack("<q", value)
    if ftype == "T":
        return struct.pack("<ii", *value)
    if ftype == "C":
        return value.encode("cp1252").ljust(length)
    return value.encode("ascii").rjust(length) if ftype == "N" else value.encode("ascii")


def _file(path, rows, deleted, short_tail=True):
    rec_len = 1 + sum(f[2] for f in LAYOUT)
    header_len = 32 + 32 * len(LAYOUT) + 1
    count = len(rows) + (1 if short_tail else 0)
    out = struct.pack("<B3BIHH20x", 0x30, 126, 6, 15, count, header_len, rec_len)
    for name, ftype, length, dec in LAYOUT:
        out += struct.pack("<11sc4xBB14x", name.encode(), ftype.encode(), length, dec)
    out += b"\r"
    for row, gone in zip(rows, deleted):
        out += b"*" if gone else b" "
        for (name, ftype, length, dec), value in zip(LAYOUT, row):
            out += _cell(value, ftype, length, dec)
    if short_tail:
        out += b" " * (rec_len // 2)
    path.write_bytes(out)


def _rows(n):
    # made-up records; every 7th is deleted, some carry blank, zero or bad values
    rows, deleted = [], []
    for i in range(n):
        amount = "" if i % 11 == 0 else ("." if i % 13 == 0 else f"{i * 1.25:.2f}")
        day = "00000000" if i % 5 == 0 else ("20261399" if i % 17 == 0 else f"2026{1 + i % 12:02d}15")
        name = "Café €" if i % 3 == 0 else f"n{i}"
        rows.append((i, name, amount, "abc" if i % 19 == 0 else str(i % 100), day,
                     "T" if i % 2 else "?", i / 4, i * 10000 + 5, (2440588, 1000 * i) if i % 4
                     else (0, 0), "0000000001"))
        deleted.append(i % 7 == 6)
    return rows, deleted


@pytest.mark.parametrize("split", [1, 3, 64, 100000])
def test_round_trip_at_split_sizes(spark, tmp_path_factory, split):
    folder = tmp_path_factory.mktemp("dbf")
    rows, deleted = _rows(200)
    _file(folder / "a.dbf", rows[:120], deleted[:120])
    _file(folder / "b.DBF", rows[120:], deleted[120:], short_tail=False)
    got = {r.ID: r for r in dbf_scan(spark, str(folder), records_per_partition=split).collect()}
    kept = [r for r, gone in zip(rows, deleted) if not gone]
    assert sorted(got) == [r[0] for r in kept]
    r0, r3 = got[0], got[3]
    assert r0.AMOUNT is None and r0.DAY is None and r0.STAMP is None and r0.OK is False
    assert r3.NAME == "Café €" and r3.AMOUNT == Decimal("3.75") and r3.OK is True
    assert r3.DAY == dt.date(2026, 4, 15) and r3.CASH == Decimal("3.0005")
    assert r3.STAMP == dt.datetime(1970, 1, 1, 0, 0, 3) and r3.NOTE == "(memo)"
    assert got[26].AMOUNT is None  # '.' reads as null
    assert got[17].DAY is None  # an impossible date reads as null
    assert got[19].QTY is None  # a bad number reads as null


def test_columns_ignore_case_and_catalog(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dbf")
    rows, deleted = _rows(20)
    _file(folder / "a.dbf", rows, deleted)
    df = dbf_scan(spark, str(folder), columns=["id", "Amount"])
    assert df.columns == ["ID", "AMOUNT"]
    cat = dbf_catalog(spark, str(folder)).collect()
    assert [c.field_name for c in cat] == [f[0] for f in LAYOUT]
    assert cat[0].records == 21 and cat[0].record_length == 1 + sum(f[2] for f in LAYOUT)


def test_column_wide_decoding_equals_cell_by_cell():
    import random

    import numpy as np

    from ledgerworks.sources import dbf

    rng = random.Random(7)

    def matrix(values, width):
        raw = b"".join(v.ljust(width)[:width] for v in values)
        return np.frombuffer(raw, dtype=np.uint8).reshape(len(values), width)

    numbers = [b"", b".", b"  12.5", b"-0.00", b"000123", b"-7", b"  3.14", b"\x00\x00",
               b"99999999.99", b".5"] + [str(rng.randint(-10**6, 10**6) / 100).encode()
                                         for _ in range(200)]
    num = matrix([v.rjust(12) for v in numbers], 12)
    f = dbf.Field("X", "N", 12, 2, 0)
    t = DecimalType(18, 2)
    fast = dbf._fast_number(num, f, t)
    assert fast is not None
    assert fast.to_pylist() == dbf._number([bytes(r) for r in num], f, t, False)

    ints = matrix([str(rng.randint(-10**9, 10**9)).encode().rjust(11) for _ in range(100)]
                  + [b"", b"."], 11)
    fi = dbf.Field("N", "N", 11, 0, 0)
    fast = dbf._fast_number(ints, fi, LongType())
    assert fast.to_pylist() == dbf._number([bytes(r) for r in ints], fi, LongType(), False)
    # more decimals than the target keeps, or an exponent: decoded cell by cell
    assert dbf._fast_number(matrix([b"1.234"], 12), f, t) is None
    assert dbf._fast_number(matrix([b"1e5"], 12), f, t) is None

    days = [b"20260415", b"        ", b"00000000", b"20240229", b"19991231"] + [
        f"{rng.randint(1900, 2099):04d}{rng.randint(1, 12):02d}{rng.randint(1, 28):02d}".encode()
        for _ in range(200)]
    dm = matrix(days, 8)
    fd = dbf.Field("D", "D", 8, 0, 0)
    assert dbf._fast_date(dm).to_pylist() == dbf._date([bytes(r) for r in dm], fd, False)
    assert dbf._fast_date(matrix([b"20230229"], 8)) is None
    assert dbf._fast_date(matrix([b"2026-4-1"], 8)) is None

    texts = matrix([b"Juan Perez  ", b"", b"a\x00\x00", b"  lead"], 12)
    assert dbf._ascii_strings(texts).to_pylist() == [
        bytes(r).decode("ascii") for r in texts]
    assert dbf._ascii_strings(matrix(["Café".encode("cp1252")], 6)) is None


def test_fields_declared_differently_keep_their_digits():
    def header(kind, length, decimals):
        return Header(3, 1, 65, length + 1, (Field("X", kind, length, decimals, 0),))

    plain, cents, binary, text = header("N", 8, 0), header("N", 8, 2), header("I", 4, 0), header("C", 8, 0)
    records = {plain: b"       12", cents: b"    12.75", binary: b" " + struct.pack("<i", 7), text: b" ab      "}
    for headers, want in (((plain, cents, binary), [12, Decimal("12.75"), 7]), ((plain, binary), [12, 7]), ((plain, text), ["12", "ab"])):
        schema = union_schema(list(headers), None)
        assert [decode_records(records[h], h, schema).column(0)[0].as_py() for h in headers] == want
