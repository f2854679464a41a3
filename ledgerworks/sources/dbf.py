"""Reading legacy DBF (dBase/FoxPro) files as Spark tables.

Two Python data sources, registered with :func:`register`:

* ``dbf``: the records of one or many DBF files as a typed table. Each file is
  split into record ranges (``offset = header length + i * record length``);
  every range is one input partition, decoded by column with NumPy into an
  Arrow batch. Records flagged deleted (``*``) are skipped and a short final
  record is ignored. Every file is decoded with its own header, so copies
  whose fields drift still line up by name; the table's schema is the union of
  the files' fields (a field a file lacks reads as null).
* ``dbf_catalog``: one row per file and field descriptor, reading headers only.

Field types: ``C`` text (CP1252, right-trimmed), ``N`` number (blank or ``.``
is null; 0 decimals gives a long, else a decimal), ``F`` decimal, ``D``
``yyyyMMdd`` date (blank or zeros is null), ``L`` boolean (``T t Y y`` true,
anything else false), ``I`` int32, ``B`` double, ``Y`` currency (int64 / 10,000),
``T`` Julian day and milliseconds (day 1721426 is 0001-01-01; zero is null),
``M`` memo (not read; ``(memo)``). A value that cannot be read becomes null,
or raises with ``strict=true``.

Options: ``path`` (file, folder or comma-separated list), ``columns``
(comma-separated, any case), ``recordsPerPartition`` (default 100000),
``encoding`` (default cp1252), ``strict`` (default false).
"""

from __future__ import annotations

import datetime as dt
import re
import struct
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Encodings whose first 128 code points are ASCII, so ASCII-only text needs no decoding.
ASCII_COMPATIBLE = ("cp1252", "latin-1", "latin1", "iso-8859-1", "utf-8", "utf8", "ascii",
                    "cp850", "cp437")
HEADER_SIZE = 32
DESCRIPTOR_SIZE = 32
JULIAN_DAY_0001 = 1721426


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    length: int
    decimals: int
    offset: int  # within the record, after the deletion flag byte


@dataclass(frozen=True)
class Header:
    version: int
    records: int
    header_length: int
    record_length: int
    fields: tuple[Field, ...]


# ----------------------------------------------------------------------------- files

def filesystem(path: str):
    """The file system that a path or URI names, and the path in it.

    A local URI is taken as Hadoop writes it: with one slash or three, and unescaped.
    """
    from pyarrow import fs as pafs
    if local := re.match(r"file:(//[^/]*)?(?=/)", path):
        return pafs.LocalFileSystem(), path[local.end():]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def list_files(paths: str) -> list[str]:
    """DBF files under a comma-separated list of files and folders, sorted."""
    from pyarrow import fs as pafs
    out = []
    for raw in (p.strip() for p in paths.split(",")):
        if not raw:
            continue
        fs, path = filesystem(raw)
        info = fs.get_file_info(path)
        prefix = raw[: len(raw) - len(path)] if raw.endswith(path) else ""
        if info.type == pafs.FileType.Directory:
            for item in fs.get_file_info(pafs.FileSelector(path, recursive=True)):
                if item.type == pafs.FileType.File and item.path.lower().endswith(".dbf"):
                    out.append(prefix + item.path)
        elif info.type == pafs.FileType.File:
            out.append(raw)
    return sorted(set(out))


def _read_range(path: str, offset: int, length: int) -> bytes:
    fs, p = filesystem(path)
    with fs.open_input_file(p) as f:
        f.seek(offset)
        return f.read(length)


def parse_header(data: bytes) -> Header:
    """Header facts and field descriptors from the first bytes of a file."""
    version = data[0]
    records, header_length, record_length = struct.unpack_from("<IHH", data, 4)
    fields = []
    offset = 0
    pos = HEADER_SIZE
    # Descriptors run until the 0x0D terminator or the header length, whichever is first.
    while pos + DESCRIPTOR_SIZE <= header_length and data[pos] != 0x0D:
        raw = data[pos:pos + DESCRIPTOR_SIZE]
        name = raw[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
        ftype = chr(raw[11]).upper()
        length, decimals = raw[16], raw[17]
        fields.append(Field(name, ftype, length, decimals, offset))
        offset += length
        pos += DESCRIPTOR_SIZE
    return Header(version, records, header_length, record_length, tuple(fields))


def read_header(path: str) -> Header:
    head = _read_range(path, 0, HEADER_SIZE)
    header_length = struct.unpack_from("<H", head, 8)[0]
    return parse_header(_read_range(path, 0, max(header_length, HEADER_SIZE)))


# ----------------------------------------------------------------------------- types

def spark_type(f: Field) -> DataType:
    if f.type == "N":
        if f.decimals == 0:
            return LongType()
        return DecimalType(min(38, max(f.length, f.decimals + 1)), f.decimals)
    if f.type == "F":
        return DecimalType(min(38, max(f.length, f.decimals + 1)), f.decimals)
    return {"D": DateType(), "L": BooleanType(), "I": IntegerType(), "B": DoubleType(),
            "Y": DecimalType(19, 4), "T": TimestampNTZType()}.get(f.type, StringType())


def widened(a: DataType, b: DataType) -> DataType:
    """A type that holds the values of both: digits and decimals are kept, unlike kinds become text."""
    if a == b:
        return a
    digits = {IntegerType: (10, 0), LongType: (19, 0)}
    sizes = [(t.precision - t.scale, t.scale) if isinstance(t, DecimalType) else digits.get(type(t)) for t in (a, b)]
    if None not in sizes:
        whole, scale = map(max, zip(*sizes))
        return DecimalType(min(38, whole + scale), scale) if scale else LongType()
    if {type(a), type(b)} <= {DoubleType, IntegerType, LongType, DecimalType}:
        return DoubleType()
    return StringType()


def _arrow_type(t: DataType):
    import pyarrow as pa
    if isinstance(t, DecimalType):
        return pa.decimal128(t.precision, t.scale)
    return {LongType: pa.int64(), IntegerType: pa.int32(), DoubleType: pa.float64(),
            BooleanType: pa.bool_(), DateType: pa.date32(), TimestampNTZType: pa.timestamp("us"),
            StringType: pa.string()}[type(t)]


def union_schema(headers: list[Header], columns: list[str] | None) -> StructType:
    """The union of the files' fields by upper-cased name, in first-seen order.

    A field that files declare differently gets a type that holds all of them.
    """
    seen: dict[str, DataType] = {}
    for h in headers:
        for f in h.fields:
            name, own = f.name.upper(), spark_type(f)
            seen[name] = widened(seen.get(name, own), own)
    names = list(seen)
    if columns:
        wanted = [c.strip().upper() for c in columns if c.strip()]
        missing = [c for c in wanted if c not in seen]
        if missing:
            raise ValueError(f"columns not in any file: {missing}")
        names = wanted
    return StructType([StructField(n, seen[n], True) for n in names])


# ----------------------------------------------------------------------------- decoding

def _bad(strict: bool, what: str, value: bytes):
    if strict:
        raise ValueError(f"unreadable {what}: {value!r}")
    return None


def _text(cells, encoding: str) -> list:
    return [c.decode(encoding, "replace").rstrip(" \x00") for c in cells]


def _number(cells, f: Field, t: DataType, strict: bool) -> list:
    out = []
    integral = isinstance(t, LongType)
    for c in cells:
        s = c.decode("ascii", "replace").strip(" \x00")
        if s in ("", "."):
            out.append(None)
            continue
        try:
            v = Decimal(s)
            out.append(int(v) if integral else v.quantize(Decimal(1).scaleb(-t.scale)))
        except (InvalidOperation, ValueError):
            out.append(_bad(strict, f.name, c))
    return out


def _date(cells, f: Field, strict: bool) -> list:
    out = []
    for c in cells:
        s = c.decode("ascii", "replace").strip(" \x00")
        if s in ("", "00000000"):
            out.append(None)
            continue
        try:
            out.append(dt.date(int(s[:4]), int(s[4:6]), int(s[6:8])))
        except ValueError:
            out.append(_bad(strict, f.name, c))
    return out


_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _ascii_strings(cols):
    """The fixed-width cells of ``cols`` (an ``n x width`` byte matrix) as Arrow strings.

    None unless every byte is ASCII, where CP1252 and UTF-8 agree.
    """
    import numpy as np
    import pyarrow as pa

    if cols.size and int(cols.max()) >= 0x80:
        return None
    n, width = cols.shape
    buf = pa.py_buffer(np.ascontiguousarray(cols).tobytes())
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(max(width, 1)), n, [None, buf])
    return fixed.cast(pa.binary()).cast(pa.string())


def _fast_number(cols, f: Field, t: DataType):
    """Vectorised :func:`_number` for plain decimal text, or None to decode cell by cell.

    Only values the cell-by-cell path reads exactly the same way are taken here:
    optional minus, digits and at most the target's decimals; blank or ``.`` is null.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    text = _ascii_strings(cols)
    if text is None:
        return None
    text = pc.utf8_trim(text, characters=" \x00")
    empty = pc.or_(pc.equal(text, ""), pc.equal(text, "."))
    values = pc.if_else(empty, pa.scalar(None, pa.string()), text)
    if not pc.all(pc.or_kleene(pc.is_null(values),
                               pc.match_substring_regex(values, _NUMBER))).as_py():
        return None
    try:
        if isinstance(t, LongType):
            if pc.any(pc.match_substring(values, ".")).as_py():
                return None
            return values.cast(pa.int64())
        if pc.any(pc.match_substring_regex(values, rf"\.[0-9]{{{t.scale + 1},}}$")).as_py():
            return None
        return values.cast(_arrow_type(t))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return None


def _fast_date(cols):
    """Vectorised :func:`_date` when every cell is blank, zeros or a valid ``yyyyMMdd``."""
    import numpy as np
    import pyarrow as pa

    if cols.shape[1] < 8:
        return None
    d = cols[:, :8].astype(np.int64)
    blank = np.all((d == 32) | (d == 0), axis=1) | np.all(d == ord("0"), axis=1)
    digits = d - ord("0")
    if not np.all(blank | np.all((digits >= 0) & (digits <= 9), axis=1)):
        return None
    digits = np.where(blank[:, None], 0, digits)
    year = digits[:, 0] * 1000 + digits[:, 1] * 100 + digits[:, 2] * 10 + digits[:, 3]
    month = digits[:, 4] * 10 + digits[:, 5]
    day = digits[:, 6] * 10 + digits[:, 7]
    ok = blank | ((year >= 1) & (month >= 1) & (month <= 12) & (day >= 1))
    if not np.all(ok):
        return None
    y = np.where(blank, 1970, year)
    m = np.where(blank, 1, month)
    dd = np.where(blank, 1, day)
    first = (y - 1970).astype("datetime64[Y]").astype("datetime64[M]") + (m - 1)
    dates = first.astype("datetime64[D]") + (dd - 1)
    # a day past the month's end (30 February) spills into the next month: not valid
    if not np.all(blank | (dates.astype("datetime64[M]") == first)):
        return None
    return pa.array(dates, type=pa.date32(), mask=blank)


class _Cells:
    """The cells of one column as ``bytes``, made only when a column is decoded cell by cell."""

    def __init__(self, cols):
        self.cols = cols
        self._items = None

    def _list(self) -> list:
        if self._items is None:
            self._items = [bytes(r) for r in self.cols]
        return self._items

    def __iter__(self):
        return iter(self._list())

    def __len__(self) -> int:
        return len(self.cols)


def decode_records(data: bytes, header: Header, schema: StructType, encoding: str = "cp1252",
                   strict: bool = False):
    """Decode whole records into an Arrow record batch of ``schema``.

    Plain ASCII text, numbers and dates are decoded column-wide with Arrow and
    NumPy; a column holding anything else is decoded cell by cell.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    rec = header.record_length
    n = len(data) // rec  # a short final record is ignored
    block = np.frombuffer(data[: n * rec], dtype=np.uint8).reshape(n, rec)
    live = block[block[:, 0] != ord("*")]
    fields = {f.name.upper(): f for f in header.fields}
    arrays = []
    for sf in schema.fields:
        t = sf.dataType
        f = fields.get(sf.name)
        if f is None:
            arrays.append(pa.nulls(len(live), type=_arrow_type(t)))
            continue
        start = 1 + f.offset
        cols = live[:, start:start + f.length]
        cells = _Cells(cols)
        if f.type == "I":
            values = np.ascontiguousarray(cols[:, :4]).view("<i4").ravel()
            arrays.append(pa.array(values, type=pa.int32()))
        elif f.type == "B":
            values = np.ascontiguousarray(cols[:, :8]).view("<f8").ravel()
            arrays.append(pa.array(values, type=pa.float64()))
        elif f.type == "Y":
            raw = np.ascontiguousarray(cols[:, :8]).view("<i8").ravel()
            arrays.append(pa.array([Decimal(int(v)).scaleb(-4) for v in raw],
                                   type=pa.decimal128(19, 4)))
        elif f.type == "T":
            pair = np.ascontiguousarray(cols[:, :8]).view("<i4").reshape(-1, 2)
            base = dt.datetime(1, 1, 1)
            vals = [None if (d == 0 and ms == 0) else
                    base + dt.timedelta(days=int(d) - JULIAN_DAY_0001, milliseconds=int(ms))
                    for d, ms in pair]
            arrays.append(pa.array(vals, type=pa.timestamp("us")))
        elif f.type in ("N", "F"):
            own = t if isinstance(t, (LongType, DecimalType)) else spark_type(f)
            fast = _fast_number(cols, f, own)
            arrays.append(fast if fast is not None else
                          pa.array(_number(cells, f, own, strict), type=_arrow_type(own)))
        elif f.type == "D":
            fast = _fast_date(cols)
            arrays.append(fast if fast is not None else
                          pa.array(_date(cells, f, strict), type=pa.date32()))
        elif f.type == "L":
            arrays.append(pa.array([c[:1] in (b"T", b"t", b"Y", b"y") for c in cells],
                                   type=pa.bool_()))
        elif f.type == "M":
            arrays.append(pa.array(["(memo)"] * len(cells), type=pa.string()))
        else:
            fast = _ascii_strings(cols) if encoding.lower() in ASCII_COMPATIBLE else None
            arrays.append(pc.utf8_rtrim(fast, characters=" \x00") if fast is not None
                          else pa.array(_text(cells, encoding), type=pa.string()))
        if arrays[-1].type != _arrow_type(t):
            arrays[-1] = arrays[-1].cast(_arrow_type(t))
    return pa.RecordBatch.from_arrays(arrays, names=[sf.name for sf in schema.fields])


# ----------------------------------------------------------------------------- data sources

@dataclass
class RecordRange(InputPartition):
    path: str
    first: int
    count: int


class DbfReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = options
        self.schema = schema

    def partitions(self):
        per = int(self.options.get("recordsPerPartition", 100_000))
        parts = []
        for path in list_files(self.options["path"]):
            h = read_header(path)
            for first in range(0, h.records, per):
                parts.append(RecordRange(path, first, min(per, h.records - first)))
        return parts or [RecordRange("", 0, 0)]

    def read(self, partition: RecordRange):
        if not partition.path or partition.count == 0:
            return
        encoding = self.options.get("encoding", "cp1252")
        strict = str(self.options.get("strict", "false")).lower() == "true"
        h = read_header(partition.path)
        step = 20_000
        for first in range(partition.first, partition.first + partition.count, step):
            count = min(step, partition.first + partition.count - first)
            data = _read_range(partition.path, h.header_length + first * h.record_length,
                               count * h.record_length)
            batch = decode_records(data, h, self.schema, encoding, strict)
            if batch.num_rows:
                yield batch


class DbfDataSource(DataSource):
    """``spark.read.format("dbf").option("path", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self):
        files = list_files(self.options["path"])
        if not files:
            raise FileNotFoundError(f"no .dbf files under {self.options['path']}")
        cols = self.options.get("columns")
        return union_schema([read_header(p) for p in files], cols.split(",") if cols else None)

    def reader(self, schema: StructType):
        return DbfReader(dict(self.options), schema)


CATALOG_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in (
        ("path", "string"), ("version", "integer"), ("records", "long"),
        ("header_length", "integer"), ("record_length", "integer"), ("field_index", "integer"),
        ("field_name", "string"), ("field_type", "string"), ("field_length", "integer"),
        ("decimals", "integer"))]})


@dataclass
class FileGroup(InputPartition):
    paths: tuple[str, ...]


class DbfCatalogReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        files = list_files(self.options["path"])
        per = int(self.options.get("filesPerPartition", 64))
        return [FileGroup(tuple(files[i:i + per])) for i in range(0, len(files), per)] or \
            [FileGroup(())]

    def read(self, partition: FileGroup):
        for path in partition.paths:
            h = read_header(path)
            for i, f in enumerate(h.fields, 1):
                yield (path, h.version, h.records, h.header_length, h.record_length, i, f.name,
                       f.type, f.length, f.decimals)


class DbfCatalogDataSource(DataSource):
    """``spark.read.format("dbf_catalog").option("path", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "dbf_catalog"

    def schema(self):
        return CATALOG_SCHEMA

    def reader(self, schema: StructType):
        return DbfCatalogReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Register both sources with the session.

    The module is shipped to the Python workers by value, so executors need no
    installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(DbfDataSource)
    spark.dataSource.register(DbfCatalogDataSource)


def dbf_scan(spark: SparkSession, paths: str, columns: list[str] | None = None,
             records_per_partition: int = 100_000, strict: bool = False):
    """The records of the DBF files under ``paths`` as a DataFrame."""
    register(spark)
    reader = (spark.read.format("dbf").option("path", paths)
              .option("recordsPerPartition", records_per_partition)
              .option("strict", str(strict).lower()))
    if columns:
        reader = reader.option("columns", ",".join(columns))
    return reader.load()


def dbf_catalog(spark: SparkSession, paths: str):
    """One row per DBF file and field descriptor under ``paths`` (headers only)."""
    register(spark)
    return spark.read.format("dbf_catalog").option("path", paths).load()
