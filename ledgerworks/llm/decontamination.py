"""Benchmark passages inside training documents, found also when slightly edited."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerworks.llm.texts import text_blocks, text_or_empty

GRAM = 8
EDITS_PERCENT = 10

# Benchmark text held at once by a task; a larger benchmark takes several passes.
BLOCK_CHARS = 2 << 20

# Pairs of equal q-grams, and cells of the alignment, held at once.
_HELD = 1 << 20
# Stretches of one repeated q-gram are cut at multiples of this.
_STRETCH = 4096
_TABLE_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLANE = 1 << 16
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(_PLANE))], np.uint32)


class Index(NamedTuple):
    """The passages end to end, and their q-grams in order: where each stretch of one repeated q-gram begins and its length."""

    grams: np.ndarray
    positions: np.ndarray
    repeats: np.ndarray
    present: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    budgets: np.ndarray
    ids: list
    # Passages shorter than a q-gram: by length, what each spells and its number in ``ids``.
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def characters(data: bytes) -> np.ndarray:
    """The code points of UTF-8 text."""
    return np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), "<u4")


def folded(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with white-space runs as one blank, and where each was."""
    lower = np.where(text < _PLANE, _LOWER[np.minimum(text, _PLANE - 1)], text)
    blank = (lower == 32) | ((lower >= 9) & (lower <= 13))
    lower[blank] = 32
    kept = np.flatnonzero(~(blank & np.concatenate([[False], blank[:-1]])))
    return lower[kept], kept


def spelled(text: np.ndarray, length: int = GRAM) -> np.ndarray:
    """A number for each run of ``length`` characters, the same for equal runs."""
    count = max(len(text) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total *= _MIX
        total += text[k:k + count]
    return total


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * _MIX) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _stretches(grams: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of one q-gram at neighbouring positions begin in the arrays, and their lengths."""
    if not len(grams):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = (grams[1:] != grams[:-1]) | (positions[1:] != positions[:-1] + 1) | (positions[1:] % _STRETCH == 0)
    first = np.concatenate([[0], np.flatnonzero(new) + 1])
    return first, np.diff(first, append=len(grams))


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items in turn: which count it belongs to, and its number there from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def build_index(items: list[tuple], edits_percent: int = EDITS_PERCENT) -> Index:
    """Index of ``(id, text)`` passages; those without text are left out."""
    texts = [(key, folded(characters((text or "").strip().encode("utf-8", "replace")))[0]) for key, text in items]
    texts = sorted((t for t in texts if len(t[1])), key=lambda t: len(t[1]) < GRAM)
    long = [t for _, t in texts if len(t) >= GRAM]
    lengths = np.array([len(t) for t in long], np.int64)
    # Never more edits than leave a q-gram untouched.
    budgets = np.minimum(lengths * edits_percent // 100, (lengths + 1) // GRAM - 1).clip(0)
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    joined = np.concatenate(long) if long else np.empty(0, np.uint32)
    grams = spelled(joined)
    positions = np.arange(len(grams))
    inside = positions + GRAM <= starts[np.searchsorted(starts, positions, "right")] if len(grams) else np.empty(0, bool)
    grams, positions = grams[inside], positions[inside]
    order = np.argsort(grams, kind="stable")
    grams, positions = grams[order], positions[order]
    first, repeats = _stretches(grams, positions)
    present = np.zeros(1 << _TABLE_BITS, bool)
    present[_slot(grams)] = True
    short = {}
    for length in {len(t) for _, t in texts[len(long):]}:
        own = [k for k in range(len(long), len(texts)) if len(texts[k][1]) == length]
        words = np.concatenate([spelled(texts[k][1], length) for k in own])
        order = np.argsort(words, kind="stable")
        short[length] = words[order], np.array(own)[order]
    return Index(grams[first], positions[first], repeats, present, joined, starts, budgets, [key for key, _ in texts], short)


def _pairs_up_to(total: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many pairs of one number below ``first`` and one below ``second`` add up to less than ``total``."""

    def triangle(n: np.ndarray) -> np.ndarray:
        n = n.clip(0)
        return n * (n + 1) // 2

    return triangle(total) - triangle(total - first) - triangle(total - second) + triangle(total - first - second)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64)


def candidate_bands(text: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Passages and first diagonals of the bands with enough shared q-grams.

    A diagonal is a place in the text less a place in the passage. With at most
    k edits an alignment keeps within k + 1 neighbouring diagonals and leaves at
    least ``length + 1 - q (k + 1)`` q-grams in place. Diagonals are counted in
    bands of k + 1; two neighbouring bands together cover every such stretch.

    Where text and passage both repeat one q-gram (a ruled line), the pairs on
    each band are calculated, not listed. Other pairs are counted in slices.
    """
    none = np.empty(0, np.int64)
    grams = spelled(text)
    at = np.flatnonzero(index.present[_slot(grams)]) if len(index.grams) else none
    first, repeats = _stretches(grams[at], at)
    at = at[first]
    low = np.searchsorted(index.grams, grams[at], "left")
    count = np.searchsorted(index.grams, grams[at], "right") - low
    met = count > 0
    at, repeats, low, count = at[met], repeats[met], low[met], count[met]
    if not len(at):
        return none, none
    work = np.cumsum(count * repeats)
    cuts = np.unique(np.searchsorted(work, np.arange(0, work[-1] + _HELD, _HELD), "left").clip(max=len(at)))
    found = []
    for begin, end in pairwise([*cuts.tolist(), len(at)]):
        own, within = _numbered(count[begin:end])
        own += begin
        entry = low[own] + within
        item = np.searchsorted(index.starts, index.positions[entry], "right") - 1
        width = index.budgets[item] + 1
        here, there = repeats[own], index.repeats[entry]
        # Counted from the end of the passage, so no diagonal is negative.
        lowest = at[own] - index.positions[entry] - there + 1 + index.starts[item + 1]
        band = lowest // width
        pair, step = _numbered((lowest + here + there - 2) // width - band + 1)
        band = band[pair] + step
        before = band * width[pair] - lowest[pair]
        shared = (_pairs_up_to(before + width[pair], here[pair], there[pair]) - _pairs_up_to(before, here[pair], there[pair]))
        found.append(_summed((item[pair] << 40) + band, shared))
    keys, shared = _summed(*map(np.concatenate, zip(*found)))
    after = np.zeros_like(shared)
    joined = keys[1:] == keys[:-1] + 1
    after[:-1][joined] = shared[1:][joined]
    item = keys >> 40
    length = index.starts[item + 1] - index.starts[item]
    width = index.budgets[item] + 1
    needed = length + 1 - GRAM * width
    band = (keys & ((1 << 40) - 1)) * width - length
    enough = shared + after >= needed
    return item[enough], band[enough]


def aligned(text: np.ndarray, index: Index, items: np.ndarray, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a stretch of text near its band, and that stretch.

    All bands are aligned together, one passage character at a time, over two bands
    of diagonals and a margin for the edits. Returns edits, first and last + 1
    character; edits over the budget mean no match.
    """
    lengths = index.starts[items + 1] - index.starts[items]
    budgets = index.budgets[items]
    span = int(4 * (budgets.max() + 1))
    first = diagonals - budgets - 1
    padded = np.concatenate([text, np.zeros(1, np.uint32)])
    offsets = np.arange(span)
    far = 1 << 20
    # Edits and the place where the stretch begins, for the bands not yet done.
    begin = (first[:, None] + offsets).astype(np.int32)
    cost = np.where(begin < 0, far, 0).astype(np.int32)
    best = np.full(len(items), far)
    stretch = np.zeros((2, len(items)), np.int64)
    own = np.arange(len(items))
    for row in range(int(lengths.max())):
        char = index.text[index.starts[items[own]] + row]
        place = first[own, None] + offsets + row
        differs = padded[np.where((place >= 0) & (place < len(text)), place, len(text))] != char[:, None]
        new, origin = cost + differs, begin.copy()
        skipped = cost[:, 1:] + 1
        from_skip = skipped < new[:, :-1]
        np.copyto(new[:, :-1], skipped, where=from_skip)
        np.copyto(origin[:, :-1], begin[:, 1:], where=from_skip)
        level = new - offsets.astype(np.int32)
        lowest = np.minimum.accumulate(level, axis=1)
        source = np.maximum.accumulate(np.where(level == lowest, offsets, 0), axis=1)
        cost = lowest + offsets.astype(np.int32)
        begin = np.take_along_axis(origin, source, axis=1)
        last = row == lengths[own] - 1
        if last.any():
            done, end = own[last], cost[last].argmin(axis=1)
            best[done] = cost[last].min(axis=1)
            stretch[0, done] = np.take_along_axis(begin[last], end[:, None], axis=1)[:, 0]
            stretch[1, done] = first[done] + end + row + 1
        # Edits only grow, so a band over its budget is done too.
        live = ~last & (cost.min(axis=1) <= budgets[own])
        if not live.all():
            own, cost, begin = own[live], cost[live], begin[live]
        if not len(own):
            break
    return best, stretch[0], np.minimum(stretch[1], len(text))


def short_matches(text: np.ndarray, index: Index) -> Iterator[tuple[int, int, int]]:
    """``(passage, start, end)`` of passages shorter than a q-gram, letter by letter and not inside a longer word or number."""
    wordlike = ((text >= 97) & (text <= 122)) | ((text >= 48) & (text <= 57))
    inner = np.concatenate([[False], wordlike[1:] & wordlike[:-1], [False]])
    for length, (words, numbers) in index.short.items():
        own = spelled(text, length)
        low = np.searchsorted(words, own, "left").clip(max=len(words) - 1)
        at = np.flatnonzero((words[low] == own) & ~inner[:len(own)] & ~inner[length:length + len(own)])
        low = low[at]
        place, within = _numbered(np.searchsorted(words, own[at], "right") - low)
        yield from zip(numbers[low[place] + within].tolist(), at[place].tolist(), (at[place] + length).tolist())


def _apart(rows: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The folded texts with ``gap`` zeros after each, where each character is in them, and where it was in the rows end to end."""
    lower, origin = folded(np.concatenate(rows))
    row = np.searchsorted(np.cumsum([len(r) for r in rows]), origin, "right")
    where = np.arange(len(lower)) + gap * row
    text = np.zeros(len(lower) + gap * len(rows), np.uint32)
    text[where] = lower
    return text, where, origin


def _matches(rows: list[np.ndarray], index: Index) -> list[tuple[int, int, int, int, int]]:
    """``(row, passage, start, end, edits)`` in characters; matches of one passage do not overlap."""
    text, where, origin = _apart(rows, int(index.budgets.max(initial=0)) + 1)
    items, diagonals = candidate_bands(text, index)
    found, unlike = [(0, item, begin, end) for item, begin, end in short_matches(text, index)], []
    raw = text.tobytes().decode("utf-32-le") if len(items) else ""
    for k, (item, diagonal) in enumerate(zip(items.tolist(), diagonals.tolist())):
        passage = index.text[index.starts[item]:index.starts[item + 1]].tobytes().decode("utf-32-le")
        last = diagonal + 2 * int(index.budgets[item] + 1) + len(passage)
        begin = raw.find(passage, max(0, diagonal), max(0, last))
        if begin >= 0:
            found.append((0, item, begin, begin + len(passage)))
        else:
            unlike.append(k)
    # Not there letter by letter: find the fewest edits.
    held = max(1, _HELD // (4 * int(index.budgets.max(initial=0) + 1)))
    for first in range(0, len(unlike), held):
        own = items[unlike[first:first + held]]
        edits, begin, end = aligned(text, index, own, diagonals[unlike[first:first + held]])
        near = edits <= index.budgets[own]
        found += zip(*(x[near].tolist() for x in (edits, own, begin, end)))
    starts = np.cumsum([0, *map(len, rows)])
    kept: list[tuple[int, int, int, int, int]] = []
    taken: dict[tuple[int, int], list[tuple[int, int]]] = {}
    if not found:
        return kept
    edits, items, begin, end = np.array(sorted(found), np.int64).T
    first, last = np.searchsorted(where, begin), np.searchsorted(where, end)
    real = first < last
    first, last = origin[first[real]], origin[last[real] - 1] + 1
    row = np.searchsorted(starts, first, "right") - 1
    for edits, item, row, *span in zip(*(x.tolist() for x in (edits[real], items[real], row, first, last))):
        others = taken.setdefault((row, item), [])
        place = bisect(others, tuple(span))
        if (place and others[place - 1][1] > span[0]) or (place < len(others) and others[place][0] < span[1]):
            continue
        others.insert(place, tuple(span))
        kept.append((row, item, span[0] - int(starts[row]), span[1] - int(starts[row]), edits))
    return sorted(kept)


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", edits_percent: int = EDITS_PERCENT) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: where a document holds a benchmark passage.

    A passage counts as held if at most ``edits_percent`` of its characters must be
    inserted, deleted or replaced, letter case and runs of white space aside.
    Documents without one have no row; ``start`` and ``end`` are characters of
    the text, and a passage held twice gives two rows. Passages shorter than
    ``GRAM`` characters must be there letter by letter, and not inside a longer
    word or number. Null and empty texts hold nothing. Repeated rows are reported
    as often as they occur.

    The benchmark is read in parts of about ``BLOCK_CHARS`` characters, one pass
    over the documents each, so the index a task holds stays small.
    """
    spark = docs.sparkSession
    passages = benchmark.select(F.col(item_id).alias("item_id"), text_or_empty(item_text).alias("text"))
    total = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // BLOCK_CHARS + 1
    schema = T.StructType([T.StructField("doc_id", T.LongType()), passages.schema["item_id"],
                           T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                           T.StructField("edits", T.IntegerType())])
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        own = passages.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        search = _search(build_index([tuple(r) for r in own], edits_percent), to_arrow_type(schema["item_id"].dataType))
        found = found.unionByName(source.mapInArrow(search, schema))
    return found


def _search(index: Index, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            found = _matches([characters(data[a:b].tobytes()) for a, b in pairwise(offsets)], index)
            if found:
                row, item, start, end, edits = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array([index.ids[k] for k in item], id_type),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                    names=["doc_id", "item_id", "start", "end", "edits"])
    return run


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the stored ``documents`` table."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
