"""Hashed word and character n-grams of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import text_blocks, text_or_empty

CHAR_GRAMS = (3, 5)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_REPEATED = np.uint64(1)


def _runs(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each byte, as one number."""
    raw = data.tobytes() + bytes(8)
    return np.ndarray((len(data) + 1,), "<u8", raw, strides=(1,))


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    mixed = hashes * _MIX
    return (((mixed ^ (mixed >> np.uint64(32))) * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray, bits: int, words: bool = True
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of n-gram: its buckets in text order, and each row's first and last + 1 among them.

    Kinds: runs of 3 and of 5 bytes, words, and pairs of neighbouring words. A
    word that follows itself gives one and the same pair whatever the word is.
    """
    runs = _runs(data)
    for n in CHAR_GRAMS:
        yield (_buckets((runs[:-1] & _MASKS[n]) + np.uint64(n), bits), offsets[:-1],
               np.maximum(offsets[1:] - n + 1, offsets[:-1]))
    if not words:
        return
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], ~blank, [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    length = ends - starts
    head = runs[starts] & _MASKS[np.minimum(length, 8)]
    tail = runs[np.maximum(ends - 8, starts)] & _MASKS[np.minimum(length, 8)]
    word = (head * _MIX) ^ (tail + length.astype(np.uint64))
    first = np.searchsorted(starts, offsets)
    yield _buckets(word + np.uint64(11), bits), first[:-1], first[1:]
    pair = np.where(word[1:] == word[:-1], _REPEATED, (word[:-1] * _MIX) ^ word[1:])
    yield _buckets(pair + np.uint64(13), bits), first[:-1].clip(max=len(pair)), np.maximum(first[1:] - 1, first[:-1]).clip(max=len(pair))


def row_sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sums of ``values[first:last]`` for every row."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return total[last] - total[first]


def ngram_counts(docs: DataFrame, label: str, text: str, bits: int, words: bool = True) -> DataFrame:
    """``label, buckets, counts`` of every row: its distinct buckets and how often each occurs (32-bit numbers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            kinds = list(hashed_ngrams(data, offsets, bits, words))
            found = [np.unique(np.concatenate([b[first[k]:last[k]] for b, first, last in kinds]), return_counts=True)
                     for k in range(rows.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([b.astype("<u4").tobytes() for b, _ in found], pa.binary()),
                 pa.array([c.astype("<u4").tobytes() for _, c in found], pa.binary())], names=["label", "buckets", "counts"])

    return (docs.select(F.col(label).cast("string").alias("label"), text_or_empty(text).alias("text"))
            .mapInArrow(run, "label string, buckets binary, counts binary"))
