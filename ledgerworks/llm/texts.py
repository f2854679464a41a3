"""Shared handling of text columns: word boundaries, hash seeds and Arrow blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space; everything else belongs to a word.
WORD_BREAK = r"[\x20\x09-\x0D]+"

BLOCK_BYTES = 2 << 20


def text_or_empty(name: str) -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches holding about ``block_bytes`` of text each, at least one row.

    Yields the slice, its texts' UTF-8 bytes end to end, and the offsets of the
    rows in them (one more than rows). Working memory therefore follows the
    block size or the longest single text, not the size of the batch. Null
    texts must have been replaced beforehand.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
        _, starts, data = texts.buffers()
        if not len(texts):
            continue
        offsets = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            own = offsets[first:last + 1]
            yield batch.slice(first, last - first), raw[own[0]:own[-1]], own - own[0]
            first = last
