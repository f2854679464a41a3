"""Stretches of a text that repeat one sequence of words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import text_blocks, text_or_empty

LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _nearest_earlier(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place its distance to the last equal one before it (0: none), whether it has an equal at all, and the ids numbered densely."""
    order = np.argsort(ids, kind="stable")
    same = ids[order][1:] == ids[order][:-1]
    lag = np.zeros(len(ids), np.int64)
    lag[order[1:]] = np.where(same, at[order[1:]] - at[order[:-1]], 0)
    repeated = np.zeros(len(ids), bool)
    repeated[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    dense = np.empty(len(ids), np.int64)
    dense[order] = np.concatenate([[0], np.cumsum(~same)])
    return lag, repeated, dense


def word_runs(words: np.ndarray, owner: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs, by start, then period.

    ``words`` numbers the words of many texts end to end, ``owner`` (ascending)
    the texts. The diagonal of a lag counts how many words in a row equal the
    word that many places before. A word's earlier occurrences continue their
    diagonals, and a diagonal that ends long enough is a run.

    A common word has too many earlier occurrences to follow each. Where a text
    repeats with smallest period ``q``, the last earlier occurrence of ``q`` or
    more words in a row is exactly ``q`` places back. So lags up to 1, 2, 4, 8...
    are continued by the last occurrence of as many words, and only places
    whose words do occur twice go on to the next length. Time grows with
    ``n log n`` also for a text of one repeated word. ``least_periods`` must be
    3 or more: a shorter stretch can end before its window fits.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    longest = int(np.bincount(owner).max())
    at, ids, width, found = np.arange(len(words)), words.astype(np.int64) * (int(owner[-1]) + 1) + owner, 1, []
    while len(at) and least_periods * (width // 2 + 1) <= longest:
        lag, repeated, ids = _nearest_earlier(ids, at)
        live = (2 * lag > width) & (lag <= width)
        begins = live & ~np.concatenate([[False], live[:-1] & (lag[1:] == lag[:-1]) & (at[1:] == at[:-1] + 1)])
        ends = live & ~np.concatenate([live[1:] & (lag[1:] == lag[:-1]) & (at[1:] == at[:-1] + 1), [False]])
        period = lag[begins]
        length = at[ends] - at[begins] + width + period
        enough = length >= np.maximum(least_words, least_periods * period)
        found.append(np.stack([at[begins] - period, length, period])[:, enough])
        # A window twice as wide is two neighbouring ones of the same text.
        at, ids = at[repeated], ids[repeated]
        second = np.searchsorted(at, at + width).clip(max=max(len(at) - 1, 0))
        joined = (at[second] == at + width) & (owner[at[second]] == owner[at])
        at, ids, width = at[joined], ids[joined] * len(words) + ids[second[joined]], 2 * width
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words are parted by ASCII white space. A run is a stretch of neighbouring
    words in which each equals the word ``period`` places before, that cannot
    be extended, and that holds at least ``least_words`` words and
    ``least_periods`` periods; ``period`` is the smallest that fits. ``runs``
    lists ``start`` (word number from 0), ``length`` and ``period`` by start,
    then period. ``collapsed`` is the text with one period of each run left,
    its words joined by one space. Null texts count as empty, and a text
    without words has no runs and an empty ``collapsed``. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches, "text"):
            split = pc.ascii_split_whitespace(rows.column(1).cast(pa.string()))
            words, owner = split.flatten(), np.repeat(np.arange(len(split)), split.value_lengths().to_numpy(zero_copy_only=False))
            filled = pc.greater(pc.binary_length(words), 0)
            words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
            start, length, period = word_runs(words.dictionary_encode().indices.to_numpy(), owner, least_words, least_periods)
            edges = np.arange(len(split) + 1)
            first = np.searchsorted(owner, edges)
            inside = np.zeros(len(words) + 1, np.int64)
            np.add.at(inside, start + period, 1)
            np.add.at(inside, start + length, -1)
            kept = np.cumsum(inside[:-1]) == 0
            of = owner[start]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[of], length, period)], fields=list(_RUN))
            left = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[kept], edges), pa.int32()), words.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(np.searchsorted(of, edges), pa.int32()), runs),
                 pc.binary_join(left, " ")], names=["doc_id", "n_words", "runs", "collapsed"])

    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))
            .mapInArrow(run, "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"))


def repetition_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The most repetitive run of every row of ``docs``, and checksums of all its runs and of the collapsed text.

    The run with the most periods counts, the earliest of equals; without runs
    its four columns are null.
    """
    runs = F.col("runs")
    worst = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (periodic_runs(docs, doc_id, text).withColumn("worst", worst)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "worst.start", "worst.length", "worst.period",
                    F.expr("1000 * worst.length div worst.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
