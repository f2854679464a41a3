"""Shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.numbering import number_in_groups
from ledgerworks.llm.texts import text_or_empty

SHARDS = 24
ROW_OVERHEAD = 8

# Texts are ordered by their hash and counted in so many ranges of it; equal
# texts share a range, which is never cut.
HASH_RANGES = 1 << 16


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which the ordered ``sizes`` fit into ``shards`` neighbouring runs."""

    def fits(capacity: int) -> bool:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= shards

    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """First positions of the second and later runs under the smallest capacity.

    No run exceeds :func:`smallest_capacity`. Within that bound each run ends
    where it comes closest to an equal share of what is left, so the last runs
    do not stay short.
    """
    capacity, total = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    # The latest start from which the rest still fits into so many runs.
    latest, end = [len(sizes)], len(sizes)
    for _ in range(shards):
        while end and total[latest[-1]] - total[end - 1] <= capacity:
            end -= 1
        latest.append(end)
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        share = (total[-1] - total[start]) / left
        end = max(start, latest[left - 1])
        while end < len(sizes) and total[end + 1] - total[start] <= capacity \
                and abs(total[end + 1] - total[start] - share) <= abs(total[end] - total[start] - share):
            end += 1
        cuts.append(end)
        start = end
    return cuts


def shard_rows(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot`` (0, 1, 2... in each shard).

    ``size`` is the text's bytes and 8 more. Rows with equal texts (null counts
    as empty) share a shard however many they are, so one shard can exceed the
    others if such a group does. The capacity is the smallest at which the hash
    ranges, in order, fit into the shards: found by binary search, checked
    greedily. The driver sees one size per hash range, never one per text.
    Columns of ``docs`` named like the added ones are replaced.
    """
    place = F.shiftrightunsigned("_hash", 64 - HASH_RANGES.bit_length() + 1).cast("int")
    sized = (docs.withColumn("size", (F.octet_length(text_or_empty(text)) + ROW_OVERHEAD).cast("bigint"))
             .withColumn("_hash", F.xxhash64(text_or_empty(text))).withColumn("_range", place))
    totals = [0] * HASH_RANGES
    for row in sized.groupBy("_range").agg(F.sum("size")).collect():
        totals[row[0]] = row[1]
    cuts = cut_points(totals, shards)
    # A range lies in the shard that as many cuts as its number come before or at.
    shard = F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0),
                        lambda n, cut: n + (cut <= F.col("_range")).cast("int")) if cuts else F.lit(0)
    placed = sized.withColumn("shard", shard.cast("int")).drop("_range")
    return number_in_groups(placed, "shard", [doc_id, "_hash"], "slot").drop("_hash")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every row of the stored ``documents`` table, by bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # The checksum is taken first, so that no text is shuffled.
    summed = docs.withColumn("text_crc32", F.crc32(text_or_empty("text").cast("binary")))
    return shard_rows(summed).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
