"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import and_, or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.components import connected_components, stored
from ledgerworks.llm.texts import text_or_empty

BITS = 64
HASH_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: the bits set in over half of its shingles' hashes.

    Words are split at ASCII white space with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        count = len(words) - shingle_words + 1
    else:
        shingles, count = [b" ".join(words)], 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    # Eight bits at a time, each in a byte of its own: 255 rows cannot overflow it.
    blocks = np.arange(0, count, 255)
    result = 0
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, blocks)
        ones = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * ones > count):
            result |= 1 << (8 * int(byte) + shift)
    return result


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed bigint) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_buffer().to_pybytes(), shingle_words)
                                  for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))
    return source.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _segments(count: int) -> list[int]:
    """Bit masks that cut the fingerprint into ``count`` neighbouring segments."""
    cuts = [round(k * BITS / count) for k in range(count + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def chain_within_budget(differing: Column, max_distance: int, segments: int) -> Column:
    """Whether a ring of segments has a chain that stays within its share of the distance.

    If two fingerprints differ in at most ``max_distance`` bits, then from some
    segment on, the first 1, 2, 3... segments (round the ring) hold at most
    1, 2, 3... times ``max_distance / segments`` differing bits. ``differing``
    is the exclusive-or of the two. Half the ring is tested.
    """
    bits = [F.bit_count(differing.bitwiseAND(F.lit(_signed(m)))) for m in _segments(segments)]
    starts = []
    for start in range(segments):
        total, chain = F.lit(0), []
        for length in range(1, segments // 2 + 1):
            total = total + bits[(start + length - 1) % segments]
            chain.append(total <= length * max_distance // segments)
        starts.append(reduce(and_, chain))
    return reduce(or_, starts)


def similar_fingerprints(prints: DataFrame, max_distance: int = 3, segments: int | None = None) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has ``fingerprint`` (distinct), ``docs`` (how many documents have
    it) and ``node`` (the name used in the links).

    The fingerprint is a ring of segments, twice as many as bits may differ, so
    at least half of them agree in every pair sought. Fingerprints meet under
    each such choice of agreeing segments (20 keys of about 32 bits for three
    bits), the chain test prunes what meets by chance, and the Hamming distance
    decides. More ``segments`` give longer keys for larger corpora; the links
    found are the same.

    In each meeting the fingerprint of most documents is the hub. Members near
    the hub are linked to it alone, and only pairs with a member that is not are
    compared, so a large group of near copies does not become all its pairs.
    """
    segments = segments or 2 * max_distance
    masks = [sum(chosen) for chosen in combinations(_segments(segments), segments - max_distance)]
    keys = F.array(*(F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for k, m in enumerate(masks)))
    member = F.struct("docs", "fingerprint", "node")
    keyed = prints.select("fingerprint", "node", "docs", F.explode(keys).alias("key")).select("key.*", "fingerprint", "node", "docs")
    hubs = (keyed.groupBy("part", "bits").agg(F.max(member).alias("hub"), F.count("*").alias("members"))
            .where("members > 1").drop("members"))

    def near(x: Column, y: Column) -> Column:
        differing = x.bitwiseXOR(y)
        return (chain_within_budget(differing, max_distance, segments)
                & (F.bit_count(differing) <= max_distance))

    met = stored(keyed.join(hubs, ["part", "bits"])
                 .withColumn("near_hub", near(F.col("fingerprint"), F.col("hub.fingerprint")))
                 .select("part", "bits", "fingerprint", "node", "near_hub", F.col("hub.node").alias("hub")), "met")
    to_hub = met.where("near_hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    left, right = met.where("not near_hub").alias("l"), met.alias("r")
    others = (left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.bits") == F.col("r.bits"))
                        & (F.col("r.near_hub") | (F.col("l.fingerprint") < F.col("r.fingerprint")))
                        & near(F.col("l.fingerprint"), F.col("r.fingerprint")))
              .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))
    return to_hub.unionByName(others).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document itself included. ``fingerprint`` is 16 hexadecimal digits. Null
    texts count as empty, and texts without words share fingerprint 0. A row
    with a null id keeps its fingerprint and joins its group; a group of such
    rows alone has a null ``component_id``. Repeated rows stay repeated.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    # Copies share a fingerprint, so the search sees each group of them once. Fingerprints
    # name themselves in the links, so documents without an id link others too.
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
                      .withColumn("node", F.col("fingerprint")), "prints")
    groups = connected_components(similar_fingerprints(distinct, max_distance))
    named = (distinct.select("node", "first").join(groups, "node", "left")
             .select(F.col("node").alias("_print"), "first", F.coalesce("component", "node").alias("component")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(named.join(least, "component").select("_print", "component_id"), F.col("fingerprint") == F.col("_print"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
