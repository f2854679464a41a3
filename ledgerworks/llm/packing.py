"""Token sequences of a fixed length filled with documents as tightly as possible."""

from __future__ import annotations

import os
import unicodedata
from array import array
from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerworks.llm.components import stored
from ledgerworks.llm.numbering import number_in_groups
from ledgerworks.llm.texts import text_blocks, text_or_empty

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER = "word_bpe_49k.json"

# How much memory the words that one task remembers may take with their ids.
CACHED_BYTES = 200 << 20

# Where the tokenizer cuts a text before it looks words up.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

# A piece is found by its length and its number among pieces of that length.
_NUMBER_BITS = 48

# Byte-level vocabularies write each byte as a visible character: itself if it is one, else the next from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_BYTE_CHARACTERS = "".join(chr(byte if byte in _VISIBLE else 0x100 + _HIDDEN.index(byte)) for byte in range(256))

# A Python process loads a tokenizer once, whatever number of tasks it runs.
_loaded = cache(Tokenizer.from_file)


class WordTokenizer:
    """Ids of whole texts for a lower-casing tokenizer that never merges across white space.

    Texts repeat their words, so each word is tokenized once and looked up
    afterwards; a new word is cut where the tokenizer cuts it, and only parts
    not seen before are encoded. The result equals encoding the text in one
    piece; texts that may hold special tokens are encoded so, and words with
    characters too new for Python's tables are left to the tokenizer.
    """

    def __init__(self, path: str):
        self._whole = _loaded(path)
        self._ids: dict[str, bytes] = {"": b""}
        self._held = 0

    def _encoded(self, text: str) -> bytes:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        text = " ".join(words)
        if recent := {c for c in set(text) if unicodedata.category(c) == "Cn"}:
            self._ids.update((w, self._encoded(w)) for w in words if not recent.isdisjoint(w))
            words = [w for w in words if recent.isdisjoint(w)]
            text = " ".join(words)
        lowered = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().split(" ")
        plain = {word for word, low in zip(words, lowered) if word == low and word.isalpha()}
        cut = [(word, _PARTS.findall(low)) for word, low in zip(words, lowered) if word not in plain]
        new = plain.union(chain.from_iterable(parts for _, parts in cut)).difference(self._ids)
        tokenize = self._whole.model.tokenize
        for part in new:
            visible = charmap_decode(part.encode(), "strict", _BYTE_CHARACTERS)[0]
            self._ids[part] = array("I", [token.id for token in tokenize(visible)]).tobytes()
        self._ids.update([(word, b"".join(map(self._ids.__getitem__, parts))) for word, parts in cut])
        # A string and its ids take about 150 bytes and at most 8 for each character.
        self._held += 150 * (len(cut) + len(new)) + 16 * len(text)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        special = pc.match_substring(texts, "<|")
        split = pc.ascii_split_whitespace(pc.if_else(special, "", texts))
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._held > CACHED_BYTES:
            self._ids, self._held = {"": b""}, 0
        if new := [w for w in names if w not in self._ids]:
            self._learn(new)
        ids = pa.array([self._ids[w] for w in names], pa.large_binary()).take(words.indices)
        _, starts, data = ids.buffers()
        at = np.frombuffer(starts, np.int64, len(ids) + 1)[split.offsets].tolist()
        data = memoryview(data or b"")
        return [self._encoded(texts[i].as_py()) if whole else bytes(data[at[i]:at[i + 1]])
                for i, whole in enumerate(special.to_pylist())]

    def ids(self, text: str) -> bytes:
        """The ids of one text."""
        return self.encode(pa.array([text], pa.large_string()))[0]


def token_pieces(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document.

    A document is its text's ids and ``end_id``. Only one longer than
    ``capacity`` is cut, into pieces of that length and a last shorter one;
    ``start`` counts the ids before a piece. ``ids`` are little-endian unsigned
    32-bit numbers. A null or empty text is one piece holding ``end_id``. The
    tokenizer file must exist on every executor.
    """
    ending = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for block, _, _ in text_blocks(batches, "text", 8 << 20):
            rows: list[tuple] = []
            held = 0
            for key, ids in zip(block.column("doc_id").to_pylist(), tokenizer.encode(block.column("text"))):
                ids += ending
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    rows.append((key, piece, start // 4, len(own) // 4, own))
                held += len(ids)
                if held > 8 << 20:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)
        # The worker stays for other tasks and would keep the memory.
        pa.default_memory_pool().release_unused()

    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))
    return source.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds))


def fullest(lengths: Sequence[int], counts: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """``(length, how many)`` of the available lengths that together come closest to ``capacity``.

    Subset sums are the set bits of an integer: adding a piece shifts them.
    Lengths are taken in the given order, and the search ends as soon as the
    capacity is met exactly.
    """
    sums, full = 1, (1 << (capacity + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length, count in zip(lengths, counts):
        left, take = min(count, capacity // length), 1
        while left:
            take = min(take, left)
            grown = (sums | sums << (take * length)) & full
            if grown != sums:
                steps.append((sums, length, take))
                sums = grown
            left -= take
            take *= 2
        if sums >> capacity:
            break
    reached, used = sums.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> reached & 1:
            reached -= take * length
            used[length] = used.get(length, 0) + take
    return list(used.items())


def plan_bins(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """How to fill sequences with pieces of the given lengths (length: how many).

    Minimum bin slack: the longest piece left opens a sequence, and the fullest
    feasible combination of the others joins it; that filling is repeated while
    pieces for it remain, and they are removed. Only counts per length matter,
    so the work is bounded by the number of lengths, whatever the corpus.

    Returns ``(length, first, last, sequence, per_sequence, offset)``: the
    pieces of ``length`` numbered ``first`` to ``last - 1`` go to the sequences
    from ``sequence`` on, ``per_sequence`` in each, from ``offset`` on.
    """
    left = dict(sorted(lengths.items(), reverse=True))
    taken = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        others = fullest(list(left), list(left.values()), capacity - longest) if longest < capacity else []
        left[longest] += 1
        filling = {longest: 1}
        for length, count in others:
            filling[length] = filling.get(length, 0) + count
        times = min(left[length] // count for length, count in filling.items())
        offset = 0
        for length, count in filling.items():
            first = taken[length]
            taken[length] = last = first + times * count
            plan.append((length, first, last, sequence, count, offset))
            offset += length * count
            left[length] -= times * count
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, each sequence at most ``capacity`` tokens long.

    Needs ``doc_id, piece, length``; the other columns stay. ``pieces`` is read
    twice and must be stored. The driver sees one count per length,
    at most ``capacity`` numbers. Pieces of one length are numbered in parallel
    and look their place up in the plan, whose size is bounded by the lengths
    too. Repeated rows are packed as often as they occur.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_bins(counts, capacity)), np.int64).reshape(-1, 6)
    length, first, _, sequence, each, offset = plan.T
    stretches = (length << _NUMBER_BITS) + first
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("length").to_numpy()
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(stretches, (own << _NUMBER_BITS) + number, "right") - 1
            rank = number - first[at]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence[at] + rank // each[at]), pa.array(offset[at] + rank % each[at] * own)],
                names=[*names, "sequence_id", "offset"])

    numbered = number_in_groups(pieces, "length", ["doc_id", "piece"], "_number")
    return numbered.mapInArrow(place, T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``, a row for each piece.

    The ``ids`` of a sequence's pieces, joined by ``offset``, are its tokens;
    ``ids_crc32`` is their checksum. Only keys and lengths are sorted and
    numbered; the ids move once, to join their place.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity=capacity)
                    .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("_row", "doc_id", "piece", "length"), capacity).select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every row of the stored ``documents`` table lies in the sequences, with checksums of the packed ids."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer()).drop("ids")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
