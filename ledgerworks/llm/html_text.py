"""The main text of web pages, found with a wrapper inferred for each host.

A wrapper is the structure that a host's pages share: containers in order, some
optional, some repeated, with slots for text. It is inferred by aligning page
after page. Where two pages differ in a container, it is a further repetition of
what came just before, or else optional; where they differ in a text, the text is
a slot and not part of the frame. The wrapper then says which slots hold the
article.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.components import stored
from ledgerworks.llm.markup import Element, read_page
from ledgerworks.llm.texts import text_or_empty
from ledgerworks.llm.url_filter import url_host

TEXT = "#"
LONGEST_GROUP = 4
# Partial wrappers of a host, so that no host meets in one task.
PARTS = 16

# Elements around an article, and words that name such elements.
FRAMES = frozenset({"nav", "aside", "footer", "form", "menu", "dialog", "fieldset"})
FRAME_WORDS = frozenset({
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "gdpr", "header", "hidden", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pager", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"})
COMMENT_WORDS = frozenset({"comment", "comments"})


@dataclass
class Part:
    """A container or text slot of a wrapper.

    ``low`` and ``high`` are the least and greatest checksum of a slot's text
    over all pages: equal, the text belongs to the frame. ``chars`` counts its
    characters. ``numbers`` are the slot numbers of the page being aligned.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    low: int = 0
    high: int = 0
    chars: int = 0
    parts: list[Part] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)

    def absorb(self, other: Part) -> None:
        """Takes in a further page's version of this part."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.chars += other.chars
        self.low, self.high = min(self.low, other.low), max(self.high, other.high)
        self.numbers += other.numbers
        self.parts = aligned(self.parts, other.parts) if self.parts or other.parts else []

    def packed(self) -> list:
        return [self.label, self.optional, self.repeated, self.low, self.high, self.chars, [p.packed() for p in self.parts]]

    @staticmethod
    def unpacked(x: list) -> Part:
        return Part(*x[:6], parts=[Part.unpacked(p) for p in x[6]])


def _places(parts: list[Part]) -> dict[str, list[int]]:
    places: dict[str, list[int]] = {}
    for k, part in enumerate(parts):
        places.setdefault(part.label, []).append(k)
    return places


def _repeats(done: list[Part], parts: list[Part], at: int) -> int:
    """The length of the group that begins at ``at`` and repeats the last parts done, 0 if none does."""
    return next((n for n in range(1, LONGEST_GROUP + 1) if n <= min(len(done), len(parts) - at)
                 and all(done[k - n].label == parts[at + k].label for k in range(n))), 0)


def aligned(ours: list[Part], theirs: list[Part]) -> list[Part]:
    """One sequence that fits both: differences become repeated groups or optional parts."""
    done: list[Part] = []
    own, other = _places(ours), _places(theirs)

    def ahead(places: dict[str, list[int]], label: str, at: int) -> int:
        """The next place of a label from ``at`` on, or a large number."""
        found = places.get(label, [])
        k = bisect_left(found, at)
        return found[k] if k < len(found) else 1 << 30

    def take(part: Part) -> None:
        part.optional = True
        done.append(part)

    i = j = 0
    while i < len(ours) or j < len(theirs):
        if i < len(ours) and j < len(theirs) and ours[i].label == theirs[j].label:
            ours[i].absorb(theirs[j])
            done.append(ours[i])
            i, j = i + 1, j + 1
            continue
        for parts, at in ((theirs, j), (ours, i)):
            group = _repeats(done, parts, at)
            if group:
                for k in range(group):
                    done[k - group].absorb(parts[at + k])
                    done[k - group].repeated = True
                i, j = (i, j + group) if parts is theirs else (i + group, j)
                break
        else:
            skip_ours = ahead(own, theirs[j].label, i) - i if j < len(theirs) else 0
            skip_theirs = ahead(other, ours[i].label, j) - j if i < len(ours) else 0
            if i < len(ours) and (j == len(theirs) or skip_ours <= skip_theirs):
                take(ours[i])
                i += 1
            else:
                take(theirs[j])
                j += 1
    return done


def folded(parts: list[Part]) -> list[Part]:
    """``parts`` with each group that repeats what comes just before taken into it."""
    done: list[Part] = []
    at = 0
    while at < len(parts):
        group = _repeats(done, parts, at)
        for k in range(group):
            done[k - group].absorb(parts[at + k])
            done[k - group].repeated = True
        if not group:
            done.append(parts[at])
        at += max(group, 1)
    return done


def structure(element: Element) -> Part:
    """The wrapper of one page; its slots hold the numbers of the blocks of text in them."""
    parts = [structure(c) if isinstance(c, Element) else Part(TEXT, numbers=[c]) for c in element.children]
    return Part(".".join([element.tag, *element.names]), parts=folded(parts))


def text_slots(part: Part) -> Iterator[Part]:
    if part.label == TEXT:
        yield part
    for inner in part.parts:
        yield from text_slots(inner)


def slot_grades(part: Part, total: int, region: int = 1) -> Iterator[tuple[Part, int]]:
    """Every text slot with its grade: 0 in a frame, 1 always the same text, 2 any other, 3 in the main part, 4 in an article.

    A container named like a frame that holds over half of the host's text is none.
    """
    tag, *names = part.label.split(".")
    if part.label == TEXT:
        yield part, region + (region > 1 or part.low != part.high) if region else 0
        return
    if tag in ("html", "body"):
        framed = False
    elif tag == "article":
        framed = not COMMENT_WORDS.isdisjoint(names)
    elif region > 1:
        framed = tag in FRAMES or not (FRAME_WORDS - {"header"}).isdisjoint(names)
    else:
        framed = tag in FRAMES or tag == "header" or not FRAME_WORDS.isdisjoint(names)
    if framed and (tag in FRAMES or 2 * sum(s.chars for s in text_slots(part)) <= total):
        region = 0
    elif region and tag == "article":
        region = 3
    elif region and (tag == "main" or "main" in names):
        region = max(region, 2)
    for inner in part.parts:
        yield from slot_grades(inner, total, region)


def read_pages(pages: DataFrame, page_id: str, url: str, markup: str) -> DataFrame:
    """Each page's structure and blocks of text, with the slot of every block and each slot's checksum and characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows, columns = batch.slice(at, 64), ([], [], [], [], [])
                for page in rows.column(3).to_pylist():
                    root, blocks = read_page(page)
                    tree = structure(root)
                    slot = [0] * len(blocks)
                    sums, chars = [], []
                    for k, part in enumerate(text_slots(tree)):
                        for number in part.numbers:
                            slot[number] = k
                        texts = [blocks[n] for n in part.numbers]
                        sums.append(xxhash.xxh64_intdigest("\n".join(dict.fromkeys(texts))) >> 1)
                        chars.append(sum(map(len, texts)))
                        part.numbers = []
                    for column, value in zip(columns, (json.dumps(tree.packed()), blocks, slot, sums, chars)):
                        column.append(value)
                kinds = (pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], *map(pa.array, columns, kinds)],
                                                 names=["page_id", "url", "host", "shape", "blocks", "slot", "sums", "chars"])

    return (pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"),
                         url_host(F.col(url)).alias("host"), text_or_empty(markup).alias("text"))
            .mapInArrow(run, "page_id bigint, url string, host string, shape string, blocks array<string>, slot array<int>, sums array<bigint>, chars array<bigint>")
            .withColumn("form", F.md5("shape")))


def _one_wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligns the wrappers of neighbouring rows with the same host and part."""

    def row(key: tuple[str, int], wrapper: Part) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]], pa.int32()), pa.array([json.dumps(wrapper.packed())])],
                                          names=["host", "part", "wrapper"])

    key = wrapper = None
    for batch in batches:
        for host, part, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if (host, part) == key:
                wrapper.absorb(Part.unpacked(json.loads(packed)))
                continue
            if wrapper:
                yield row(key, wrapper)
            key, wrapper = (host, part), Part.unpacked(json.loads(packed))
    if wrapper:
        yield row(key, wrapper)


def _with_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Writes each structure's checksums and characters into its slots."""
    for batch in batches:
        packed = []
        for shape, slots in zip(batch.column("shape").to_pylist(), batch.column("slots").to_pylist()):
            tree = Part.unpacked(json.loads(shape))
            for part, found in zip(text_slots(tree), slots or []):
                part.low, part.high, part.chars = found["low"], found["high"], found["chars"]
            packed.append(json.dumps(tree.packed()))
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("form"), pa.array(packed, pa.string())], names=["host", "form", "wrapper"])


def _main_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligns each structure with its host's wrapper and keeps the slots of the best grade it has."""
    for batch in batches:
        kept = []
        for shape, packed in zip(batch.column("shape").to_pylist(), batch.column("wrapper").to_pylist()):
            tree, wrapper = Part.unpacked(json.loads(shape)), Part.unpacked(json.loads(packed))
            slots = list(text_slots(tree))
            for k, part in enumerate(slots):
                # The wrapper has this page's sums and characters already.
                part.numbers, part.low, part.high, part.chars = [k], 1 << 63, -1, 0
            wrapper.absorb(tree)
            grades = [0] * len(slots)
            for part, grade in slot_grades(wrapper, sum(s.chars for s in text_slots(wrapper))):
                for number in part.numbers:
                    grades[number] = grade
            best = max(grades, default=0)
            kept.append([g > 0 and g == best for g in grades])
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("form"), pa.array(kept, pa.list_(pa.bool_()))], names=["host", "form", "kept"])


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` holds the article's blocks in page order, one a line, without
    menus, headers, footers, forms, adverts, notices and readers' comments.
    An ``article`` element counts first, then a ``main`` part; without either,
    all text outside frames that is not the same on all pages of the host, or
    else all text outside frames. A page that is null, empty or all frame has
    an empty text. Pages without a host are aligned with one another. Repeated
    rows stay repeated.
    """
    read = stored(read_pages(pages, page_id, url, markup), "pages")
    slots = (read.select("host", "form", F.posexplode(F.arrays_zip("sums", "chars")).alias("k", "slot")).groupBy("host", "form", "k")
             .agg(F.min("slot.sums").alias("low"), F.max("slot.sums").alias("high"), F.sum("slot.chars").alias("chars"))
             .groupBy("host", "form").agg(F.array_sort(F.collect_list(F.struct("k", "low", "high", "chars"))).alias("slots")))
    shapes = stored(read.groupBy("host", "form").agg(F.first("shape").alias("shape")).join(slots, ["host", "form"], "left"), "shapes")

    schema = "host string, part int, wrapper string"
    single = shapes.mapInArrow(_with_evidence, "host string, form string, wrapper string")
    parts = (single.select("host", F.pmod(F.xxhash64("form"), F.lit(PARTS)).cast("int").alias("part"), "wrapper")
             .repartition("host", "part").sortWithinPartitions("host", "part", "wrapper").mapInArrow(_one_wrapper, schema))
    wrappers = (parts.withColumn("part", F.lit(0)).repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(_one_wrapper, schema)
                .select("host", "wrapper"))
    kept = stored(shapes.select("host", "form", "shape").join(wrappers, "host").mapInArrow(_main_slots, "host string, form string, kept array<boolean>"), "slots")

    main = F.filter(F.arrays_zip("blocks", "slot"), lambda b: F.get(F.col("kept"), b["slot"]))
    return (read.join(kept, ["host", "form"]).select("page_id", "url", F.array_join(F.transform(main, lambda b: b["blocks"]), "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the stored ``pages`` table."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
