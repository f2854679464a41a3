"""The language of web pages from their text, markup, address and host together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.llm.components import stored
from ledgerworks.llm.markup import read_page
from ledgerworks.llm.ngrams import hashed_ngrams, ngram_counts, row_sums
from ledgerworks.llm.texts import text_blocks, text_or_empty
from ledgerworks.llm.url_filter import url_host

BUCKET_BITS = 16
SAMPLE_PER_LANGUAGE = 400

# Neighbouring n-grams overlap, so a text is worth fewer independent observations.
TEXT_WEIGHT = 0.1
# Pages that a level's parent counts for in its prior.
PARENT_PAGES = 5.0

# Elements around the article whose words may be in another language.
_FRAMES = frozenset({"nav", "footer", "aside"})


def distinct_sample(docs: DataFrame, text: str, language: str, per_language: int) -> DataFrame:
    """``language, text``: of each language's distinct texts the ``per_language`` first by their hash, or all if fewer.

    About twice as many are taken by a share of the hash range first, so that
    neither copies nor large languages meet in one task.
    """
    known = docs.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text")).dropna()
    shares = known.groupBy("language").agg((F.lit(2.0 * per_language) / F.approx_count_distinct("text")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 52))
    first = Window.partitionBy("language").orderBy("place", "text")
    return (known.withColumn("place", place).join(F.broadcast(shares), "language")
            .where(F.col("place") < F.col("share") * float(1 << 52))
            .select("language", "place", "text").distinct()
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_language)
            .select("language", "text"))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows with the same label, its n-gram counts added up."""

    def row(label: str, total: np.ndarray) -> pa.RecordBatch:
        buckets = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays(
            [pa.array([label]), pa.array([buckets.astype("<u4").tobytes()], pa.binary()),
             pa.array([total[buckets].astype("<u8").tobytes()], pa.binary())], names=["label", "buckets", "counts"])

    current, total = None, np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for label, buckets, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if label != current:
                if current is not None:
                    yield row(current, total)
                current, total = label, np.zeros(1 << BUCKET_BITS, np.int64)
            total[np.frombuffer(buckets, "<u4")] += np.frombuffer(counts, "<u4")
    if current is not None:
        yield row(current, total)


def train_text_model(docs: DataFrame, text: str = "text", language: str = "lang",
                     per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each n-gram bucket in each of them.

    Learned from at most ``per_language`` distinct texts of each language. Every
    language counts; each takes half a megabyte.
    """
    sample = distinct_sample(docs, text, language, per_language)
    grams = ngram_counts(sample, "language", "text", BUCKET_BITS, words=False)
    found = list(grams.mapInArrow(_summed, grams.schema).toLocalIterator())
    names = sorted({r[0] for r in found})
    place = {name: k for k, name in enumerate(names)}
    counts = np.ones((1 << BUCKET_BITS, len(names)))
    for label, buckets, own in found:
        counts[np.frombuffer(buckets, "<u4"), place[label]] += np.frombuffer(own, "<u8")
    return names, np.log(counts / counts.sum(axis=0))


def visible_text(markup: str) -> str:
    """The blocks of text on the page, without scripts, styles, comments and what frames the article."""
    page, blocks = read_page(markup)
    seen, open_ = [], [page]
    while open_:
        for child in open_.pop().children:
            if isinstance(child, int):
                seen.append(child)
            elif child.tag not in _FRAMES:
                open_.append(child)
    return "\n".join(blocks[k] for k in sorted(seen))


def text_evidence(pages: DataFrame, logs: np.ndarray, page_id: str, url: str, markup: str) -> DataFrame:
    """``page_id, host, declared, evidence, believed``: log-likelihood and probability of every language by the page's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = (b.set_column(3, "text", pa.array([visible_text(t) for t in b.column(3).to_pylist()], pa.string())) for b in batches)
        for rows, data, offsets in text_blocks(plain, "text"):
            total = np.zeros((rows.num_rows, logs.shape[1]))
            for buckets, first, last in hashed_ngrams(data, offsets, BUCKET_BITS, words=False):
                for k in range(logs.shape[1]):
                    total[:, k] += row_sums(logs[buckets, k], first, last)
            total = TEXT_WEIGHT * (total - total.max(axis=1, initial=-np.inf, keepdims=True)) if total.size else total
            believed = np.exp(total) / np.exp(total).sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], *(pa.array(list(x), pa.list_(pa.float64())) for x in (total, believed))],
                                             names=["page_id", "host", "declared", "evidence", "believed"])

    tag = F.regexp_extract(F.col(markup), r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    return (pages.select(F.col(page_id).cast("bigint").alias("page_id"), url_host(F.col(url)).alias("host"),
                         F.lower(F.coalesce(tag, F.lit(""))).alias("declared"), text_or_empty(markup).alias("text"))
            .mapInArrow(run, "page_id bigint, host string, declared string, evidence array<double>, believed array<double>"))


def identify_languages(pages: DataFrame, names: list[str], logs: np.ndarray, page_id: str = "page_id",
                       url: str = "url", markup: str = "html") -> DataFrame:
    """``page_id, host, declared, language, probability`` for every row of ``pages``.

    Bayes' rule joins four kinds of evidence: the text's likelihood, the
    language that the ``html`` tag declares, the address suffix (``de`` in
    ``x.de``), and the host. How far declarations can be trusted, and how common
    each language is under a suffix and on a host, is counted over all pages by
    grouped sums of the text's verdicts; a host with few pages leans on its
    suffix, and a suffix on the whole web. Pages without text or host are
    judged by what is left; without any trained language all results are null.
    """
    if not names:
        return pages.select(F.col(page_id).cast("bigint").alias("page_id"), url_host(F.col(url)).alias("host"), *(
            F.lit(None).cast(t).alias(n) for n, t in (("declared", "string"), ("language", "string"), ("probability", "double"))))
    seen = stored(text_evidence(pages, logs, page_id, url, markup)
                  .withColumn("suffix", F.element_at(F.split("host", r"\."), -1)), "languages")
    count = len(names)

    def sums(*keys: str) -> DataFrame:
        return seen.groupBy(*keys).agg(F.array(*(F.sum(F.col("believed")[k]) for k in range(count))).alias("seen"),
                                       F.count("*").alias("pages"))

    def smoothed(own: str, parent: str) -> Column:
        # A page's probabilities add up to 1, so the sums add up to the pages.
        return F.zip_with(own, parent, lambda a, b: (a + PARENT_PAGES * b) / (F.col("pages") + PARENT_PAGES))

    even = F.array(*[F.lit(1.0 / count)] * count)
    web = sums().select(F.coalesce("seen", F.array(*[F.lit(0.0)] * count)).alias("seen"), "pages", even.alias("even")).select(smoothed("seen", "even").alias("web"))
    suffixes = sums("suffix").join(F.broadcast(web)).select("suffix", smoothed("seen", "web").alias("of_suffix"), "web")
    hosts = (sums("host", "suffix").join(suffixes, "suffix").select("host", smoothed("seen", "of_suffix").alias("of_host")))
    # How often pages in a language declare this one, against how often any page does.
    declared = (sums("declared").join(F.broadcast(web)).select(
        "declared", F.transform(F.arrays_zip(smoothed("seen", "web").alias("a"), F.col("web").alias("b")),
                                lambda x: F.log(x["a"] / x["b"])).alias("of_declared")))
    joined = seen.join(hosts, "host").join(declared, "declared")
    fused = F.zip_with(F.zip_with("evidence", "of_host", lambda a, b: a + F.log(b)), "of_declared", lambda a, b: a + b)
    best = F.array_max(F.arrays_zip(F.col("fused").alias("log"), F.array(*map(F.lit, names)).alias("name")))
    others = F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("best.log")))
    return (joined.withColumn("fused", fused).withColumn("best", best)
            .select("page_id", "host", "declared", F.col("best.name").alias("language"), (1 / others).alias("probability")))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of the stored ``pages`` table, with text models learned from ``documents``."""
    names, logs = train_text_model(spark.read.parquet(f"{folder}/documents.parquet"))
    return identify_languages(spark.read.parquet(f"{folder}/pages.parquet"), names, logs)
