"""Rule-based quality filter: text metrics and a cascade that tries cheap, telling rules first."""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.components import stored
from ledgerworks.llm.texts import WORD_BREAK, text_or_empty

WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 500
REPEATS = 20
SEED = 7


class Rule(NamedTuple):
    """A reason to reject a text: a condition over ``text`` and the metrics."""

    name: str
    rejects: str


RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > size(split(text, '\\n'))"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("capitals", "2 * length(regexp_replace(text, '[^A-Z]+', '')) > word_chars"),
    Rule("exclamations", "5 * length(regexp_replace(text, '[^!]+', '')) > n_words"),
    Rule("no_letters", "2 * length(regexp_replace(text, '\\\\P{L}+', '')) < word_chars"),
)


def _window_codes() -> Column:
    """One number for each three-word window of ``words``: its hash, with its position in the low bits.

    Sorted, equal windows are neighbours. The longer the text, the fewer bits
    are left of the hash, so neighbours are only candidates.
    """
    return F.when(F.size("words") < WINDOW_WORDS, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW_WORDS)))
        .bitwiseAND(F.bitwise_not(F.col("low"))).bitwiseOR(i.cast("bigint"))))


def text_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (all its columns), ``text`` and the metrics.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``# * $ % & | < >``), ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in three-word windows found twice
    or more) and ``base_failed``. Words are split at ASCII white space; a null
    text has none.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), text_or_empty(text).alias("text"))
    split = rows.withColumn("words", F.array_remove(F.split("text", WORD_BREAK), ""))
    sized = split.withColumn("low", F.expr("shiftleft(1L, length(bin(size(words)))) - 1"))
    coded = sized.withColumn("windows", F.sort_array(_window_codes()))
    near = "(x ^ get(windows, i {} 1)) & ~low = 0"
    maybe = coded.withColumn("maybe", F.expr(
        f"filter(windows, (x, i) -> coalesce({near.format('+')}, false) or coalesce({near.format('-')}, false))"))
    # The candidates' whole hashes decide; they are few in most texts.
    window = ", ".join(f"get(words, cast(x & low as int) + {k})" for k in range(WINDOW_WORDS))
    whole = maybe.withColumn("whole", F.expr(f"sort_array(transform(maybe, x -> struct(xxhash64({window}) as code, x & low as at)))"))
    same = "x.code = get(whole, i {} 1).code"
    found = whole.withColumn("places", F.expr(
        f"array_sort(transform(filter(whole, (x, i) -> coalesce({same.format('+')}, false)"
        f" or coalesce({same.format('-')}, false)), x -> x.at))"))
    lines = found.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    # A generated column: filters on the metrics stay above it, or the optimizer would
    # copy the whole computation into each of them.
    counted = lines.select("row", "text", F.inline(F.array(F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(f"aggregate(transform(places, (x, i) -> least({WINDOW_WORDS}L, "
               f"coalesce(get(places, i + 1) - x, {WINDOW_WORDS}L))), 0L, (a, x) -> a + x)").alias("n_repeat_words")))))
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def order_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by texts rejected per second of work, best first.

    Both are measured on a random sample of about ``sample_rows`` rows, which
    stays on the executors. A rule is tried ``REPEATS`` times on every row, and
    the time that a rule without work takes is not counted. The order changes
    the work, never the verdict.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(text_metrics(docs.select(text_or_empty(text).alias("text")).sample(share, SEED)).drop("row"), "rule-sample")
    often = sample.withColumn("time", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def tried(rejects: str) -> tuple[int, float]:
        began = time.monotonic()
        return often.agg(F.count_if(F.expr(rejects))).first()[0], time.monotonic() - began

    tried("n_words < 0")
    idle = min(tried("n_words < 0")[1] for _ in range(2))
    gains = []
    for rule in rules:
        rejected, seconds = tried(rule.rejects)
        gains.append((rejected / max(seconds - idle, 1e-3), rule))
    return [rule for _, rule in sorted(gains, key=lambda x: -x[0])]


def judged(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """:func:`text_metrics` with ``kept``: no rule rejects the text.

    The base limits come first, then the rules in measured order; a rule is
    evaluated only for texts that all before it let pass. Null and empty texts
    are rejected for want of words. An empty table gives an empty result.
    """
    kept = F.when(F.col("base_failed"), False)
    for rule in order_rules(docs, text, rules):
        kept = kept.when(F.expr(rule.rejects), False)
    return text_metrics(docs, text).withColumn("kept", kept.otherwise(True))


def passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with their columns as they were."""
    return judged(docs, text).where("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics and verdict for every row of the stored ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judged(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words", "base_failed", "kept")
