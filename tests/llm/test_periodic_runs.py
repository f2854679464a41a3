"""Periodic runs against a word-by-word search, and on odd and very long texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np

from ledgerworks.llm.periodic_runs import periodic_runs, repetition_report, word_runs


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """All runs of at least 6 words and 4 periods, found by comparing every pair of words."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(words[start + p:end] == words[start:end - p] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rnd: random.Random, length: int) -> list[str]:
    """Made-up words in which short sequences repeat."""
    words: list[str] = []
    while len(words) < length:
        root = [rnd.choice("abc") for _ in range(rnd.randrange(1, 9))]
        words += (root * rnd.randrange(1, 9))[:rnd.randrange(1, 60)]
    return words


def test_runs_equal_a_search_over_all_pairs(spark):
    rnd = random.Random(3)
    texts = [" ".join(repetitive(rnd, rnd.randrange(90))) for _ in range(300)]
    texts += [None, "", " \t\n", "\x0b a  a\na\ta\ra a\x0c", "é é é é é é", "a a " * 9, "one two " * 5000]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "b b b b b b b", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = sorted(periodic_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = runs_of(words) if len(words) < 5000 else [(0, 10_000, 2)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (r.doc_id, r.n_words, [tuple(x) for x in r.runs]) == (doc_id, len(words), runs)
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_report_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "x y x y x y x y z a a a a a a b"), (2, "a b c"), (3, None)], "doc_id bigint, text string")
    first, plain, empty = sorted(repetition_report(docs).collect())
    assert tuple(first)[:6] == (1, 2, 9, 6, 1, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,8,2\n9,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x y z a b").hexdigest()
    assert tuple(plain)[1:6] == (0, None, None, None, None)
    assert plain.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert empty.runs_sha256 == empty.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert repetition_report(docs.limit(0)).count() == 0


def test_a_million_equal_words_take_seconds():
    began = time.process_time()
    runs = word_runs(np.zeros(1_000_000, np.int32), np.zeros(1_000_000, np.int64))
    assert [x.tolist() for x in runs] == [[0], [1_000_000], [1]]
    assert time.process_time() - began < 30
