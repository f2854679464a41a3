"""Personal data in texts: strict patterns, and candidate spans judged by boosted trees."""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.boosting import BoostedTrees
from ledgerworks.llm.texts import text_or_empty

# Found by pattern alone, then found by the model, in the order they are listed.
STRICT_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("contact", "secret", "number")

# Words that follow "password:" and the like without being one.
PLAIN_WORDS = ("required optional none null true false string missing invalid expired wrong the they a an this your it we you "
               "how what why when never always enter reset forgotten text value default empty unknown changed").split()

PRECISION = 0.99
CONTEXT = 40

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_TOKEN = frozenset(string.ascii_letters + string.digits + "_+/=-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_SIGN = re.compile(r"[=:]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){7,}")
_SPELLED = re.compile(r"(?i)(?<![\w.+-])[\w.+-]{1,64} ?[\[({]at[\])}] ?[\w-]{1,64}(?: ?(?:[\[({]dot[\])}]|\.) ?[\w-]{1,64}){1,8}")
_TELLING = re.compile(r"(?i)token|secret|passw|api.?key|credential|bearer|auth")
_GIVEN = re.compile(r"[=:]+>?[ \t]{0,8}(?:(?i:bearer|basic)[ \t]+)?(?:\"([^\"\s]+)\"|'([^'\s]+)'|[\"']?([^\s\"'()<>\[\]{},;&]+))")
# A telling word that ends right before = or :, but not in words such as author, secretary and tokenizer.
_NAMED = re.compile(r"(?i)(?:token(?!i)|secret(?!ar)|passw|api.?key|credential|bearer|auth(?!or(?!iz)|en))[\w-]{0,24}[\"']?[ \t]{0,8}$")
_PERSONAL = re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|card|account|iban|ssn|social security|passport|contact)\b")
_HARMLESS = re.compile(r"(?i)order|invoice|version|commit|isbn|page|ticket|build|part|serial|total|population|hash|checksum|revision")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _back(text: str, end: int, stop: int, allowed: frozenset) -> int:
    """Where the run of allowed characters before ``end`` begins, not before ``stop``."""
    while end > stop and text[end - 1] in allowed:
        end -= 1
    return end


def strict_spans(text: str) -> list[Span]:
    """E-mail and IPv4 addresses, card numbers and international phone numbers.

    Leftmost matches of each kind that do not overlap, ordered by kind and start.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = _back(text, at, free, _LOCAL), _DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            found.append(Span("email", start, free))
        at = text.find("@", max(at + 1, free))
    if _DIGITS.search(text):
        found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span("card", *m.span()))
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def named_values(text: str) -> list[Span]:
    """What stands after a telling word and ``=`` or ``:``, without quotes and closing punctuation."""
    found, free = [], 0
    for sign in _SIGN.finditer(text):
        if sign.start() < free or not _NAMED.search(text, max(0, sign.start() - CONTEXT), sign.start()):
            continue
        value = _GIVEN.match(text, sign.start())
        if value:
            start, end = value.span(value.lastindex)
            if value.lastindex == 3:
                end = start + len(value[3].rstrip(".:!?"))
            if start < end:
                found.append(Span("secret", start, end))
                free = end
    return found


def candidates(text: str) -> list[Span]:
    """Spans that may be personal: spelled-out addresses, tokens, long or grouped numbers.

    A token is proposed if it is long and mixed, or whatever it looks like if a
    telling word and ``=`` or ``:`` stand before it. Candidates overlap, and
    most of them are harmless; the model decides.
    """
    found = [Span("contact", *m.span()) for m in _SPELLED.finditer(text)] if re.search(r"(?i)[\[({]at[\])}]", text) else []
    named, free = named_values(text), 0
    found += named
    for digits in _DIGITS.finditer(text):
        if digits.start() < free:
            continue
        start, end = _back(text, digits.start(), free, _TOKEN), digits.end()
        while end < len(text) and text[end] in _TOKEN:
            end += 1
        free = end
        if end - start >= 16 and not text[start:end].isdigit() and not any(s.start <= start and end <= s.end for s in named):
            found.append(Span("secret", start, end))
    return found + [Span("number", *m.span()) for m in _NUMBER.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format of a span and the words near it, as numbers."""
    own = text[span.start:span.end]
    before, after = text[max(0, span.start - CONTEXT):span.start], text[span.end:span.end + CONTEXT]
    groups = _DIGITS.findall(own)
    letters = sum(map(str.isalpha, own))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:]))
    return [LEARNED_KINDS.index(span.kind), len(own), sum(map(len, groups)), letters, sum(map(str.isupper, own)),
            len(set(own)) / len(own), changes / len(own), len(groups), max(map(len, groups), default=0),
            min(map(len, groups), default=0), sum(c in "-_/" for c in own), own.count("."), own.count(" "), "(" in own,
            all(c in string.hexdigits for c in own), before.rstrip(" \"'")[-1:] in ("=", ":"),
            bool(_TELLING.search(before)), bool(_PERSONAL.search(before)), bool(_HARMLESS.search(before)),
            bool(re.match(r"(?:19|20)[0-9]{2}[-./ ]", own)), after[:1].isalnum(),
            before[-1:] in ("\"", "'"), sum(c in "aeiouAEIOU" for c in own) / len(own)]


def made_examples(count: int, seed: int) -> list[tuple[str, Span, int]]:
    """Made-up texts with one candidate each, and whether it is personal.

    Half of them hold secrets of any length, national phone or account numbers and spelled-out
    addresses; the others hold look-alikes: dates, versions, order numbers,
    amounts, checksums, compound words and plain words where a secret could stand.
    """
    rnd = random.Random(seed)
    digits = lambda n: "".join(rnd.choices(string.digits, k=n))
    word = lambda: "".join(rnd.choices(string.ascii_lowercase, k=rnd.randint(2, 9)))
    mixed = lambda: "".join(rnd.choices(rnd.choice(["0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits]), k=rnd.randint(16, 64)))
    letters = lambda: "".join(rnd.choices(string.ascii_letters, k=rnd.randint(12, 48)))
    short = lambda: "".join(rnd.sample(word() + word() + digits(rnd.randint(1, 4)) + rnd.choice(["", "!", "#", "X"]), k=6)) + digits(rnd.randint(0, 2)) + word()[:rnd.randint(0, 4)]
    chosen = lambda: word() + word() + digits(rnd.randint(1, 4)) + rnd.choice(["", word()[:2]])
    named = lambda value: rnd.choice(["token", "secret", "api_key", "password", "passwd", "db_password", "auth"]) + rnd.choice(["=", " = ", ": ", "=\"", " = \"", ": '"]) + value
    personal: list[Callable[[], str]] = [
        lambda: named(rnd.choice([letters, short, chosen])()),
        lambda: rnd.choice(["token = \"", "secret: ", "api_key=", "password = '", "TOKEN = \"", "Authorization: Bearer ", "password="]) + mixed(),
        lambda: rnd.choice(["AKIA", "ghp_", "sk-"]) + "".join(rnd.choices(string.ascii_uppercase + string.digits, k=rnd.randint(16, 36))),
        lambda: rnd.choice(["call ", "phone: ", "tel ", "mobile "]) + rnd.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)} {digits(3)} {digits(4)}"]),
        lambda: rnd.choice(["account ", "card ", "iban ", "passport "]) + rnd.choice([digits(12), digits(16), f"{digits(4)} {digits(4)} {digits(4)}"]),
        lambda: f"{word()} {rnd.choice(['(at)', '[at]'])} {word()} {rnd.choice(['(dot)', '[dot]', '.'])} com",
    ]
    harmless: list[Callable[[], str]] = [
        lambda: rnd.choice(["token", "secret", "password", "api key", "credentials", "auth"]) + rnd.choice(["=", " = ", ": "]) + rnd.choice(PLAIN_WORDS),
        lambda: rnd.choice(["commit ", "checksum ", "hash ", "revision "]) + mixed(),
        lambda: f"{rnd.randint(1900, 2030)}-{rnd.randint(10, 12)}-{rnd.randint(10, 28)} {digits(2)}",
        lambda: rnd.choice(["order ", "invoice ", "ticket ", "isbn ", "total ", "population "]) + digits(rnd.randint(8, 16)),
        lambda: "-".join([word(), digits(2), word(), word(), word()]),
        lambda: " ".join(digits(rnd.randint(1, 3)) for _ in range(8)),
        lambda: digits(rnd.randint(8, 14)),
        lambda: f"{rnd.randint(1900, 2020)} - {rnd.randint(1900, 2020)}",
    ]
    rows: list[tuple[str, Span, int]] = []
    while len(rows) < count:
        label = rnd.randrange(2)
        text = " ".join([word(), word(), word(), rnd.choice(personal if label else harmless)()]) + rnd.choice(["", " ", ". ", "\" "]) + rnd.choice(["", " " + word()])
        found = candidates(text)
        if found:
            rows.append((text, found[0], label))
    return rows


@lru_cache(maxsize=1)
def trained_model() -> tuple[BoostedTrees, dict[str, float]]:
    """The trees and, for each learned kind, the score from which a span is personal.

    Thresholds are calibrated on examples that the trees have not seen: the
    lowest score above which at least ``PRECISION`` of the spans are personal.
    """
    parts = [made_examples(3000, seed=1), made_examples(3000, seed=2)]
    x, y = ([np.array([features(t, s) for t, s, _ in p], float) for p in parts], [np.array([k for _, _, k in p]) for p in parts])
    model = BoostedTrees().fit(x[0], y[0])
    scores, limits = model.predict(x[1]), {}
    for k, kind in enumerate(LEARNED_KINDS):
        own = np.flatnonzero(x[1][:, 0] == k)
        own = own[np.argsort(-scores[own], kind="stable")]
        precise = np.flatnonzero(np.cumsum(y[1][own]) >= PRECISION * np.arange(1, len(own) + 1))
        limits[kind] = max(0.5, float(scores[own[precise[-1]]])) if len(precise) else np.inf
    return model, limits


def personal_spans(text: str, model: BoostedTrees, limits: dict[str, float]) -> list[Span]:
    """Strict spans, then learned ones that overlap none before them, ordered by kind and start."""
    found = strict_spans(text)
    proposed = candidates(text)
    if proposed:
        scores = model.predict(np.array([features(text, s) for s in proposed], float))
        starts, ends = _merged(found)
        for k in np.argsort(-scores, kind="stable"):
            span = proposed[k]
            place = bisect_left(starts, span.end)
            if scores[k] >= limits[span.kind] and not (place and ends[place - 1] > span.start):
                starts.insert(place, span.start)
                ends.insert(place, span.end)
                found.append(span)
    order = (*STRICT_KINDS, *LEARNED_KINDS)
    return sorted(found, key=lambda s: (order.index(s.kind), s.start))


def _merged(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover, in order and without overlaps."""
    starts: list[int] = []
    ends: list[int] = []
    for span in sorted(spans, key=lambda s: s.start):
        if ends and span.start < ends[-1]:
            ends[-1] = max(ends[-1], span.end)
        else:
            starts.append(span.start)
            ends.append(span.end)
    return starts, ends


def span_lists(text: Column) -> Column:
    """``kind:start:end`` of all personal data in a text, joined by commas (characters, end exclusive)."""
    model, limits = trained_model()

    @F.pandas_udf("string")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in personal_spans(t, model, limits)))

    return find(text)


def redacted(text: Column) -> Column:
    """The text with each piece of personal data replaced by its kind, as in ``<EMAIL>``."""
    model, limits = trained_model()

    def clean(value: str) -> str:
        parts, free = [], 0
        for span in sorted(personal_spans(value, model, limits), key=lambda s: (s.start, -s.end)):
            if span.end <= free:
                continue
            parts += [value[free:span.start], f"<{span.kind.upper()}>"]
            free = span.end
        return "".join([*parts, value[free:]])

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return replace(text)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans`` of every row of ``docs``; see :func:`span_lists`.

    Null and empty texts have no spans. Repeated rows stay repeated.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), span_lists(text_or_empty(text)).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of the stored ``documents`` table, counted by strict kind.

    ``base_sha256`` is the digest of the strict spans alone.
    """
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    spans = F.split("spans", ",")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda x: F.substring_index(x, ":", 1).isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in STRICT_KINDS),
        F.sha2(F.array_join(of(*STRICT_KINDS), ",").cast("binary"), 256).alias("base_sha256"), "spans")
