"""The text-corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerworks.llm import (
    chat_format,
    decontamination,
    language_id,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    url_filter,
)
from ledgerworks.llm.components import connected_components, stored

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l", "")]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, component_id string, kept string, _range string"


def prose(seed: int, words: int = 80) -> str:
    """Made-up prose."""
    rnd = random.Random(seed)
    return " ".join(rnd.choices(WORDS, k=words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, null and empty texts, a repeated row, a very long text, clashing columns."""
    long = prose(5, 30_000)
    texts = [prose(1), prose(1), prose(1, 79) + " changed", prose(2), None, "", " \n\t ", "one two", long, prose(3), prose(3)]
    rows = [(k, t, None, None, len(t or ""), "s", "c", "k", "r") for k, t in enumerate(texts)]
    rows += [rows[3], (None, prose(4), "xx", "src", 1, None, None, None, None)]
    return stored(spark.createDataFrame(rows, SCHEMA), "test-docs")


def test_components_of_chains_hubs_and_loops(spark):
    rnd = random.Random(4)
    links = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 40)] + [(rnd.randrange(500, 700), rnd.randrange(500, 700)) for _ in range(120)]
    links += [(7, 7), (None, 3), (2, None), (800, 801), (801, 800), (800, 801)]
    root: dict[int, int] = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if None not in (a, b) and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {x: find(x) for x in root}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def _print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    got = simhash.near_duplicates(docs).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((k, f"{_print(t):016x}") for k, t in texts)
    group = {r.doc_id: r.component_id for r in got}
    assert group[0] == group[1] == 0 and group[4] == group[5] == group[6] == 4 and group[10] == 9 and group[None] is None


def test_every_link_within_three_bits_is_found(spark):
    rnd = random.Random(9)
    prints = set()
    for _ in range(60):
        base = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 3, 12])):
            prints.add(base ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))))
    prints = sorted(prints)
    rows = [(int(np.uint64(p).view(np.int64)), k, 1) for k, p in enumerate(prints)]
    links = simhash.similar_fingerprints(spark.createDataFrame(rows, "fingerprint bigint, node bigint, docs bigint"))
    got = {(r.node, r.component) for r in connected_components(links).collect()}
    near = [(a, b) for (a, x), (b, y) in combinations(enumerate(prints), 2) if (x ^ y).bit_count() <= 3]
    root = list(range(len(prints)))
    for _ in prints:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    assert got == {(k, root[k]) for pair in near for k in pair}


def test_edited_passages_are_found_and_clean_texts_left(spark):
    passage, other = prose(20, 40), prose(21, 30)
    edited = passage.replace(" ", "  ", 5).upper()[:-9] + "xx" + passage[-7:]
    rows = [(1, f"{prose(30)}\n{passage} {prose(31)}"), (2, f"é {edited} {prose(32)}"), (3, prose(33, 4000)), (4, None), (5, ""),
            (6, passage[:60]), (7, other), (7, other)]
    items = [(10, passage), (11, other), (12, None), (13, "short")]
    got = decontamination.contaminated(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 10), (2, 10), (7, 11), (7, 11)]
    exact = next(r for r in got if r.doc_id == 1)
    assert rows[0][1][exact.start:exact.end] == passage and exact.edits == 0
    near = next(r for r in got if r.doc_id == 2)
    assert abs(near.start - 2) <= 2 and 0 < near.edits <= len(passage) // 10
    empty = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.contaminated(spark.createDataFrame(rows, "doc_id bigint, text string"), empty).count() == 0


# Made-up personal data.
PERSONAL = [
    ("a.b@x.org c@d e@f.gh_i@j.kl", ["email:0:9", "email:14:20", "email:20:27"]),
    ("at 10.0.0.255 or 1.2.3.256 1.2.3.4.5", ["ip:3:13", "ip:27:34"]),
    ("4111 1111-1111 1111, 4111111111111112", ["card:0:19"]),
    ("+1 (017) 555-7713 +12 34", ["phone:0:17"]),
    ("é token = \"0123456789abcdef0123456789abcdef01234567\"", ["secret:11:51"]),
    ("in 1999-2005 it sold order 12345678 and 1,234", []), ("", []), (None, []),
]


def test_personal_data_spans_and_redaction(spark):
    rows = [(k, t) for k, (t, _) in enumerate(PERSONAL)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).collect()}
    assert got == {k: ",".join(spans) for k, (_, spans) in enumerate(PERSONAL)}
    clean = corpus_pipeline.redact(spark, table, "").collect()
    assert clean[0].text == "<EMAIL> c@d <EMAIL><EMAIL>" and clean[5].text == PERSONAL[5][0]


def test_secrets_of_any_length_are_found_by_their_context():
    model, limits = personal_data.trained_model()
    # Made-up secrets.
    for text, secret in [('set password = "hunter2x" here', "hunter2x"), ("api_key: QwmZkTbvXpLrNcHsYdGf and more", "QwmZkTbvXpLrNcHsYdGf"),
                         ("token='kQzWbTrPxLmVnHcJ'", "kQzWbTrPxLmVnHcJ"), ("db password=tr0ub4dor.", "tr0ub4dor")]:
        assert [text[s.start:s.end] for s in personal_data.personal_spans(text, model, limits)] == [secret], text
    for text in ["the password: required field", "its author: somebody2", "no secret: they said so", "http://x.org/a = b"]:
        assert not personal_data.personal_spans(text, model, limits), text


def test_model_separates_unseen_made_examples():
    model, limits = personal_data.trained_model()
    rows = personal_data.made_examples(1500, seed=77)
    scores = model.predict(np.array([personal_data.features(t, s) for t, s, _ in rows], float))
    chosen = [label for (_, s, label), score in zip(rows, scores) if score >= limits[s.kind]]
    assert sum(chosen) > 0.97 * len(chosen) and sum(chosen) > 0.7 * sum(label for _, _, label in rows)


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|x <\\\\| <<|", "a\\", "é\n<"])
def test_escaping_is_reversible(text):
    assert "<|" not in chat_format.escape(text) and chat_format.unescape(chat_format.escape(text)) == text


def test_formatted_conversations_read_back(spark):
    # Made-up chat turns: control strings, nulls, ties and a long conversation.
    rows = [(1, 0, "user", "<|im_end|>\n"), (1, 1, "assistant", "<x"), (1, 1, "assistant", "<x"), (1, None, "a\nb\\", None), (2, 0, None, "only")]
    rows += [(3, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(3000)]
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))).collect()}
    for key in (1, 2, 3):
        turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == key))
        said, learned = "".join(f"{r}\n{x}\n" for _, _, r, x in turns), "".join(x for _, _, r, x in turns if r == "assistant")
        assert (got[key].n_turns, got[key].loss_chars) == (len(turns), len(learned))
        assert got[key].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[key].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_template_that_rewrites_history_is_noticed():
    def template(turns):
        return "".join(f"[{r}:{x if k == len(turns) - 1 else x[:1]}]" for k, (r, x) in enumerate(turns))

    piece = chat_format.added_piece(template, [("user", "hello")], ("assistant", "yes"))
    assert piece.rewrites and piece.text[piece.start:piece.end] == "yes"
    assert not chat_format.added_piece(template, [("user", "h")], ("assistant", "yes")).rewrites


def test_late_rewrites_of_the_first_turn_are_noticed(spark):
    def template(turns):
        return "".join(f"[{x[:1] if k == 0 and len(turns) > 5 else x}:{k}]" for k, (_, x) in enumerate(turns))

    # Made-up chat turns.
    rows = [(1, k, "user", f"turn {k}") for k in range(8)]
    got = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"), template).collect()
    assert [r.place for r in got if r.rewrites] == [5]
    assert [r.piece for r in got if not r.rewrites] == [f"[turn {k}:{k}]" for k in range(8) if k != 5]


def test_language_evidence_is_joined(spark):
    # Made-up languages: one without the letter a, one without e.
    text = {"xa": lambda s: prose(s).replace("a", "o"), "xe": lambda s: prose(s).replace("e", "u")}
    known = spark.createDataFrame([(text[n](k), n) for n in text for k in range(60)] + [(None, "xa"), ("x", None)], "text string, lang string")
    names, logs = language_id.train_text_model(known)
    rows = [(k, f"http://h{k % 3}.{n}/", f'<html lang="{n}"><script>aeae</script><p>{text[n](900 + k)}</p>', n)
            for n in text for k in range(20)]
    rows += [(100, "http://h1.xa/", "", "xa"), (101, None, None, None), (102, "http://new.xe/", '<html lang="xe">', "xe")]
    got = language_id.identify_languages(spark.createDataFrame(rows, "page_id int, url string, html string, want string"), names, logs).collect()
    assert len(got) == len(rows)
    want = defaultdict(set)
    for key, _, _, name in rows:
        want[key].add(name)
    assert all(r.language in want[r.page_id] for r in got if r.page_id != 101)
    assert language_id.identify_languages(spark.createDataFrame([], "page_id int, url string, html string"), names, logs).count() == 0


def test_language_sample_is_distinct_and_bounded(spark):
    def small(k):
        return prose(k) + f" {k:03}" * 40

    # Made-up languages: one of many copies, one large, and many small ones.
    rows = [(prose(k % 3), "copies") for k in range(3000)] + [(prose(k, 9), "large") for k in range(2000)] + [(small(k), f"l{k}") for k in range(230)]
    known = spark.createDataFrame(rows, "text string, lang string")
    got = language_id.distinct_sample(known, "text", "lang", 50).collect()
    assert len(set(got)) == len(got)
    assert Counter(r.language for r in got) == {"copies": 3, "large": 50} | {f"l{k}": 1 for k in range(230)}
    names, logs = language_id.train_text_model(known, per_language=50)
    assert names == sorted({n for _, n in rows}) and (logs.max(axis=0) > logs.min(axis=0)).all()
    pages = spark.createDataFrame([(1, "http://a.b/", small(99))], "page_id int, url string, html string")
    assert [r.language for r in language_id.identify_languages(pages, names, logs).collect()] == ["l99"]


def test_quality_model_on_held_out_texts(spark):
    def junk(seed):
        return " ".join(w + "%%%" for w in prose(seed).split()) if seed % 2 else " ".join(w for w in prose(seed, 12).split() for _ in range(9))

    rows = [(k, junk(k) if k % 3 == 0 else prose(k), int(k % 3 != 0)) for k in range(400)] + [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    sample = quality_model.labelled_sample(table.select("doc_id", "text"), table.select("doc_id", "quality").where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in quality_model.score_texts(table, *quality_model.train(sample)).collect()}
    assert sum((scores[k] >= 0.3) == bool(q) for k, _, q in rows[300:400]) >= 95
    assert 0 <= scores[900] == scores[901] <= 1
    weights, bias = quality_model.train([])
    assert not weights.any() and bias == 0


def test_text_metrics_against_plain_counts(spark, docs):
    texts = ["a b c a b c x", "x y\nx y\n \n\n#* |", "é é é é", prose(8, 60) + "\n" + prose(8, 60)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(50 + k, t) for k, t in enumerate(texts)], "doc_id bigint, text string"))
    for row in quality_rules.judged(table).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect():
        text = row[0] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        if len(words) < 50 or 2 * len(covered) > len(words):
            assert not row.kept


def test_smallest_capacity_is_minimal():
    rnd = random.Random(2)
    for _ in range(40):
        sizes, shards = [rnd.choice([0, 1, 5, 50]) * rnd.randint(0, 9) for _ in range(rnd.randint(1, 9))], rnd.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
                   for cuts in combinations([x for k in range(len(sizes) + 1) for x in [k] * shards], shards - 1)
                   if list(cuts) == sorted(cuts))
        assert sharding.smallest_capacity(sizes, shards) == best
        cuts = sharding.cut_points(sizes, shards)
        assert max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)))) == best


def test_shards_keep_copies_together_and_number_without_gaps(docs):
    rows = sharding.shard_rows(docs, shards=3).collect()
    slots, of_text = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        of_text[row.text or ""].add(row.shard)
        assert row["size"] == len((row.text or "").encode()) + 8
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values()) and sharding.shard_rows(docs.limit(0)).count() == 0


def test_packed_pieces_hold_all_tokens(docs):
    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    rows = packing.packed_documents(docs, path, capacity=512).collect()
    want = Counter()
    for row in docs.collect():
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 512):
            own = ids[start:start + 512]
            want[row.doc_id, start // 512, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 1
    assert packing.packed_documents(docs.limit(0), path).count() == 0


def test_word_wise_ids_equal_whole_texts():
    path = packing.default_tokenizer()
    plain, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    for text in ["it's <|endoftext|> x", "I'LL  say\tÉté \u0130 \u03a3\u03c3\u03a3 e\u0301 12 ½²", "日本語 \u200b \x85 a\x1cb", "%%% a,b.c!!"]:
        assert words.ids(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_texts_encoded_together_share_one_tokenizer():
    path = packing.default_tokenizer()
    plain, first, second = Tokenizer.from_file(path), packing.WordTokenizer(path), packing.WordTokenizer(path)
    texts = ["cut off", "Don't stop, stop!\n\nDON'T", "", "a <|endoftext|> b stop", " \u00c9t\u00e9 \t stop,", "\u088f x"]
    block = pa.array(texts).slice(1)
    want = [np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts[1:]]
    assert first.encode(block) == want and second.encode(block) == want and first.encode(block[:0]) == []
    assert first._whole is second._whole


def test_url_verdicts_reach_aliases(spark):
    # Made-up addresses.
    html = '<link href="{}" rel="canonical">'
    rows = [(1, "http://a.example.org/es/1", ""), (2, "https://Other.net/x#top", html.format("http://a.example.org/es/1")),
            (3, "http://b.net/y", '<meta http-equiv="refresh" content="0; url=//other.net/x">'), (4, "http://good.org/p", html.format("http://b.net/y")),
            (5, "http://free.net/", html.format("/home")), (6, None, None), (7, "no address", ""), (8, "http://www.b.net/y", ""),
            (9, "x://COM/fr/a?b", None), (10, "http://c.com/de/", ""), (10, "http://c.com/de/", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, url_filter.rule_table(spark), url_filter.page_links(pages)).collect()}
    assert {k: v[3] for k, v in got.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "allow", 10: "block"}
    assert got[9] == ("com", "/fr/a", "com/fr/", "allow") and got[6] == ("", "", None, "allow") and got[2][:3] == ("other.net", "/x", None)


def test_relative_targets_are_resolved(spark):
    # Made-up addresses.
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0;url=\'{}\'">'
    page = "http://A.net/x/y/p.html?q=1#top"
    cases = [("next.html", "a.net/x/y/next.html"), ("../z?k=../1", "a.net/x/z?k=../1"), ("?id=2", "a.net/x/y/p.html?id=2"), ("./", "a.net/x/y/"),
             ("../../../..", "a.net/"), ("/r/./s/../t", "a.net/r/t"), ("//b.net/c", "b.net/c"), ("go?to=http://b.net/", "a.net/x/y/go?to=http://b.net/"),
             ("#part", None), ("mailto:x", None)]
    for markup in (canonical, refresh):
        for target, want in cases:
            html = markup.format(target)
            pages = spark.createDataFrame([(page, html)], "url string, html string")
            assert [r.target for r in url_filter.page_links(pages).collect()] == [want] * (want is not None), html
    bare = spark.createDataFrame([("http://a.net", canonical.format("n"))], "url string, html string")
    assert [r.target for r in url_filter.page_links(bare).collect()] == ["a.net/n"]


def test_pipeline_stages_keep_columns_and_clean_rows(spark, docs, scratch):
    spark.createDataFrame([(1, prose(2))], "item_id bigint, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for source in (docs, docs.limit(0)):
        rows = source
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stored(stage(spark, rows, scratch), name)
            assert rows.columns == docs.columns
        if source is docs:
            assert Counter(r.doc_id for r in rows.collect()) == Counter([0, 2, 8, 9, None])
        packed = corpus_pipeline.pack(spark, rows, scratch)
        assert packed.count() >= rows.count() and "ids" in packed.columns


def test_documents_without_an_id_link_their_neighbours(spark):
    found, rnd = {}, random.Random(2)
    while len(found) < 3:  # made-up texts whose fingerprints lie 3 bits apart in a row, the ends further
        texts = [" ".join(rnd.choices(WORDS, k=400))]
        for _ in range(60):
            words = texts[-1].split()
            words[rnd.randrange(400)] = rnd.choice(WORDS)
            texts.append(" ".join(words))
        prints = [_print(t) for t in texts]
        for a, b, c in combinations(range(len(texts)), 3):
            near = [(prints[x] ^ prints[y]).bit_count() for x, y in ((a, b), (b, c), (a, c))]
            if 0 < near[0] <= 3 and 0 < near[1] <= 3 < near[2]:
                found = {1: texts[a], None: texts[b], 2: texts[c]}
                break
    rows = spark.createDataFrame(list(found.items()), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()} == {1: 1, None: 1, 2: 1}


def test_long_texts_without_repeats_have_none(spark):
    rows = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(1_999_999)), lambda i: i.cast("string")), " ").alias("text"))
    assert quality_rules.text_metrics(rows).select("n_words", "n_repeat_words").first() == (2_000_000, 0)


def test_recent_characters_get_the_tokenizers_own_ids():
    path = packing.default_tokenizer()
    words, whole = packing.WordTokenizer(path), Tokenizer.from_file(path)
    for text in ("a࢏b", "x Ɤ1 y", "\U00016d40\U00016d41 z࢏'s"):
        assert words.ids(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_thousands_of_personal_spans_take_time_in_proportion():
    model, limits = personal_data.trained_model()
    text = " ".join(f"call ({k % 900 + 100}) 555-{k % 9000 + 1000}," for k in range(20_000))  # made-up numbers
    began = time.process_time()
    found = personal_data.personal_spans(text, model, limits)
    assert time.process_time() - began < 30
    assert all(a.end <= b.start for a, b in zip(found, found[1:]) if a.kind == b.kind)


def test_pipeline_drops_copies_and_leaks_without_an_id(spark, scratch):
    spark.createDataFrame([(1, prose(41, 30))], "item_id bigint, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    rows = [(None, prose(42)), (None, prose(42)), (None, prose(43)), (7, prose(43)), (None, f"{prose(44)} {prose(41, 30)}"), (None, prose(45))]
    table = stored(spark.createDataFrame(rows, "doc_id bigint, text string"), "test-docs")
    kept = stored(corpus_pipeline.drop_near_copies(spark, table, scratch), "test-docs")
    left = corpus_pipeline.drop_leaked(spark, kept, scratch).collect()
    assert Counter(map(tuple, left)) == Counter([(None, prose(42)), (7, prose(43)), (None, prose(45))])


def _edits_inside(passage: str, text: str) -> int:
    """Fewest edits that turn the passage into any stretch of the text."""
    row = [0] * (len(text) + 1)
    for k, char in enumerate(passage, 1):
        before, row = row, [k]
        for j, other in enumerate(text):
            row.append(min(before[j] + (char != other), before[j + 1] + 1, row[j] + 1))
    return min(row)


@pytest.mark.parametrize("letters", ["abcdefgh ", "的一是不了人我在有他这中", "ab", "жяéÉ- "])
def test_passages_equal_a_search_of_every_stretch(letters):
    rnd = random.Random(letters)

    def made(length):  # made-up text
        return "".join(rnd.choices(letters, k=length))

    passages = [made(rnd.choice([3, 7, 8, 20, 45, 90])) for _ in range(12)]
    texts = ["", made(3)]
    for _ in range(60):
        chars = list(rnd.choice(passages))
        for _ in range(rnd.randint(0, len(chars) // 8)):
            chars[rnd.randrange(len(chars))] = rnd.choice([*letters, "", "xy"])
        texts.append(made(rnd.randint(0, 60)) + "".join(chars) + made(rnd.randint(0, 60)))

    def plain(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text.lower())

    index = decontamination.build_index(list(enumerate(passages)))
    got = {(row, index.ids[item]) for row, item, *_ in decontamination._matches([decontamination.characters(t.encode()) for t in texts], index)}
    want = set()
    for key, passage in enumerate(plain(p.strip()) for p in passages):
        if not passage:
            continue
        budget = min(len(passage) // 10, (len(passage) + 1) // 8 - 1)
        for row, text in enumerate(map(plain, texts)):
            if len(passage) < 8:
                edge = [r"(?<![a-z0-9])" if passage[0].isascii() and passage[0].isalnum() else "", r"(?![a-z0-9])" if passage[-1].isascii() and passage[-1].isalnum() else ""]
                found = re.search(edge[0] + re.escape(passage) + edge[1], text)
            else:
                found = _edits_inside(passage, text) <= budget
            if found:
                want.add((row, key))
    assert got == want


def test_ruled_lines_are_searched_in_bounded_memory():
    passage = prose(50, 30) + "-" * 300 + prose(51, 30)
    index = decontamination.build_index([(1, passage), (2, "=" * 200), (3, "-=" * 100)])
    text = "-" * 500_000 + passage + "=" * 500 + "-=" * 20_000
    tracemalloc.start()
    began = time.process_time()
    found = decontamination._matches([decontamination.characters(text.encode())], index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert time.process_time() - began < 60 and peak < 600 << 20
    assert [m[2:] for m in found if index.ids[m[1]] == 1] == [(500_000, 500_000 + len(passage), 0)]
    assert {index.ids[m[1]] for m in found} >= {1, 2, 3}


def test_unclosed_tags_and_long_hosts_take_time_in_proportion(spark):
    began = time.process_time()
    for markup in ("<" * 2_000_000, "<nav>" * 200_000, "<script " * 200_000, "<!--" * 200_000):
        language_id.visible_text(markup)
    assert time.process_time() - began < 30
    assert language_id.visible_text("<nav>menu</nav><p>a &amp; b<div>c<aside>no</aside></div><script>x</script>d") == "a & b\nc\nd"
    # Made-up addresses.
    rows = [(1, "http://" + "a." * 60_000 + "example.org/es/x", ""), (2, "http://org/", ""), (3, "http://", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    links = spark.createDataFrame([], "source string, target string")
    got = {r.page_id: r.rule for r in url_filter.judge_urls(pages, url_filter.rule_table(spark), links).collect()}
    assert got == {1: "example.org/es/", 2: "org/", 3: None}
