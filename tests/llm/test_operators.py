"""Corpus operators against brute force and round trips; all texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from indicator_mart.llm import (
    language_id,
    line_templates,
    packing,
    piece_sampling,
    quality_model,
    quality_rules,
    repeated_passages,
    simhash_groups,
    url_filter,
    vector_search,
)
from indicator_mart.llm.components import connected_components
from indicator_mart.llm.queries import vocabulary_path

ODD = [None, "", "  \n ", "word", "é ç 日本 ▁ \x00", "a b\n" * 400, "x" * 3000]


def _words(random_, n):
    return " ".join("".join(random_.choices("aeinrst", k=random_.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    texts = [_words(r, r.randint(20, 300)) for _ in range(40)]
    passage = _words(r, 50)
    texts += [f"{_words(r, 30)} {passage} {_words(r, 30)}" for _ in range(6)] + [texts[0]] * 4
    for _ in range(12):                         # near copies of one long text
        words = texts[1].split() * 4
        words[r.randrange(len(words))] = "zzz"
        texts.append(" ".join(words))
    return [*enumerate([*texts, *ODD]), (0, texts[0])]


def test_quality_measures(frame, rows):
    got = {r.doc_id: r for r in quality_rules.rule_ledger(frame(rows)).collect()}
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            covered |= {k, k + 1, k + 2} if counts[w] > 1 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert bool(got[i].failed & 1) == (len(words) < 50)


def test_policy_keeps_all_columns_and_ablation_counts(frame, rows):
    docs = frame(rows)
    kept = quality_rules.keep_passing(docs, "base-1")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    counts = {r.rule: r for r in quality_rules.ablation(quality_rules.rule_ledger(docs), "base-1").collect()}
    assert counts["too_few_words"].failed >= counts["too_few_words"].only_rule > 0


def _simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(bits, distance):
    parent = {i: i for i in bits}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in bits:
        for j in bits:
            if (bits[i] ^ bits[j]).bit_count() <= distance:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in bits}


def test_simhash_groups_match_all_pairs(frame, rows):
    got = simhash_groups.near_duplicate_groups(frame(rows)).collect()
    bits = {i: _simhash(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == bits and len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == _groups(bits, 3)


def test_repeated_smallest_and_null_ids_stay(frame):
    text = _words(random.Random(11), 60)
    kept = simhash_groups.one_per_group(frame([(1, text), (1, text), (2, text), (3, text), (None, text)])).collect()
    assert Counter(r.doc_id for r in kept) == {1: 2, None: 1}


@pytest.mark.parametrize("crowd", [30_000, 3])
def test_crowded_fingerprints_lose_no_link(spark, crowd):
    r = random.Random(4)
    bits = {i: sum(1 << r.randrange(12) for _ in range(3)) for i in range(60)}
    bits = {i: v for i, v in enumerate(sorted({*bits.values(), 2**63, 2**63 + 7, 2**40}))}
    values = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in bits.items()], "value long, node long")
    links = simhash_groups.similar_fingerprints(values, 3, crowd)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {i: found.get(i, i) for i in bits} == _groups(bits, 3)


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages_match_all_windows(frame, rows, crowd):
    seen, want, got = defaultdict(set), defaultdict(set), defaultdict(set)
    windows = [(i, k, tuple(w[k:k + 50])) for i, t in rows for w in [(t or "").encode().split()] for k in range(len(w) - 49)]
    for i, _, w in windows:
        seen[w].add(i)
    for i, k, w in windows:
        if len(seen[w]) > 1:
            want[i].update(range(k, k + 50))
    for r in repeated_passages.repeated_passages(frame(rows), crowd=crowd).collect():
        got[r.doc_id].update(range(r.start, r.end))
    assert got == want and want


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_short_quotes_hide_no_passage(frame, crowd):
    r = random.Random(9)
    rows = []
    for i in range(0, 3000, 100):
        words = _words(r, 52).split()
        rows += [(i + k, f"{_words(r, 30)} {' '.join(words)} {_words(r, 30)}") for k in range(2)]
        rows += [(i + k, f"{_words(r, 30)} {' '.join(words[a:a + 45])} {_words(r, 30)}") for k in range(2, 42) for a in [r.randrange(8)]]
    got = {(p.doc_id, p.start, p.end) for p in repeated_passages.repeated_passages(frame(rows), crowd=crowd).collect()}
    assert got == {(i + k, 30, 82) for i in range(0, 3000, 100) for k in range(2)}


def test_passages_stay_where_they_stand_first(frame):
    r = random.Random(5)
    passage = _words(r, 60)
    docs = frame([(1, f"one {passage} end"), (2, f"two {passage} end."), (3, passage), (4, None)])
    docs = docs.selectExpr("*", "7 as _id", "8 as Spans", "9 as cut", "9 as _cut")
    kept = repeated_passages.keep_first_passages(docs)
    assert kept.columns == docs.columns and {(r._id, r.Spans, r.cut, r._cut) for r in kept.collect()} == {(7, 8, 9, 9)}
    left = {r.doc_id: r.text for r in kept.collect()}
    assert left == {1: f"one {passage} end", 2: "two end.", 4: None}


def test_overlapping_passages_leave_every_word_somewhere(frame):
    r = random.Random(10)
    rows, words = [], set()
    for i in range(0, 300, 10):
        a, b, c = (" ".join(f"{name}{i}x{k}" for k in range(n)) for name, n in (("a", 25), ("b", 40), ("c", 25)))
        rows += [(i + 1, f"{_words(r, 30)} {b} {c}"), (i + 2, f"{_words(r, 30)} {a} {b} {c} {_words(r, 30)}"), (i + 3, f"{a} {b} {_words(r, 30)}")]
        words.update(f"{a} {b} {c}".split())
    left = Counter(w for d in repeated_passages.keep_first_passages(frame(rows)).collect() for w in d.text.split())
    assert words <= left.keys()


def test_recurring_lines_go_and_copies_stay(frame):
    r = random.Random(6)
    # Two made-up footers, one with a number and one with a name as its variable field.
    rows = [(i, f"{_words(r, 12)}\nPage {i} of the archive\n{_words(r, 9)}\nSent in by {_words(r, 1)} for all readers") for i in range(30)]
    copy = f"{_words(r, 12)}\n{_words(r, 15)}\n{_words(r, 11)}"
    docs = frame([*rows, *[(100 + i, copy) for i in range(30)], (200, None), (201, "")])
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()}
    assert all(got[i] == "\n".join(t.split("\n")[::2]) for i, t in rows)
    assert all(got[100 + i] == copy for i in range(30)) and got[200] is None and got[201] == ""


def test_boilerplate_blocks_go_also_where_copies_hold_their_lines(frame):
    r = random.Random(8)
    footer = "Read more in our archive\nAll rights are with the authors\nBack to the first page"       # made up
    rows = [(i, f"{_words(r, 12)}\n{_words(r, 14)}") for i in range(30)]
    copied = [_words(r, 12) for _ in range(8)]
    near = [(200 + i, [_words(r, 12) if k == i % 8 else line for k, line in enumerate(copied)]) for i in range(80)]
    docs = frame([*[(i, f"{t}\n{footer}") for i, t in rows], *[(100 + i, "\n".join([*copied, footer])) for i in range(100)],
                  *[(i, "\n".join([*lines, footer])) for i, lines in near]])
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()}
    assert got == dict(rows) | {100 + i: "\n".join(copied) for i in range(100)} | {i: "\n".join(lines) for i, lines in near}


def test_short_texts_in_a_long_frame_lose_it(frame):
    r = random.Random(12)
    head, footer = _words(r, 9), [_words(r, 9) for _ in range(4)]
    own = {i: _words(r, 8) for i in range(120)}
    pages = [(i, "\n".join([*([head] if i >= 60 else []), t, *footer])) for i, t in own.items()]
    docs = frame(pages).selectExpr("*", "doc_id as keep", "text as row_key", "1 as Dropped", "2 as _keep")
    got = line_templates.drop_boilerplate(docs)
    assert got.columns == docs.columns
    assert {d.doc_id: (d.text, d.keep, d.row_key, d.Dropped, d._keep) for d in got.collect()} == {i: (own[i], i, t, 1, 2) for i, t in pages}


def test_packing_holds_every_token_once(frame, rows):
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=200, waiting=16)
    pieces = packing.pack_sequences(frame(rows[:-1]), vocabulary_path(), limits=limits).collect()
    tokenizer, texts = Tokenizer.from_file(vocabulary_path()), defaultdict(list)
    bins = defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        bins[p.sequence_id].append((p.offset, p.length))
    for i, text in rows[:-1]:
        ids = [x for _, part in sorted(texts[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in bins.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 200 and len(parts) <= 8


def test_short_texts_need_no_padding(frame):
    limits = packing.Limits(tokens=64, segments=7, loss_tokens=64, waiting=8)
    docs = frame([(i, None) for i in range(100)]).coalesce(1)            # one token each, the end
    sizes = packing.pack_sequences(docs, vocabulary_path(), limits=limits).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert sum(r.n for r in sizes) == 100 and {r.n for r in sizes} <= {1, 2, 4, 8, 16, 32, 64}


def test_sampled_pieces_decode_to_the_text(frame, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first, other = (piece_sampling.encode_sampled(frame(rows), path, seed=s) for s in (1, 2))
    assert {r.doc_id: r.text for r in piece_sampling.decode(first, path).collect()} == dict(rows)
    assert sorted(map(str, first.collect())) == sorted(map(str, first.repartition(3).collect())) != sorted(map(str, other.collect()))


def test_languages_and_quality_on_held_out_rows(spark):
    r = random.Random(7)
    letters = {"aa": "abcdef", "bb": "uvwxyz"}
    rows = [(i, " ".join("".join(r.choices(letters[lang], k=5)) for _ in range(80 if i % 3 else 4)), lang, int(i % 3 > 0))
            for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (300, None, None, None), (301, "12 34", "aa", 0)], "doc_id long, text string, lang string, label int")
    found = language_id.predict(docs, language_id.fit(docs.where("doc_id < 200"))).collect()
    truth = {i: lang for i, _, lang, _ in rows} | {300: "und", 301: "und"}
    assert all(r.language == truth[r.doc_id] and 0 <= r.score <= 1 for r in found)
    stats = docs.withColumn("stats", quality_model.text_statistics("text"))
    model = quality_model.fit(stats.where("doc_id < 200"), F.col("doc_id") % 5 == 0)
    scored = quality_model.score(stats, model).where("doc_id between 200 and 299").collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in scored)


def test_neighbours_skip_odd_vectors_and_break_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]),
            (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [-1.0, 0.1])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(docs, F.col("vec_id") == 0, count=3).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 1), (2, 2), (3, 3)] and got[0].score == 1.0


def test_aliases_follow_their_group_unless_one_is_allowed(spark):
    def canonical(url):
        return f'<head><link rel="canonical" href="{url}"></head>'

    pages = [(1, "https://a.com/x", canonical("http://b.com/y")), (2, "http://www.b.com/y/", canonical("http://bad.net/")),
             (3, "http://c.com/z", canonical("http://bad.net/")), (4, "http://D.com/q?utm_source=f", canonical("https://bad.net/w")),
             (5, "http://d.com/q#top", canonical("http://example.net/en/1")), (6, None, None), (7, "nothing", ""),
             (8, "http://sub.example.com/de/", None), (9, "http://e.com", None)]
    got = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: r.verdict for i, r in got.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "allow"}
    assert (got[4].host, got[4].path, got[8].rule, got[6].host) == ("d.com", "/q", "example.com/de/", "")


def test_a_site_called_m_is_no_mobile_form(spark):
    pages = [(1, "http://m.com/", '<link rel="canonical" href="http://bad.net/">'), (2, "http://www.com/", None), (3, "http://m.a.com/", None),
             (4, "http://www.a.com/", '<link rel="canonical" href="http://bad.net/">')]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_every_link_of_a_page_counts(spark):
    def page(url, *targets):
        return url, f'<link rel="canonical" href="{url}">' + "".join(f'<meta http-equiv="refresh" content="0; url={t}">' for t in targets)

    pages = [page("http://a.com/x", "http://bad.net/"), page("http://b.com/in/deep/page?q=1", "../login.html"), page("http://b.com/in/login.html", "http://bad.net/"),
             page("http://c.com", "start.html"), page("http://c.com/start.html", "//bad.net/c"), page("http://d.com/q/", "./next"), page("http://d.com/q/next", "/../bad"),
             page("http://d.com/bad", "https://bad.net/x/../y"), page("http://e.com/x", "mailto:a@bad.net"), page("http://f.com/x", "?page=2"),
             page("http://f.com/x?page=2", "http://bad.net")]
    rows = [(i, *p) for i, p in enumerate(pages)]
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "allow" if i == 8 else "block" for i in range(len(pages))}


def test_empty_tables(frame):
    empty = frame([])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [quality_rules.rule_ledger(empty), simhash_groups.near_duplicate_groups(empty), repeated_passages.repeated_passages(empty),
               line_templates.drop_boilerplate(empty), packing.pack_sequences(empty, vocabulary_path()), piece_sampling.encode_sampled(empty, path),
               simhash_groups.one_per_group(empty), repeated_passages.keep_first_passages(empty),
               vector_search.nearest_neighbours(empty.selectExpr("doc_id vec_id", "array(1.0) embedding"), F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)
