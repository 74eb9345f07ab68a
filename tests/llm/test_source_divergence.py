"""Source divergence against a plain count; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

from indicator_mart.llm.source_divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def _expected(rows, least, top):
    sources, documents = defaultdict(dict), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang or ""].setdefault(source or "", Counter()).update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, groups in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = shares(sum(groups.values(), Counter()))
        for source, counts in groups.items():
            p = shares(counts)
            pairs = [(-sum(abs(p[t] - other[t]) for t in kept), name) for name, c in groups.items() if name != source for other in [shares(c)]]
            terms = [(q[t] - p[t], t) for t in kept if counts[t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_matches_a_plain_count(spark):
    r = random.Random(5)
    words = ["Zebra", "ébène,", "a-b-A", "x1y", "日本", "(the)", "the", "THE", "of", "1234", "--"] + [f"w{c}" for c in "abcdefgh"]
    rows = [(i, r.choice([" ", "\n", "\t\x01"]).join(r.choices(words, k=r.randint(0, 30))), r.choice(["en", "fr", None]), r.choice(["a", "b", "é", None]))
            for i in range(150)]
    rows += [(1, None, "en", "a"), (2, "", "de", "only"), (3, "---", "en", "no terms"), (4, "the " * 50_000, "en", "a"), rows[0], rows[0]]
    rows = [(*row, "extra", 1) for row in rows]
    got = divergence(spark.createDataFrame(rows, SCHEMA), least=5, top=3).collect()
    assert {tuple(x) for x in got} == _expected(rows, 5, 3) and len(got) == len(set(got))


def test_rare_terms_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two", "en", "a", "", 0), (2, "three", "en", "b", "", 0)], SCHEMA)
    assert {tuple(x) for x in divergence(docs).collect()} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert divergence(docs.limit(0)).count() == 0
