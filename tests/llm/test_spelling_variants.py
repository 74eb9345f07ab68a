"""Spelling groups against all pairs; all texts are made up."""

import random
import re
from collections import Counter

import pytest

from indicator_mart.llm.spelling_variants import neighbours, spelling_groups


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    r = random.Random(6)
    found = {"".join(r.choices("abé", k=r.randint(5, 9))) for _ in range(300)} | {"a" * k for k in range(5, 12)}
    long = "".join(r.choices("abcdefgh", k=70))
    return sorted(found | {long, long[1:], long[:-1] + "x", long[:30] + "x" + long[30:]})


@pytest.mark.parametrize("levels", [0, 2, 40])
def test_neighbours_match_all_pairs(spark, words, levels):
    got = [tuple(x) for x in neighbours(spark.createDataFrame([(w,) for w in words], "word string"), levels).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in words for b in words if _near(a, b)}


def test_groups_match_brute_force(frame, words):
    r = random.Random(7)
    texts = [r.choice([" ", "-", "1", "\n", "日"]).join(w.title() if r.random() < 0.1 else w for w in r.choices(words, weights=[1 + i % 40 for i in range(len(words))], k=150))
             for _ in range(25)]
    rows = [*enumerate([*texts, None, "", "x" * 100_000]), (0, texts[0]), (0, texts[0])]
    lower = re.compile("[A-Z]")
    counts = Counter(w for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lower.sub(lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling_groups(frame(rows)).collect()
    assert len(got) == len(counts) > 200 and len(form) > 40
    assert {tuple(x) for x in got} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_empty_table(frame):
    assert spelling_groups(frame([(1, None)])).count() == 0
