"""Variants agree with a plain comparison of all pairs of words."""

import random
from collections import Counter

from hopper.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words(seed, letters="abcé", count=60, longest=7):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(count)]


def test_scan_finds_all_pairs():
    for seed in range(300):
        words = sorted(set(some_words(seed, "ab" if seed % 2 else "abcé", 1 + seed % 30)))
        want = sorted((a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b))
        assert sorted(spelling.near_pairs(words)) == want


def plain_groups(words, min_length, min_count):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def test_groups_of_words(spark, scratch):
    rng = random.Random(1)
    known = some_words(2, count=150)
    words = [known[int(len(known) * rng.random() ** 3)] for _ in range(4000)] + [None, ""]
    df = spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, form int")
    out = spelling.spelling_groups(df, scratch + "/a", min_length=2, min_count=3).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in out) == plain_groups(words, 2, 3)
    assert any(r.form and r.root != r.form for r in out)
    assert spelling.spelling_groups(df.limit(0), scratch + "/b").count() == 0


def test_runs_of_letters(spark):
    texts = [("Ab-cD Éa_é1x",), ("",), (None,), ("Straße" * 5000,)]
    out = [r[0] for r in spark.createDataFrame(texts, "text string").select(spelling.lower_runs("text")).collect()]
    assert out == [["ab", "cd", "Éa", "é", "x"], [], [], ["straße" * 5000]]
