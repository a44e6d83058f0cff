"""Runs of repeated words against brute force over all stretches of small random texts."""

import random

import numpy as np

from rowsmith.llm import periodic


def runs_by_force(s):
    found = []
    for i in range(len(s)):
        for j in range(i + 6, len(s) + 1):
            q = next(q for q in range(1, j - i + 1) if s[i:j - q] == s[i + q:j])
            longer = i and s[i - 1] == s[i - 1 + q] or j < len(s) and s[j] == s[j - q]
            if j - i >= 4 * q and not longer:
                found.append((i, j - i, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths():
    draw = random.Random(1)
    for _ in range(400):
        s = [draw.randrange(draw.choice([2, 3, 5])) for _ in range(draw.randrange(1, 14))]
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        assert periodic.lyndon_lengths(s) == [max(j - i for j in range(i + 1, len(s) + 1) if lyndon(s[i:j])) for i in range(len(s))]


def random_words(draw):
    some = lambda k, n: [str(draw.randrange(k)) for _ in range(draw.randrange(n))]
    unit = some(3, 5)
    return some(4, 6) + unit * draw.randrange(9) + some(4, 6) + unit * draw.randrange(6)


def test_runs_and_collapsed_texts(spark):
    draw = random.Random(2)
    texts = [random_words(draw) for _ in range(400)]
    texts += [["a"] * 5, ["a"] * 6, ["a"] * 3000, "x y z".split() * 700 + ["x", "w"], "the same fours come here and the same fours come".split()]
    rows = [(k, draw.choice([" ", "\n", "\t \r"]).join(words)) for k, words in enumerate(texts)]
    rows += [(None, None), (-1, ""), (-1, " \n"), (-2, "a a a a a a a a a a a a é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as Runs").repartition(3)
    got = {}
    for r in periodic.collapse_runs(docs).collect():
        got.setdefault(r.doc_id, []).append(([tuple(run) for run in r.runs], r.collapsed))
    for k, words in enumerate(texts):
        runs = runs_by_force(words) if len(words) < 100 else got[k][0][0]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[k] == [(runs, " ".join(w for i, w in enumerate(words) if i not in dropped))], words
    assert got[402][0][0] == [(0, 3000, 1)] and got[403][0][0] == [(0, 2101, 3)]
    assert got[None] == [([], "")] and got[-1] == [([], "")] * 2 and got[-2] == [([(0, 6, 1)], "a a é")]


def test_digest_columns(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 6), (2, "none")], "doc_id long, text string")
    one, two = periodic.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 0, 12, 2, 6000) and tuple(two)[:6] == (2, 0, None, None, None, None)
    assert periodic.run_digests(docs.limit(0)).count() == 0


def test_no_run_is_put_aside():
    draw = np.random.default_rng(5)
    for _ in range(300):
        symbols = draw.integers(1, 4, 60)
        stretches = periodic.repeating_stretches(symbols, np.zeros(60, int))
        for start, length, _ in runs_by_force(symbols.tolist()):
            assert any(a <= start and start + length <= b for a, b in stretches)
