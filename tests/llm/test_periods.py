"""Runs of repeated words, against a search of every period at every place."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.periods import find_runs, run_report, with_runs
from tidemark.llm.recompression import Grammar


def every_run(words, shortest):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            begin = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - begin >= max(shortest, 2 * p):
                found.setdefault((begin, i + p), p)
            i += 1
    return sorted(((b, e - b, p) for (b, e), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4), st.integers(2, 12), st.sampled_from([3, 1 << 19]))
def test_runs_of_several_texts(texts, shortest, most):
    ids = np.array([w for t in texts for w in t], np.int64)
    expected, before = [], 0
    for text in texts:
        expected += [(b + before, n, p) for b, n, p in every_run(text, shortest)]
        before += len(text)
    assert list(map(tuple, find_runs(ids, np.array([len(t) for t in texts]), shortest, most).tolist())) == expected


def test_grammar_extensions():
    draw = random.Random(3)
    part = [draw.randrange(3) for _ in range(40)]
    text = np.array([4, *part, 2, 2, 2, 2, *part, 1, *part[5:], 2, 2, 5])
    grammar = Grammar(text)
    a, b = (z.ravel() for z in np.meshgrid(np.arange(1, len(text)), np.arange(1, len(text))))
    a, b = a[a != b], b[a != b]
    for back in (False, True):
        for i, j, n in zip(a, b, grammar.extension(a, b, back), strict=True):
            one, other = (text[:k][::-1] if back else text[k:] for k in (i, j))
            shared = min(len(one), len(other))
            differ = np.flatnonzero(one[:shared] != other[:shared])
            assert n == (differ[0] if len(differ) else shared)


def test_texts_with_and_without_runs(spark):
    loop = "a b c " * 5
    texts = [
        (1, "say\t" + loop + "end"), (1, None), (2, ""), (None, " \n "), (3, "x " * 11), (4, "x " * 12),
        (5, " ".join(map(str, range(30_000))) + " go" * 20_000), (6, "ü ü " * 12),
    ]
    df = spark.createDataFrame([(i, t, 0) for i, t in texts], "id long, text string, runs int")
    got = [(r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in with_runs(df, "id", "text").collect()]
    assert got[0] == (1, 17, [(1, 15, 3)], "say a b c end")
    assert got[1:4] == [(1, 0, [], ""), (2, 0, [], ""), (None, 0, [], "")]
    assert got[4:6] == [(3, 11, [], " ".join("x" * 11)), (4, 12, [(0, 12, 1)], "x")]
    assert got[6][:3] == (5, 50_000, [(30_000, 20_000, 1)]) and got[6][3].endswith("29999 go")
    assert got[7] == (6, 12, [(0, 12, 1)], "ü ü")
    assert with_runs(df.limit(0), "id", "text").count() == 0


def test_report_names_the_longest_run(spark):
    text = " ".join(["a", "b"] * 7 + ["c", "d", "e", "f", "g", "h"] * 3 + ["k"] * 18)
    df = spark.createDataFrame([(1, text), (2, "no run")], "id long, text string")
    one, none = run_report(df, "id", "text").orderBy("id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 14, 18, 6, 3000)
    assert one.runs_sha256 == hashlib.sha256(b"0,14,2\n14,18,6\n32,18,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d e f g h k").hexdigest()
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == hashlib.sha256(b"").hexdigest()
