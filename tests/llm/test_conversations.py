"""The tree of shared beginnings, against one built from every beginning in a dictionary."""

import hashlib
import random
from collections import Counter, defaultdict

from tidemark.llm.conversations import beginnings_report, ends_digest, shared_beginnings


def tree(talks):
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for node, who in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (
            min(who), len(node), min(members[node[:-1]]) if node else None, len(who), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(who) if len(talks[c]) == len(node)).encode()).hexdigest(),
        )
        for node, who in members.items()
    }


def made_up_talks(draw, count):
    """Conversations invented for the test: turns from a few short texts, so that many begin alike."""
    turns = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", "")]
    return {c: draw.choices(turns, weights=[8, 2, 1, 1], k=draw.randint(0, 7)) for c in draw.sample(range(1000), count)}


def test_tree_over_many_shards(spark):
    talks = made_up_talks(random.Random(4), 150)
    rows = [(c, n if n else None, r or None, t or None) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows, "id long, at int, role string, text string")
    everyone = spark.createDataFrame([(c,) for c in talks], "id long")
    assert set(map(tuple, beginnings_report(df, "id", ["at"], "role", "text", everyone).collect())) == tree(talks)
    nodes, ends = shared_beginnings(df, "id", ["at"], "role", "text", everyone, conversations=4, most_turns=9)
    found = nodes.join(ends_digest(ends), "node", "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    assert ends.groupBy("node").count().agg({"count": "max"}).first()[0] > 1
    assert {
        (r.smallest, r.depth, r.parent, r.members, r.children, r.leaves, r.saved, r.ends_sha256 or none) for r in found
    } == tree(talks)


def test_odd_rows(spark):
    # Made-up turns: a null id, two turns at one place, a clashing column, a long text.
    rows = [(None, 1, "user", "lost", 0), (1, 1, "user", "x", 0), (1, 1, "user", "x", 1), (2, 1, "user", "x", 2), (3, 1, None, "y" * 100_000, 3)]
    df = spark.createDataFrame(rows, "node long, at int, role string, text string, members int")
    talks = {1: [("user", "x")] * 2, 2: [("user", "x")], 3: [("", "y" * 100_000)]}
    assert set(map(tuple, beginnings_report(df, "node", ["at"], "role", "text").collect())) == tree(talks)
    assert beginnings_report(df.limit(0), "node", ["at"], "role", "text").count() == 0
