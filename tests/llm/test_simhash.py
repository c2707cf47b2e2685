"""SimHash fingerprints and their groups, against comparing all pairs."""

import random

import numpy as np
import xxhash

from tidemark.llm.simhash import RADIUS, near_fingerprints, near_groups, simhash, with_simhash


def groups(prints):
    """The smallest place that each fingerprint reaches, from all pairs."""
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= RADIUS and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def scattered(draw, count, bases, flips):
    start = [draw.getrandbits(64) for _ in range(bases)]
    return [draw.choice(start) ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, flips))}) for _ in range(count)]


def test_fingerprint_of_words():
    def plainly(text):
        words = text.split(" ")
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("one", "one two", "a b c", "a b a b a b a b", " ".join(str(i % 90) for i in range(500))):
        assert simhash(text.encode()) == plainly(text) == simhash(text.upper().replace(" ", "\r\n ").encode(), block=7)
    assert simhash("Ä b".encode()) == plainly("Ä b") != simhash("ä b".encode())
    assert simhash(b"") == simhash(b" \t") == 0


def test_blocks_of_one_bucket_find_every_pair():
    draw = random.Random(8)
    for count in (1, 2, 63, 64, 65, 200, 300):
        prints = scattered(draw, count, 9, 6)
        found = near_groups(np.array(prints, np.uint64), np.array([count]))
        assert found.tolist() == groups(prints)


def test_groups_over_all_buckets(spark):
    draw = random.Random(2)
    prints = scattered(draw, 700, 40, 5) + [0, 1, 7, 0xFFFFFFFFFFFFFFFF, 0xFFFFFFFFFFFFFFF8, 0xF]
    ids = draw.sample(range(10_000), len(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(i, p, "x") for i, p in zip(ids, signed)], "id long, fingerprint long, component_id string")
    label = groups(prints)
    least = {}
    for i, x in zip(ids, label):
        least[x] = min(i, least.get(x, i))
    expected = {i: least[x] for i, x in zip(ids, label)}
    # Small limits make great buckets fall into pairs of parts, and batches end inside buckets.
    for limits in ({}, {"most": 5, "together": 50}):
        assert {r.id: r.component_id for r in near_fingerprints(df, "id", **limits).collect()} == expected


def test_odd_rows(spark):
    rows = [(4, None), (2, ""), (2, ""), (None, " "), (9, "some other words here"), (None, "all by itself, this")]
    df = spark.createDataFrame(rows, "id long, text string")
    found = near_fingerprints(with_simhash(df, "id", "text"), "id").collect()
    assert sorted((str(r.id), r.fingerprint == 0, r.component_id or 0) for r in found) == [
        ("2", True, 2), ("2", True, 2), ("4", True, 2), ("9", False, 9), ("None", False, 0), ("None", True, 2)
    ]
    assert near_fingerprints(with_simhash(df.limit(0), "id", "text"), "id").count() == 0
