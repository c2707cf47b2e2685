import random

from tidemark.llm.jaccard import near_duplicates


def brute(texts, threshold=0.8):
    sets = {}
    for i, t in texts.items():
        w = (t or "").split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])} for i in sets}
    root = {i: i for i in sets}
    while (new := {i: min([root[i], *(root[j] for j in links[i])]) for i in sets}) != root:
        root = new
    return {i: (root[i], len(links[i])) for i in sets}


def check(spark, texts, **how):
    df = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "key long, body string, id int")
    got = {r.key: (r.class_id, r.n_links) for r in near_duplicates(df, "key", "body", **how).collect()}
    assert got == brute(texts)


def corpus(n, seed):
    """Invented texts: copies, near copies at all distances, and blank or short ones."""
    rng = random.Random(seed)

    def word():
        return f"w{rng.randrange(5000)}"

    bases = [[word() for _ in range(rng.choice([8, 60, 300]))] for _ in range(n // 12)]
    texts = {}
    for i in range(n):
        text = list(rng.choice(bases[: 3 if i % 3 == 0 else None]))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            text[rng.randrange(len(text))] = word()
        texts[i * 7] = " ".join(text)
    return texts | {-1: None, -2: "", -3: " \n ", -4: "one", -5: "one", -6: "one two"}


def test_equals_all_pairs(spark):
    check(spark, corpus(240, 1))


def test_blocks_of_a_large_group(spark):
    check(spark, corpus(150, 2), block=20)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "key long, body string"), "key", "body").count() == 0
