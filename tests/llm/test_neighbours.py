import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.neighbours import nearest_neighbours


def exact(vectors, query, k):
    ids = np.array([i for i in vectors if i != query])
    far = np.sqrt(((np.array([vectors[i] for i in ids]) - vectors[query]) ** 2).sum(axis=1))
    return [(int(ids[i]), far[i]) for i in np.lexsort((ids, far))[:k]]


def test_recall_order_and_exact_distances(spark):
    rng = np.random.default_rng(1)
    table = {i: rng.normal(size=24).astype(np.float32).astype(float) for i in range(3000)}
    table |= {i: table[7] for i in range(3000, 3400)}  # a hot vector
    rows = [(i, v.tolist(), 0) for i, v in table.items()]
    # Vectors without a direction, made up for the test.
    rows += [(9000, None, 0), (9100, [0.0] * 24, 0), (9200, [None] + [1.0] * 23, 0), (9300, [float("nan")] * 24, 0), (9400, [], 0)]
    df = spark.createDataFrame(rows, "key long, vec array<float>, rank int")
    got = nearest_neighbours(df, "key", "vec", F.col("key") % 100 == 0, k=5, list_rows=300, query_rows=10).collect()
    answers = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        answers.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert answers.keys() == {i for i in table if i % 100 == 0}
    hits = 0
    for query, near in answers.items():
        want = exact(table, query, 5)
        assert near == sorted(near, key=lambda x: (x[1], x[0])) and len(near) == 5
        assert all(abs(np.sqrt(((table[i] - table[query]) ** 2).sum()) - s) < 1e-12 for i, s in near)
        hits += len({i for i, _ in near} & {i for i, _ in want})
    assert hits >= 0.9 * 5 * len(answers)
    assert [i for i, _ in answers[3100]] == [7, 3000, 3001, 3002, 3003]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "key long, vec array<double>")
    got = nearest_neighbours(df, "key", "vec", F.col("key") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 2), (2, 1)]
    assert nearest_neighbours(df.where("key < 0"), "key", "vec", F.lit(True)).count() == 0


def test_equal_distances_rank_by_id(spark):
    # Corners of a cube around the middle: many vectors are equally far from each query.
    rng = np.random.default_rng(3)
    rows = rng.permutation([[a, b, c, d] for a in range(5) for b in range(5) for c in range(5) for d in range(1, 7)]).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, v array<double>")
    got = nearest_neighbours(df, "id", "v", F.col("id") < 8, k=5, recall=1.0, most_lists=1).collect()
    for q in range(8):
        far = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        far[q] = np.inf
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == np.lexsort((np.arange(len(rows)), far))[:5].tolist()
