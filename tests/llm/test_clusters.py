import hashlib
import math
import random

from delaylens.llm.clusters import cluster_vectors

SIZE = 5


def plain(rows, clusters, rounds):
    """vec_id, cluster, distance, inertia of its cluster and of all, and centroid, by the definition."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)]
    draw = lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=draw)[:clusters]]
    assign = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(assign(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = [(i, *assign(v)) for i, v in kept]
    inertia = {k: sum(d for _, d, c in found if c == k) for k in range(clusters)}
    return sorted(((i, k, d, inertia[k], sum(inertia.values()), centroids[k]) for i, d, k in found), key=str)


def result(spark, rows, clusters, rounds):
    vectors = spark.createDataFrame([(v, i, 7) for i, v in rows], "embedding array<double>, vec_id int, cluster int")
    return sorted((tuple(r) for r in cluster_vectors(vectors, clusters=clusters, rounds=rounds, size=SIZE).collect()), key=str)


def test_clusters_equal_the_definition(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1, 0, 2]) + rng.random() for _ in range(SIZE)]) for i in range(150)]
    for rounds in (0, 3, 40):
        assert result(spark, rows, 4, rounds) == plain(rows, 4, rounds)


def test_unusable_repeated_and_tied_vectors(spark):
    same = [0.5] * SIZE
    rows = [(1, same), (1, same), (1, [0.25] * SIZE), (None, same), (2, None), (3, []), (4, [1.0] * (SIZE + 1)), (5, [None] + same[1:]),
            (6, [math.nan] + same[1:]), (7, [-math.inf] + same[1:]), (8, [-0.0001] * SIZE)]
    assert result(spark, rows, 3, 10) == plain(rows, 3, 10)
    assert result(spark, rows, 50, 2) == plain(rows, 50, 2)


def test_empty_and_huge_values(spark):
    assert result(spark, [], 4, 3) == [] and result(spark, [(1, None)], 4, 3) == []
    huge = result(spark, [(1, [1e300] * SIZE), (2, [-1e300] * SIZE), (3, [1e300] * SIZE)], 1, 0)
    assert {r[2] for r in huge} == {0, SIZE * 2**56}
