"""K-means in whole numbers, with built-in Spark expressions alone.

Vectors become arrays of whole numbers, so sums and distances are exact and every run gives the same clusters. The few
centroids are literals in the plan: each row measures its distance to all of them, and one aggregate of column sums, which
Spark combines before its tiny shuffle, gives the next ones. However many vectors share a cluster, no task gathers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2**27  # components are cut off here, so that a squared distance over 64 of them fits into a bigint
LARGEST_BIGINT = 2**63 - 1


def whole_vectors(vectors: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """vec_id and units = floor(scale * x) for each component; vectors of another size or with an unusable component go."""
    usable = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("bigint")
    return (vectors.where((F.size(column) == size) & usable)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(column, scaled).alias("units")))


def whole_literal(values: list[int]) -> Column:
    """An array of bigints as one literal."""
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})")


def nearest(units: Column, centroids: list[list[int]]) -> Column:
    """Squared distance and number of the nearest centroid; of equally near ones, the smallest number."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(units, whole_literal(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, s: total + s)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)]))


def fit_centroids(whole: DataFrame, clusters: int, rounds: int, size: int, seed: int) -> list[list[int]]:
    """Centroids after `rounds` rounds; rounds after the first one that changes nothing are not run."""
    start = (whole.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("draw"), "units")
             .orderBy(F.asc_nulls_last("draw"), "units").limit(clusters).collect())
    centroids = [list(r.units) for r in start]
    sums = [F.sum(F.get("units", F.lit(i))).alias(f"s{i}") for i in range(size)]
    for _ in range(rounds if centroids else 0):
        found = (whole.select(nearest(F.col("units"), centroids).cluster.alias("cluster"), "units")
                 .groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect())
        moved = list(centroids)
        for r in found:
            moved[r.cluster] = [r[f"s{i}"] // r.n for i in range(size)]
        if moved == centroids:
            break
        centroids = moved
    return centroids


def cluster_vectors(vectors: DataFrame, column: str = "embedding", clusters: int = 8, rounds: int = 10, size: int = 64,
                    scale: int = 1024, seed: int = 3) -> DataFrame:
    """Each usable vector with its cluster: vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid.

    Components are scaled and rounded down to whole numbers; beyond +-2**27 they count as that much. The first centroids are
    the vectors whose seeded digest of vec_id comes first (without a vec_id: last), so any sample of starts is repeatable;
    fewer vectors than `clusters` give fewer of them. A cluster that loses all its vectors keeps its centroid. Inertia is the
    distance summed over the cluster and over all, at most the largest bigint.

    Vectors that are NULL, of another size, or hold a NULL, NaN or infinite component are left out. Repeated rows count as
    often as they come, an empty table gives an empty result, and other columns are ignored. `vectors` is read once a round.
    """
    whole = whole_vectors(vectors, column, size, scale)
    centroids = fit_centroids(whole, clusters, rounds, size, seed)
    if not centroids:
        return whole.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid", "array<bigint>"))])
    assigned = whole.select("vec_id", nearest(F.col("units"), centroids).alias("best")).select("vec_id", "best.cluster", "best.distance")
    totals = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = [min(totals.get(k, 0), LARGEST_BIGINT) for k in range(len(centroids))]
    return assigned.select("vec_id", "cluster", "distance", F.get(whole_literal(inertia), F.col("cluster")).alias("cluster_inertia"),
                           F.lit(min(sum(totals.values()), LARGEST_BIGINT)).cast("bigint").alias("inertia"),
                           F.get(F.array(*[whole_literal(c) for c in centroids]), F.col("cluster")).alias("centroid"))
