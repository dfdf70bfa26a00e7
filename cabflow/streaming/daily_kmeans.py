"""K-means over a message stream, one step for each day of arrivals.

All vectors of a day join the centroid that is nearest at its start, so a day is
one pass over its vectors, with a sum for each cluster, and only ``k`` centroids
pass from day to day. No task holds more than its share of a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import euclidean, nearest_index
from cabflow.streaming.messages import ARRIVAL_ORDER

SCHEMA = "batch_date date, cluster int, centroid array<double>, count long, opened array<double>"


class Cluster(NamedTuple):
    """A centroid, how many vectors it holds, and the vector that opened it."""

    centroid: list[float]
    count: int
    opened: list[float]


def open_clusters(vectors: DataFrame, clusters: list[Cluster], k: int) -> list[Cluster]:
    """Opens clusters at the first vectors of a day that open none yet, until there are ``k``."""
    if len(clusters) >= k:
        return clusters
    known = [c.opened for c in clusters]
    first = (vectors.groupBy("features").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_first"))
             .orderBy("_first").limit(k + len(known)).select("features").collect())
    new = [v for (v,) in first if v not in known]
    return clusters + [Cluster(v, 0, v) for v in new[:k - len(known)]]


def add_day(vectors: DataFrame, clusters: Sequence[Cluster]) -> list[Cluster]:
    """Moves every centroid to the mean of all vectors that joined it so far; ties go to the lowest cluster."""
    size = len(clusters[0].centroid)
    at = [F.col("features")[i] for i in range(size)]
    distances = F.array(*[euclidean(F.col("features"), F.array(*map(F.lit, cluster.centroid))) for cluster in clusters])
    joined = (vectors.select("features", distances.alias("_d"))
              .groupBy(nearest_index(F.col("_d")).alias("cluster"))
              .agg(F.count(F.lit(1)).alias("m"), *[F.sum(x).alias(f"s{i}") for i, x in enumerate(at)]))
    moved = list(clusters)
    for number, m, *sums in joined.collect():
        centroid, n, opened = clusters[number]
        moved[number] = Cluster([(n * c + s) / (n + m) for c, s in zip(centroid, sums)], n + m, opened)
    return moved


def kmeans_days(vectors: DataFrame, days: Sequence[dt.date], clusters: list[Cluster], k: int) -> list[tuple]:
    """Rows of ``SCHEMA`` for each of ``days``, in order, starting from the clusters of the day before them.

    ``vectors`` has ``batch_date``, the columns of arrival and ``features``.
    """
    rows = []
    for day in sorted(days):
        of_day = vectors.where(F.col("batch_date") == F.lit(day))
        clusters = add_day(of_day, open_clusters(of_day, clusters, k))
        rows += [(day, i, *cluster) for i, cluster in enumerate(clusters)]
    return rows
