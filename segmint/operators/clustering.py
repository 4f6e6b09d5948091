"""Per-market k-means segments.

A *centre table* has one row per ``(country, segment)`` with the model
features as columns; it is the stored form of a model (see
:mod:`segmint.sources.models`).  Assignment packs each market's centres
into one array and joins it to the rows with a checked broadcast, so
scoring adds no shuffle: the nearest centre is an ``array_min`` over
``(squared distance, segment)`` structs, which also sends ties to the
smaller segment.

Training fits Spark ML's ``KMeans`` (k-means|| start, fixed seed) once per
market, in parallel threads, on distinct points picked and ordered by a hash, so
that a fit depends on nothing but the points.  The fitted centres are then polished by Lloyd steps computed
for all markets at once until every centre is the mean of its members, and
renumbered by the lexicographic order of their coordinates.  Only centres
(markets x k rows) ever reach the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators.joins import broadcast_per_market
from segmint.sources.workspace import materialize
from segmint.spec import DEFAULT_SEGMENTS, SegmentSpec

log = logging.getLogger(__name__)

#: Points of a market that take part in Lloyd steps within one task.
NEARBY_POINTS = 500_000


def centre_schema(features: Sequence[str]) -> T.StructType:
    """Schema of a centre table with the given model features."""
    return T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.IntegerType()),
        *[T.StructField(f, T.DoubleType()) for f in features],
    ])


def assemble_features(df: DataFrame, features: Sequence[str],
                      output: str = "features") -> DataFrame:
    """The model vector in ``features`` order, NULLs as 0."""
    filled = df.na.fill(0.0, list(features))
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(filled)


def pack_centres(centres: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per market with its centres as an array of structs."""
    return centres.groupBy("country").agg(
        F.collect_list(F.struct("segment", *features)).alias("_centres"))


def _squared_distance(centre: Column, features: Sequence[str]) -> Column:
    terms = []
    for f in features:
        diff = F.coalesce(F.col(f), F.lit(0.0)) - centre[f]
        terms.append(diff * diff)
    return reduce(add, terms)


def assign_nearest(df: DataFrame, centres: DataFrame, features: Sequence[str]) -> DataFrame:
    """Adds ``segment`` and ``distance`` (Euclidean, NULL features as 0).

    Rows of markets without centres drop out.  Ties go to the smaller segment.
    The packed centres are one row per market, each holding k centres.
    """
    packed = broadcast_per_market(pack_centres(centres, features))
    best = F.array_min(F.transform(
        "_centres",
        lambda c: F.struct(_squared_distance(c, features).alias("d2"),
                           c["segment"].alias("segment")),
    ))
    return (
        df.join(packed, "country", "inner")
        .withColumn("_best", best)
        .withColumn("segment", F.col("_best.segment"))
        .withColumn("distance", F.sqrt(F.col("_best.d2")))
        .drop("_centres", "_best")
    )


def clustering_cost(points: DataFrame, centres: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per market: points and the sum of squared distances to the nearest centre."""
    assigned = assign_nearest(points, centres, features)
    return assigned.groupBy("country").agg(
        F.count(F.lit(1)).alias("inliers"),
        F.sum(F.col("distance") * F.col("distance")).alias("cost"),
    )


# ---------------------------------------------------------------- Lloyd steps

def _by_market(centres: dict) -> dict:
    """``(country, segment) -> coordinates`` as each market's segments in order with an array of their centres."""
    markets: dict = {}
    for (country, segment), centre in sorted(centres.items()):
        markets.setdefault(country, []).append((segment, centre))
    return {country: ([s for s, _ in own], np.array([c for _, c in own], dtype=float)) for country, own in markets.items()}


def _squared_distances(own: list, places: np.ndarray) -> np.ndarray:
    """From each point, given as an array per feature, to each centre."""
    return sum((v[:, None] - places[None, :, i]) ** 2 for i, v in enumerate(own))


def _distances(batch: pa.RecordBatch, markets: dict):
    """Each market's points of a batch, an array per feature, with their squared distances to its centres."""
    country = batch.column("country").dictionary_encode()
    codes = country.indices.to_numpy(zero_copy_only=False)
    values = [column.fill_null(0.0).to_numpy(zero_copy_only=False) for column in batch.columns[1:]]
    for code, name in enumerate(country.dictionary.to_pylist()):
        if name in markets:
            own = [v[codes == code] for v in values]
            yield name, own, _squared_distances(own, markets[name][1])


def _summed(nearest: np.ndarray, own: list, k: int) -> np.ndarray:
    """Number and feature sums of the points of each of ``k`` centres."""
    return np.array([np.bincount(nearest, minlength=k), *(np.bincount(nearest, v, k) for v in own)])


def _sum_batch(totals: dict, markets: dict, features: Sequence[str]) -> pa.RecordBatch:
    """One row for each centre that has points."""
    rows = [(name, segment, int(found[0, i]), *map(float, found[1:, i])) for name, found in totals.items()
            for i, segment in enumerate(markets[name][0]) if found[0, i]]
    kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.float64()] * len(features)]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                      ["country", "segment", "members", *features])


def _sum_schema(features: Sequence[str]) -> str:
    return "country string, segment int, members bigint, " + ", ".join(f"{f} double" for f in features)


def _vectors(points: DataFrame, features: Sequence[str]) -> DataFrame:
    return points.select("country", *(F.col(f).cast("double") for f in features))


def lloyd_step(points: DataFrame, centres: dict, features: Sequence[str]) -> DataFrame:
    """Means and sizes of the points nearest to each of ``(country, segment) -> coordinates``.

    Points meet the centres in whole batches. A task returns one row per
    centre, and ties go to the smaller segment as in :func:`assign_nearest`.
    """
    markets = _by_market(centres)

    def sums(batches):
        totals: dict = {}
        for batch in batches:
            for name, own, distances in _distances(batch, markets):
                totals[name] = totals.get(name, 0) + _summed(distances.argmin(axis=1), own, distances.shape[1])
        yield _sum_batch(totals, markets, features)

    parts = _vectors(points, features).mapInArrow(sums, _sum_schema(features))
    return parts.groupBy("country", "segment").agg(
        F.sum("members").alias("members"), *[(F.sum(f) / F.sum("members")).alias(f) for f in features])


def split_by_reach(points: DataFrame, centres: dict, reach: dict, features: Sequence[str]) -> DataFrame:
    """Points that may change their segment while no centre moves further than its market's ``reach``; sums of the others.

    A point keeps its centre if every other one is more than twice the reach
    further away. Such points come back summed, with their ``segment``; the
    others one by one, without.
    """
    markets = _by_market(centres)

    def split(batches):
        totals: dict = {}
        for batch in batches:
            for name, own, distances in _distances(batch, markets):
                first, second = np.sqrt(np.partition(distances, 1, axis=1)[:, :2]).T
                keeps = second - first > 2 * reach[name]
                totals[name] = totals.get(name, 0) + _summed(
                    distances[keeps].argmin(axis=1), [v[keeps] for v in own], distances.shape[1])
                left = int((~keeps).sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * left, pa.string()), pa.nulls(left, pa.int32()), pa.array(np.ones(left, "int64")),
                     *(pa.array(v[~keeps]) for v in own)], ["country", "segment", "members", *features])
        yield _sum_batch(totals, markets, features)

    return _vectors(points, features).mapInArrow(split, _sum_schema(features))


def lloyd_nearby(spark: SparkSession, points: DataFrame, centres: dict, reach: dict, features: Sequence[str],
                 tolerance: float) -> tuple[dict, set]:
    """Lloyd steps until a market's centres settle, lose their points or move further than its ``reach``.

    The steps are those over all points, but only the points that may change
    their segment take part one by one. A market with at most ``NEARBY_POINTS``
    of them goes through its steps in one task. Returns the new centres and the
    markets with more, whose centres stay.
    """
    parts = materialize(spark, split_by_reach(points, centres, reach, features), "nearby-points")
    sums = {(r["country"], r["segment"]): np.array(r[2:], dtype=float) for r in parts.groupBy("country", "segment").agg(
        F.sum("members").alias("members"), *[F.sum(f).alias(f) for f in features]).collect()}
    crowded = {c for c in reach if (c, None) in sums and sums[c, None][0] > NEARBY_POINTS}
    markets, nothing = _by_market(centres), np.zeros(len(features) + 1)
    kept = {c: np.array([sums.get((c, s), nothing) for s in segments]).T for c, (segments, _) in markets.items()}

    def steps(nearby: pa.Table) -> pa.Table:
        country = nearby["country"][0].as_py()
        segments, first = markets[country]
        own, places = [nearby[f].to_numpy() for f in features], first
        while True:
            distances = _squared_distances(own, places)
            members, *found = kept[country] + _summed(distances.argmin(axis=1), own, len(places))
            means = np.where(members[:, None] > 0, np.transpose(found) / np.maximum(members, 1)[:, None], places)
            moved, away = (np.sqrt(((means - before) ** 2).sum(axis=1)).max() for before in (places, first))
            places = means
            if moved <= tolerance or away > reach[country] or not members.all():
                return pa.table([pa.array([country] * len(places)), pa.array(segments, pa.int32()),
                                 pa.array(members.astype("int64")), *map(pa.array, places.T.copy())],
                                ["country", "segment", "members", *features])

    few = parts.where(F.col("segment").isNull() & ~F.col("country").isin(sorted(crowded)))
    found = few.groupBy("country").applyInArrow(steps, _sum_schema(features)).collect()
    return {(r["country"], r["segment"]): [r[f] for f in features] for r in found}, crowded


def closest_centres(centres: dict, country: str) -> float:
    """Distance between the two closest centres of a market, 0 if it has only one."""
    own = [centre for (c, _), centre in centres.items() if c == country]
    return min((math.dist(a, b) for a, b in combinations(own, 2)), default=0.0)


@dataclass
class LloydResult:
    centres: dict                          # (country, segment) -> coordinates
    iterations: dict                       # country -> steps taken
    members: dict = field(default_factory=dict)  # (country, segment) -> points


def farthest_points(points: DataFrame, centres: DataFrame, features: Sequence[str]) -> dict:
    """Per market, the point farthest from its nearest centre (ties by its coordinates)."""
    place = F.struct("distance", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in features])
    found = assign_nearest(points, centres, features).groupBy("country").agg(F.max(place).alias("p"))
    return {r["country"]: [r["p"][f] for f in features] for r in found.collect()}


def lloyd(spark: SparkSession, points: DataFrame, centres: dict, features: Sequence[str],
          max_steps: int | None = 20, tolerance: float = 1e-4, reseed: bool = False) -> LloydResult:
    """Assign-and-average steps for all markets at once.

    A market stops after the first step in which no centre moves more than
    ``tolerance``; without ``max_steps`` every market goes on until then.  A
    centre with no points stays where it is or, with ``reseed``, moves to the
    point farthest from all centres, one centre per market and step; each
    such move lowers the cost, so the steps end.  ``points`` should be
    materialised: every step reads it once.  Without ``max_steps``, centres that
    move little go on over the points between them (:func:`lloyd_nearby`) before
    the next step over all.
    """
    schema = centre_schema(features)
    current = dict(centres)
    countries = {c for c, _ in current}
    active = set(countries)
    iterations = {c: 0 for c in countries}
    members: dict = {}
    share = dict.fromkeys(countries, 0.05)   # of the way between two centres that they may go nearby
    steps = 0
    while active and (max_steps is None or steps < max_steps):
        steps += 1
        moving = {key: v for key, v in current.items() if key[0] in active}
        step = lloyd_step(points.where(F.col("country").isin(sorted(active))), moving, features)
        moved = {c: 0.0 for c in active}
        for key in current:
            if key[0] in active:
                members[key] = 0
        for row in step.collect():
            key = (row["country"], row["segment"])
            new = [row[f] for f in features]
            old = current[key]
            shift = sum((a - b) ** 2 for a, b in zip(new, old)) ** 0.5
            moved[key[0]] = max(moved[key[0]], shift)
            current[key] = new
            members[key] = row["members"]
        empty = {c: s for (c, s) in sorted(current, reverse=True)
                 if reseed and c in active and not members[(c, s)]}
        if empty:
            filled = [(c, s, *v) for (c, s), v in current.items() if c in empty and members[(c, s)]]
            far = farthest_points(points.where(F.col("country").isin(sorted(empty))),
                                  spark.createDataFrame(filled, schema), features)
            for c, s in empty.items():
                current[(c, s)] = far[c]
                moved[c] = float("inf")
        for c in list(active):
            iterations[c] += 1
            if moved[c] <= tolerance:
                active.discard(c)
        reach = {c: share[c] * closest_centres(current, c) for c in active if max_steps is None}
        near = {c: far for c, far in reach.items() if 8 * moved[c] <= far}
        if near:
            nearby, crowded = lloyd_nearby(spark, points.where(F.col("country").isin(sorted(near))), {
                key: centre for key, centre in current.items() if key[0] in near}, near, features, tolerance)
            current |= nearby
            share |= {c: share[c] / 4 for c in crowded}
    return LloydResult(current, iterations, members)


# ---------------------------------------------------------------- training

def in_centre_order(centres: dict) -> dict:
    """``(country, segment) -> coordinates`` with each market's segments numbered by their coordinates."""
    by_country: dict = {}
    for (country, _), centre in centres.items():
        by_country.setdefault(country, []).append(list(centre))
    return {(country, s): c for country, found in by_country.items() for s, c in enumerate(sorted(found))}


def fit_market(points: DataFrame, spec: SegmentSpec = DEFAULT_SEGMENTS) -> list[list[float]]:
    """First centres of one market: Spark ML k-means on its distinct points, weighted by their number.

    At most ``fit_sample`` points take part, those with the smallest hash, in
    the order of that hash. So the seeded fit depends on the points alone, not on
    how many files or partitions hold them or in which order.
    """
    features = list(spec.model_features)
    distinct = points.na.fill(0.0, features).groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    sample = distinct.orderBy(F.xxhash64(*features), *features).limit(spec.fit_sample)
    vectors = assemble_features(sample, features).select("features", "weight").coalesce(1).persist()
    try:
        model = KMeans(k=spec.k, seed=spec.seed, maxIter=spec.fit_max_iter, tol=spec.fit_tolerance,
                       featuresCol="features", weightCol="weight").fit(vectors)
    finally:
        vectors.unpersist()
    return [list(map(float, c)) for c in model.clusterCenters()]


def distinct_points(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per market, the number of distinct model vectors."""
    return points.na.fill(0.0, list(features)).groupBy("country").agg(
        F.count_distinct(*features).alias("distinct_points"))


@dataclass
class TrainResult:
    centres: DataFrame                 # (country, segment, *features)
    failed: dict                       # country -> reason
    trained: list = field(default_factory=list)


def fit_points(spark: SparkSession, points: DataFrame, spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """Buyers and their model vectors (NULLs as 0), written once and partitioned by market."""
    features = list(spec.model_features)
    return materialize(spark, points.select("country", "entity_id", *features).na.fill(0.0, features),
                       "fit-points", by=("country",))


def train_markets(spark: SparkSession, points: DataFrame, spec: SegmentSpec = DEFAULT_SEGMENTS,
                  markets: Sequence[str] = ()) -> TrainResult:
    """Fit ``k`` centres per market on ``points`` (already free of outliers, see :func:`fit_points`).

    Markets with fewer than ``k`` distinct points, and those of ``markets``
    without any, are reported in ``failed`` and get no centres; every other
    market gets ``k`` segments that all have members.
    """
    features = list(spec.model_features)
    stats = distinct_points(points, features).collect()
    counts = dict.fromkeys(markets, 0) | {r["country"]: r["distinct_points"] for r in stats}
    failed = {c: f"only {n} distinct inlier vectors, {spec.k} needed"
              for c, n in counts.items() if n < spec.k}
    ready = sorted(c for c, n in counts.items() if n >= spec.k)

    def fit(country: str):
        market = points.where(F.col("country") == country)
        return country, fit_market(market, spec)

    initial: dict = {}
    if ready:
        with ThreadPoolExecutor(max_workers=max(1, spec.fit_parallelism)) as pool:
            for country, centres in pool.map(fit, ready):
                # k-means may return fewer centres; a copy has no members and is placed anew
                centres += [centres[0]] * (spec.k - len(centres))
                initial |= {(country, s): c for s, c in enumerate(centres)}
    # A point equally near two centres belongs to the smaller segment, so the
    # centres must be means under their final numbers.
    numbered, centres = in_centre_order(initial), None
    while centres != numbered:
        centres = lloyd(spark, points, numbered, features, None, 1e-9, reseed=True).centres
        numbered = in_centre_order(centres)
    for country, reason in sorted(failed.items()):
        log.error("market %s not trained: %s", country, reason)
    rows = [(country, s, *c) for (country, s), c in sorted(centres.items())]
    return TrainResult(spark.createDataFrame(rows, centre_schema(features)), failed, ready)
