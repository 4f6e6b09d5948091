"""Exact search for the vectors with the largest inner products.

Vectors are summed up at several resolutions: mean and deviation of one
segment, then of shorter ones. With ``n`` components to a segment, means ``m``
and deviations ``s``, the squared distance of two vectors is at least
``sum(n * ((m - m')**2 + (s - s')**2))``. Since an inner product is half of
what the squared lengths exceed the squared distance by, that bounds it from
above. Vectors that can't reach a query's ``k`` best so far are set aside,
coarse bounds first, and only the others are multiplied out, in integers.

Vectors are read once and dealt into groups of bounded size. A task holds one
group at a time while a copy of every query passes by in small blocks, so
neither side ever lies whole in a task or on the driver. Of each group only a
query's best go on to the ranking.

Vectors that are null or hold a null, infinite or undefined component take no
part. Vectors of another length than the query's are no candidates. Equal
scores are ordered by id, and ids that are null take no part. A repeated row
counts as often as it occurs, as a vector and as a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down before they are compared.
SCALE = 1024
BEST = 10
#: Vectors that a task holds together, on average.
GROUP_SIZE = 10_000
#: Rows that are compared at once, on either side.
ROWS_AT_ONCE = 1000
#: Segments of a vector at each resolution.
RESOLUTIONS = (1, 4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Weighted means and deviations, whose products sum to a bound on the inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    weights = np.sqrt([part.shape[1] for part in parts])
    means = np.stack([part.mean(1) for part in parts], 1)
    deviations = np.stack([part.std(1) for part in parts], 1)
    return np.hstack([means * weights, deviations * weights])


class Candidates:
    """Vectors of one length with their segment statistics."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.statistics = [segment_statistics(vectors.astype(float), n) for n in RESOLUTIONS]


def nearest_in_group(queries: Candidates, group: list[Candidates], best: int) -> pa.RecordBatch:
    """The ``best`` vectors of a group for each query; those that no bound rules out are multiplied out."""
    found = [np.zeros((0, 2), np.int64) for _ in queries.ids]
    to_beat = np.full(len(found), -np.inf)
    for part in group:
        possible = queries.ids[:, None] != part.ids[None, :]
        for own, others in zip(queries.statistics, part.statistics):
            bound = own @ others.T
            possible &= bound + 1e-6 * (1 + np.abs(bound)) >= to_beat[:, None]
        for query in np.flatnonzero(possible.any(1)):
            near = np.flatnonzero(possible[query])
            scores = part.vectors[near] @ queries.vectors[query]
            rows = np.concatenate([found[query], np.column_stack([scores, part.ids[near]])])
            found[query] = rows = rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:best]]
            if len(rows) == best:
                to_beat[query] = rows[-1, 0]
    rows = np.concatenate(found)
    ids = np.repeat(queries.ids, [len(own) for own in found])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["query_id", "vec_id", "score"])


def whole_vectors(df: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``vec_id`` and the scaled integer ``vector`` of the rows that take part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return df.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(vec_id).cast("long").alias("vec_id"), scaled.alias("vector"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool, int], Candidates]]:
    """Parts of a sorted partition that share group, side and length, each with that key."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            group, is_query, ids = (part.column(n).to_numpy(zero_copy_only=False) for n in range(3))
            lengths = part.column(3).value_lengths().to_numpy()
            changes = (np.diff(group) != 0) | (np.diff(lengths) != 0) | (is_query[1:] != is_query[:-1])
            edges = [0, *(np.flatnonzero(changes) + 1), part.num_rows]
            for first, end in zip(edges, edges[1:]):
                values = part.column(3).slice(first, end - first).flatten().to_numpy()
                yield (int(group[first]), bool(is_query[first]), int(lengths[first])), Candidates(
                    ids[first:end], values.reshape(end - first, -1))


def nearest_vectors(df: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding",
                    best: int = BEST, scale: int = SCALE, group_size: int = GROUP_SIZE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``best`` other vectors for every query."""
    vectors = whole_vectors(df, vec_id, vector, scale)
    queries = whole_vectors(df.where(is_query), vec_id, vector, scale)
    groups = -(-vectors.count() // group_size) or 1
    # The partition's number spreads the rows of an id that is repeated very often.
    dealt = F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), F.lit(groups)).cast("int")
    held = vectors.select(dealt.alias("group"), F.lit(False).alias("is_query"), "vec_id", "vector")
    passing = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("is_query"), "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(runs(batches), lambda run: (run[0][0], run[0][2])):
            group = []
            for (_, passes, _), part in parts:
                if passes:
                    yield nearest_in_group(part, group, best)
                else:
                    group.append(part)

    found = held.union(passing).withColumn("length", F.size("vector")).repartition("group").sortWithinPartitions(
        "group", "length", "is_query").drop("length").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
