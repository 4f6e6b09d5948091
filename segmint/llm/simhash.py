"""Near-duplicates by SimHash fingerprints and the generalised pigeonhole principle.

Two fingerprints within ``max_bits`` differing bits are linked, and documents
that links connect form a group. To find links, the 64 bits are grouped into
parts, correlated bits together. Part ``i`` gets a threshold ``t_i`` such that
``sum(t_i + 1) = max_bits + 1``: a linked pair then differs by at most ``t_i``
bits in some part, so it is enough to look there. Dynamic programming picks
the thresholds by the keys and candidate pairs they are expected to cost, so
few narrow parts serve a small corpus and wide ones a large one.

Equal fingerprints are one vertex however many documents share them, and
fingerprints that meet under a key pass on a spanning forest of their links,
never all pairs. A key that many share is dealt out in blocks.

A null, empty or blank text has fingerprint zero and is linked like any other.
Rows without a document id get a fingerprint and no group. Rows that repeat an
id are one document, which is linked by each of its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import add_columns, free_name, text_bytes
from segmint.llm.components import connected_components
from segmint.operators.joins import join_small
from segmint.sources.workspace import materialize

BITS = 64
#: Words of a shingle, and the bits in which linked fingerprints may differ.
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Shingles of a text whose hashes are held at the same time.
SHINGLES_AT_ONCE = 50_000
#: Fingerprints under one key that a task compares with each other.
BLOCK = 1000
#: What making and shuffling one key costs, in comparisons of two fingerprints.
KEY_COST = 50


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: each bit that over half of its shingle hashes have set.

    Words are separated by ASCII white space and their A-Z lower-cased. A text
    of fewer words than a shingle is one shingle; one without words is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = len(words) - width + 1
    ones = sum(_bits_set(words[start : min(start + SHINGLES_AT_ONCE, shingles) + width - 1], width)
               for start in range(0, shingles, SHINGLES_AT_ONCE))
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def _bits_set(words: list[bytes], width: int) -> np.ndarray:
    """For each bit, how many hashes of the shingles of ``words`` have it set."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - width + 1]
    spans = zip(starts.tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8", len(starts))
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)


def with_fingerprints(df: DataFrame, name: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the fingerprint of every text as a signed 64-bit integer."""

    def task() -> Callable[[pa.Array], list[list]]:
        return lambda column: [[simhash(value, shingle_words) for value in text_bytes(column)]]

    return add_columns(df, text, [T.StructField(name, T.LongType())], task)


@dataclass
class Part:
    """Bits that are looked at together, and how many of them may differ."""

    bits: list[int]
    threshold: int

    @property
    def reach(self) -> int:
        """Bits to flip on either side so that values within the threshold meet."""
        return (self.threshold + 1) // 2

    @property
    def mask(self) -> int:
        return _signed(sum(1 << bit for bit in self.bits))

    def flips(self) -> list[int]:
        return [_signed(sum(1 << bit for bit in chosen))
                for size in range(self.reach + 1) for chosen in combinations(self.bits, size)]


def _signed(value: int) -> int:
    """The 64-bit pattern of ``value`` as Spark's signed integer."""
    return value - (1 << 64) if value >> 63 else value


def bit_counts(fingerprints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit ``i`` and bit ``j`` set, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(total.ravel())], ["cell", "both"])

    cells = fingerprints.select("fingerprint").mapInArrow(count, "cell long, both double")
    counts = np.zeros(BITS * BITS)
    for cell, both in cells.groupBy("cell").agg(F.sum("both")).collect():
        counts[cell] = both
    return counts.reshape(BITS, BITS)


def group_bits(both: np.ndarray, total: float, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of nearly equal size, correlated ones together."""
    share = both.diagonal() / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for size in (len(chunk) for chunk in np.array_split(range(BITS), parts)):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda bit: (related[bit, group].sum(), -bit)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def plan_parts(both: np.ndarray, total: float, max_bits: int) -> list[Part]:
    """The parts and thresholds with the least expected cost."""
    differ = 2 * both.diagonal() / max(total, 1) * (1 - both.diagonal() / max(total, 1))
    best = (np.inf, [])
    for count in range(1, max_bits + 2):
        plans = {0: (0.0, [])}
        for bits in group_bits(both, total, count):
            costs = _costs(differ[bits], total, max_bits)
            plans = _extend(plans, bits, costs)
        best = min(best, plans[max_bits + 1], key=lambda plan: plan[0])
    return [part for part in best[1] if part.threshold >= 0]


def _extend(plans: dict, bits: list[int], costs: list[float]) -> dict:
    """Add one part to the best plans; a plan's key is the sum of ``threshold + 1`` so far."""
    longer = {}
    for spent, (cost, parts) in plans.items():
        for units in range(len(costs) - spent):
            plan = (cost + costs[units], [*parts, Part(bits, units - 1)])
            if spent + units not in longer or plan[0] < longer[spent + units][0]:
                longer[spent + units] = plan
    return longer


def _costs(differ: np.ndarray, total: float, max_bits: int) -> list[float]:
    """Expected cost of a part by ``threshold + 1``, from how often each of its bits differs."""
    distances = np.array([1.0])
    for chance in differ:
        distances = np.convolve(distances, [1 - chance, chance])
    costs = [0.0]
    for threshold in range(max_bits + 1):
        reach = (threshold + 1) // 2
        keys = sum(comb(len(differ), size) for size in range(reach + 1))
        costs.append(total * keys * KEY_COST + total**2 / 2 * distances[: 2 * reach + 1].sum())
    return costs


def find_links(fingerprints: DataFrame, parts: list[Part], max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two ``vertex`` within ``max_bits`` bits.

    ``fingerprints`` has one row per ``fingerprint`` with its ``vertex``.
    """
    flipped = ", ".join(
        f"transform(array({', '.join(f"bigint('{flip}')" for flip in part.flips())}), "
        f"flip -> struct({number} AS part, (fingerprint & bigint('{part.mask}')) ^ flip AS value))"
        for number, part in enumerate(parts))
    keys = F.explode(F.expr(f"concat({flipped})"))
    rows = fingerprints.select("fingerprint", "vertex", keys.alias("key")).select("fingerprint", "vertex", "key.*")
    shared = rows.groupBy("part", "value").agg(F.count("*").alias("size")).where(f"size > {BLOCK}")
    rows = join_small(rows, shared, ["part", "value"], "left")
    blocks = F.expr(f"coalesce(ceil(size / {BLOCK}), 1)")
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    rows = rows.select("part", "value", "fingerprint", "vertex", own.alias("own"),
                       F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    rows = rows.select(F.xxhash64("part", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                       "fingerprint", "vertex")
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: _links_of_buckets(batches, max_bits), "a long, b long")


def _links_of_buckets(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each bucket, which come one after the other."""
    rest = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.column_stack([column.to_numpy() for column in batch.columns])])
        whole = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
        rest = rows[whole:]
        yield _forest(rows[:whole], max_bits)
    yield _forest(rest, max_bits)


def _forest(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Tie every row to the first one of its bucket that links connect it with."""
    bucket, fingerprint, vertex = rows.T
    left, root = np.arange(len(rows)), np.arange(len(rows))
    found = []
    for step in range(1, len(rows)):
        left = left[left < len(rows) - step]
        left = left[bucket[left] == bucket[left + step]]
        if not len(left):
            break
        near = np.bitwise_count(fingerprint[left].view(np.uint64) ^ fingerprint[left + step].view(np.uint64)) <= max_bits
        found.append(np.stack([left[near], left[near] + step]))
    if found:
        a, b = np.concatenate(found, axis=1)
        last = None
        while last is None or (last != root).any():
            last = root.copy()
            smaller = np.minimum(root[a], root[b])
            np.minimum.at(root, a, smaller)
            np.minimum.at(root, b, smaller)
            root = root[root]
    tied = vertex != vertex[root]
    return pa.RecordBatch.from_arrays([pa.array(vertex[tied]), pa.array(vertex[root][tied])], ["a", "b"])


def links_of_repeated_ids(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between a document that has several fingerprints and the vertex of each."""
    several = rows.groupBy("doc_id").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    return rows.join(several, "doc_id", "left_semi").join(distinct, "fingerprint").select(
        F.col("doc_id").alias("a"), F.col("vertex").alias("b"))


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``df``.

    ``component_id`` is the smallest id among the documents that links connect
    with the row's, itself included.
    """
    rows = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = with_fingerprints(rows, "fingerprint", "text", shingle_words).drop("text")
    rows = materialize(df.sparkSession, rows, "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("vertex")).dropna()
    distinct = materialize(df.sparkSession, distinct, "fingerprints")
    parts = plan_parts(bit_counts(distinct), distinct.count(), max_bits)
    links = find_links(distinct, parts, max_bits).union(links_of_repeated_ids(rows, distinct))
    components = connected_components(links)
    groups = distinct.join(components, "vertex", "left").select(
        "fingerprint", F.coalesce("component", "vertex").alias("component_id"))
    return rows.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row of ``df`` with the smallest id of every group, with its columns as they were.

    Rows that repeat an id are one document, of which one row stays. Rows
    without an id stay. Only the ids of copies and repeated ids are looked up,
    so texts are not shuffled while those are few.
    """
    groups = near_duplicate_groups(df, doc_id, text, shingle_words, max_bits)
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    ids = materialize(df.sparkSession, ids.where("rows > 1 OR doc_id <> component_id"), "copies")
    single = join_small(df, ids.select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti")
    repeated = ids.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id))
    row = free_name(df, "whole_row")
    first = join_small(df, repeated, doc_id, "left_semi").groupBy(doc_id).agg(
        F.min_by(F.struct(*(df[name] for name in df.columns)), F.xxhash64(text)).alias(row))
    return single.select(df.columns).union(first.select(f"{row}.*"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
