"""Quality classifier: logistic regression on hashed word n-grams.

A text is a sparse vector: its words, marks and pairs of neighbours, hashed to
a fixed number of places, each with the square root of its share of the text.
Tokens that follow themselves share a place, whatever they are, so that
repetition is learned once and not for every word.
The weights are learned from labelled texts with follow-the-regularised-leader
updates, which keep places at zero until they prove useful. The score of a text
is the sparse dot product of both, as a probability.

A null or empty text has no n-grams and gets the score of the constant term,
the share of good texts among the learned ones as far as the n-grams don't explain it.
Without any label every score is one half. Repeated rows count as often as
they occur, and extra columns are carried along.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import add_columns, text_bytes
from segmint.operators.joins import join_small

#: Places of the hashed vectors; the last one is the constant term.
PLACES = 1 << 18
#: Labelled texts to learn from, at most about this many.
SAMPLE_TEXTS = 8000
#: Times that every labelled text is learned from.
ROUNDS = 4
#: Learning rate, and what keeps weights few and small.
RATE, FLOOR, LASSO, RIDGE = 0.5, 1.0, 0.02, 0.5
#: Words whose places a Python worker remembers.
REMEMBERED_WORDS = 500_000

#: What stands for any token that follows itself, directly or after one other.
AGAIN, AGAIN_AFTER_NEXT = np.uint32(1), np.uint32(2)

#: A run of letters and digits, or of marks. Bytes beyond ASCII count as letters.
TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff]+")


class NgramHasher:
    """Turns texts into sparse vectors."""

    def __init__(self) -> None:
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _hashes(word: bytes) -> bytes:
        """A 32-bit hash of every run of letters or marks in ``word``."""
        return np.array([*map(crc32, TOKENS.findall(word))], np.uint32).tobytes()

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places other than zero in ascending order, and their values; the constant term is the last."""
        if len(self.known) > REMEMBERED_WORDS:  # the newer half stays
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        words = text.split()
        self.known.update((word, self._hashes(word)) for word in {*words}.difference(self.known))
        single = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)
        pairs = single[:-1] * np.uint32(2654435761) ^ single[1:]
        pairs[single[:-1] == single[1:]] = AGAIN
        after_next = np.full(np.count_nonzero(single[:-2] == single[2:]), AGAIN_AFTER_NEXT)
        grams = np.concatenate((single, pairs, after_next)) * np.uint32(2246822519) % np.uint32(PLACES - 1)
        places, counts = np.unique(grams, return_counts=True)
        return np.append(places, PLACES - 1).astype(np.int32), np.append(np.sqrt(counts / max(1, len(grams))), 1.0)


def probability(values: np.ndarray, weights: np.ndarray) -> float:
    """The logistic function of a dot product."""
    return float(1 / (1 + np.exp(-np.clip(values @ weights, -35, 35))))


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = ROUNDS) -> np.ndarray:
    """Weights of a logistic regression, learned from one ``(places, values, label)`` after the other.

    ``pull`` sums the gradients and ``energy`` their squares. A weight is the
    best answer to all gradients so far, or zero while their sum stays small.
    """
    pull, energy = np.zeros(PLACES), np.zeros(PLACES)

    def weights_at(places: np.ndarray | slice) -> np.ndarray:
        drawn = pull[places]
        beyond = np.sign(drawn) * np.maximum(np.abs(drawn) - LASSO, 0)
        return -beyond / ((FLOOR + np.sqrt(energy[places])) / RATE + RIDGE * (places != PLACES - 1))

    for _ in range(rounds):
        for places, values, label in examples:
            weights = weights_at(places)
            gradient = (probability(values, weights) - label) * values
            grown = energy[places] + gradient**2
            pull[places] += gradient - (np.sqrt(grown) - np.sqrt(energy[places])) / RATE * weights
            energy[places] = grown
    return weights_at(np.arange(PLACES)).astype(np.float32)


def _vectors() -> Callable[[pa.Array], list[list]]:
    hasher = NgramHasher()
    return lambda column: [*zip(*map(hasher.vector, text_bytes(column)))] or [[], []]


def bounded_sample(labels: DataFrame, key: str, texts: int) -> DataFrame:
    """About ``texts`` rows of ``labels``, picked by a hash of their ``key``, so the same ones every time."""
    share = min(1.0, texts / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def learn_quality(labelled: DataFrame, text: str = "text", label: str = "label") -> np.ndarray:
    """Weights learned from the rows of ``labelled`` whose label, 0 or 1, is not null.

    All rows are learned from one after the other in a single task, in the
    order of a hash of their text, so their number has to be bounded (see
    :func:`bounded_sample`). Only the weights come to the driver.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label"), F.xxhash64(text).alias("turn"),
        F.lit(0).alias("model"))
    vectors = add_columns(rows, "text", [T.StructField("places", T.ArrayType(T.IntegerType())),
                                         T.StructField("values", T.ArrayType(T.FloatType()))], _vectors).drop("text")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["turn", "label"])
        examples = [*zip(group["places"], group["values"], group["label"])]
        return pd.DataFrame({"weights": [follow_the_leader(examples).tobytes()]})

    found = vectors.groupBy("model").applyInPandas(learn, "weights binary").first()
    return np.frombuffer(found.weights, np.float32) if found else np.zeros(PLACES, np.float32)


def score_quality(df: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """``df`` with the probability that each text is a good one.

    A column of ``df`` that is already called ``name`` makes way.
    """
    shared = df.sparkSession.sparkContext.broadcast(weights)
    df = df.drop(*(column for column in df.columns if column.lower() == name.lower() and column != text))

    def task() -> Callable[[pa.Array], list[list]]:
        hasher = NgramHasher()

        def run(column: pa.Array) -> list[list]:
            vectors = map(hasher.vector, text_bytes(column))
            return [[probability(values, shared.value[places]) for places, values in vectors]]

        return run

    return add_columns(df, text, [T.StructField(name, T.DoubleType())], task)


#: One document in four is held out of what is learned.
HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
#: Least score of a document that is predicted to be good.
GOOD = 0.7


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from the labels of those not held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    sample = bounded_sample(labels.where(f"NOT {HELD_OUT}").dropna(), "doc_id", SAMPLE_TEXTS)
    weights = learn_quality(join_small(documents, sample, "doc_id"))
    scored = score_quality(documents, weights)
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", f"int(score >= {GOOD}) AS predicted")
