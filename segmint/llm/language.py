"""Language identification by the nearest centroid.

A text is a vector of its three-byte n-grams, hashed to a fixed number of
dimensions, weighted by TF-IDF and scaled to length one. Each language is
described by several centroids, clustered from a bounded sample of its texts.
The language of the centroid with the largest cosine wins; a text that is
further from it than the texts it was learned from is rejected.

A null text, or one without a letter, has no language: it is ``und`` with
score 0, and rejected. Without any labelled text every text is ``und``. Of
equally near centroids the first language in alphabetical order wins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import add_columns, column_values, free_name
from segmint.operators.joins import join_small
from segmint.sources.workspace import materialize

UNDETERMINED = "und"
#: Dimensions of the hashed n-gram vectors, a power of two.
DIMENSIONS = 1 << 14
#: Texts of each language to learn from, at most about this many.
SAMPLE_TEXTS = 1000
#: Centroids of a language.
CENTROIDS = 4
#: A text is rejected below this share of the cosine that nearly all (99 of
#: 100) texts of the sample reach with their language.
REJECT_SHARE = 0.3

_NOT_LETTERS = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))


@dataclass
class LanguageModel:
    """Centroids (rows of unit length), the language and least cosine of each, and the IDF weights."""

    languages: list[str]
    centroids: np.ndarray
    least_cosine: np.ndarray
    idf: np.ndarray


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The dimensions that the n-grams of ``text`` fall in, and how often."""
    words = text.lower().encode().translate(_NOT_LETTERS).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    counts = np.bincount(grams * np.uint32(2654435761) >> np.uint32(18), minlength=DIMENSIONS)
    places = np.flatnonzero(counts)
    return places, counts[places]


def weighted(places: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of the non-zero ``places``, of length one."""
    weights = np.log1p(counts) * idf[places]
    length = np.sqrt(weights @ weights)
    return weights / length if length else weights


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _counts_of_batch() -> Callable[[pa.Array], list[list]]:
    def run(column: pa.Array) -> list[list]:
        found = [ngram_counts(text) for text in column_values(column)]
        return [[places for places, _ in found], [counts for _, counts in found]]

    return run


def bounded_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` random rows of every ``language``."""
    sizes = labelled.groupBy("language").agg(F.count("*").alias("size"))
    picked = join_small(labelled.withColumn("pick", F.rand(42)), sizes, "language")
    return picked.where(F.col("pick") * F.col("size") < per_language).drop("pick", "size")


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                    per_language: int = SAMPLE_TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from the rows of ``labelled`` whose text has a letter and whose language is not null.

    Only the centroids and weights come to the driver; their size depends on
    the number of languages, not on the number of texts.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sample = add_columns(bounded_sample(rows, per_language), "text", [
        T.StructField("places", T.ArrayType(T.IntegerType())),
        T.StructField("counts", T.ArrayType(T.IntegerType()))], _counts_of_batch)
    sample = materialize(labelled.sparkSession, sample.where("size(places) > 0").drop("text"), "language-sample")
    texts = sample.count()
    idf = np.full(DIMENSIONS, np.log1p(texts))
    for place, found in sample.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        idf[place] = np.log1p(texts / found)
    found = sample.groupBy("language").applyInPandas(
        lambda group: _cluster(group, idf, centroids),
        "language string, least_cosine double, centroid binary").orderBy("language").collect()
    return LanguageModel(
        [row.language for row in found],
        np.array([np.frombuffer(row.centroid, np.float32) for row in found]).reshape(-1, DIMENSIONS),
        np.array([row.least_cosine for row in found]), idf)


def _cluster(group: pd.DataFrame, idf: np.ndarray, centroids: int) -> pd.DataFrame:
    """Spherical k-means over the vectors of one language."""
    used = np.unique(np.concatenate(group["places"].tolist()))  # no text has the other dimensions
    vectors = np.zeros((len(group), len(used)), np.float32)
    for vector, places, counts in zip(vectors, group["places"], group["counts"]):
        vector[np.searchsorted(used, places)] = weighted(places, counts, idf)
    vectors = vectors[np.lexsort(vectors[:, :8].T)]
    centres = vectors[np.linspace(0, len(vectors) - 1, min(centroids, len(vectors))).astype(int)]
    nearest = None
    for _ in range(30):
        cosines = vectors @ centres.T
        if nearest is not None and (nearest == cosines.argmax(1)).all():
            break
        nearest = cosines.argmax(1)
        centres = (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ vectors
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    least = REJECT_SHARE * float(np.quantile((vectors @ centres.T).max(1), 0.01))
    whole = np.zeros((len(centres), DIMENSIONS), np.float32)
    whole[:, used] = centres
    return pd.DataFrame({"language": group["language"].iloc[0], "least_cosine": least,
                         "centroid": [centre.tobytes() for centre in whole]})


def nearest_language(text: str | None, model: LanguageModel) -> tuple[str, float, bool]:
    """Language, cosine and whether it is too far to trust."""
    if text is None or not model.languages or not has_letter(text):
        return UNDETERMINED, 0.0, True
    places, counts = ngram_counts(text)
    cosines = model.centroids[:, places] @ weighted(places, counts, model.idf)
    best = int(cosines.argmax())
    return model.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < model.least_cosine[best])


def identify_languages(df: DataFrame, model: LanguageModel, names: tuple[str, str, str] = (
        "lang_pred", "score", "rejected"), text: str = "text") -> DataFrame:
    """``df`` with the language of every text, its score and whether it is rejected."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField(name, kind) for name, kind in zip(names, (T.StringType(), T.DoubleType(), T.BooleanType()))]

    def task() -> Callable[[pa.Array], list[list]]:
        return lambda column: [*zip(*(nearest_language(value, shared.value) for value in column_values(column)))] or [[]] * 3

    return add_columns(df, text, fields, task)


def keep_known_languages(df: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text is near a language of ``labelled``, with their columns as they were."""
    names = tuple(free_name(df, name) for name in ("lang_pred", "score", "rejected"))
    return identify_languages(df, learn_languages(labelled), names, text).where(~F.col(names[2])).drop(*names)


#: One document in five is held out of what languages are learned from.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = learn_languages(documents.where(f"NOT {HELD_OUT}"))
    return identify_languages(documents.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "text"), model).drop("text")
