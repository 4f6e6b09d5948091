"""Quality rules: plain limits, then robust outliers within a language and source.

Every text becomes four transformed statistics. Each language and source gets
a minimum-covariance-determinant (MCD) estimate of their usual centre and
spread, and a document far from it by Mahalanobis distance is rejected.

The rows of a language and source are dealt into groups of bounded size, each
group finds its own least-spread subset, and the sums of these subsets add up
to the estimate. So all documents count, and a source with a third of them is
as many tasks as it needs.

Null or empty texts have zero in every statistic and fail the limits. A null
language or source is a value of its own. A source with few documents is judged
by the estimate of its language, and a language with few by that of all
languages, without the length of words, which differs between languages.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import SPACES, add_columns, free_name, text_bytes
from segmint.operators.joins import join_small
from segmint.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

STATISTICS = T.StructType([T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")])

#: The transformed statistics, and for each the least standard deviation that
#: counts as usual. Most clean texts have no symbol and no repeated line, so
#: without it the slightest trace of either would be an outlier. Where the other
#: texts of a source repeat nothing, a text is rejected from 58% repeated lines on.
FEATURES = {
    "log(try_divide(word_chars, n_words))": 0.1,
    "log1p(10 * try_divide(n_symbols, n_words))": 0.25,
    "try_divide(n_dup_lines, n_lines)": 0.1,
    "try_divide(n_repeat_words, n_words)": 0.1,
}
LEAST_VARIANCE = np.square(list(FEATURES.values()))

#: Quantiles of the chi-square distribution with four degrees of freedom: one
#: clean document in a million lies beyond the first, one in forty beyond the
#: second.
REJECT_BEYOND = 33.4
REWEIGHT_BEYOND = 11.14
#: Share of a group's rows in its least-spread subset, and the factor that
#: makes the covariance of that subset fit normal data. With half the rows the
#: estimate stands as long as fewer than half of the documents are junk.
SUBSET_SHARE = 0.5
CONSISTENCY = 2.11

#: Rows of a group that one task estimates together.
GROUP_ROWS = 1000
#: Documents from which on a language, or a source in it, has an estimate of its own.
MIN_DOCUMENTS = 50
#: Stands for the source in the estimate over all languages, and the variance of
#: word length there, which leaves that length without weight.
EVERYWHERE, ANY_LENGTH = "*", 1e9


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The counts of ``STATISTICS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text holds more than once."""
    size = len(words)
    if size < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, size)
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(size, bool)
    for shift in range(3):
        covered[shift : size - 2 + shift] |= repeated
    return int(covered.sum())


def _statistics() -> Callable[[pa.Array], list[list]]:
    names = STATISTICS.names
    return lambda column: [[dict(zip(names, text_statistics(text))) for text in text_bytes(column)]]


def with_statistics(df: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``df`` with the struct ``name`` of the statistics of each text."""
    return add_columns(df, text, [T.StructField(name, STATISTICS)], _statistics)


BASE_FAILED = f"(n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words)"


def least_spread_subset(points: np.ndarray) -> np.ndarray:
    """Which rows the MCD estimate of ``points`` keeps, after its reweighting step.

    Starts from the rows nearest the medians and from small random subsets;
    each start repeats "take the nearest rows, estimate again" until the
    determinant settles, and the smallest determinant wins.
    """
    size, width = points.shape
    keep = max(width + 1, int(np.ceil(SUBSET_SHARE * size)))
    if size <= keep:
        return np.ones(size, bool)
    random = np.random.default_rng(size)
    spread = np.maximum(np.median(np.abs(points - np.median(points, 0)), 0) ** 2 * 2.2, LEAST_VARIANCE)
    starts = [np.argsort(((points - np.median(points, 0)) ** 2 / spread).sum(1), kind="stable")[:keep]]
    starts += [random.choice(size, width + 1, replace=False) for _ in range(5)]
    best = (np.inf, None, None)
    for chosen in starts:
        last = np.inf
        while True:
            centre, scatter = _estimate(points[chosen])
            determinant = np.linalg.det(scatter)
            if len(chosen) == keep and determinant >= last * (1 - 1e-9):
                break
            last = determinant if len(chosen) == keep else np.inf
            chosen = np.argpartition(_distances(points, centre, scatter), keep - 1)[:keep]
        if determinant < best[0]:
            best = (determinant, centre, scatter)
    return _distances(points, best[1], best[2] * CONSISTENCY) <= REWEIGHT_BEYOND


def _estimate(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centre = points.mean(0)
    return centre, (points - centre).T @ (points - centre) / len(points) + np.diag(LEAST_VARIANCE)


def _distances(points: np.ndarray, centre: np.ndarray, scatter: np.ndarray) -> np.ndarray:
    moved = points - centre
    return np.einsum("ij,jk,ik->i", moved, np.linalg.inv(scatter), moved)


WIDTH = len(FEATURES)
PAIRS = list(product(range(WIDTH), repeat=2))
SUMS = ["rows", *(f"s{i}" for i in range(WIDTH)), *(f"s{i}_{j}" for i, j in PAIRS)]
ESTIMATE = [*(f"c{i}" for i in range(WIDTH)), *(f"p{i}_{j}" for i, j in PAIRS)]


def _subset_sums(group: pd.DataFrame) -> pd.DataFrame:
    """Count, sums and sums of products of a group's least-spread subset."""
    points = np.stack(group["features"])
    points = points[least_spread_subset(points)]
    values = [len(points), *points.sum(0), *(points.T @ points).ravel()]
    keys = [group[name].iloc[0] for name in ("language", "source")]
    return pd.DataFrame([[*keys, *values]], columns=["language", "source", *SUMS])


def _centres_and_precisions(parts):
    """Turn each row of summed subsets into a centre and an inverse covariance."""
    for part in parts:
        rows = part["rows"].to_numpy()[:, None]
        centre = part[SUMS[1 : WIDTH + 1]].to_numpy() / rows
        scatter = (part[SUMS[WIDTH + 1 :]].to_numpy() / rows).reshape(-1, WIDTH, WIDTH)
        scatter = scatter - centre[:, :, None] * centre[:, None, :] + np.diag(LEAST_VARIANCE)
        scatter[part["source"].to_numpy() == EVERYWHERE, 0, 0] += ANY_LENGTH
        values = np.hstack([centre, np.linalg.inv(scatter).reshape(-1, WIDTH**2)])
        yield pd.concat([part[["language", "source", "rows"]], pd.DataFrame(values, part.index, ESTIMATE)], axis=1)


def _doubles(names: list[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def measured_table(df: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The statistics of every text, written once, with its language, source and the columns ``keep``."""
    rows = df.select(*keep, F.coalesce(language, F.lit("")).alias("language"),
                     F.coalesce(source, F.lit("")).alias("source_name"), F.col(text).alias("whole_text"))
    rows = with_statistics(rows, "statistics", "whole_text").drop("whole_text")
    rows = rows.select(*keep, "language", "source_name", "statistics.*",
                       F.monotonically_increasing_id().alias("row"))
    return materialize(df.sparkSession, rows, "text-statistics")


def usual_texts(measured: DataFrame) -> DataFrame:
    """The MCD estimate for every language and source of a ``measured_table``.

    A source with few documents gets the estimate of its language, and a
    language with few documents that of all languages.
    """
    features = F.expr(f"transform(array({', '.join(FEATURES)}), x -> double(x))")
    # a row counts for its source, for its language and for all languages
    places = F.expr(f"""array(struct(language, '=' || source_name AS source), struct(language, '' AS source),
                              struct('' AS language, '{EVERYWHERE}' AS source))""")
    points = measured.where(f"NOT {BASE_FAILED}").select(F.explode(places).alias("place"), "row", features.alias("features"))
    points = points.select("place.*", "row", "features")
    sizes = points.groupBy("language", "source").agg(F.count("*").alias("size"))
    points = join_small(points, sizes.where((F.col("size") >= MIN_DOCUMENTS) | (F.col("source") == EVERYWHERE)), ["language", "source"])
    groups = points.withColumn("part", F.expr(f"pmod(xxhash64(row), ceil(size / {GROUP_ROWS}))"))
    sums = groups.groupBy("language", "source", "part").applyInPandas(
        _subset_sums, f"language string, source string, {_doubles(SUMS)}")
    sums = sums.groupBy("language", "source").agg(*(F.sum(name).alias(name) for name in SUMS))
    estimates = sums.mapInPandas(
        _centres_and_precisions, f"language string, source string, rows double, {_doubles(ESTIMATE)}")
    estimates = materialize(measured.sparkSession, estimates.select(
        "language", "source", F.struct(*ESTIMATE).alias("estimate")), "usual-texts")
    own = estimates.where("source LIKE '=%'").select("language", F.expr("substring(source, 2)").alias("source_name"), "estimate")
    whole = estimates.where("source = ''").select("language", F.col("estimate").alias("of_language"))
    everywhere = estimates.where(F.col("source") == EVERYWHERE).select(F.col("estimate").alias("of_all"))
    known = measured.select("language", "source_name").distinct().crossJoin(F.broadcast(everywhere))
    return (known.join(whole, "language", "left").join(own, ["language", "source_name"], "left")
            .select("language", "source_name", F.coalesce("estimate", "of_language", "of_all").alias("estimate")))


def distance_from_usual() -> Column:
    """Squared Mahalanobis distance of the counts of a row from its ``estimate``."""
    moved = [f"({feature} - estimate.c{i})" for i, feature in enumerate(FEATURES)]
    return F.expr(" + ".join(f"estimate.p{i}_{j} * {moved[i]} * {moved[j]}" for i, j in PAIRS))


def judge(measured: DataFrame, usual: DataFrame) -> DataFrame:
    """``measured`` rows with ``base_failed``, ``distance`` and ``kept``."""
    return (join_small(measured, usual, ["language", "source_name"], "left")
            .withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("distance", F.when(~F.col("base_failed"), distance_from_usual()))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= REJECT_BEYOND)))


def keep_usual_texts(df: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``df`` that pass the limits and are no outliers, with their columns as they were.

    The texts are measured twice, once for the estimates and once to judge
    them, so that no text is ever shuffled.
    """
    usual = usual_texts(measured_table(df, text, language, source))
    row, counts = free_name(df, "whole_row"), free_name(df, "statistics")
    rows = with_statistics(df, counts, text).select(
        F.struct(*df.columns).alias(row), F.coalesce(language, F.lit("")).alias("language"),
        F.coalesce(source, F.lit("")).alias("source_name"), f"{counts}.*")
    return judge(rows, usual).where("kept").select(f"{row}.*")


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    measured = measured_table(documents, keep=("doc_id",))
    return judge(measured, usual_texts(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
