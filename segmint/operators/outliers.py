"""Quartiles, Tukey fences and outlier flags of the segment features.

Exact quartiles are computed without gathering a market's values in one
task.  A mergeable quantile sketch (``percentile_approx``) first brackets
each target rank within a few parts in ten thousand; one more pass keeps
only the values inside the bracket, collapsed to ``(value, count)`` pairs,
and counts the values below it.  Ranks inside the bracket then come from a
running count over at most a few thousandths of the market, however large
it is, and even when most of its values are equal.  The result equals the
linear interpolation at rank ``p * (n - 1)`` of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.operators.joins import broadcast_per_market
from segmint.spec import DEFAULT_SEGMENTS, SegmentSpec

ROW_KEYS = ["country", "as_of_period", "entity_id"]


def filled_features(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Features with NULL replaced by 0, the form used for fences and the model."""
    return features.na.fill(0.0, list(columns))


def features_long(filled: DataFrame, columns: Sequence[str],
                  keys: Sequence[str] = ROW_KEYS) -> DataFrame:
    """One row per profile and feature: ``(*keys, feature, value)``."""
    return filled.unpivot(list(keys), list(columns), "feature", "value")


def exact_quantiles(long: DataFrame, by: Sequence[str], probs: Sequence[float],
                    accuracy: int = 10_000) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``by``.

    Returns ``(*by, p, q)``.  ``accuracy`` sets the sketch's rank error to
    ``n / accuracy``; the bracket is four times that on each side, so a
    window over one target holds at most about ``8 n / accuracy`` distinct
    values (groups under ``4 * accuracy`` values are bracketed whole).
    """
    keys = list(by)
    delta = 4.0 / accuracy
    bounds = []
    for p in probs:
        bounds += [max(0.0, p - delta), min(1.0, p + delta)]
    sketch = long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", bounds, accuracy).alias("b"),
    )
    targets = sketch.select(*keys, "n", F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("p"),
                 F.col("b")[2 * i].alias("lo"), F.col("b")[2 * i + 1].alias("hi"))
        for i, p in enumerate(probs)
    ])))
    # Below ``exact_below`` values the bracket is the whole group: it is small,
    # and the sketch's rank guarantee only covers the bracket from there on.
    exact_below = 4 * accuracy
    small = F.col("n") < exact_below
    h = F.col("p") * (F.col("n") - 1)
    targets = targets.select(
        *keys, "p",
        F.when(small, F.lit(float("-inf"))).otherwise(F.col("lo")).alias("lo"),
        F.when(small, F.lit(float("inf"))).otherwise(F.col("hi")).alias("hi"),
        F.floor(h).alias("r0"), F.ceil(h).alias("r1"), (h - F.floor(h)).alias("frac"))

    # Values below the bracket collapse to one NULL-valued row per target.
    candidates = (
        long.where(F.col("value").isNotNull())
        .join(broadcast_per_market(targets), keys, "inner")
        .where(F.col("value") <= F.col("hi"))
        .withColumn("v", F.when(F.col("value") >= F.col("lo"), F.col("value")))
        .groupBy(*keys, "p", "r0", "r1", "frac", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    running = Window.partitionBy(*keys, "p").orderBy(F.asc_nulls_first("v")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = candidates.withColumn("end", F.sum("c").over(running)).withColumn(
        "start", F.col("end") - F.col("c"))

    def at(rank: str):
        hit = (F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("end"))
        return F.max(F.when(hit, F.col("v")))

    picked = ranked.groupBy(*keys, "p", "frac").agg(at("r0").alias("x0"), at("r1").alias("x1"))
    return picked.select(*keys, "p",
                         (F.col("x0") + F.col("frac") * (F.col("x1") - F.col("x0"))).alias("q"))


def exact_quartiles(long: DataFrame, by: Sequence[str] = ("country",),
                    spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """``(*by, feature, q1, q3, iqr)`` from exact quantiles."""
    keys = [*by, "feature"]
    q = exact_quantiles(long, keys, (0.25, 0.75), spec.quantile_accuracy)
    wide = q.groupBy(*keys).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )
    return wide.withColumn("iqr", F.col("q3") - F.col("q1"))


def approx_quartiles(long: DataFrame, by: Sequence[str] = ("country",),
                     spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """Sketched quartiles: observed values within ``n / approx_accuracy`` ranks."""
    keys = [*by, "feature"]
    sketch = long.groupBy(*keys).agg(
        F.percentile_approx("value", [0.25, 0.75], spec.approx_accuracy).alias("q"))
    return sketch.select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")).withColumn(
        "iqr", F.col("q3") - F.col("q1"))


def iqr_fences(quartiles: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Tukey fences: ``q1 - m * iqr`` and ``q3 + m * iqr``."""
    keys = [c for c in quartiles.columns if c not in ("q1", "q3", "iqr")]
    return quartiles.select(
        *keys,
        (F.col("q1") - multiplier * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + multiplier * (F.col("q3") - F.col("q1"))).alias("upper"),
    )


def fences_wide(fences: DataFrame, columns: Sequence[str],
                by: Sequence[str] = ("country",)) -> DataFrame:
    """One row per group with ``lower_<f>`` and ``upper_<f>`` columns."""
    aggs = []
    for c in columns:
        for bound in ("lower", "upper"):
            aggs.append(F.expr(
                f"max(CASE WHEN feature = '{c}' THEN {bound} END) AS {bound}_{c}"))
    return fences.groupBy(*by).agg(*aggs)


def _with_fences(filled: DataFrame, wide: DataFrame, by: Sequence[str]) -> DataFrame:
    return filled.join(broadcast_per_market(wide), list(by), "inner")


def _inside(c: str) -> str:
    return f"({c} BETWEEN lower_{c} AND upper_{c})"


def mask_outliers(filled: DataFrame, wide: DataFrame, columns: Sequence[str],
                  by: Sequence[str] = ("country",)) -> DataFrame:
    """Each value inside its fences (bounds included) or NULL."""
    joined = _with_fences(filled, wide, by)
    return joined.select(*[c for c in filled.columns if c not in columns],
                         *[F.expr(f"CASE WHEN {_inside(c)} THEN {c} END AS {c}")
                           for c in columns])


def flag_outliers(filled: DataFrame, wide: DataFrame, columns: Sequence[str],
                  by: Sequence[str] = ("country",)) -> DataFrame:
    """Adds ``outlier``: 1 when any value lies outside its fences, else 0."""
    joined = _with_fences(filled, wide, by)
    outside = " OR ".join(f"NOT {_inside(c)}" for c in columns)
    return joined.select(*filled.columns, F.expr(f"CAST(({outside}) AS INT) AS outlier"))


def split_outliers(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(inliers, outliers)`` of a flagged frame."""
    return flagged.where(F.col("outlier") == 0), flagged.where(F.col("outlier") == 1)


def outside_counts(long: DataFrame, fences: DataFrame,
                   by: Sequence[str] = ("country",)) -> DataFrame:
    """Per group and feature: profiles, and how many lie outside the fences."""
    keys = [*by, "feature"]
    joined = long.join(broadcast_per_market(fences), keys, "inner")
    outside = ~F.col("value").between(F.col("lower"), F.col("upper"))
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum(outside.cast("long")).alias("outside"),
    )
