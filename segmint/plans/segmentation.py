"""Feature, outlier, training and scoring jobs.

Every job starts from profiles written by the profile job and read back,
so the statistics passes (extents, quartile sketch, bracket pass, fences)
and the model fit read a compact table instead of recomputing the sales
aggregation.  Per-market statistics are small aggregates (one row per
market) broadcast back to the rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import outliers as O
from segmint.operators.clustering import (
    TrainResult,
    assign_nearest,
    clustering_cost,
    distinct_points,
    fit_points,
    lloyd,
    train_markets,
)
from segmint.operators.eligibility import span_inputs
from segmint.operators.features import price_extents as extents_of
from segmint.operators.features import segment_features as features_of
from segmint.operators.profiles import build_profiles_for
from segmint.plans.profiling import (
    ANY_PERIOD,
    AS_OF,
    InvalidRunArguments,
    eligible_lines,
    read_profiles,
    run_country_profiles,
    run_profiles,
)
from segmint.sources.models import load_centres, save_centres
from segmint.sources.sinks import read_partitioned, write_partitioned
from segmint.sources.tables import SourceTables
from segmint.sources.workspace import fresh_dir, materialize
from segmint.spec import (
    DEFAULT_PROFILE,
    DEFAULT_SEGMENTS,
    ProfileSpec,
    SegmentSpec,
    segment_schema,
)

log = logging.getLogger(__name__)

TRAINING_AS_OF = "202418"
ROW_KEYS = ["country", "as_of_period", "entity_id"]


def written_profiles(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                     spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """One campaign's profiles, written to a new table and read back."""
    return run_profiles(spark, source_dir, fresh_dir(spark, "profiles"), as_of, spec)


def written_profiles_for(spark: SparkSession, source_dir: str, as_ofs: list[str],
                         spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Profiles of several campaigns from one read of their joint span, written and read back."""
    output = fresh_dir(spark, "profiles")
    inputs = span_inputs(SourceTables(spark, source_dir), list(as_ofs), spec)
    write_partitioned(build_profiles_for(inputs, list(as_ofs), spec), output)
    return read_profiles(spark, output, spec=spec).where(F.col("as_of_period").isin(list(as_ofs)))


# ------------------------------------------------------------ features

def features_frame(profiles: DataFrame, spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """Shares and batch-scaled prices of a batch of profiles."""
    return features_of(profiles, spec)


def segment_features(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 16 features of one campaign's profiles."""
    features = features_frame(written_profiles(spark, source_dir, as_of))
    return features.select(*ROW_KEYS, *DEFAULT_SEGMENTS.feature_columns())


def price_extents(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per market minimum and maximum of the eight price columns."""
    return extents_of(written_profiles(spark, source_dir, as_of))


# ------------------------------------------------------------ outliers

@dataclass
class OutlierView:
    """Filled features of one batch of profiles and their per-market fences."""

    filled: DataFrame       # row keys and the 16 features, NULL as 0
    long: DataFrame         # (keys, feature, value)
    fences: DataFrame       # (country, feature, lower, upper)
    wide: DataFrame         # one row per country with lower_<f>, upper_<f>
    columns: list

    def flagged(self, spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
        return O.flag_outliers(self.filled, self.wide, self.columns)


def outlier_view(features: DataFrame, spec: SegmentSpec = DEFAULT_SEGMENTS,
                 exact: bool = True) -> OutlierView:
    """Filled features of a batch with their per-market fences (exact or sketched)."""
    columns = spec.feature_columns()
    filled = O.filled_features(features.select(*ROW_KEYS, *columns), columns)
    long = O.features_long(filled, columns)
    quartiles = (O.exact_quartiles(long, ("country",), spec) if exact
                 else O.approx_quartiles(long, ("country",), spec))
    fences = O.iqr_fences(quartiles, spec.fence_multiplier)
    return OutlierView(filled, long, fences, O.fences_wide(fences, columns), columns)


def written_features(spark: SparkSession, profiles: DataFrame,
                     spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """Features of a batch of profiles, written once to the shared folder.

    The fence pipeline reads the features three times (sketch, bracket pass,
    flags); reading a written table avoids recomputing the shares, the
    extents and their join each time.
    """
    return materialize(spark, features_frame(profiles, spec), "features")


def _view(spark, source_dir, as_of, exact=True, spec: SegmentSpec = DEFAULT_SEGMENTS):
    profiles = written_profiles(spark, source_dir, as_of, spec.profile)
    return outlier_view(written_features(spark, profiles, spec), spec, exact)


def exact_quartiles(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Exact quartiles and IQR of the 16 features per market."""
    view = _view(spark, source_dir, as_of)
    return O.exact_quartiles(view.long, ("country",))


def approx_quartiles(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sketched quartiles of the 16 features per market."""
    view = _view(spark, source_dir, as_of, exact=False)
    return O.approx_quartiles(view.long, ("country",))


def iqr_fences(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Tukey fences of each feature per market."""
    return _view(spark, source_dir, as_of).fences


def masked_features(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Filled features with values outside their fences blanked."""
    view = _view(spark, source_dir, as_of)
    return O.mask_outliers(view.filled, view.wide, view.columns)


def flag_outliers(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each profile flagged 1 when any feature lies outside its fences."""
    return _view(spark, source_dir, as_of).flagged().select(*ROW_KEYS, "outlier")


def approx_outlier_flags(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Outlier flags from sketched quartiles, for markets too large for exact ones."""
    return _view(spark, source_dir, as_of, exact=False).flagged().select(*ROW_KEYS, "outlier")


def outlier_summary(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per market and feature: profiles, profiles outside, and outlier profiles."""
    view = _view(spark, source_dir, as_of)
    per_feature = O.outside_counts(view.long, view.fences)
    per_country = view.flagged().groupBy("country").agg(
        F.sum("outlier").cast("long").alias("outlier_profiles"))
    return per_feature.join(per_country, "country").select(
        "country", "feature", "profiles", "outside", "outlier_profiles")


def inliers_of(view: OutlierView, spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """The model inputs: filled model features of every inlier profile."""
    inliers, _ = O.split_outliers(view.flagged(spec))
    return inliers.select(*ROW_KEYS, *spec.model_features)


def training_inliers(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The six filled model features of every inlier profile."""
    return inliers_of(_view(spark, source_dir, as_of))


def training_readiness(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per market: profiles, inliers, distinct inlier vectors, and whether k fit."""
    spec = DEFAULT_SEGMENTS
    view = _view(spark, source_dir, as_of)
    flagged = view.flagged()
    counts = flagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum(1 - F.col("outlier")).cast("long").alias("inliers"))
    points = distinct_points(inliers_of(view), spec.model_features)
    return (counts.join(points, "country", "left")
            .select("country", "profiles", "inliers",
                    F.coalesce(F.col("distinct_points"), F.lit(0)).cast("long")
                    .alias("distinct_points"))
            .withColumn("ready", F.col("distinct_points") >= spec.k))


# ------------------------------------------------------------ training

def train_from_profiles(spark: SparkSession, profiles: DataFrame, model_root: str,
                        spec: SegmentSpec = DEFAULT_SEGMENTS, extents: DataFrame | None = None) -> TrainResult:
    """Fit and store one model per market from a batch of profiles.

    Each trained market's model replaces its previous one under
    ``model_root``; failed markets keep theirs and are reported.  ``extents``
    are stored with the models.
    """
    view = outlier_view(written_features(spark, profiles, spec), spec, spec.exact_fences)
    markets = [r[0] for r in profiles.select("country").distinct().collect()]
    result = train_markets(spark, fit_points(spark, inliers_of(view, spec), spec), spec, markets)
    as_of = profiles.select(F.max("as_of_period")).first()[0]
    if result.centres.limit(1).count():
        save_centres(result.centres, model_root, as_of, extents)
    return result


def _trained(spark, source_dir, as_of, profile_spec) -> DataFrame:
    spec = SegmentSpec(profile=profile_spec)
    root = fresh_dir(spark, "models")
    result = train_from_profiles(
        spark, written_profiles(spark, source_dir, as_of, profile_spec), root, spec)
    return load_centres(spark, root, result.trained).select("country", "segment", *spec.model_features)


def train_segments(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per-market centres trained on one campaign's inliers and stored."""
    return _trained(spark, source_dir, as_of, DEFAULT_PROFILE)


def train_segments_any_period(spark: SparkSession, source_dir: str,
                              as_of: str = AS_OF) -> DataFrame:
    """Per-market centres trained on any-period profiles."""
    return _trained(spark, source_dir, as_of, ANY_PERIOD)


# ------------------------------------------------------------ scoring

def score_profiles(profiles: DataFrame, centres: DataFrame,
                   spec: SegmentSpec = DEFAULT_SEGMENTS,
                   extents: DataFrame | None = None) -> DataFrame:
    """The 21-column segment table: features (NULLs kept) and nearest segment."""
    features = features_of(profiles, spec, extents)
    scored = assign_nearest(features, centres, spec.model_features)
    return scored.select(*[f.name for f in segment_schema(spec).fields])


def run_scoring(spark: SparkSession, profiles: DataFrame, centres: DataFrame, output: str,
                spec: SegmentSpec = DEFAULT_SEGMENTS, extents: DataFrame | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Score, write the segment partitions, and return those of the scored markets and campaigns."""
    scored = score_profiles(profiles, centres, spec, extents)
    keys = profiles.join(centres.select("country").distinct(), "country", "left_semi").select(
        "country", "as_of_period").distinct().collect()
    if not keys:
        return spark.createDataFrame([], segment_schema(spec))
    write_partitioned(scored, output, mode=mode)
    written = [(F.col("country") == c) & (F.col("as_of_period") == a) for c, a in keys]
    return read_partitioned(spark, output, segment_schema(spec)).where(reduce(or_, written))


def stored_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored model of every market."""
    return SourceTables(spark, source_dir).centres()


def score_segments(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 21-column segment table of one campaign with the stored centres."""
    profiles = written_profiles(spark, source_dir, as_of)
    return run_scoring(spark, profiles, stored_centres(spark, source_dir),
                       fresh_dir(spark, "segments"))


def score_with_training_extents(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                                training_as_of: str = TRAINING_AS_OF) -> DataFrame:
    """Scoring with price scaling frozen at the training campaign's extents."""
    both = written_profiles_for(spark, source_dir, [training_as_of, as_of])
    training = both.where(F.col("as_of_period") == training_as_of)
    extents = extents_of(training, by=("country",))
    profiles = both.where(F.col("as_of_period") == as_of)
    return score_profiles(profiles, stored_centres(spark, source_dir), extents=extents)


def _scored(spark, source_dir, as_of) -> DataFrame:
    return score_profiles(written_profiles(spark, source_dir, as_of),
                          stored_centres(spark, source_dir))


def nearest_centre_distance(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each profile's stored segment and its distance to that centre."""
    spec = DEFAULT_SEGMENTS
    features = features_of(written_profiles(spark, source_dir, as_of), spec)
    scored = assign_nearest(features, stored_centres(spark, source_dir), spec.model_features)
    return scored.select(*ROW_KEYS, "segment", "distance")


def segment_sizes(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Buyers and share of buyers per stored segment and market."""
    scored = _scored(spark, source_dir, as_of)
    sizes = scored.groupBy("country", "segment").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = materialize(spark, sizes, "segment-sizes")
    totals = sizes.groupBy("country").agg(F.sum("buyers").alias("scored"))
    segments = stored_centres(spark, source_dir).select("country", "segment").distinct()
    return (
        segments.join(sizes, ["country", "segment"], "left")
        .join(totals, "country", "left")
        .select("country", "segment",
                F.coalesce(F.col("buyers"), F.lit(0)).alias("buyers"),
                F.try_divide(F.coalesce(F.col("buyers"), F.lit(0)).cast("double"),
                             F.col("scored").cast("double")).alias("share"))
    )


def segment_feature_means(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Average published features of each segment's buyers."""
    columns = DEFAULT_SEGMENTS.feature_columns()
    scored = _scored(spark, source_dir, as_of)
    return scored.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("buyers"), *[F.avg(c).alias(f"mean_{c}") for c in columns])


def segment_migration(spark: SparkSession, source_dir: str, before: str = "202502",
                      after: str = AS_OF) -> DataFrame:
    """Buyers moving between stored segments from one campaign to the next.

    Both campaigns' profiles come from one read of their span; each is
    scored with its own batch scaling (extents per market and campaign).
    """
    scored = score_profiles(written_profiles_for(spark, source_dir, [before, after]),
                            stored_centres(spark, source_dir))
    old = scored.where(F.col("as_of_period") == before).select(
        "country", "entity_id", F.col("segment").alias("from_segment"))
    new = scored.where(F.col("as_of_period") == after).select(
        "country", "entity_id", F.col("segment").alias("to_segment"))
    return old.join(new, ["country", "entity_id"]).groupBy(
        "country", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("buyers"))


def _stored_start(spark, source_dir, spec) -> dict:
    rows = stored_centres(spark, source_dir).select(
        "country", "segment", *spec.model_features).collect()
    return {(r["country"], r["segment"]): [r[f] for f in spec.model_features] for r in rows}


def stored_model_cost(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per market: inliers and their summed squared distance to the stored centres."""
    spec = DEFAULT_SEGMENTS
    inliers = inliers_of(_view(spark, source_dir, as_of))
    return clustering_cost(inliers, stored_centres(spark, source_dir), spec.model_features)


def refine_stored_centres(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                          max_steps: int = 20, tolerance: float = 1e-4) -> DataFrame:
    """Lloyd steps from the stored centres on the current inliers, per market."""
    spec = DEFAULT_SEGMENTS
    features = list(spec.model_features)
    start = _stored_start(spark, source_dir, spec)
    inliers = materialize(spark, inliers_of(_view(spark, source_dir, as_of)), "refine-points")
    result = lloyd(spark, inliers, start, features, max_steps, tolerance)
    rows = [(c, s, *v, result.iterations[c]) for (c, s), v in sorted(result.centres.items())]
    schema = "country string, segment int, " + ", ".join(
        f"{f} double" for f in features) + ", iterations int"
    return spark.createDataFrame(rows, schema)


def brand_penetration(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of each market's profiled buyers with units of each profiled brand."""
    spec = DEFAULT_PROFILE
    profiles = written_profiles(spark, source_dir, as_of)
    brands = F.array(*[F.struct(F.lit(b).alias("brand"),
                                (F.col(f"pup_{s}") > 0).alias("bought"))
                       for b, s in spec.brand_suffixes()])
    long = profiles.select("country", F.inline(brands))
    return long.groupBy("country", "brand").agg(
        F.sum(F.col("bought").cast("long")).alias("buyers"),
        F.avg(F.col("bought").cast("double")).alias("share"))


def segment_top_products(spark: SparkSession, source_dir: str, as_of: str = AS_OF, top: int = 10) -> DataFrame:
    """The products that most buyers of each segment bought in the window, net of returns.

    Lines shrink to one row per buyer and product before they meet the
    segments; ties go to the smaller product code.
    """
    scored = materialize(spark, _scored(spark, source_dir, as_of).select("country", "entity_id", "segment"), "segments")
    lines = eligible_lines(spark, source_dir, as_of)
    bought = lines.groupBy("country", "entity_id", "product_id").agg(F.sum("units").alias("units")).where("units > 0")
    buyers = (bought.join(scored, ["country", "entity_id"]).groupBy("country", "segment", "product_id")
              .agg(F.count(F.lit(1)).alias("buyers")))
    order = Window.partitionBy("country", "segment").orderBy(F.desc("buyers"), "product_id")
    best = buyers.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    sizes = scored.groupBy("country", "segment").agg(F.count(F.lit(1)).alias("size"))
    return best.join(sizes, ["country", "segment"]).select(
        "country", "segment", "position", "product_id", "buyers", (F.col("buyers") / F.col("size")).alias("share"))


# ------------------------------------------------------------ chained run

def run_profile_and_segments(spark: SparkSession, source_dir: str, warehouse: str,
                             as_of: str = AS_OF, spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """Profiles, per-market models and segments of one campaign under ``warehouse``.

    Each step writes its own table (``profiles``, ``models``, ``segments``);
    rerunning the campaign replaces its partitions instead of adding rows.
    """
    base = warehouse.rstrip("/")
    profiles = run_profiles(spark, source_dir, f"{base}/profiles", as_of, spec.profile)
    result = train_from_profiles(spark, profiles, f"{base}/models", spec)
    centres = load_centres(spark, f"{base}/models", result.trained)
    return run_scoring(spark, profiles.where(F.col("country").isin(result.trained)), centres,
                       f"{base}/segments", spec)


def profile_and_segment_run(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Profiles, per-market models and segments of one campaign in a new warehouse."""
    return run_profile_and_segments(spark, source_dir, fresh_dir(spark, "warehouse"), as_of)


# ------------------------------------------------------------ one market

class UntrainableMarketError(RuntimeError):
    """The market of a run has too few distinct inliers for its segments."""


def run_country_training(spark: SparkSession, source_dir: str, warehouse: str, country: str,
                         as_of: str, spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """Profile and train one market, replacing its stored model and no other."""
    base = warehouse.rstrip("/")
    profiles = run_country_profiles(spark, source_dir, f"{base}/profiles", country, as_of, spec.profile)
    result = train_from_profiles(spark, profiles, f"{base}/models", spec)
    if country not in result.trained:
        raise UntrainableMarketError(f"market {country} at {as_of}: {result.failed.get(country, 'no profiles')}")
    return load_centres(spark, f"{base}/models", [country])


def train_country_run(spark: SparkSession, source_dir: str, country: str = "AR",
                      as_of: str = TRAINING_AS_OF) -> DataFrame:
    """The centres of one market trained on one campaign, after validating both arguments."""
    centres = run_country_training(spark, source_dir, fresh_dir(spark, "warehouse"), country, as_of)
    return centres.select("country", "segment", *DEFAULT_SEGMENTS.model_features)


def run_country_scoring(spark: SparkSession, source_dir: str, warehouse: str, country: str,
                        as_of: str, spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """Profile one market and score it with its stored model, replacing only its segment rows."""
    centres = stored_centres(spark, source_dir).where(F.col("country") == country)
    if centres.isEmpty():
        raise InvalidRunArguments(f"{country!r} has no stored model")
    base = warehouse.rstrip("/")
    profiles = run_country_profiles(spark, source_dir, f"{base}/profiles", country, as_of, spec.profile)
    return run_scoring(spark, profiles, centres, f"{base}/segments", spec)


def score_country_run(spark: SparkSession, source_dir: str, country: str = "CL",
                      as_of: str = "202505") -> DataFrame:
    """One market's segments for one campaign, after validating both arguments."""
    return run_country_scoring(spark, source_dir, fresh_dir(spark, "warehouse"), country, as_of)
