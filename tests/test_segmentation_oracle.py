"""Feature, outlier and scoring jobs against their DuckDB reference SQL."""

import pytest

from frames import assert_same_rows, run_sql
from segmint.plans import segmentation as P
from segmint.plans import segmentation_sql as S

CASES = [
    ("segment_features", P.segment_features, S.SEGMENT_FEATURES, {}),
    ("price_extents", P.price_extents, S.PRICE_EXTENTS, {}),
    ("exact_quartiles", P.exact_quartiles, S.EXACT_QUARTILES, {}),
    ("iqr_fences", P.iqr_fences, S.IQR_FENCES, {}),
    ("masked_features", P.masked_features, S.MASKED_FEATURES, {}),
    ("flag_outliers", P.flag_outliers, S.FLAG_OUTLIERS, {}),
    ("outlier_summary", P.outlier_summary, S.OUTLIER_SUMMARY, {}),
    ("training_inliers", P.training_inliers, S.TRAINING_INLIERS, {}),
    ("training_readiness", P.training_readiness, S.TRAINING_READINESS, {}),
    ("score_segments", P.score_segments, S.SCORE_SEGMENTS, {}),
    ("nearest_centre_distance", P.nearest_centre_distance, S.NEAREST_CENTRE_DISTANCE, {}),
    ("segment_sizes", P.segment_sizes, S.SEGMENT_SIZES, {}),
    ("segment_feature_means", P.segment_feature_means, S.SEGMENT_FEATURE_MEANS, {}),
    ("stored_model_cost", P.stored_model_cost, S.STORED_MODEL_COST, {}),
    ("brand_penetration", P.brand_penetration, S.BRAND_PENETRATION, {}),
    ("score_with_training_extents", P.score_with_training_extents,
     S.SCORE_WITH_TRAINING_EXTENTS, {}),
    ("segment_migration", P.segment_migration, S.SEGMENT_MIGRATION, {}),
]


@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, tol):
    actual = job(spark, sf001).toPandas()
    expected = run_sql(sf001, sql)
    assert_same_rows(actual, expected, **tol)
