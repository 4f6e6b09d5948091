"""Queries without a closed-form SQL, checked against brute-force NumPy versions."""

import numpy as np
import pandas as pd

from frames import run_sql
from segmint.plans import segmentation
from segmint.plans.segmentation_sql import FILLED_FEATURES, TRAINING_INLIERS
from segmint.spec import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)


def _lloyd(points: np.ndarray, centres: np.ndarray, steps: int = 20, tol: float = 1e-4):
    for step in range(1, steps + 1):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        new = centres.copy()
        for s in range(len(centres)):
            members = points[nearest == s]
            if len(members):
                new[s] = members.mean(axis=0)
        moved = np.sqrt(((new - centres) ** 2).sum(axis=1)).max()
        centres = new
        if moved <= tol:
            return centres, step
    return centres, steps


def test_refine_stored_centres_matches_numpy_lloyd(spark, sf001):
    got = segmentation.refine_stored_centres(spark, sf001).toPandas()
    inliers = run_sql(sf001, TRAINING_INLIERS)
    stored = run_sql(sf001, "SELECT * FROM segment_centres ORDER BY country, segment")
    for country, group in got.groupby("country"):
        start = stored[stored["country"] == country].sort_values("segment")[FEATURES].to_numpy()
        x = inliers[inliers["country"] == country][FEATURES].to_numpy(dtype=float)
        expected, steps = _lloyd(x, start.astype(float))
        group = group.sort_values("segment")
        assert np.allclose(group[FEATURES].to_numpy(), expected, atol=1e-9), country
        assert set(group["iterations"]) == {steps}, country


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = segmentation.approx_quartiles(spark, sf001).toPandas()
    filled = run_sql(sf001, FILLED_FEATURES)
    for _, row in got.iterrows():
        values = np.sort(filled[filled["country"] == row["country"]][row["feature"]].to_numpy())
        n = len(values)
        for q, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
            ranks = np.nonzero(values == q)[0] + 1
            assert len(ranks), (row["country"], row["feature"])
            assert np.any(np.abs(ranks - p * n) <= 0.01 * n), (row["country"], row["feature"])


def test_approx_flags_agree_with_exact_flags(spark, sf001):
    exact = segmentation.flag_outliers(spark, sf001).toPandas()
    approx = segmentation.approx_outlier_flags(spark, sf001).toPandas()
    both = pd.merge(exact, approx, on=["country", "as_of_period", "entity_id"])
    assert len(both) == len(exact) == len(approx)
    assert (both["outlier_x"] == both["outlier_y"]).mean() >= 0.95
