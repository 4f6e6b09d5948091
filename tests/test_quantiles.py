"""Exact quartiles by sketch bracketing equal a full sort, ties and large groups included."""

import numpy as np
import pytest

from segmint.operators.outliers import exact_quantiles


def _expected(values, p):
    return float(np.percentile(np.asarray(values, dtype=float), p * 100, method="linear"))


@pytest.mark.parametrize("accuracy", [25, 10_000])
def test_matches_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    rows = []
    groups = {
        "one": [3.5],
        "four": [1.0, 2.0, 3.0, 10.0],
        # Mostly zeros, as a share that few buyers have.
        "zeros": [0.0] * 900 + list(rng.random(100)),
        # Large enough to take the bracketed path when accuracy is small.
        "big": list(np.round(rng.normal(size=3000), 2)),
        "ties": [float(v) for v in rng.integers(0, 5, size=2500)],
    }
    for g, values in groups.items():
        rows += [(g, float(v)) for v in values]
    df = spark.createDataFrame(rows, "g string, value double").repartition(7)
    got = {(r["g"], r["p"]): r["q"] for r in
           exact_quantiles(df, ["g"], (0.25, 0.5, 0.75), accuracy).collect()}
    for g, values in groups.items():
        for p in (0.25, 0.5, 0.75):
            assert got[(g, p)] == pytest.approx(_expected(values, p), abs=1e-12), (g, p)


def test_hand_worked_quartiles_and_fences(spark):
    from segmint.operators.outliers import approx_quartiles, iqr_fences
    from segmint.spec import SegmentSpec

    df = spark.createDataFrame([("X", "f", v) for v in (1.0, 2.0, 3.0, 10.0)],
                               "country string, feature string, value double")
    got = {(r["p"]): r["q"] for r in exact_quantiles(df, ["country", "feature"],
                                                    (0.25, 0.75)).collect()}
    assert got == {0.25: 1.75, 0.75: 4.75}
    from segmint.operators.outliers import exact_quartiles
    fences = iqr_fences(exact_quartiles(df)).collect()[0]
    assert fences["lower"] == pytest.approx(-2.75) and fences["upper"] == pytest.approx(9.25)
    approx = approx_quartiles(df, spec=SegmentSpec(approx_accuracy=1000)).collect()[0]
    assert (approx["q1"], approx["q3"]) == (1.0, 3.0)
