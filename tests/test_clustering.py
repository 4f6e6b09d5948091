"""Per-market k-means: planted clusters, nearest-centre rule, failure reporting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmint.operators import clustering
from segmint.operators.clustering import assign_nearest, lloyd_step, train_markets
from segmint.spec import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)


def _points(spark, country, centres, per_cluster, noise, seed):
    rng = np.random.default_rng(seed)
    rows, e = [], 0
    for c in centres:
        for _ in range(per_cluster):
            e += 1
            point = c + rng.uniform(-noise, noise, 6)
            rows.append((country, "202503", e, *[float(v) for v in point]))
    schema = "country string, as_of_period string, entity_id long, " + ", ".join(
        f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_planted_clusters_are_recovered_and_a_small_market_fails(spark):
    # Made-up points: six tight groups around the unit vectors, and a market
    # with only three distinct points.
    unit = np.eye(6)
    planted = _points(spark, "AA", unit, 50, 0.01, 1)
    tiny = _points(spark, "BB", unit[:3], 4, 0.0, 2)
    result = train_markets(spark, planted.unionByName(tiny))
    assert "BB" in result.failed and "AA" not in result.failed
    centres = result.centres.where(F.col("country") == "AA").orderBy("segment").toPandas()
    got = centres[FEATURES].to_numpy()
    matched = unit[got.argmax(axis=1)]
    assert sorted(got.argmax(axis=1)) == list(range(6))
    assert np.allclose(got, matched, atol=0.01)
    assert list(centres["segment"]) == list(range(6))
    assert [tuple(r) for r in got] == sorted(tuple(r) for r in got)


def test_nearest_centre_with_ties_to_the_smaller_segment(spark):
    schema = "country string, segment int, " + ", ".join(f"{f} double" for f in FEATURES)
    centres = spark.createDataFrame(
        [("AA", s, *[1.0 if i == s else 0.0 for i in range(6)]) for s in range(6)], schema)
    rows = [("AA", 1, 0.9, 0.1, 0.0, 0.0, 0.0, 0.0),   # nearest 0
            ("AA", 2, 0.5, 0.5, 0.0, 0.0, 0.0, 0.0),   # tie between 0 and 1
            ("AA", 3, None, None, None, None, None, 0.7),  # NULLs count as 0; nearest 5
            ("ZZ", 4, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)]   # market without centres
    points = spark.createDataFrame(rows, "country string, entity_id long, " + ", ".join(
        f"{f} double" for f in FEATURES))
    got = {r["entity_id"]: (r["segment"], r["distance"])
           for r in assign_nearest(points, centres, FEATURES).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1][0] == 0 and got[2][0] == 0 and got[3][0] == 5
    assert got[3][1] == pytest.approx(0.3)


def test_centres_do_not_depend_on_partitions_or_order(spark):
    # Made-up points without clear groups, some of them repeated
    points = _points(spark, "AA", np.full((1, 6), 0.5), 400, 0.5, 3)
    points = points.unionByName(points.where("entity_id < 50"))
    fits = [train_markets(spark, laid_out).centres.orderBy("segment").toPandas()[FEATURES].to_numpy()
            for laid_out in (points.coalesce(1), points.repartition(50, "entity_id").sortWithinPartitions(F.desc("share_a")))]
    assert np.allclose(*fits, atol=1e-9)


def test_a_step_in_batches_gives_the_means_of_the_nearest_points(spark):
    features = ["x", "y"]
    points = spark.createDataFrame(
        [("P", 0.0, 0.0), ("P", 1.0, None), ("P", 2.0, 0.0), ("P", 9.0, 4.0), ("Q", 5.0, 5.0), ("R", 1.0, 1.0)],
        "country string, x double, y double").repartition(3)
    # (1, 0) is as near to segment 0 as to segment 1; nothing is near segment 3; R has no centres
    centres = {("P", 1): [2.0, 0.0], ("P", 0): [0.0, 0.0], ("P", 2): [9.0, 9.0], ("P", 3): [-50.0, 0.0], ("Q", 0): [0.0, 0.0]}
    found = {tuple(row) for row in lloyd_step(points, centres, features).collect()}
    assert found == {("P", 0, 2, 0.5, 0.0), ("P", 1, 1, 2.0, 0.0), ("P", 2, 1, 9.0, 4.0), ("Q", 0, 1, 5.0, 5.0)}


def test_settling_centres_need_few_steps_over_all_points(spark, monkeypatch):
    values = np.random.default_rng(16).random((4000, 2)).tolist()
    points = spark.createDataFrame([(c, *v) for v in values for c in ("X", "Y")], "country string, f double, g double").coalesce(2).cache()
    start = {(c, s): [0.3 + 0.1 * s, 0.5] for c in ("X", "Y") for s in range(3)}
    plain = clustering.lloyd(spark, points, start, ["f", "g"], 1000, 1e-9)
    quick = clustering.lloyd(spark, points, start, ["f", "g"], None, 1e-9)
    assert quick.iterations["X"] < plain.iterations["X"] / 2
    monkeypatch.setattr(clustering, "NEARBY_POINTS", 100)
    crowded = clustering.lloyd(spark, points, start, ["f", "g"], None, 1e-9)
    for found in (quick, crowded):
        assert found.members == plain.members
        assert all(np.allclose(found.centres[key], centre, atol=1e-8) for key, centre in plain.centres.items())
