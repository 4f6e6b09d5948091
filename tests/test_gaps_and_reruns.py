"""Incomplete windows, small markets, reruns with changed input, and run arguments."""

import pytest
from pyspark.sql import functions as F

from segmint.__main__ import parse
from segmint.functions.periods import is_valid_label
from segmint.operators.clustering import lloyd, train_markets
from segmint.operators.features import min_max_scale
from segmint.operators.outliers import split_outliers
from segmint.plans import profiling, segmentation
from segmint.sources.models import load_centres
from segmint.sources.tables import MissingPeriodError, SourceTables
from segmint.sources.workspace import fresh_dir
from segmint.spec import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)


def market_points(country: str, vectors: list[tuple[float, int]]) -> list[tuple]:
    """Made-up points: each first coordinate as often as stated."""
    rows = [x for x, times in vectors for _ in range(times)]
    return [(country, i, x, *[0.0] * (len(FEATURES) - 1)) for i, x in enumerate(rows)]


def test_every_market_with_enough_distinct_vectors_trains(spark):
    rare = [(0.0, 400), (1.0, 300), *((0.5 + i / 1000, 1) for i in range(5))]
    rows = [row for i in range(4) for row in market_points(f"M{i}", rare)]
    rows += market_points("SIX", [(i / 7, 1) for i in range(6)]) + market_points("FIVE", [(i / 7, 9) for i in range(5)])
    points = spark.createDataFrame(rows, "country string, entity_id long, " + ", ".join(f"{f} double" for f in FEATURES))
    result = train_markets(spark, points, markets=["M0", "NONE"])
    assert result.trained == ["M0", "M1", "M2", "M3", "SIX"]
    assert set(result.failed) == {"FIVE", "NONE"}
    centres = {(r["country"], r["segment"]): [r[f] for f in FEATURES] for r in result.centres.collect()}
    assert len(centres) == 30
    again = lloyd(spark, points, centres, FEATURES, max_steps=1)
    assert all(again.members[key] > 0 for key in centres)
    assert all(abs(a - b) < 1e-6 for key in centres for a, b in zip(centres[key], again.centres[key]))


def test_a_run_in_which_no_market_trains_has_no_rows(spark):
    points = spark.createDataFrame(market_points("X", [(1.0, 3)]),
                                   "country string, entity_id long, " + ", ".join(f"{f} double" for f in FEATURES))
    assert train_markets(spark, points).centres.count() == 0
    assert load_centres(spark, fresh_dir(spark, "never-written"), []).count() == 0


@pytest.fixture(scope="module")
def with_gap(spark, sf0001):
    """Copies of the source tables in which one market misses one campaign of ``sale_facts`` or ``sale_codes``."""
    folders = {}
    tables = SourceTables(spark, sf0001)
    for gap in ("sale_facts", "sale_codes"):
        folders[gap] = fresh_dir(spark, "t-gap")
        for name in ("sale_facts", "sale_codes", "offer_kinds", "product_master", "markets", "segment_centres"):
            df = spark.read.parquet(tables.path(name))
            if name == gap:
                df = df.where("NOT (country = 'CL' AND period = '202501')")
            df.write.parquet(f"{folders[gap]}/{name}.parquet")
    return folders


@pytest.mark.parametrize("gap", ["sale_facts", "sale_codes"])
@pytest.mark.parametrize("job", [
    profiling.build_profiles, segmentation.segment_features, segmentation.train_segments, segmentation.score_segments,
    segmentation.profile_and_segment_run, segmentation.segment_migration])
def test_jobs_refuse_a_window_with_a_gap(spark, with_gap, gap, job):
    with pytest.raises(MissingPeriodError, match="CL.*202501"):
        job(spark, with_gap[gap])


def test_a_lenient_run_skips_the_gap(spark, with_gap):
    rows = profiling.run_profiles(spark, with_gap["sale_codes"], fresh_dir(spark, "t"), "202503", strict=False)
    assert rows.where("country = 'CL'").count() > 0


def test_frozen_scaling_keeps_markets_without_extents(spark):
    df = spark.createDataFrame([("X", 3.0), ("Y", 3.0)], "country string, ppu_a double")
    extents = spark.createDataFrame([("X", 1.0, 5.0)], "country string, min_a double, max_a double")
    assert {tuple(r) for r in min_max_scale(df, extents, ["a"]).select("country", "price_a").collect()} == {("X", 0.5), ("Y", None)}


def test_a_market_without_points_keeps_its_centres(spark):
    points = spark.createDataFrame([("X", 1, 2.0)], "country string, entity_id long, f double")
    result = lloyd(spark, points, {("X", 0): [1.0], ("Y", 0): [7.0]}, ["f"])
    assert result.centres == {("X", 0): [2.0], ("Y", 0): [7.0]} and result.iterations["Y"] == 1


def test_split_by_outlier_flag(spark):
    flagged = spark.createDataFrame([("X", 3, 1), ("X", 1, 0), ("X", 2, 0)], "country string, entity_id long, outlier int")
    assert [part.count() for part in split_outliers(flagged)] == [2, 1]


def test_run_arguments():
    assert is_valid_label("202503") and not any(map(is_valid_label, ["202503\n", " 202503", "202519", "202500", "２０２５０３"]))
    common = ["--source", "s", "--warehouse", "w", "--as-of", "202503"]
    assert parse(["score", *common, "--country", "CL"]).country == "CL"
    for wrong in (["train", *common, "--lenient"], ["score", *common, "--last", "202504"]):
        with pytest.raises(SystemExit):
            parse(wrong)
