"""Campaign calendar: Python helpers and Spark columns agree and invert."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segmint.functions import periods as P

labels = st.builds(lambda y, c: f"{y:04d}{c:02d}", st.integers(1990, 2090), st.integers(1, 18))


def test_known_shifts():
    assert P.shift_label("202418", 1) == "202501"
    assert P.shift_label("202505", -5) == "202418"
    assert P.shift_label("201805", -5) == "201718"
    assert P.shift_label("201818", 0) == "201818"
    assert P.shift_label("201801", -1) == "201718"
    assert P.window_labels("202503") == ["202416", "202417", "202418", "202501", "202502",
                                         "202503"]


@given(labels, st.integers(-400, 400))
def test_shift_inverts(label, delta):
    assert P.shift_label(P.shift_label(label, delta), -delta) == label


def test_label_validation():
    assert P.is_valid_label("202418")
    for bad in ("202419", "202400", "20241", "2024011", "2024 1", None, "abcdef"):
        assert not P.is_valid_label(bad)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(labels, st.integers(-60, 60)), min_size=1, max_size=30))
def test_columns_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "period string, delta int")
    rows = df.select(
        "period", "delta",
        P.period_shift(F.col("period"), F.col("delta")).alias("shifted"),
        P.period_previous(F.col("period")).alias("previous"),
        P.trailing_periods(F.col("period")).alias("window"),
    ).collect()
    for r in rows:
        assert r["shifted"] == P.shift_label(r["period"], r["delta"])
        assert r["previous"] == P.shift_label(r["period"], -1)
        assert r["window"] == P.window_labels(r["period"])


def test_valid_label_column(spark):
    # Made-up labels, some deliberately malformed.
    values = ["202418", "202419", "202400", "2024O1", "20241", "202401\n", None]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(P.valid_label(F.col("p"))).collect()]
    assert got == [True, False, False, False, False, False, False]
