"""Edge cases of the column builders and outlier rules, on small made-up frames."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segmint.functions.measures import line_revenue
from segmint.operators.features import min_max_scale, row_shares
from segmint.operators.profiles import pivot_grain
from segmint.operators.outliers import (
    exact_quartiles,
    fences_wide,
    flag_outliers,
    iqr_fences,
    mask_outliers,
)


def test_profile_measures_are_rounded_half_up(spark):
    cells = spark.createDataFrame([("X", 1, "brand", "A", 1.00005, 2.5e-5)],
                                  "country string, entity_id long, grain string, value string, pup double, ppu double")
    row = pivot_grain(cells, "brand").first()
    assert (row["pup_a"], row["ppu_a"]) == (Decimal("1.0001"), Decimal("0.0000"))


def test_revenue_skips_zero_and_null_rates(spark):
    df = spark.createDataFrame([(Decimal("10.00"), Decimal("2.0000")),
                                (Decimal("10.00"), Decimal("0.0000")),
                                (None, Decimal("2.0000"))],
                               "net decimal(18,2), rate decimal(12,4)")
    got = [r[0] for r in df.select(line_revenue(F.col("net"), F.col("rate"))).collect()]
    assert got == [5.0, None, None]


def test_shares_of_a_zero_block_are_null(spark):
    df = spark.createDataFrame([(3.0, 1.0, 0.0), (0.0, 0.0, 0.0)], "a double, b double, c double")
    rows = row_shares(df, ["a", "b", "c"], ["sa", "sb", "sc"]).select("sa", "sb", "sc").collect()
    assert tuple(rows[0]) == (0.75, 0.25, 0.0)
    assert tuple(rows[1]) == (None, None, None)


def test_min_max_scaling_batch_constant_and_frozen(spark):
    df = spark.createDataFrame([("X", 0.0, 3.0), ("X", 5.0, 3.0), ("X", 20.0, 3.0)],
                               "country string, ppu_a double, ppu_b double")
    extents = df.groupBy("country").agg(
        F.min("ppu_a").alias("min_a"), F.max("ppu_a").alias("max_a"),
        F.min("ppu_b").alias("min_b"), F.max("ppu_b").alias("max_b"))
    rows = min_max_scale(df, extents, ["a", "b"]).orderBy("ppu_a").collect()
    assert [r["price_a"] for r in rows] == [0.0, 0.25, 1.0]
    assert [r["price_b"] for r in rows] == [None, None, None]
    frozen = spark.createDataFrame([("X", 0.0, 20.0)], "country string, min_a double, max_a double")
    later = spark.createDataFrame([("X", 40.0)], "country string, ppu_a double")
    assert min_max_scale(later, frozen, ["a"]).collect()[0]["price_a"] == 2.0


def _flags(spark, values):
    filled = spark.createDataFrame([("X", i, v) for i, v in enumerate(values)],
                                   "country string, entity_id long, f double")
    long = filled.select("country", "entity_id", F.lit("f").alias("feature"),
                         F.col("f").alias("value"))
    fences = iqr_fences(exact_quartiles(long))
    wide = fences_wide(fences, ["f"])
    flagged = {r["entity_id"]: r["outlier"] for r in flag_outliers(filled, wide, ["f"]).collect()}
    masked = {r["entity_id"]: r["f"] for r in mask_outliers(filled, wide, ["f"]).collect()}
    return fences.collect()[0], flagged, masked


def test_value_on_a_fence_stays(spark):
    fence, flagged, masked = _flags(spark, [1.0, 2.0, 3.0, 4.0, 7.0])
    assert fence["upper"] == pytest.approx(7.0)
    assert flagged[4] == 0 and masked[4] == 7.0


def test_mostly_zero_feature_flags_every_buyer_of_it(spark):
    fence, flagged, masked = _flags(spark, [0.0, 0.0, 0.0, 0.0, 0.1])
    assert (fence["lower"], fence["upper"]) == (0.0, 0.0)
    assert flagged == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1}
    assert masked[4] is None


def test_outlier_at_ten_is_flagged(spark):
    fence, flagged, _ = _flags(spark, [1.0, 2.0, 3.0, 10.0])
    assert fence["lower"] == pytest.approx(-2.75) and fence["upper"] == pytest.approx(9.25)
    assert flagged == {0: 0, 1: 0, 2: 0, 3: 1}
