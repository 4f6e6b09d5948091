"""Terciles of a whole market without sorting it in one task.

Rows are first collapsed to value counts. A sketch of the distinct values cuts
each market into slices of similar size; the rows below a value are then those
of the earlier slices plus a running count within its own slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.operators.joins import broadcast_per_market

#: Slices that the distinct values of a group are cut into.
SLICES = 200


def smaller_rows(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, value, smaller, total)``: per distinct ``value``, the rows with a smaller one and all rows.

    NULL values count for nothing.
    """
    keys = list(by)
    counts = long.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("rows"))
    cuts = counts.groupBy(*keys).agg(
        F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)]).alias("cuts"),
        F.sum("rows").alias("total"))
    sliced = counts.join(broadcast_per_market(cuts), keys).withColumn(
        "slice", F.expr("size(filter(cuts, cut -> cut < value))")).drop("cuts")
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "slice").agg(F.sum("rows").alias("in_slice")).select(
        *keys, "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*keys, "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return sliced.join(broadcast_per_market(slices), [*keys, "slice"]).select(
        *keys, "value", (F.col("before") + F.coalesce(F.sum("rows").over(within), F.lit(0))).alias("smaller"), "total")


def tercile_starts(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, second, third)``: the smallest values of the second and third tercile, NULL for an empty one.

    A value with ``s`` of ``n`` rows below it is in tercile ``1 + floor(3 s / n)``,
    so equal values share a tercile.
    """
    def start(part: int):
        return F.min(F.when(3 * F.col("smaller") >= part * F.col("total"), F.col("value")))

    return smaller_rows(long, by).groupBy(*by).agg(start(1).alias("second"), start(2).alias("third"))
