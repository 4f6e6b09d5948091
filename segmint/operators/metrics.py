"""Per-buyer purchase measures at three grains.

A *cell* is one ``(country, entity_id, grain value)`` group of eligible
lines, the grain value being a brand, a category code, or a brand and
category (the *cross* grain).  In a cell, ``n_periods`` counts the distinct
campaigns with a line, ``units`` and ``revenue`` are sums, and

* ``pup = units / n_periods`` (units per active campaign),
* ``psp = revenue / n_periods`` (spend per active campaign),
* ``ppu = revenue / units`` (price per unit, a ratio of sums).

Cells whose units are NULL or not above 0 are dropped.

All three grains come from one *base* aggregate at
``(country, entity_id, brand, category_code, period)``.  The base is
aggregated before it is shuffled by buyer (a heavy buyer shrinks to a few
hundred rows) and then hash-partitioned on ``(country, entity_id)``.  The
number of partitions follows the number of sales lines, so that a task
holds no more of them however many there are.  Each base row is expanded into its grain rows in
place, so the cells of all grains come from one aggregation and every later
grouping and join, keyed by a superset of the buyer key, runs without
another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.measures import active_periods, campaign_mark, line_revenue, marked_campaigns, ratio, units_sold
from segmint.functions.periods import window_labels
from segmint.spec import DEFAULT_PROFILE, ProfileSpec

BASE_KEYS = ["country", "entity_id", "brand", "category_code", "period"]
ENTITY_KEYS = ["country", "entity_id"]
MEASURES = ["n_periods", "units", "revenue", "pup", "psp", "ppu"]

# Output column that names each grain's value.
GRAIN_KEYS = {"brand": "brand", "category": "category_code", "cross": "brand_category"}

# Which grains a line feeds: every grain, the brand grain only, or the
# category and cross grains only (the two halves of the any-period rule).
ALL_GRAINS = "all"
BRAND_GRAIN = "brand"
OTHER_GRAINS = "other"


def dealt(lines: DataFrame, partitions: int | None, keys: list[str]) -> DataFrame:
    """Lines hash-partitioned by ``keys`` into ``partitions``, or as they are when None."""
    return lines.repartition(partitions, *keys) if partitions else lines


def cell_base(lines: DataFrame, weight: Column | None = None,
              partitions: int | None = None) -> DataFrame:
    """Sum units and revenue per buyer, brand, category, campaign and grain set.

    ``weight`` multiplies each line (the ``copies`` of the any-period rule);
    it never changes which campaigns a cell is active in.  Lines without a
    ``grains`` column feed every grain.  The result is hash-partitioned by
    buyer into ``partitions`` (the session default when None).
    """
    w = F.lit(1) if weight is None else weight
    if "grains" not in lines.columns:
        lines = lines.withColumn("grains", F.lit(ALL_GRAINS))
    revenue = line_revenue(F.col("net_amount"), F.col("fx_rate"))
    return (
        dealt(lines, partitions, BASE_KEYS).groupBy(*BASE_KEYS, "grains")
        .agg(
            F.sum(F.col("units") * w).alias("units"),
            F.sum(revenue * w).alias("revenue"),
        )
        .repartition(*([partitions] if partitions else []), *ENTITY_KEYS)
    )


def row_keys(df: DataFrame) -> list[str]:
    """Buyer keys, plus the as-of campaign when several windows are built at once."""
    return ENTITY_KEYS + (["as_of_period"] if "as_of_period" in df.columns else [])


def containing_windows(period: Column, as_ofs: Sequence[str], spec: ProfileSpec = DEFAULT_PROFILE) -> Column:
    """Those of ``as_ofs`` whose window contains ``period``."""
    found: dict[str, list[str]] = {}
    for as_of in dict.fromkeys(as_ofs):
        for label in window_labels(as_of, spec.window, spec.periods_per_year):
            found.setdefault(label, []).append(as_of)
    return F.create_map(*(F.lit(v) for item in found.items() for v in item))[period]


def grain_rows(base: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Each base row as its rows ``(grain, value)``; other brands feed the category grain only."""
    campaign = campaign_mark(F.col("period"), spec.periods_per_year) if spec.window <= 63 else F.col("period")
    profiled = F.col("brand").isin(list(spec.brands))
    grains = F.col("grains")
    brand_ok = profiled & grains.isin(ALL_GRAINS, BRAND_GRAIN)
    other_ok = grains.isin(ALL_GRAINS, OTHER_GRAINS)
    options = F.array(
        F.when(brand_ok, F.struct(F.lit("brand").alias("grain"), F.col("brand").alias("value"))),
        F.when(other_ok, F.struct(F.lit("category").alias("grain"),
                                  F.col("category_code").alias("value"))),
        F.when(other_ok & profiled,
               F.struct(F.lit("cross").alias("grain"),
                        F.concat(F.col("brand"), F.col("category_code")).alias("value"))),
    )
    return base.select(
        *row_keys(base), campaign.alias("campaign"), "units", "revenue",
        F.inline(options),
    ).where("grain IS NOT NULL")


def all_cells(base: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Cells of every grain: ``(country, entity_id, grain, value, *MEASURES)``."""
    keys = row_keys(base)
    active = marked_campaigns if spec.window <= 63 else active_periods
    cells = (
        grain_rows(base, spec)
        .groupBy(*keys, "grain", "value")
        .agg(
            active(F.col("campaign")).alias("n_periods"),
            units_sold(F.col("units")).alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .where(F.col("units") > 0)
    )
    return cells.select(
        *keys, "grain", "value", "n_periods", "units", "revenue",
        ratio(F.col("units"), F.col("n_periods")).alias("pup"),
        ratio(F.col("revenue"), F.col("n_periods")).alias("psp"),
        ratio(F.col("revenue"), F.col("units")).alias("ppu"),
    )


def grain_cells(cells: DataFrame, grain: str) -> DataFrame:
    """One grain's cells, its value column named after the grain."""
    return cells.where(F.col("grain") == grain).select(
        "country", "entity_id", F.col("value").alias(GRAIN_KEYS[grain]), *MEASURES)
