"""Segment features from profiles.

* ``share_<b>`` / ``share_<c>``: each ``pup`` divided by its block total (3
  brands, 5 categories); a zero total gives NULL shares.
* ``price_<x>``: min-max scaled ``ppu`` of the 3 brand and 5 category
  columns, with extents taken per market over the batch (or frozen extents
  passed in); NULL when the extent is empty (min equals max).

Extents are one small aggregate per market, broadcast back to the rows, so
no market's rows are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions.measures import nan_to_null, row_total
from segmint.operators.joins import broadcast_per_market
from segmint.spec import DEFAULT_SEGMENTS, SegmentSpec

ROW_KEYS = ["country", "exposure_period", "as_of_period", "entity_id"]


def _blocks(spec: SegmentSpec):
    p = spec.profile
    return [s for _, s in p.brand_suffixes()], [s for _, s in p.category_suffixes()]


def cast_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numeric profile columns as doubles, NaN as NULL."""
    return df.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in columns})


def row_shares(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Each column over the row's total of ``columns``; NULL for a zero total."""
    total = row_total(columns)
    return df.withColumns({
        name: F.try_divide(F.col(c), F.when(total != 0, total)) for c, name in zip(columns, names)
    })


def price_extents(profiles: DataFrame, spec: SegmentSpec = DEFAULT_SEGMENTS,
                  by: Sequence[str] = ("country",)) -> DataFrame:
    """Per group, ``min_<x>`` and ``max_<x>`` of the brand and category ``ppu`` columns."""
    brands, categories = _blocks(spec)
    aggs = []
    for s in brands + categories:
        value = nan_to_null(F.col(f"ppu_{s}").cast("double"))
        aggs += [F.min(value).alias(f"min_{s}"), F.max(value).alias(f"max_{s}")]
    return profiles.groupBy(*by).agg(*aggs)


def min_max_scale(df: DataFrame, extents: DataFrame, suffixes: Sequence[str],
                  by: Sequence[str] = ("country",)) -> DataFrame:
    """``price_<x> = (ppu_<x> - min) / (max - min)``; not clipped, NULL for an empty or absent extent.

    ``extents`` has one row per market (and campaign), so it is broadcast.
    """
    keep = [*by, *[f"min_{s}" for s in suffixes], *[f"max_{s}" for s in suffixes]]
    joined = df.join(broadcast_per_market(extents.select(*keep)), list(by), "left")
    scaled = joined.withColumns({
        f"price_{s}": F.try_divide(F.col(f"ppu_{s}") - F.col(f"min_{s}"),
                                   F.col(f"max_{s}") - F.col(f"min_{s}"))
        for s in suffixes
    })
    return scaled.drop(*keep[len(by):])


def segment_features(profiles: DataFrame, spec: SegmentSpec = DEFAULT_SEGMENTS,
                     extents: DataFrame | None = None,
                     extent_keys: Sequence[str] = ("country", "as_of_period")) -> DataFrame:
    """Row keys and the 16 features (NULLs kept) of each profile.

    Without ``extents`` the prices are scaled by the extents of the profiles
    themselves, per ``extent_keys``; frozen extents are matched on their own
    grouping columns.
    """
    brands, categories = _blocks(spec)
    pup = [f"pup_{s}" for s in brands + categories]
    ppu = [f"ppu_{s}" for s in brands + categories]
    df = cast_features(profiles.select(*ROW_KEYS, *pup, *ppu), pup + ppu)
    df = row_shares(df, [f"pup_{s}" for s in brands], [f"share_{s}" for s in brands])
    df = row_shares(df, [f"pup_{s}" for s in categories], [f"share_{s}" for s in categories])
    if extents is None:
        by = list(extent_keys)
        extents = price_extents(profiles, spec, by)
    else:
        by = [c for c in extents.columns if not c.startswith(("min_", "max_"))]
    df = min_max_scale(df, extents, brands + categories, by)
    return df.select(*ROW_KEYS, *spec.feature_columns())
