"""Wide purchase profiles.

Cells are pivoted into one row per buyer: ``pup_<x>`` and ``ppu_<x>``
rounded half-up to 4 places, 0 for an absent cell or a NULL price.  A
profile needs a cell at all three grains.  All 46 measure columns come from
one aggregation over cells that are already hash-partitioned by the buyer key, so
it adds no exchange and no join; presence at each grain is read off
the unrounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.operators.eligibility import (
    ELIGIBLE_COLUMNS,
    WindowInputs,
    eligible_lines,
    eligible_lines_any_period,
    lines_with_listings,
)
from segmint.operators.joins import join_small
from segmint.operators.metrics import (
    BRAND_GRAIN,
    ENTITY_KEYS,
    OTHER_GRAINS,
    row_keys,
    all_cells,
    cell_base,
)
from segmint.operators.windows import window_profiles
from segmint.spec import DEFAULT_PROFILE, MEASURE_TYPE, ProfileSpec

GRAIN_FLAGS = {"brand": "has_brand", "category": "has_category", "cross": "has_cross"}


def _zero() -> Column:
    return F.lit(0).cast(MEASURE_TYPE)


def grain_values(spec: ProfileSpec = DEFAULT_PROFILE) -> dict[str, list[tuple[str, str]]]:
    """Per grain, the pivoted values and their column suffixes."""
    return {
        "brand": spec.brand_suffixes(),
        "category": spec.category_suffixes(),
        "cross": spec.cross_suffixes(),
    }


def rules_met(own_listing: Column, copies: Column, spec: ProfileSpec = DEFAULT_PROFILE) -> Column:
    """A row for each half of the any-period rule that a line meets: the grains it feeds and how often it counts."""
    other = F.struct(F.lit(OTHER_GRAINS).alias("grains"), copies.cast("int").alias("copies"))
    brand = F.struct(F.lit(BRAND_GRAIN).alias("grains"), F.lit(1).alias("copies"))
    for_brand = own_listing & F.col("brand").isin(list(spec.brands))
    return F.inline(F.when(for_brand, F.array(other, brand)).otherwise(F.array(other)))


def profile_base(inputs: WindowInputs, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """The base aggregate that feeds all three grains.

    Under the ``any_period`` rule the category and cross grains see every
    window listing of a code, weighted by its ``copies``, while the brand
    grain keeps the same-campaign rule.  The sales are read once: a line
    gives one tagged row for each of the two rules it meets.
    """
    if spec.catalog_match == "same_period":
        return cell_base(eligible_lines(inputs, spec), partitions=inputs.buyer_partitions(spec))
    if spec.catalog_match != "any_period":
        raise ValueError(f"unknown catalog_match {spec.catalog_match!r}")
    lines = eligible_lines_any_period(inputs, spec)
    tagged = lines.select(*ELIGIBLE_COLUMNS, rules_met(F.col("own_listing"), F.col("copies"), spec))
    return cell_base(tagged, weight=F.col("copies"),
                     partitions=inputs.buyer_partitions(spec))


def profile_cells(inputs: WindowInputs, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Cells of all three grains under the spec's catalog rule."""
    return all_cells(profile_base(inputs, spec), spec)


def _cell_key(grain: str, value: str) -> str:
    return f"{grain}:{value}"


def _pivot_cells(cells: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """One row per buyer with the raw ``pup`` and ``ppu`` of each listed cell.

    A buyer has at most one cell per grain and value, so each column is the
    maximum over that cell alone; absent cells are NULL.  Columns are
    ``<grain>:<value>_pup`` and ``<grain>:<value>_ppu``.
    """
    by = row_keys(cells)
    names = [_cell_key(g, v) for g, v in keys]
    place = F.array_position(F.array(*map(F.lit, names)), F.concat_ws(":", "grain", "value"))
    return cells.select(*by, place.alias("place"), "pup", "ppu").groupBy(*by).agg(*(
        F.max(F.when(F.col("place") == i, F.col(measure))).alias(f"{name}_{measure}")
        for i, name in enumerate(names, 1) for measure in ("pup", "ppu")))


def _measure(grain: str, value: str, measure: str, name: str) -> Column:
    """A pivoted measure rounded half-up to 4 places, 0 when absent or NULL."""
    measure_type = MEASURE_TYPE.simpleString()
    return F.expr(f"coalesce(try_cast(`{_cell_key(grain, value)}_{measure}` AS {measure_type}),"
                  f" CAST(0 AS {measure_type})) AS {name}")


def _present(grain: str, values: list[tuple[str, str]], flag: str) -> Column:
    """Whether the buyer has any cell of ``grain``."""
    test = " OR ".join(f"`{_cell_key(grain, v)}_pup` IS NOT NULL" for v, _ in values)
    return F.expr(f"({test}) AS {flag}")


def pivot_grain(cells: DataFrame, grain: str, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """One grain's wide block for every buyer with a cell of that grain."""
    values = grain_values(spec)[grain]
    wide = _pivot_cells(cells.where(F.col("grain") == grain), [(grain, v) for v, _ in values])
    return wide.select(*ENTITY_KEYS, *[_measure(grain, v, m, f"{m}_{s}")
                                       for m in ("pup", "ppu") for v, s in values])


def stamp_run_keys(df: DataFrame, as_of: str | None) -> DataFrame:
    """Add the as-of and exposure campaigns, which are always equal.

    With ``as_of`` None the frame already carries ``as_of_period`` (several
    windows built at once).
    """
    if as_of is None:
        return df.withColumn("exposure_period", F.col("as_of_period"))
    return df.withColumns({
        "exposure_period": F.lit(as_of),
        "as_of_period": F.lit(as_of),
    })


def add_placeholders(df: DataFrame) -> DataFrame:
    """Overall ``pup``/``ppu`` (always 0) and their terciles (always 3)."""
    return df.withColumns({
        "pup": _zero(),
        "ppu": _zero(),
        "pup_tercile": F.lit(3),
        "ppu_tercile": F.lit(3),
    })


def grain_presence(cells: DataFrame) -> DataFrame:
    """Per buyer, whether it has a cell at each grain."""
    return cells.groupBy(*ENTITY_KEYS).agg(*[
        F.max(F.col("grain") == g).alias(flag) for g, flag in GRAIN_FLAGS.items()])


def profiles_from_cells(cells: DataFrame, as_of: str | None,
                        spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """The 54-column profile of every buyer with cells at all three grains.

    ``as_of`` None builds one profile per buyer and as-of campaign of cells
    that carry ``as_of_period``.
    """
    values = grain_values(spec)
    grains = ("brand", "category", "cross")
    wide = _pivot_cells(cells, [(g, v) for g in grains for v, _ in values[g]])
    measures = [_measure(g, v, m, f"{m}_{s}")
                for m in ("pup", "ppu") for g in grains for v, s in values[g]]
    flags = [_present(g, values[g], GRAIN_FLAGS[g]) for g in grains]
    complete = (wide.select(*row_keys(wide), *measures, *flags)
                .where(F.col("has_brand") & F.col("has_category") & F.col("has_cross")))
    return add_placeholders(stamp_run_keys(complete, as_of)).select(*spec.profile_columns())


def build_profiles(inputs: WindowInputs, as_of: str,
                   spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """The 54-column profiles of one as-of campaign's window."""
    return profiles_from_cells(profile_cells(inputs, spec), as_of, spec)


def build_profiles_for(inputs: WindowInputs, as_ofs: list[str], spec: ProfileSpec = DEFAULT_PROFILE,
                       only: DataFrame | None = None) -> DataFrame:
    """Profiles of several as-of campaigns from one read of their joint span.

    ``inputs`` covers every campaign of the windows. ``only`` limits the
    profiles to some ``(country, entity_id, as_of_period)``.
    """
    if spec.catalog_match not in ("same_period", "any_period"):
        raise ValueError(f"unknown catalog_match {spec.catalog_match!r}")
    lines = eligible_lines(inputs, spec) if spec.catalog_match == "same_period" else lines_with_listings(inputs)
    profiles = window_profiles(lines, inputs.periods, as_ofs, inputs.buyer_partitions(spec, len(as_ofs)), spec)
    if only is not None:
        profiles = join_small(profiles, only, [*ENTITY_KEYS, "as_of_period"], "left_semi", spec.max_broadcast_rows)
    return add_placeholders(stamp_run_keys(profiles, None)).select(*spec.profile_columns())


def profile_dropouts(cells: DataFrame) -> DataFrame:
    """Buyers with a cell at some grain but not at all three."""
    flags = grain_presence(cells)
    return flags.where(~(F.col("has_brand") & F.col("has_category") & F.col("has_cross")))


def select_block(profiles: DataFrame, measure: str, grain: str,
                 spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Row keys and one measure block of the profile, as doubles."""
    return profiles.select(
        "country", "as_of_period", "entity_id",
        *[F.col(f"{measure}_{s}").cast("double").alias(f"{measure}_{s}")
          for _, s in grain_values(spec)[grain]],
    )



def profile_coverage(cells: DataFrame) -> DataFrame:
    """Per market: buyers with a cell at any grain, buyers profiled, and the share profiled."""
    flags = grain_presence(cells)
    complete = F.col("has_brand") & F.col("has_category") & F.col("has_cross")
    return flags.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers_with_cells"),
        F.sum(complete.cast("long")).alias("profiled"),
    ).select("country", "buyers_with_cells", "profiled",
             (F.col("buyers_with_cells") - F.col("profiled")).alias("dropped"),
             (F.col("profiled") / F.col("buyers_with_cells")).alias("profiled_share"))
