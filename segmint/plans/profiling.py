"""Profile jobs over a warehouse folder of source tables.

Every public function takes ``(spark, source_dir)`` plus run parameters with
defaults, reads the source tables from ``source_dir`` and returns a
DataFrame.  Jobs that the warehouse runs for real (:func:`run_profiles`)
also take an output path; the zero-configuration variants write into a new
folder under the session's shared checkpoint folder and return the table
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.measures import active_periods, ratio, units_sold
from segmint.functions.periods import is_valid_label
from segmint.operators import catalog as cat
from segmint.operators.eligibility import (
    eligibility_funnel as funnel_counts,
    eligible_lines as eligible,
    eligible_lines_any_period as eligible_any,
    window_inputs,
)
from segmint.operators.joins import broadcast_per_market
from segmint.operators.metrics import ENTITY_KEYS, all_cells, grain_cells
from segmint.operators.profiles import (
    build_profiles as profiles_of,
    grain_presence,
    pivot_grain,
    profile_base,
    profile_cells,
    profile_coverage as coverage_of,
    profile_dropouts as dropouts_of,
    select_block,
)
from segmint.operators.ranks import tercile_starts
from segmint.sources.sinks import read_partitioned, table_exists, write_partitioned
from segmint.sources.tables import SourceTables
from segmint.sources.workspace import fresh_dir, materialize
from segmint.spec import DEFAULT_PROFILE, MEASURE_TYPE, PARTITION_COLUMNS, ProfileSpec, profile_schema

AS_OF = "202503"
ANY_PERIOD = ProfileSpec(catalog_match="any_period")


# ------------------------------------------------------------ dimensions

def valid_sale_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct valid catalog codes per market and campaign (no NULL, no sentinel)."""
    return cat.valid_sale_codes(SourceTables(spark, source_dir).catalog())


def valid_offer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct offer codes per market with the profiled profit type, not blocked."""
    return cat.valid_offer_types(SourceTables(spark, source_dir).offers())


def products_in_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows of the profiled categories with their code and brand flag."""
    return cat.products_in_scope(SourceTables(spark, source_dir).products())


def product_grain_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category code and brand-category key of every product row."""
    return cat.product_grain_keys(SourceTables(spark, source_dir).products())


def known_market_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid catalog codes of active markets on the market list."""
    tables = SourceTables(spark, source_dir)
    return cat.known_market_codes(tables.catalog(), tables.markets())


# ------------------------------------------------------------ eligibility

def eligible_lines(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Lines of the window that pass every eligibility rule, with brand and category code."""
    inputs = window_inputs(SourceTables(spark, source_dir), as_of, strict=False)
    return eligible(inputs)


def eligible_lines_any_period(spark: SparkSession, source_dir: str,
                              as_of: str = AS_OF) -> DataFrame:
    """Window lines matched to the catalog on code alone, with their listing count."""
    inputs = window_inputs(SourceTables(spark, source_dir), as_of, strict=False)
    return eligible_any(inputs).drop("own_listing")


def eligibility_funnel(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per market, lines left after each eligibility rule of the window."""
    inputs = window_inputs(SourceTables(spark, source_dir), as_of, strict=False)
    return funnel_counts(inputs)


# ------------------------------------------------------------ cells

def _cells(spark: SparkSession, source_dir: str, as_of: str,
           spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    inputs = window_inputs(SourceTables(spark, source_dir), as_of, spec, strict=False)
    return profile_cells(inputs, spec)


def brand_metrics(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Brand cells of the window: active campaigns, units, revenue, pup, psp, ppu."""
    return grain_cells(_cells(spark, source_dir, as_of), "brand")


def category_metrics(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Category cells of the window over all brands."""
    return grain_cells(_cells(spark, source_dir, as_of), "category")


def brand_category_metrics(spark: SparkSession, source_dir: str,
                           as_of: str = AS_OF) -> DataFrame:
    """Brand-and-category cells of the window."""
    return grain_cells(_cells(spark, source_dir, as_of), "cross")


def category_metrics_any_period(spark: SparkSession, source_dir: str,
                                as_of: str = AS_OF) -> DataFrame:
    """Category cells under the any-period catalog rule."""
    return grain_cells(_cells(spark, source_dir, as_of, ANY_PERIOD), "category")


def brand_pivot(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Wide brand block (rounded pup and ppu of A, B, C) per buyer with a brand cell."""
    return pivot_grain(_cells(spark, source_dir, as_of), "brand")


def category_pivot(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Wide category block per buyer with a category cell."""
    return pivot_grain(_cells(spark, source_dir, as_of), "category")


def brand_category_pivot(spark: SparkSession, source_dir: str,
                         as_of: str = AS_OF) -> DataFrame:
    """Wide cross block (15 brand-category pairs) per buyer with a cross cell."""
    return pivot_grain(_cells(spark, source_dir, as_of), "cross")


def category_units_by_country(spark: SparkSession, source_dir: str,
                              as_of: str = AS_OF) -> DataFrame:
    """Window totals per market and category from the category cells."""
    cells = category_metrics(spark, source_dir, as_of)
    return cells.groupBy("country", "category_code").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def profile_dropouts(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Buyers with cells at some grain but not all three, with the grains they have."""
    return dropouts_of(_cells(spark, source_dir, as_of))


def profile_coverage(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How many buyers active in the window get a profile, per market."""
    return coverage_of(_cells(spark, source_dir, as_of))


# ------------------------------------------------------------ profiles

def read_profiles(spark: SparkSession, path: str, as_of: str | None = None,
                  countries=None, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Profiles of a profile table, optionally one campaign and some markets."""
    df = read_partitioned(spark, path, profile_schema(spec), spec.profile_columns()).where("entity_id IS NOT NULL")
    if as_of is not None:
        df = df.where(F.col("as_of_period") == as_of)
    if countries is not None:
        df = df.where(F.col("country").isin(list(countries)))
    return df


def stored_partitions(spark: SparkSession, path: str, as_ofs: list[str], countries=None,
                      spec: ProfileSpec = DEFAULT_PROFILE) -> list[tuple[str, str]]:
    """Markets and campaigns for which a profile table has data (none before the first write)."""
    if not table_exists(spark, path, "as_of_period string"):
        return []
    keys = read_partitioned(spark, path, profile_schema(spec), PARTITION_COLUMNS).where(F.col("as_of_period").isin(as_ofs))
    if countries is not None:
        keys = keys.where(F.col("country").isin(list(countries)))
    return [tuple(row) for row in keys.distinct().collect()]


def replace_profiles(profiles: DataFrame, output: str, partitions: list[tuple[str, str]]) -> None:
    """Write ``profiles`` in place of all that ``output`` has in ``partitions`` and in their own.

    A partition that no profile fills any more can't be overwritten with
    nothing, so each gets a row without a buyer, which :func:`read_profiles`
    leaves out.
    """
    if partitions:
        empty = profiles.sparkSession.createDataFrame(partitions, "country string, as_of_period string")
        profiles = profiles.unionByName(empty, allowMissingColumns=True)
    write_partitioned(profiles, output)


def run_profiles(spark: SparkSession, source_dir: str, output: str, as_of: str,
                 spec: ProfileSpec = DEFAULT_PROFILE, countries=None,
                 mode: str = "overwrite", strict: bool = True) -> DataFrame:
    """Build one campaign's profiles, write them, and return the written rows.

    Reads only the window campaigns of sales and catalog; with ``strict``, a
    market lacking a window campaign fails the run before anything is written.
    ``overwrite`` also clears what earlier runs of the campaign left for markets
    that have no profiles any more.
    """
    inputs = window_inputs(SourceTables(spark, source_dir), as_of, spec, countries, strict)
    profiles = profiles_of(inputs, as_of, spec)
    if mode == "append":
        write_partitioned(profiles, output, mode=mode)
    else:
        replace_profiles(profiles, output, stored_partitions(spark, output, [as_of], countries, spec))
    return read_profiles(spark, output, as_of, countries, spec)


def build_profiles(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Profiles of every market for one campaign, written and read back."""
    return run_profiles(spark, source_dir, fresh_dir(spark, "profiles"), as_of)


def build_profiles_any_period(spark: SparkSession, source_dir: str,
                              as_of: str = AS_OF) -> DataFrame:
    """Profiles under the any-period catalog rule, written and read back."""
    return run_profiles(spark, source_dir, fresh_dir(spark, "profiles"), as_of, ANY_PERIOD)


def profiles_frame(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                   spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Profiles as a lazy plan, for callers that consume them once."""
    inputs = window_inputs(SourceTables(spark, source_dir), as_of, spec)
    return profiles_of(inputs, as_of, spec)


def profile_column_block(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 15 cross-grain price columns of every profile, as doubles."""
    return select_block(profiles_frame(spark, source_dir, as_of), "ppu", "cross")


def profile_totals_and_terciles(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each profiled buyer's overall units per campaign and price per unit, with their terciles in the market.

    Both are NULL for a buyer without units left after returns, and so are
    their terciles.
    """
    inputs = window_inputs(SourceTables(spark, source_dir), as_of)
    base = profile_base(inputs)
    totals = base.groupBy(*ENTITY_KEYS).agg(
        active_periods(F.col("period")).alias("n"), units_sold(F.col("units")).alias("u"), F.sum("revenue").alias("r"))
    profiled = grain_presence(all_cells(base)).where("has_brand AND has_category AND has_cross")
    sold = F.when(F.col("u") > 0, F.col("u"))
    measures = {"pup": ratio(sold, F.col("n")), "ppu": ratio(F.col("r"), sold)}
    rows = totals.join(profiled, ENTITY_KEYS, "left_semi").select(
        *ENTITY_KEYS, *(value.try_cast(MEASURE_TYPE).alias(name) for name, value in measures.items()))
    rows = materialize(spark, rows, "totals")
    starts = tercile_starts(rows.unpivot(ENTITY_KEYS, list(measures), "measure", "value"), ["country", "measure"])
    for name in measures:
        of_measure = starts.where(F.col("measure") == name).drop("measure")
        tercile = 1 + sum(F.coalesce(F.col(name) >= F.col(start), F.lit(False)).cast("int") for start in ("second", "third"))
        rows = rows.join(broadcast_per_market(of_measure), "country", "left").withColumn(
            f"{name}_tercile", F.when(F.col(name).isNotNull(), tercile)).drop("second", "third")
    return rows.select("country", F.lit(as_of).alias("as_of_period"), "entity_id", "pup", "ppu", "pup_tercile", "ppu_tercile")


class InvalidRunArguments(ValueError):
    """The market or campaign of a run is not acceptable."""


def validate_run_arguments(spark: SparkSession, source_dir: str, country: str,
                           as_of: str, spec: ProfileSpec = DEFAULT_PROFILE) -> None:
    """Reject a run whose market is not active or whose campaign label is malformed."""
    if not is_valid_label(as_of, spec.periods_per_year):
        raise InvalidRunArguments(
            f"as_of must be YYYYCC with CC in 01..{spec.periods_per_year}: {as_of!r}")
    if not isinstance(country, str) or not country:
        raise InvalidRunArguments(f"country must be a market code: {country!r}")
    active = (SourceTables(spark, source_dir).markets()
              .where((F.col("country") == country) & F.col("active")).limit(1).count())
    if not active:
        raise InvalidRunArguments(f"{country!r} is not an active market")


def run_country_profiles(spark: SparkSession, source_dir: str, output: str, country: str,
                         as_of: str, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Profile one market for one campaign after validating both arguments."""
    validate_run_arguments(spark, source_dir, country, as_of, spec)
    return run_profiles(spark, source_dir, output, as_of, spec, countries=[country])


def profile_country_run(spark: SparkSession, source_dir: str, country: str = "CL",
                        as_of: str = AS_OF) -> DataFrame:
    """Profiles of one market for one campaign, after validating both arguments."""
    return run_country_profiles(spark, source_dir, fresh_dir(spark, "profiles"), country, as_of)
