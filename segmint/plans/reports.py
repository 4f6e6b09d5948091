"""Sales-line reports and calendar tables over a warehouse folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from segmint.functions.periods import labels_between, window_labels
from segmint.operators import reports as R
from segmint.sources.tables import SourceTables, filter_periods, scan_period_window
from segmint.spec import DEFAULT_PROFILE

log = logging.getLogger(__name__)


def revenue_by_country_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per market and campaign: lines, units and revenue in both currencies."""
    return R.revenue_by_country_period(SourceTables(spark, source_dir).sales())


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines booked against another campaign than the one they were sold in."""
    return R.late_line_report(SourceTables(spark, source_dir).sales())


def latest_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each market's newest campaign and its number of lines."""
    return R.latest_period(SourceTables(spark, source_dir).sales())


def shared_buyer_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer codes used in several markets, with their lines per market."""
    return R.shared_buyer_codes(SourceTables(spark, source_dir).sales())


def sale_line_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per market and campaign: counts of repeated, late and malformed lines."""
    return R.sale_line_quality_report(SourceTables(spark, source_dir).sales())


def unlisted_sale_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per market and campaign: lines whose code their campaign does not list."""
    tables = SourceTables(spark, source_dir)
    return R.unlisted_sale_codes(tables.sales(), tables.catalog())


def duplicate_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product codes listed more than once and whether the listings disagree."""
    return R.duplicate_product_keys(SourceTables(spark, source_dir).products())


def window_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which window campaigns have sales lines, per market and as-of campaign."""
    sales = SourceTables(spark, source_dir).sales().select("country", "period")
    return R.window_coverage(sales, DEFAULT_PROFILE.window, DEFAULT_PROFILE.periods_per_year)


def window_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six-campaign window ending at each campaign of the sales table."""
    sales = SourceTables(spark, source_dir).sales().select("period")
    return R.window_periods(sales, DEFAULT_PROFILE.window, DEFAULT_PROFILE.periods_per_year)


def period_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign of the sales table moved by -40 to 40 campaigns."""
    sales = SourceTables(spark, source_dir).sales().select("period")
    return R.period_shifts(sales, -40, 40, DEFAULT_PROFILE.periods_per_year)


def previous_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign before each booking campaign of the sales table."""
    sales = SourceTables(spark, source_dir).sales().select("ref_period")
    return R.previous_periods(sales, DEFAULT_PROFILE.periods_per_year)


def window_lines(spark: SparkSession, source_dir: str, country: str = "MX",
                 as_of: str = "202503") -> DataFrame:
    """One market's lines of the six campaigns ending at ``as_of``; a missing campaign fails."""
    periods = window_labels(as_of, DEFAULT_PROFILE.window, DEFAULT_PROFILE.periods_per_year)
    scan = scan_period_window(SourceTables(spark, source_dir).sales(), periods, [country],
                              strict=True)
    return scan.lines


def window_lines_lenient(spark: SparkSession, source_dir: str, country: str = "UY",
                         as_of: str = "202506") -> DataFrame:
    """As :func:`window_lines`, skipping (and logging) campaigns without data."""
    periods = window_labels(as_of, DEFAULT_PROFILE.window, DEFAULT_PROFILE.periods_per_year)
    scan = scan_period_window(SourceTables(spark, source_dir).sales(), periods, [country],
                              strict=False)
    if scan.missing:
        log.warning("window of %s at %s lacks %s", country, as_of, scan.missing)
    return scan.lines


def filter_period_range(spark: SparkSession, source_dir: str, country: str = "CL",
                        first: str = "202415", last: str = "202502") -> DataFrame:
    """One market's lines with ``first <= period <= last``.

    The range is turned into its literal campaign list, which prunes the scan
    the same way on a flat file and on a period-partitioned table.
    """
    periods = labels_between(first, last, DEFAULT_PROFILE.periods_per_year)
    return filter_periods(SourceTables(spark, source_dir).sales(), periods, [country])
