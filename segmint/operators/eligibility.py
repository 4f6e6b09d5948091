"""Eligible sales lines of a profile window.

A line is eligible when it was sold in a window campaign, is booked against
that same campaign, carries a sale code listed for its market (in its own
campaign, or in any window campaign for the ``any_period`` rule), has a
usable offer type, and sells a product of a profiled category.

The fact side is never shuffled here: the three dimension sides are reduced
to distinct keys first and joined with a checked broadcast, semi-joins
before the product join that can multiply lines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions.periods import window_labels
from segmint.operators.catalog import (
    MOST_LISTED,
    campaign_bit,
    code_listings,
    products_in_scope,
    valid_offer_types,
    valid_sale_codes,
    window_code_copies,
)
from segmint.operators.joins import fits_broadcast
from segmint.sources.tables import (
    MissingPeriodError,
    SourceTables,
    filter_periods,
    present_periods,
    scan_period_window,
)
from segmint.spec import DEFAULT_PROFILE, LINE_COLUMNS, ProfileSpec

#: Sales lines, counted once for each window they feed, that one task takes.
LINES_PER_TASK = 500_000

ELIGIBLE_COLUMNS = [*LINE_COLUMNS, "brand", "category_code"]


@dataclass
class WindowInputs:
    """Sales lines and dimension sides of one profile window.

    Each dimension side is sized once, when the inputs are read; sides
    within the broadcast bound are marked for broadcast, larger ones are
    joined by shuffle, where only the side is held in memory, not the lines.  Tables derived from a side (per-code copies,
    per-product match counts) are no larger than it and inherit its mark.
    """

    lines: DataFrame      # sales lines of the window campaigns
    codes: DataFrame      # valid (country, period, sale_code) of the window
    offers: DataFrame     # valid (country, offer_type)
    products: DataFrame   # product rows in scope, with category_code
    periods: list[str]
    small: dict = field(default_factory=dict)
    size: int = 0         # number of sales lines

    def side(self, name: str, derived: DataFrame | None = None) -> DataFrame:
        """A dimension side (or a table derived from it), broadcast when it is small."""
        df = getattr(self, name) if derived is None else derived
        return F.broadcast(df) if self.small.get(name) else df.hint("shuffle_hash")

    def buyer_partitions(self, spec: ProfileSpec = DEFAULT_PROFILE, windows: int = 1) -> int | None:
        """Partitions for the lines of ``windows`` profile windows; None leaves a small number to Spark."""
        needed = -(-self.size * min(windows, spec.window) // LINES_PER_TASK)
        at_once = self.lines.sparkSession.sparkContext.defaultParallelism
        return spec.buyer_partitions or (needed if needed > at_once else None)


def require_complete(windows: dict[str, list[str]], sales: dict[str, list[str]],
                     catalog: dict[str, set[str]], markets) -> None:
    """Fail when a market that sells in a window lacks sales or a catalog in one of its campaigns.

    ``sales`` has the campaigns each market lacks, ``catalog`` those it has.
    """
    missing = []
    for as_of, window in windows.items():
        for market in sorted(markets):
            without_sales = [p for p in window if p in sales.get(market, ())]
            if len(without_sales) == len(window):
                continue
            without_catalog = [p for p in window if p not in catalog.get(market, ())]
            for what, campaigns in (("sales", without_sales), ("catalog", without_catalog)):
                if campaigns:
                    missing.append(f"{market} at {as_of} lacks {what} of {', '.join(campaigns)}")
    if missing:
        raise MissingPeriodError("; ".join(missing))


def joined_sides(sides: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sides with as many rows as they have when lines meet them: codes once, however many campaigns list them."""
    return sides | {"codes": sides["codes"].select("country", "sale_code").distinct()}


def window_inputs(tables: SourceTables, as_of: str, spec: ProfileSpec = DEFAULT_PROFILE,
                  countries=None, strict: bool = True) -> WindowInputs:
    """Read only the window campaigns of sales and catalog.

    With ``strict``, a market that lacks a window campaign in the sales table
    or in the catalog fails the run before anything is computed.
    """
    periods = window_labels(as_of, spec.window, spec.periods_per_year)
    catalog = filter_periods(tables.catalog(), periods, countries)
    sides = {
        "codes": valid_sale_codes(catalog, spec),
        "offers": valid_offer_types(tables.offers(), spec),
        "products": products_in_scope(tables.products(), spec),
    }
    # The window check and the three size checks are small independent jobs;
    # they run concurrently.
    with ThreadPoolExecutor(max_workers=5) as pool:
        scan = pool.submit(scan_period_window, tables.sales(), periods, countries, strict)
        listed = pool.submit(present_periods, catalog) if strict else None
        small = {name: pool.submit(fits_broadcast, df, spec.max_broadcast_rows)
                 for name, df in joined_sides(sides).items()}
        scanned = scan.result()
        small = {name: future.result() for name, future in small.items()}
    if strict:
        require_complete({as_of: periods}, {}, listed.result(), scanned.markets)
    return WindowInputs(lines=scanned.lines, periods=periods, small=small, size=scanned.size, **sides)


def span_inputs(tables: SourceTables, as_ofs: list[str], spec: ProfileSpec = DEFAULT_PROFILE,
                countries=None, strict: bool = True) -> WindowInputs:
    """Inputs covering the windows of several as-of campaigns in one read.

    With ``strict``, every market with lines in a window must have sales and
    a catalog in all of that window's campaigns.
    """
    windows = {a: window_labels(a, spec.window, spec.periods_per_year) for a in as_ofs}
    periods = sorted({p for w in windows.values() for p in w})
    catalog = filter_periods(tables.catalog(), periods, countries)
    sides = {
        "codes": valid_sale_codes(catalog, spec),
        "offers": valid_offer_types(tables.offers(), spec),
        "products": products_in_scope(tables.products(), spec),
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        scan = pool.submit(scan_period_window, tables.sales(), periods, countries, False)
        listed = pool.submit(present_periods, catalog) if strict else None
        small = {name: pool.submit(fits_broadcast, df, spec.max_broadcast_rows)
                 for name, df in joined_sides(sides).items()}
        scanned = scan.result()
        small = {name: future.result() for name, future in small.items()}
    if strict:
        require_complete(windows, scanned.missing, listed.result(), scanned.markets)
    return WindowInputs(lines=scanned.lines, periods=periods, small=small, size=scanned.size, **sides)


def same_period_sales(lines: DataFrame) -> DataFrame:
    """Lines booked against the campaign they were sold in."""
    return lines.where(F.col("period") == F.col("ref_period"))


def with_own_listing(lines: DataFrame, inputs: WindowInputs) -> DataFrame:
    """Adds ``code_ok``: whether a line's own campaign lists its code, else NULL or false.

    Codes come back in campaign after campaign, so the catalog is joined with one
    row per code and a bit for each campaign, not one row per code and campaign.
    """
    if len(inputs.periods) > MOST_LISTED:
        return lines.join(inputs.codes.withColumn("code_ok", F.lit(True)), ["country", "period", "sale_code"], "left")
    listings = inputs.side("codes", code_listings(inputs.codes, inputs.periods))
    own = F.col("listed").bitwiseAND(campaign_bit(F.col("period"), inputs.periods)) != 0
    return lines.join(listings, ["country", "sale_code"], "left").withColumn("code_ok", own).drop("listed")


def eligible_lines(inputs: WindowInputs, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Eligible lines with the product's brand (as stored) and category code.

    One row per line and matching product row; repeated lines stay.
    """
    products = inputs.products.select("product_id", "brand", "category_code")
    return (
        same_period_sales(inputs.lines)
        .join(inputs.side("offers"), ["country", "offer_type"], "left_semi")
        .transform(with_own_listing, inputs).where("code_ok")
        .join(inputs.side("products", products), "product_id", "inner")
        .select(*ELIGIBLE_COLUMNS)
    )


def _matched_on_code(inputs: WindowInputs, listings: DataFrame) -> DataFrame:
    """Lines that pass the other rules, joined to ``listings`` by market and sale code alone."""
    products = inputs.products.select("product_id", "brand", "category_code")
    return (
        same_period_sales(inputs.lines)
        .join(inputs.side("offers"), ["country", "offer_type"], "left_semi")
        .join(inputs.side("codes", listings), ["country", "sale_code"], "inner")
        .join(inputs.side("products", products), "product_id", "inner")
    )


def lines_with_listings(inputs: WindowInputs) -> DataFrame:
    """Lines of a span matched to the catalog on code alone, with the campaigns that list the code as bits."""
    return _matched_on_code(inputs, code_listings(inputs.codes, inputs.periods)).select(*ELIGIBLE_COLUMNS, "listed")


def eligible_lines_any_period(inputs: WindowInputs,
                              spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Window lines matched to the catalog on code alone.

    ``copies`` is the number of window campaigns of the market listing the
    code, ``own_listing`` tells whether the line's own campaign is one of
    them; lines whose code no window campaign lists drop out.
    """
    return _matched_on_code(inputs, window_code_copies(inputs.codes)).select(
        *ELIGIBLE_COLUMNS, "copies", F.array_contains("listed_in", F.col("period")).alias("own_listing"))


def eligibility_funnel(inputs: WindowInputs, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Per market, lines left after each eligibility rule, each including the ones before.

    Counts come from one pass over the window: each line carries its number
    of matching product rows and two validity flags from broadcast lookups.
    """
    product_matches = inputs.products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_rows"))
    offers = inputs.offers.withColumn("offer_ok", F.lit(1))
    lines = (
        inputs.lines.select("country", "period", "ref_period", "product_id",
                            "sale_code", "offer_type")
        .join(inputs.side("products", product_matches), "product_id", "left")
        .transform(with_own_listing, inputs)
        .join(inputs.side("offers", offers), ["country", "offer_type"], "left")
    )
    same = F.when(F.col("period") == F.col("ref_period"), 1).otherwise(0)
    product_rows = F.coalesce(F.col("product_rows"), F.lit(0)) * same
    code_rows = product_rows * F.coalesce(F.col("code_ok").cast("int"), F.lit(0))
    eligible_rows = code_rows * F.coalesce(F.col("offer_ok"), F.lit(0))
    return lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("window_lines"),
        F.sum(same).cast("bigint").alias("same_period_lines"),
        F.sum(product_rows).cast("bigint").alias("product_lines"),
        F.sum(code_rows).cast("bigint").alias("code_lines"),
        F.sum(eligible_rows).cast("bigint").alias("eligible_lines"),
    )
