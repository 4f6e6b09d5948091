"""Data-quality, calendar and sales reports over the raw sales lines.

Each report is one grouped aggregation (with a broadcast lookup where a
dimension is needed); none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.measures import line_revenue
from segmint.functions.periods import period_previous, period_shift, trailing_periods
from segmint.operators.catalog import valid_sale_codes
from segmint.operators.joins import broadcast_if_small
from segmint.spec import DEFAULT_PROFILE, SALES_COLUMNS, ProfileSpec


def _count() -> F.Column:
    return F.count(F.lit(1))


def _flag_sum(condition: F.Column) -> F.Column:
    return F.sum(F.when(condition, 1).otherwise(0)).cast("bigint")


def revenue_by_country_period(sales: DataFrame) -> DataFrame:
    """Per market and campaign: lines, units, local and reference-currency revenue."""
    rate = F.col("fx_rate")
    return sales.groupBy("country", "period").agg(
        _count().alias("lines"),
        F.sum("units").alias("units"),
        F.sum("net_amount").alias("revenue_local"),
        F.sum(line_revenue(F.col("net_amount"), rate)).alias("revenue_ref"),
        _flag_sum(rate.isNull() | (rate == 0)).alias("unusable_rate_lines"),
    )


def late_line_report(sales: DataFrame) -> DataFrame:
    """Lines booked against a campaign other than the one they were sold in."""
    late = sales.where(F.col("ref_period").isNull() | (F.col("ref_period") != F.col("period")))
    return late.groupBy("country", "period", "ref_period").agg(
        _count().alias("lines"),
        F.sum("units").alias("units"),
        F.max("loaded_at").alias("max_loaded_at"),
    )


def latest_period(sales: DataFrame) -> DataFrame:
    """Each market's newest campaign and its number of lines.

    One pass: per market and campaign counts, then the greatest campaign per
    market picked with ``max_by`` on the small per-campaign table.
    """
    per_period = sales.groupBy("country", "period").agg(_count().alias("lines"))
    return per_period.groupBy("country").agg(
        F.max("period").alias("latest_period"),
        F.max_by("lines", "period").alias("lines_in_latest"),
    )


def shared_buyer_codes(sales: DataFrame) -> DataFrame:
    """Buyer codes used in more than one market, with their lines per market."""
    per_market = sales.groupBy("entity_id", "country").agg(_count().alias("lines"))
    markets = _count().over(Window.partitionBy("entity_id"))
    return per_market.withColumn("markets", markets).where(F.col("markets") > 1)


def sale_line_quality_report(sales: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Per market and campaign: repeated, late, sentinel, null-code, bad-rate and return lines.

    A line is shuffled as a 128-bit hash of all its columns and a bit for each
    property, so equal lines meet without their columns. Two different lines
    would have to share both hashes to be taken for copies.
    """
    rate = F.col("fx_rate")
    properties = {
        "late_lines": F.col("ref_period").isNull() | (F.col("ref_period") != F.col("period")),
        "sentinel_lines": F.col("sale_code") == spec.invalid_sale_code,
        "null_code_lines": F.col("sale_code").isNull(),
        "bad_rate_lines": rate.isNull() | (rate == 0),
        "return_lines": F.col("units") < 0,
    }
    bits = sum(F.when(holds, 1 << i).otherwise(0) for i, holds in enumerate(properties.values()))
    # the hash skips nulls, so where they stand is hashed as well
    columns, nulls = SALES_COLUMNS, [F.col(name).isNull() for name in SALES_COLUMNS]
    copies = sales.groupBy("country", "period", bits.alias("bits"), F.xxhash64(*columns, *nulls).alias("row_hash"),
                           F.xxhash64(*nulls, *reversed(columns)).alias("other_hash")).agg(_count().alias("copies"))
    return copies.groupBy("country", "period").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.col("copies") - 1).alias("repeated_lines"),
        *(F.sum(F.when(F.col("bits").bitwiseAND(1 << i) != 0, F.col("copies")).otherwise(0)).alias(name)
          for i, name in enumerate(properties)))


def unlisted_sale_codes(sales: DataFrame, catalog: DataFrame,
                        spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Per market and campaign, lines whose code is not listed for their campaign.

    ``listed_elsewhere_lines`` counts those whose code another campaign of
    the same market lists.  Lines are counted per code before they meet the
    catalog.
    """
    codes = valid_sale_codes(catalog, spec)
    bound = spec.max_broadcast_rows
    listed = codes.withColumn("own", F.lit(True))
    anywhere = codes.groupBy("country", "sale_code").agg(
        F.count(F.lit(1)).alias("listing_periods"))
    lines = (
        sales.where(F.col("sale_code").isNotNull()
                    & (F.col("sale_code") != spec.invalid_sale_code))
        .groupBy("country", "period", "sale_code").agg(_count().alias("lines"))
        .join(broadcast_if_small(listed, bound), ["country", "period", "sale_code"], "left")
        .where(F.col("own").isNull())
        .join(broadcast_if_small(anywhere, bound), ["country", "sale_code"], "left")
    )
    elsewhere = F.when(F.col("listing_periods") > 0, F.col("lines")).otherwise(0)
    return lines.groupBy("country", "period").agg(
        F.sum("lines").alias("unlisted_lines"),
        F.sum(elsewhere).alias("listed_elsewhere_lines"),
    )


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Product codes listed more than once, and whether their listings disagree.

    Two listings agree when brand and category are equal as stored, two
    NULLs agreeing; they all agree when the smallest and the greatest
    ``(brand, category)`` pair do.
    """
    pair = F.struct(F.col("brand"), F.col("category"))
    per_product = products.groupBy("product_id").agg(
        _count().alias("listings"),
        (~F.min(pair).eqNullSafe(F.max(pair))).alias("conflicting"),
    )
    return per_product.where(F.col("listings") > 1).select(
        "product_id", "listings", "conflicting")


def window_periods(periods: DataFrame, n: int = 6, per_year: int = 18) -> DataFrame:
    """For each distinct campaign, the ``n`` campaigns of the window ending there."""
    distinct = periods.select(F.col("period").alias("as_of_period")).distinct()
    return distinct.select(
        "as_of_period",
        F.posexplode(trailing_periods(F.col("as_of_period"), n, per_year)).alias("pos", "period"),
    ).select("as_of_period", (F.col("pos") + 1).cast("int").alias("position"), "period")


def period_shifts(periods: DataFrame, low: int = -40, high: int = 40,
                  per_year: int = 18) -> DataFrame:
    """Each distinct campaign moved by every delta in ``low..high``."""
    distinct = periods.select("period").distinct()
    return distinct.select(
        "period", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("delta"),
    ).select("period", F.col("delta").cast("int").alias("delta"),
             period_shift(F.col("period"), F.col("delta"), per_year).alias("shifted"))


def previous_periods(ref_periods: DataFrame, per_year: int = 18) -> DataFrame:
    """The campaign before each distinct non-NULL booking campaign."""
    distinct = ref_periods.where(F.col("ref_period").isNotNull()).select("ref_period").distinct()
    return distinct.select("ref_period",
                           period_previous(F.col("ref_period"), per_year).alias("previous"))


def window_coverage(sales: DataFrame, n: int = 6, per_year: int = 18) -> DataFrame:
    """Per market and as-of campaign, how many window campaigns have lines, and which lack them.

    Built from the distinct ``(market, campaign)`` pairs only, so it costs one
    aggregation of two columns however many lines there are.
    """
    present = sales.select("country", "period").distinct()
    windows = (present.select("country", F.col("period").alias("as_of_period"))
               .select("country", "as_of_period",
                       F.explode(trailing_periods(F.col("as_of_period"), n, per_year))
                       .alias("period")))
    marked = windows.join(present.withColumn("has_lines", F.lit(True)),
                          ["country", "period"], "left")
    return marked.groupBy("country", "as_of_period").agg(
        F.sum(F.coalesce(F.col("has_lines"), F.lit(False)).cast("int")).cast("int")
        .alias("periods_with_lines"),
        F.array_sort(F.collect_list(F.when(F.col("has_lines").isNull(), F.col("period"))))
        .alias("missing_periods"),
    )
