"""Dimension filters: which sale codes, offer types and products count.

Codes and names are compared exactly as stored (case and spaces count);
nothing is trimmed, so a padded code is simply not a valid one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.measures import brand_category_key, category_code
from segmint.operators.joins import join_small
from segmint.spec import DEFAULT_PROFILE, ProfileSpec


#: Campaigns that fit in the bits of a listing.
MOST_LISTED = 63


def valid_sale_codes(catalog: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Distinct ``(country, period, sale_code)`` without NULL codes or the sentinel."""
    return (
        catalog
        .where(F.col("sale_code").isNotNull() & (F.col("sale_code") != spec.invalid_sale_code))
        .select("country", "period", "sale_code")
        .distinct()
    )


def valid_offer_types(offers: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Distinct ``(country, offer_type)`` with the profit type and not blocked.

    A pair listed once with the profit type and once with another qualifies.
    """
    return (
        offers
        .where(
            (F.col("profit_type") == spec.profit_type)
            & F.col("offer_type").isNotNull()
            & ~F.col("offer_type").isin(list(spec.blocked_offer_types))
        )
        .select("country", "offer_type")
        .distinct()
    )


def product_grain_keys(products: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Category code and brand-category key of every product row, repeats kept."""
    code = category_code(F.col("category"), spec.categories)
    return products.select(
        "product_id", "brand", "category",
        code.alias("category_code"),
        brand_category_key(F.col("brand"), code).alias("brand_category"),
    )


def products_in_scope(products: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Product rows in the profiled categories, with code and brand flag.

    Repeated product rows each give a row, so a product listed twice
    multiplies its sales lines when joined, as the product master says.
    """
    return (
        products
        .where(F.col("category").isin([name for name, _ in spec.categories]))
        .select(
            "product_id",
            "brand",
            category_code(F.col("category"), spec.categories).alias("category_code"),
            F.coalesce(F.col("brand").isin(list(spec.brands)), F.lit(False)).alias("brand_scope"),
        )
    )


def active_markets(markets: DataFrame) -> DataFrame:
    """Distinct market codes flagged active on the market list."""
    return markets.where(F.col("active")).select("country").distinct()


def known_market_codes(catalog: DataFrame, markets: DataFrame,
                       spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Valid sale codes of markets that are on the market list and active."""
    return join_small(valid_sale_codes(catalog, spec), active_markets(markets),
                      "country", "left_semi", spec.max_broadcast_rows)


def code_listings(codes: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Per ``(country, sale_code)``, a bit for each of ``periods`` that lists it (``listed``)."""
    if len(periods) > MOST_LISTED:
        raise ValueError(f"{len(periods)} campaigns don't fit in one span of at most {MOST_LISTED}")
    return codes.groupBy("country", "sale_code").agg(F.bit_or(campaign_bit(F.col("period"), periods)).alias("listed"))


def campaign_bit(period: Column, periods: Sequence[str]) -> Column:
    """The bit that stands for ``period`` among ``periods``."""
    return F.create_map(*(F.lit(v) for i, p in enumerate(periods) for v in (p, 1 << i))).cast("map<string, bigint>")[period]


def window_code_copies(codes: DataFrame) -> DataFrame:
    """Per ``(country, sale_code)``, the campaigns of ``codes`` that list it and their number.

    ``codes`` holds the campaigns of a window, so ``listed_in`` is short.
    """
    listed = codes.groupBy("country", "sale_code").agg(F.collect_set("period").alias("listed_in"))
    return listed.withColumn("copies", F.size("listed_in"))
