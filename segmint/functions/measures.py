"""Column builders for line-level values and cell measures.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Division goes through ``try_divide`` and narrowing casts
through ``try_cast``: a zero rate or an overflowing measure becomes NULL
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmint.spec import MEASURE_TYPE


def category_code(category: Column, mapping: Iterable[tuple[str, str]]) -> Column:
    """Exact-match recode of category names to codes; anything else is NULL."""
    expr = None
    for name, code in mapping:
        expr = (F.when(category == name, code) if expr is None
                else expr.when(category == name, code))
    return expr


def brand_category_key(brand: Column, code: Column) -> Column:
    """Trimmed brand followed by the category code, such as ``AFG``."""
    return F.concat(F.trim(brand), code)


def line_revenue(net_amount: Column, fx_rate: Column) -> Column:
    """Net sale in reference currency; NULL when either input is NULL or the rate is 0."""
    return F.try_divide(net_amount.cast("double"), fx_rate.cast("double"))


def row_total(columns: Sequence[str]) -> Column:
    """Left-to-right sum across columns with missing values counted as 0."""
    total = None
    for name in columns:
        term = F.coalesce(F.col(name), F.lit(0.0))
        total = term if total is None else total + term
    return total


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def nan_to_null(value: Column) -> Column:
    """NaN as NULL, so that aggregates skip it as pandas would."""
    return F.when(~F.isnan(value), value)


# Cell measures over the lines (or base rows) of a group.

def active_periods(period: Column) -> Column:
    """``N``: distinct campaigns with a line; campaigns with only returns count."""
    return F.count_distinct(period)


def campaign_mark(period: Column, per_year: int = 18) -> Column:
    """A bit for the campaign, a different one for each of 63 campaigns in a row."""
    label = period.try_cast("int")
    ordinal = ((label - label % 100) / 100).cast("int") * per_year + label % 100
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(ordinal, F.lit(63)))


def marked_campaigns(mark: Column) -> Column:
    """``N`` of lines from a window of at most 63 campaigns, from their :func:`campaign_mark`."""
    return F.coalesce(F.bit_count(F.bit_or(mark)), F.lit(0)).cast("bigint")


def units_sold(units: Column) -> Column:
    """``U``: units summed, returns netting off."""
    return F.sum(units)
