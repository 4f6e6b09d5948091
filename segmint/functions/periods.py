"""Campaign calendar.

A campaign label is ``YYYYCC`` with ``CC`` from 01 to ``per_year`` (18 by
default); campaign 01 follows the last campaign of the year before.  All
arithmetic goes through the zero-based ordinal ``year * per_year + CC - 1``.

Every function exists twice: as a Spark ``Column`` builder, used on data, and
as a plain Python helper for run parameters (the literal period lists that a
scan needs for partition pruning).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_LABEL = re.compile(r"[0-9]{6}")


# ---------------------------------------------------------------- parameters

def is_valid_label(label: str, per_year: int = 18) -> bool:
    """True for a six-digit ``YYYYCC`` label with ``CC`` in 01..per_year."""
    if not isinstance(label, str) or not _LABEL.fullmatch(label):
        return False
    return 1 <= int(label[4:]) <= per_year


def label_to_ordinal(label: str, per_year: int = 18) -> int:
    """Zero-based campaign ordinal of a ``YYYYCC`` label."""
    if not is_valid_label(label, per_year):
        raise ValueError(f"not a campaign label YYYYCC with CC in 01..{per_year}: {label!r}")
    return int(label[:4]) * per_year + int(label[4:]) - 1


def ordinal_to_label(ordinal: int, per_year: int = 18) -> str:
    """``YYYYCC`` label of a zero-based campaign ordinal."""
    year, campaign = divmod(ordinal, per_year)
    return f"{year:04d}{campaign + 1:02d}"


def shift_label(label: str, delta: int, per_year: int = 18) -> str:
    """The label ``delta`` campaigns after (or before) ``label``."""
    return ordinal_to_label(label_to_ordinal(label, per_year) + delta, per_year)


def window_labels(as_of: str, n: int = 6, per_year: int = 18) -> list[str]:
    """The ``n`` campaigns ending at ``as_of``, oldest first."""
    end = label_to_ordinal(as_of, per_year)
    return [ordinal_to_label(o, per_year) for o in range(end - n + 1, end + 1)]


def labels_between(first: str, last: str, per_year: int = 18) -> list[str]:
    """Every label from ``first`` to ``last``, both included."""
    lo, hi = label_to_ordinal(first, per_year), label_to_ordinal(last, per_year)
    return [ordinal_to_label(o, per_year) for o in range(lo, hi + 1)]


# ---------------------------------------------------------------- columns

def valid_label(period: Column, per_year: int = 18) -> Column:
    """True when the column holds a six-digit label with a campaign in range."""
    campaign = F.substring(period, 5, 2).try_cast("int")
    return (
        F.coalesce(period.rlike(r"^[0-9]{6}$") & (F.length(period) == 6), F.lit(False))
        & campaign.between(1, per_year)
    )


def period_ordinal(period: Column, per_year: int = 18) -> Column:
    """Zero-based campaign ordinal of a label column (NULL when malformed)."""
    year = F.substring(period, 1, 4).try_cast("int")
    campaign = F.substring(period, 5, 2).try_cast("int")
    return year * per_year + campaign - 1


def ordinal_label(ordinal: Column, per_year: int = 18) -> Column:
    """``YYYYCC`` label column of an ordinal column."""
    year = F.floor(ordinal / per_year).cast("int")
    campaign = F.pmod(ordinal, F.lit(per_year)) + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(campaign.cast("string"), 2, "0"),
    )


def period_shift(period: Column, delta, per_year: int = 18) -> Column:
    """Move a campaign label by ``delta`` campaigns (a number or a column)."""
    delta_col = delta if isinstance(delta, Column) else F.lit(int(delta))
    return ordinal_label(period_ordinal(period, per_year) + delta_col, per_year)


def period_previous(period: Column, per_year: int = 18) -> Column:
    """The campaign before; campaign 01 rolls back to the last of the year before."""
    return period_shift(period, -1, per_year)


def trailing_periods(as_of: Column, n: int = 6, per_year: int = 18) -> Column:
    """Array of the ``n`` labels ending at ``as_of``, oldest first."""
    return F.transform(
        F.sequence(F.lit(1 - n), F.lit(0)),
        lambda d: period_shift(as_of, d, per_year),
    )
