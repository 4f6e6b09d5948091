"""Join helpers with a checked broadcast.

Dimension sides (catalog codes, offer types, products, per-market
statistics) are small in practice but nothing in the data bounds them, so a
broadcast is only requested after counting the rows of the side.  Beyond the
bound both sides are shuffled, into as many tasks as the side needs, and only the side is held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that one task of a large join or aggregation takes.
ROWS_PER_TASK = 200_000


def spread(df: DataFrame, rows: int, keys: Sequence[str]) -> DataFrame:
    """``df`` partitioned by ``keys`` into as many tasks as ``rows`` rows need; few rows are left to Spark.

    A session has one number of shuffle partitions for tables of any size, so
    that the memory of a task would grow with the table.
    """
    needed = -(-rows // ROWS_PER_TASK)
    return df.repartition(needed, *keys) if needed > df.sparkSession.sparkContext.defaultParallelism else df


def fits_broadcast(small: DataFrame, max_rows: int) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (tasks send counts, not rows)."""
    return small.count() <= max_rows


def broadcast_if_small(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str,
               how: str = "inner", max_rows: int = 1_000_000) -> DataFrame:
    """Join a large side to a dimension, broadcasting the dimension when it is small."""
    rows = small.count()
    if rows <= max_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    keys = [on] if isinstance(on, str) else on
    return big.join(spread(small, rows, keys).hint("shuffle_hash"), on=on, how=how)


def broadcast_per_market(stats: DataFrame) -> DataFrame:
    """Broadcast a per-market statistics table without counting it.

    Tables grouped by market (or by market and one of a fixed list of
    features, quantiles or segments) have at most ``markets x constant``
    rows; the market codes are a small fixed domain (two-letter country
    codes), so the bound holds whatever the size of the data.
    """
    return F.broadcast(stats)
