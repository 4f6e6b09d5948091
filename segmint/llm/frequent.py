"""Joining rows to a table in which a few entries cover most rows.

A third of all rows may share one key. Entries that cover a fixed share of the
rows are few by definition, so they can be sent to every task; the others
have few rows each and meet theirs in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_frequent(rows: DataFrame, table: DataFrame, key: str, weight: str, limit: int) -> DataFrame:
    """Join ``rows`` to ``table``, whose column ``weight`` tells how many rows an entry of ``key`` stands for.

    Entries with more than one part in ``limit`` of the whole weight are
    broadcast: there are fewer than ``limit`` of them, however large the
    tables are. Both tables are read twice and should have been written. Rows
    without an entry are left out.
    """
    total = table.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    often = F.col(weight) > total / limit
    frequent = table.where(often)
    in_place = rows.join(F.broadcast(frequent), key)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return in_place.unionByName(others.join(table.where(~often), key))
