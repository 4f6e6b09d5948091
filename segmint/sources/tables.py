"""Readers for the source tables.

Every table is read with a declared schema.  A table may be stored as one
Parquet file or as a directory partitioned by ``country`` and ``period``;
the same filters become Parquet predicate pushdown in the first case and
partition pruning in the second, so the readers never list leaf paths
themselves.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.spec import (
    CATALOG_SCHEMA,
    CENTRE_SCHEMA,
    MARKET_SCHEMA,
    OFFER_SCHEMA,
    PRODUCT_SCHEMA,
    SALES_SCHEMA,
)

log = logging.getLogger(__name__)


class MissingPeriodError(RuntimeError):
    """A market in the run lacks data for one or more window campaigns."""


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table (file or directory) with a declared schema."""
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class SourceTables:
    """The source tables of one warehouse folder, ``<root>/<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def sales(self) -> DataFrame:
        return read_table(self.spark, self.path("sale_facts"), SALES_SCHEMA)

    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.path("sale_codes"), CATALOG_SCHEMA)

    def offers(self) -> DataFrame:
        return read_table(self.spark, self.path("offer_kinds"), OFFER_SCHEMA)

    def products(self) -> DataFrame:
        return read_table(self.spark, self.path("product_master"), PRODUCT_SCHEMA)

    def markets(self) -> DataFrame:
        return read_table(self.spark, self.path("markets"), MARKET_SCHEMA)

    def centres(self) -> DataFrame:
        return read_table(self.spark, self.path("segment_centres"), CENTRE_SCHEMA)


def filter_periods(df: DataFrame, periods: Sequence[str],
                   countries: Iterable[str] | None = None) -> DataFrame:
    """Rows of the given campaigns (and markets); literal lists prune the scan."""
    out = df.where(F.col("period").isin(list(periods)))
    if countries is not None:
        out = out.where(F.col("country").isin(list(countries)))
    return out


@dataclass
class WindowScan:
    """Lines of a campaign window and the campaigns each market lacks."""

    lines: DataFrame
    periods: list[str]
    missing: dict[str, list[str]] = field(default_factory=dict)
    markets: set[str] = field(default_factory=set)
    size: int = 0         # number of lines


def present_periods(df: DataFrame) -> dict[str, dict[str, int]]:
    """Campaigns present per market, with their number of rows.

    Aggregates the two key columns and brings back at most
    ``markets x campaigns`` rows, never the lines themselves.
    """
    present: dict[str, dict[str, int]] = {}
    for country, period, rows in df.groupBy("country", "period").count().collect():
        present.setdefault(country, {})[period] = rows
    return present


def scan_period_window(table: DataFrame, periods: Sequence[str],
                       countries: Iterable[str] | None = None,
                       strict: bool = True) -> WindowScan:
    """Read the window campaigns of a period-keyed table.

    With ``strict``, a market that has data in the window but lacks one of its
    campaigns fails the run (``countries`` given explicitly must have all of
    them).  Otherwise the missing campaigns are reported and skipped.
    """
    periods = list(periods)
    wanted = None if countries is None else list(countries)
    lines = filter_periods(table, periods, wanted)
    present = present_periods(lines)
    markets = set(present) | set(wanted or [])
    missing = {
        m: [p for p in periods if p not in present.get(m, ())]
        for m in sorted(markets)
    }
    missing = {m: ps for m, ps in missing.items() if ps}
    if missing:
        message = "; ".join(f"{m}: {', '.join(ps)}" for m, ps in missing.items())
        if strict:
            raise MissingPeriodError(f"window campaigns without data: {message}")
        log.warning("skipping window campaigns without data: %s", message)
    return WindowScan(lines=lines, periods=periods, missing=missing, markets=markets,
                      size=sum(n for found in present.values() for n in found.values()))
