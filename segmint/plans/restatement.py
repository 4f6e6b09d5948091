"""Restating stored profiles after late sales lines.

A late line changes the profiles of one buyer only, in the campaigns whose
window contains the line's campaign. So a delivery of late lines is traced to the
buyers and windows that it touches, those profiles alone are built again, and
only the partitions in which one of them changed are rewritten. The stored
table then equals one built from all lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.periods import labels_between
from segmint.operators.eligibility import eligible_lines, eligible_lines_any_period, span_inputs
from segmint.operators.joins import join_small, spread
from segmint.operators.metrics import ENTITY_KEYS, containing_windows
from segmint.operators.profiles import build_profiles_for
from segmint.plans.profiling import read_profiles, replace_profiles
from segmint.plans.storage import BACKFILL_FIRST, BACKFILL_LAST, backfill
from segmint.sources.sinks import table_exists, write_partitioned
from segmint.sources.tables import SourceTables, filter_periods, read_table
from segmint.sources.workspace import fresh_dir, materialize
from segmint.spec import DEFAULT_PROFILE, KEY_COLUMNS, PARTITION_COLUMNS, SALES_SCHEMA, ProfileSpec

PROFILE_KEYS = [*ENTITY_KEYS, "as_of_period"]


@dataclass(frozen=True)
class DeliveredTables(SourceTables):
    """Source tables whose sales lines go on in a table of later deliveries."""

    deliveries: str

    def sales(self) -> DataFrame:
        lines = super().sales()
        if not table_exists(self.spark, self.deliveries, "delivery string"):
            return lines
        return lines.unionByName(read_table(self.spark, self.deliveries, SALES_SCHEMA).drop("delivery"))

    def deliver(self, lines: DataFrame, name: str) -> None:
        """Store further sales lines under the name of their delivery.

        The same delivery replaces itself, so that it is never added twice.
        Repeated lines within it all count.
        """
        columns = [field.name for field in SALES_SCHEMA.fields]
        write_partitioned(lines.select(*columns, F.lit(name).alias("delivery")), self.deliveries, by=("delivery",))


def touched_profiles(tables: SourceTables, late: DataFrame, as_ofs: Sequence[str],
                     spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """The buyers and as-of campaigns whose profile depends on an eligible line of ``late``."""
    inputs = span_inputs(tables, list(as_ofs), spec, strict=False)
    eligible = eligible_lines if spec.catalog_match == "same_period" else eligible_lines_any_period
    lines = eligible(replace(inputs, lines=filter_periods(late, inputs.periods)), spec)
    return lines.select(*ENTITY_KEYS, "period").distinct().select(
        *ENTITY_KEYS, F.explode(containing_windows(F.col("period"), as_ofs, spec)).alias("as_of_period")).distinct()


def profile_changes(before: DataFrame, after: DataFrame, spec: ProfileSpec = DEFAULT_PROFILE, rows: int = 0) -> DataFrame:
    """Profiles that are new, gone or different, as they are after, with the kind of ``change``.

    Of a removed profile only the keys are set. ``rows`` is the number of profiles
    that are compared, as far as it is known.
    """
    values = [name for name in spec.profile_columns() if name not in KEY_COLUMNS]
    packed = [df.select(*PROFILE_KEYS, F.struct(*values).alias(side)) for df, side in ((before, "before"), (after, "after"))]
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    both = spread(packed[0], rows, PROFILE_KEYS).join(spread(packed[1], rows, PROFILE_KEYS), PROFILE_KEYS, "full").withColumn("change", change).where("change IS NOT NULL")
    return both.withColumn("exposure_period", F.col("as_of_period")).select(
        *KEY_COLUMNS, *(F.col("after")[name].alias(name) for name in values), "change")


def restate_profiles(tables: SourceTables, late: DataFrame, table: str, as_ofs: Sequence[str],
                     spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Bring the stored profiles of ``as_ofs`` up to date with ``late`` and return what changed.

    ``tables`` already holds the late lines. A run that was stopped can be
    repeated: whatever it had stored stays, the rest follows, and a run after a
    finished one finds nothing to change.
    """
    spark, as_ofs = tables.spark, list(as_ofs)
    touched = materialize(spark, touched_profiles(tables, late, as_ofs, spec), "touched-profiles")
    stored = read_profiles(spark, table, spec=spec).where(F.col("as_of_period").isin(as_ofs))

    inputs = span_inputs(tables, as_ofs, spec)
    buyers = touched.select(*ENTITY_KEYS).distinct()
    inputs = replace(inputs, lines=join_small(inputs.lines, buyers, ENTITY_KEYS, "left_semi", spec.max_broadcast_rows))
    after = build_profiles_for(inputs, as_ofs, spec, only=touched)
    before = join_small(stored, touched, PROFILE_KEYS, "left_semi", spec.max_broadcast_rows)
    changes = materialize(spark, profile_changes(before, after, spec, touched.count()), "profile-changes")

    partitions = changes.select(*PARTITION_COLUMNS).distinct()
    kept = join_small(stored.join(F.broadcast(partitions), list(PARTITION_COLUMNS), "left_semi"),  # markets x campaigns
                      changes.select(*PROFILE_KEYS), PROFILE_KEYS, "left_anti", spec.max_broadcast_rows)
    current = kept.unionByName(changes.where("change <> 'removed'").drop("change"))
    replace_profiles(materialize(spark, current, "restated-profiles"), table,
                     [tuple(row) for row in partitions.collect()])
    return changes


def late_line_restatement(spark: SparkSession, source_dir: str, first: str = BACKFILL_FIRST,
                          last: str = BACKFILL_LAST) -> DataFrame:
    """Store the profiles of all campaigns, add the late sales lines, and return the profiles that changed."""
    profiles = fresh_dir(spark, "profiles")
    backfill(spark, source_dir, profiles, first, last)
    tables = DeliveredTables(spark, source_dir, fresh_dir(spark, "deliveries"))
    late = read_table(spark, tables.path("late_sale_lines"), SALES_SCHEMA)
    tables.deliver(late, "late_sale_lines")
    return restate_profiles(tables, late, profiles, labels_between(first, last, DEFAULT_PROFILE.periods_per_year))
