"""Structured Streaming jobs over arriving sales-line files.

* :func:`ingest_stream` appends arriving lines to the sales table,
  partitioned by market and campaign.  The file sink commits each
  micro-batch through its metadata log, so with a checkpoint the table
  holds every input row exactly once across restarts, repeats included.
* :func:`period_revenue_stream` and :func:`brand_metrics_stream` keep
  running aggregates in the streaming state store.  No watermark is set:
  a line loaded long after its campaign still updates that campaign.
  Each micro-batch's updated groups go to a change log partitioned by batch
  id (a retried batch replaces its own partition), and the current totals
  are the latest row per group, read with :func:`latest_state`.

Every job runs with an ``availableNow`` trigger: it processes what has
arrived, in as many micro-batches as the source limits allow, and stops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.measures import line_revenue, ratio
from segmint.functions.periods import window_labels
from segmint.operators.catalog import products_in_scope, valid_offer_types, valid_sale_codes
from segmint.operators.joins import broadcast_if_small
from segmint.operators.metrics import MEASURES
from segmint.sources.tables import SourceTables
from segmint.spec import DEFAULT_PROFILE, SALES_SCHEMA, ProfileSpec


def read_line_stream(spark: SparkSession, landing: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Sales-line files arriving in ``landing``, as a stream with the declared schema."""
    reader = spark.readStream.schema(SALES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def ingest_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None) -> None:
    """Append arriving lines to ``table`` exactly once, partitioned by market and campaign."""
    query = (
        read_line_stream(spark, landing, files_per_batch)
        .writeStream.format("parquet")
        .partitionBy("country", "period")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _log_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.partitionBy("batch_id").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path))
    return write


def run_running_aggregate(aggregated: DataFrame, changes: str, checkpoint: str) -> None:
    """Run a streaming aggregate, logging updated groups per micro-batch."""
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_log_changes(changes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_state(spark: SparkSession, changes: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch that updated it."""
    log = spark.read.parquet(changes)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("state"))
    return latest.select(*keys, *[F.col(f"state.{c}").alias(c) for c in values])


# ------------------------------------------------------------ running totals

def period_revenue_totals(lines: DataFrame) -> DataFrame:
    """Per market and campaign running totals of a line stream (or table)."""
    rate = F.col("fx_rate")
    return lines.groupBy("country", "period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        F.sum("net_amount").alias("revenue_local"),
        F.sum(line_revenue(F.col("net_amount"), rate)).alias("revenue_ref"),
        F.sum(F.when(rate.isNull() | (rate == 0), 1).otherwise(0)).cast("bigint")
        .alias("unusable_rate_lines"),
    )


def period_revenue_stream(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Running per market and campaign totals of arriving lines, logged per batch."""
    run_running_aggregate(period_revenue_totals(read_line_stream(spark, landing,
                                                                 files_per_batch)),
                          changes, checkpoint)


def brand_period_cells(lines: DataFrame, tables: SourceTables, as_of: str,
                       spec: ProfileSpec = DEFAULT_PROFILE) -> DataFrame:
    """Eligible brand-grain lines of a window, summed per buyer, brand and campaign.

    The dimension sides are static and joined to the stream with a checked
    broadcast; the state holds one row per buyer, brand and campaign.
    """
    periods = window_labels(as_of, spec.window, spec.periods_per_year)
    bound = spec.max_broadcast_rows
    codes = valid_sale_codes(tables.catalog().where(F.col("period").isin(periods)), spec)
    offers = valid_offer_types(tables.offers(), spec)
    products = (products_in_scope(tables.products(), spec)
                .where(F.col("brand_scope")).select("product_id", "brand"))
    eligible = (
        lines.where(F.col("period").isin(periods) & (F.col("period") == F.col("ref_period")))
        .join(broadcast_if_small(offers, bound), ["country", "offer_type"], "left_semi")
        .join(broadcast_if_small(codes, bound), ["country", "period", "sale_code"], "left_semi")
        .join(broadcast_if_small(products, bound), "product_id", "inner")
    )
    return eligible.groupBy("country", "entity_id", "brand", "period").agg(
        F.sum("units").alias("units"),
        F.sum(line_revenue(F.col("net_amount"), F.col("fx_rate"))).alias("revenue"),
    )


def brand_metrics_stream(spark: SparkSession, landing: str, source_dir: str, as_of: str,
                         changes: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Running brand-grain window sums of arriving lines, logged per batch."""
    cells = brand_period_cells(read_line_stream(spark, landing, files_per_batch),
                               SourceTables(spark, source_dir), as_of)
    run_running_aggregate(cells, changes, checkpoint)


def brand_metrics_from_state(state: DataFrame) -> DataFrame:
    """Brand cells from the per-campaign state rows (one row per active campaign)."""
    cells = state.groupBy("country", "entity_id", "brand").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    ).where(F.col("units") > 0)
    return cells.select(
        "country", "entity_id", "brand", "n_periods", "units", "revenue",
        ratio(F.col("units"), F.col("n_periods")).alias("pup"),
        ratio(F.col("revenue"), F.col("n_periods")).alias("psp"),
        ratio(F.col("revenue"), F.col("units")).alias("ppu"),
    ).select("country", "entity_id", "brand", *MEASURES)
