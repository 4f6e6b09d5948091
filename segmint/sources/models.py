"""Model store: one folder of centres per market.

A model is its centre table: one row per segment with the model features
and the campaign it was trained on.  Models of all markets share one
Parquet table partitioned by ``country``; saving a market replaces only its
own partition, so one market's retraining never touches another's model.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.sources.sinks import write_partitioned
from segmint.spec import CENTRE_SCHEMA, DEFAULT_SEGMENTS, MODEL_FEATURES, SegmentSpec


def save_centres(centres: DataFrame, root: str, trained_as_of: str | None = None,
                 extents: DataFrame | None = None) -> None:
    """Store the centres of every market in ``centres``, replacing those markets' models.

    ``extents`` (one row per market) adds the price scaling that the model was
    trained with to its rows, so that a model and its scaling are replaced together.
    """
    if trained_as_of is not None:
        centres = centres.withColumn("trained_as_of", F.lit(trained_as_of))
    columns = [f.name for f in CENTRE_SCHEMA.fields]
    if extents is not None:
        centres = centres.join(extents, "country")
        columns += [c for c in extents.columns if c != "country"]
    write_partitioned(centres.select(*columns), root, by=("country",), mode="overwrite")


def load_centres(spark: SparkSession, root: str,
                 countries: Iterable[str] | None = None) -> DataFrame:
    """Centres of the stored models, optionally of some markets only (none: an empty table)."""
    if countries is not None and not list(countries):
        return spark.createDataFrame([], CENTRE_SCHEMA).select("country", "segment", "trained_as_of", *MODEL_FEATURES)
    df = spark.read.schema(CENTRE_SCHEMA).parquet(root)
    if countries is not None:
        df = df.where(F.col("country").isin(list(countries)))
    return df.select("country", "segment", "trained_as_of", *MODEL_FEATURES)


def load_price_extents(spark: SparkSession, root: str, spec: SegmentSpec = DEFAULT_SEGMENTS) -> DataFrame:
    """The price scaling stored with the models: ``min_<x>`` and ``max_<x>`` of every market."""
    suffixes = [c.removeprefix("price_") for c in spec.price_columns()]
    columns = [f"{end}_{s} double" for s in suffixes for end in ("min", "max")]
    return spark.read.schema(", ".join(["country string", *columns])).parquet(root).distinct()
