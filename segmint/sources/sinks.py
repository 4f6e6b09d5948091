"""Partitioned Parquet sinks.

Profiles and segments are written partitioned by ``country`` and
``as_of_period``.  The default mode replaces only the partitions present in
the written data (dynamic partition overwrite), so a rerun of one campaign
never duplicates rows and never touches other campaigns; ``append`` keeps
every write.  ``rebalance`` lets adaptive execution split large partitions
across writer tasks instead of sending a whole market to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmint.spec import PARTITION_COLUMNS


def table_exists(spark: SparkSession, path: str, schema: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = PARTITION_COLUMNS,
                      mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``by``.

    ``overwrite`` replaces only written partitions, ``replace`` the whole table.
    """
    if mode not in ("overwrite", "append", "replace"):
        raise ValueError(f"mode must be 'overwrite', 'append' or 'replace', not {mode!r}")
    writer = df.hint("rebalance", *by).write.partitionBy(*by).mode("append" if mode == "append" else "overwrite")
    if mode != "append":
        writer = writer.option("partitionOverwriteMode", "static" if mode == "replace" else "dynamic")
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Read a partitioned table back with a declared schema, in ``columns`` order.

    The partition columns are part of ``schema``, so they keep their string
    type instead of being inferred as numbers.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or [f.name for f in schema.fields]))
