"""Shared working folder for tables a job writes and reads back.

Jobs that materialise intermediate tables, or that write an output and
return it read back, put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path.  Only a local
session without that setting gets a private temporary folder, which is also
registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="segmint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/segmint/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once to a new table under the shared folder and read it back.

    Cuts the lineage of inputs that several later jobs read (an iterative
    fit, repeated statistics), computing them a single time; a lost executor
    re-reads the table instead of recomputing its lineage.  With ``by`` the
    table is partitioned, so that a reader of one market reads only its files.
    """
    path = fresh_dir(spark, name)
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
