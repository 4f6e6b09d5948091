"""Bounded broadcast checks and the shared work folder."""

from segmint.operators.joins import broadcast_if_small, fits_broadcast
from segmint.sources.workspace import fresh_dir, materialize, shared_dir


def test_broadcast_only_within_the_bound(spark):
    side = spark.range(10)
    assert fits_broadcast(side, 10) and not fits_broadcast(side, 9)
    joined = spark.range(100).join(broadcast_if_small(side, 9), "id")
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    joined = spark.range(100).join(broadcast_if_small(side, 10), "id")
    assert "broadcast" in joined._jdf.queryExecution().optimizedPlan().toString().lower()


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root == configured.rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root)
    table = materialize(spark, spark.range(5), "x")
    assert table.count() == 5
