"""The command line runs profile, train and score against one warehouse."""

from segmint.__main__ import main
from segmint.sources.workspace import fresh_dir


def test_profile_train_score(spark, sf001):
    warehouse = fresh_dir(spark, "t-cli")
    common = ["--source", sf001, "--warehouse", warehouse, "--as-of", "202503"]
    for job in ("profile", "train", "score"):
        assert main([job, *common]) == 0
    segments = spark.read.parquet(f"{warehouse}/segments")
    profiles = spark.read.parquet(f"{warehouse}/profiles")
    assert segments.count() == profiles.count() > 0
