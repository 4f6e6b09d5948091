"""Profile jobs deal lines to as many tasks as they need, and count campaigns without a distinct aggregate."""

from pyspark.sql import functions as F

from segmint.functions.measures import campaign_mark, marked_campaigns
from segmint.functions.periods import labels_between
from segmint.operators.eligibility import LINES_PER_TASK, span_inputs
from segmint.operators.metrics import containing_windows
from segmint.operators.profiles import build_profiles_for
from segmint.sources.tables import SourceTables


def test_partitions_follow_the_number_of_lines(spark, sf0001):
    as_ofs = ["202418", "202501", "202503"]
    inputs = span_inputs(SourceTables(spark, sf0001), as_ofs)
    assert inputs.size == inputs.lines.count()
    assert inputs.buyer_partitions(windows=3) is None
    few = build_profiles_for(inputs, as_ofs)
    inputs.size = 7 * LINES_PER_TASK
    assert inputs.buyer_partitions(windows=3) == 21
    many = build_profiles_for(inputs, as_ofs)
    assert many.rdd.getNumPartitions() == 21
    assert few.count() == many.count() > 0 and few.select("country", "as_of_period", "entity_id", "pup_a").exceptAll(
        many.select("country", "as_of_period", "entity_id", "pup_a")).isEmpty()


def test_marks_count_different_campaigns(spark):
    labels = labels_between("202213", "202603")[:63]
    rows = spark.createDataFrame([(label,) for label in labels * 2], "period string")
    assert rows.select(marked_campaigns(campaign_mark(F.col("period")))).first()[0] == len(labels)
    none = rows.where("period IS NULL").select(marked_campaigns(campaign_mark(F.col("period"))))
    assert none.first()[0] == 0


def test_windows_are_those_that_contain_the_campaign(spark):
    rows = spark.createDataFrame([("202418",), ("202413",), ("202506",)], "period string")
    found = rows.select("period", containing_windows(F.col("period"), ["202418", "202501"]).alias("w")).collect()
    assert {r["period"]: r["w"] for r in found} == {"202418": ["202418", "202501"], "202413": ["202418"], "202506": None}
