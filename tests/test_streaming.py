"""Streaming jobs: exactly-once ingest across a restart, running totals equal the batch report."""

from pyspark.sql import functions as F

from segmint.operators.reports import revenue_by_country_period
from segmint.sources.tables import SourceTables
from segmint.sources.workspace import fresh_dir
from segmint.spec import SALES_SCHEMA
from segmint.streaming import jobs


def _waves(spark, sf001, landing):
    sales = SourceTables(spark, sf001).sales().where(F.col("country").isin("UY", "GT"))
    cut = F.col("period") <= "202418"
    for part in (sales.where(cut), sales.where(~cut)):
        part.repartition(3).write.mode("append").parquet(landing)
        yield


def test_ingest_is_exactly_once_across_restarts(spark, sf001):
    work = fresh_dir(spark, "t-stream")
    for _ in _waves(spark, sf001, f"{work}/landing"):
        jobs.ingest_stream(spark, f"{work}/landing", f"{work}/table", f"{work}/ck",
                           files_per_batch=2)
    # Running again with nothing new adds nothing.
    jobs.ingest_stream(spark, f"{work}/landing", f"{work}/table", f"{work}/ck")
    table = spark.read.schema(SALES_SCHEMA).parquet(f"{work}/table")
    source = spark.read.schema(SALES_SCHEMA).parquet(f"{work}/landing")
    columns = [f.name for f in SALES_SCHEMA.fields]
    assert table.count() == source.count()
    assert table.select(*columns).exceptAll(source.select(*columns)).count() == 0


def test_running_revenue_equals_batch_report(spark, sf001):
    work = fresh_dir(spark, "t-stream")
    for _ in _waves(spark, sf001, f"{work}/landing"):
        jobs.period_revenue_stream(spark, f"{work}/landing", f"{work}/changes", f"{work}/ck",
                                   files_per_batch=1)
    state = jobs.latest_state(spark, f"{work}/changes", ["country", "period"])
    batch = revenue_by_country_period(spark.read.schema(SALES_SCHEMA).parquet(f"{work}/landing"))
    cols = ["country", "period", "lines", "units", "revenue_local", "unusable_rate_lines"]
    assert state.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert state.count() == batch.count()


def test_streamed_brand_metrics_equal_batch_cells(spark, sf001):
    from segmint.operators.eligibility import window_inputs
    from segmint.operators.metrics import grain_cells
    from segmint.operators.profiles import profile_cells

    work = fresh_dir(spark, "t-stream")
    for _ in _waves(spark, sf001, f"{work}/landing"):
        jobs.brand_metrics_stream(spark, f"{work}/landing", sf001, "202503", f"{work}/changes",
                                  f"{work}/ck", files_per_batch=1)
    state = jobs.latest_state(spark, f"{work}/changes", ["country", "entity_id", "brand", "period"])
    streamed = jobs.brand_metrics_from_state(state)
    batch = grain_cells(profile_cells(window_inputs(SourceTables(spark, sf001), "202503",
                                                    countries=["UY", "GT"], strict=False)),
                        "brand")
    keys = ["country", "entity_id", "brand", "n_periods", "units"]
    assert streamed.count() == batch.count()
    assert streamed.select(*keys).exceptAll(batch.select(*keys)).count() == 0
    joined = streamed.alias("s").join(batch.alias("b"), ["country", "entity_id", "brand"])
    worst = joined.select(F.max(F.abs(F.col("s.ppu") - F.col("b.ppu")))).first()[0]
    assert worst is None or worst < 1e-9
