"""Sources stored as market/campaign folders: same results, campaigns pruned by partition."""

import contextlib
import io

import pytest

from segmint.plans import profiling
from segmint.sources.tables import SourceTables
from segmint.sources.workspace import fresh_dir


@pytest.fixture(scope="module")
def partitioned(spark, sf001):
    flat = SourceTables(spark, sf001)
    root = fresh_dir(spark, "partitioned-sources")
    flat.sales().write.partitionBy("country", "period").parquet(f"{root}/sale_facts.parquet")
    flat.catalog().write.partitionBy("country", "period").parquet(f"{root}/sale_codes.parquet")
    flat.offers().write.parquet(f"{root}/offer_kinds.parquet")
    flat.products().write.parquet(f"{root}/product_master.parquet")
    flat.markets().write.parquet(f"{root}/markets.parquet")
    return root


def test_profiles_equal_flat_layout(spark, sf001, partitioned):
    a = profiling.build_profiles(spark, sf001)
    b = profiling.build_profiles(spark, partitioned)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_window_prunes_partitions(spark, partitioned):
    from segmint.operators.eligibility import eligible_lines, window_inputs

    df = eligible_lines(window_inputs(SourceTables(spark, partitioned), "202503"))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    scan = [b for b in text.getvalue().split("\n\n") if "sale_facts" in b][0]
    assert "PartitionFilters" in scan and "202416" in scan.split("PartitionFilters")[1]
    window = {r[0] for r in df.select("period").distinct().collect()}
    assert window <= {"202416", "202417", "202418", "202501", "202502", "202503"}


def test_one_market_run_prunes_to_its_partitions(spark, partitioned):
    from segmint.operators.eligibility import eligible_lines, window_inputs

    inputs = window_inputs(SourceTables(spark, partitioned), "202503", countries=["CL"])
    df = eligible_lines(inputs)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    scan = [b for b in text.getvalue().split("\n\n") if "sale_facts" in b][0]
    filters = scan.split("PartitionFilters")[1].split("\n")[0]
    assert "CL" in filters and "202503" in filters
    assert {r[0] for r in df.select("country").distinct().collect()} == {"CL"}
