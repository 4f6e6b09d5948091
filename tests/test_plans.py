"""Physical plans: pruned single scans, pushed filters, no Python evaluation, few exchanges."""

import contextlib
import io
import re

import pandas as pd

from frames import assert_same_rows
from segmint.operators.eligibility import span_inputs, window_inputs
from segmint.operators.profiles import build_profiles, build_profiles_for
from segmint.plans import profiling, segmentation
from segmint.sources.tables import SourceTables
from segmint.sources.workspace import fresh_dir
from segmint.spec import ProfileSpec


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_profile_plan_reads_sales_once_with_pushed_filters(spark, sf001):
    plan = _plan(build_profiles(window_inputs(SourceTables(spark, sf001), "202503"), "202503"))
    scans = [block for block in plan.split("\n\n") if block.lstrip().startswith("(")
             and "Scan parquet" in block and "sale_facts" in block]
    assert len(scans) == 1
    scan = scans[0]
    assert "In(period, [202416,202417,202418,202501,202502,202503])" in scan
    assert "loaded_at" not in scan.split("ReadSchema:")[1]
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas)", plan)
    # Map-side partial aggregate, one shuffle for the base, one onto the buyer key;
    # the remaining exchanges only feed the broadcast dimension sides.
    buyer = re.findall(r"hashpartitioning\(country#\d+, entity_id#\d+L, \d+\)", plan)
    assert len(buyer) == 1
    assert "SortMergeJoin" not in plan


def test_any_period_plan_reads_sales_once(spark, sf001):
    spec = ProfileSpec(catalog_match="any_period")
    plan = _plan(build_profiles(window_inputs(SourceTables(spark, sf001), "202503", spec), "202503", spec))
    assert len(re.findall(r"Location: .*sale_facts", plan)) == 1


def test_several_any_period_windows_equal_single_runs_from_one_sales_scan(spark, sf0001):
    as_ofs, spec = ["202418", "202501", "202503"], profiling.ANY_PERIOD
    together = build_profiles_for(span_inputs(SourceTables(spark, sf0001), as_ofs, spec), as_ofs, spec)
    assert len(re.findall(r"Location: .*sale_facts", _plan(together))) == 1
    single = [profiling.profiles_frame(spark, sf0001, a, spec).toPandas() for a in as_ofs]
    assert_same_rows(together.toPandas(), pd.concat(single), abs_tol=1.01e-4)


def test_scoring_plan_broadcasts_centres_and_has_no_python(spark, sf001):
    profiles = profiling.run_profiles(spark, sf001, fresh_dir(spark, "plan-profiles"), "202503",
                                      strict=False)
    scored = segmentation.score_profiles(profiles, SourceTables(spark, sf001).centres())
    plan = _plan(scored)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython)", plan)


def test_shuffle_join_fallback_gives_the_same_profiles(spark, sf001):
    tables = SourceTables(spark, sf001)
    no_broadcast = ProfileSpec(max_broadcast_rows=0)
    inputs = window_inputs(tables, "202503", no_broadcast, strict=False)
    assert not any(inputs.small.values())
    a = build_profiles(inputs, "202503", no_broadcast)
    b = build_profiles(window_inputs(tables, "202503", strict=False), "202503")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
