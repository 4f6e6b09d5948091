"""Several windows built from one pass over each buyer's lines."""

import numpy as np
import pyarrow as pa

from segmint.operators.eligibility import eligible_lines, span_inputs
from segmint.operators.profiles import build_profiles_for
from segmint.sources.tables import SourceTables
from segmint.spec import ProfileSpec


def test_lines_are_not_copied_for_each_window(spark, sf0001):
    as_ofs = ["202418", "202501", "202503"]
    profiles = build_profiles_for(span_inputs(SourceTables(spark, sf0001), as_ofs), as_ofs)
    plan = profiles._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Aggregate [country" not in plan.split("Join")[0]


def test_codes_listed_again_do_not_outgrow_a_broadcast(spark, sf0001):
    tables, as_ofs = SourceTables(spark, sf0001), ["202418", "202501", "202503"]
    codes = span_inputs(tables, as_ofs).codes
    once = codes.select("country", "sale_code").distinct().count()
    assert once < codes.count()
    inputs = span_inputs(tables, as_ofs, ProfileSpec(max_broadcast_rows=once))
    assert inputs.small["codes"]
    listed = inputs.lines.where("period = ref_period").join(codes, ["country", "period", "sale_code"], "left_semi")
    lines = listed.join(inputs.offers, ["country", "offer_type"], "left_semi").join(inputs.products, "product_id")
    assert eligible_lines(inputs).count() == lines.count() > 0
