"""Tables beyond the bound of a broadcast are dealt to as many tasks as their rows need, with the same results."""

from dataclasses import replace

import pytest
from segmint.operators import joins
from segmint.plans.profiling import read_profiles


def test_a_large_side_is_dealt_by_its_rows_and_held_without_sorting_the_other(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    joined = joins.join_small(spark.range(1000), spark.range(300), "id", "left_semi", max_rows=299)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and ", 30)" in plan
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert joined.count() == 300
