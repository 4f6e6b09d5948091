"""Stored profiles after late lines against profiles that are built from all lines at once."""

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, run_sql
from segmint.functions.periods import labels_between
from segmint.plans import restatement, storage_sql
from segmint.plans.profiling import read_profiles, run_profiles

NEW_BUYER = 77
AS_OFS = labels_between("202417", "202502")


def test_restatement_equals_its_sql(spark, sf001):
    found = restatement.late_line_restatement(spark, sf001).toPandas()
    expected = run_sql(sf001, storage_sql.LATE_LINE_RESTATEMENT)
    assert_same_rows(found, expected, abs_tol=1.01e-4, keys=["country", "as_of_period", "entity_id"])


def test_a_rerun_clears_markets_without_sales(spark, sf0001, tmp_path):
    table = str(tmp_path / "profiles")
    first = run_profiles(spark, sf0001, table, "202503")
    markets = {row.country for row in first.select("country").distinct().collect()}
    assert "CL" in markets
    source = tmp_path / "source"
    source.mkdir()
    for name in ("sale_codes", "offer_kinds", "product_master"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(source / f"{name}.parquet"))
    spark.read.parquet(f"{sf0001}/sale_facts.parquet").where(F.col("country") != "CL").write.parquet(str(source / "sale_facts.parquet"))
    second = run_profiles(spark, str(source), table, "202503")
    assert {row.country for row in second.select("country").distinct().collect()} == markets - {"CL"}
    assert run_profiles(spark, sf0001, table, "202503").where("country = 'CL'").count() > 0
