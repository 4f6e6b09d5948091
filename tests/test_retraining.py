"""Retrained models, segment histories, terciles and runs of all markets."""
from random import Random

import pytest

from frames import assert_same_rows, run_sql
from segmint.operators.clustering import lloyd
from segmint.operators.ranks import tercile_starts
from segmint.plans import profiling, profiling_sql, segmentation, segmentation_sql
from segmint.spec import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)
SQL_CASES = [
    (segmentation.segment_top_products, segmentation_sql.SEGMENT_TOP_PRODUCTS),
    (profiling.profile_totals_and_terciles, profiling_sql.PROFILE_TOTALS_AND_TERCILES),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[job.__name__ for job, _ in SQL_CASES])
def test_matches_reference_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001).toPandas(), run_sql(sf0001, sql))


def assert_settled(spark, points, centres):
    """Every centre is the mean of its own points, has some, and is numbered by its coordinates."""
    found = {(r["country"], r["segment"]): [r[f] for f in FEATURES] for r in centres.collect()}
    again = lloyd(spark, points, found, FEATURES, max_steps=1)
    assert found and all(again.members[key] > 0 for key in found)
    assert all(abs(a - b) < 1e-6 for key in found for a, b in zip(found[key], again.centres[key]))
    for country, segment in found:
        assert segment == 0 or found[country, segment - 1] <= found[country, segment]


@pytest.mark.parametrize("values", [[], [None], [1], [1, 2], [1, 1, 1, 2], [5, 5, 5], list(range(1000)), [3] * 500 + list(range(700))])
def test_terciles_equal_their_definition(spark, values):
    rows = spark.createDataFrame([("X", v) for v in values], "country string, value long")
    found = [(r["second"], r["third"]) for r in tercile_starts(rows, ["country"]).collect()]
    known = [v for v in values if v is not None]
    terciles = {v: 1 + 3 * sum(w < v for w in known) // len(known) for v in set(known)}
    expected = tuple(min((v for v, t in terciles.items() if t >= least), default=None) for least in (2, 3))
    assert found == ([expected] if known else [])
