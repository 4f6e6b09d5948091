"""Profile jobs against their DuckDB reference SQL on the generated tables."""

import pytest

from frames import assert_same_rows, data_dir, run_sql
from segmint.plans import profiling as P
from segmint.plans import profiling_sql as S

CASES = [
    ("valid_sale_codes", P.valid_sale_codes, S.VALID_SALE_CODES, {}),
    ("valid_offer_types", P.valid_offer_types, S.VALID_OFFER_TYPES, {}),
    ("products_in_scope", P.products_in_scope, S.PRODUCTS_IN_SCOPE, {}),
    ("product_grain_keys", P.product_grain_keys, S.PRODUCT_GRAIN_KEYS, {}),
    ("known_market_codes", P.known_market_codes, S.KNOWN_MARKET_CODES, {}),
    ("eligible_lines", P.eligible_lines, S.ELIGIBLE_LINES, {}),
    ("eligible_lines_any_period", P.eligible_lines_any_period, S.ELIGIBLE_LINES_ANY_PERIOD, {}),
    ("eligibility_funnel", P.eligibility_funnel, S.ELIGIBILITY_FUNNEL, {}),
    ("brand_metrics", P.brand_metrics, S.BRAND_METRICS, {}),
    ("category_metrics", P.category_metrics, S.CATEGORY_METRICS, {}),
    ("brand_category_metrics", P.brand_category_metrics, S.BRAND_CATEGORY_METRICS, {}),
    ("category_metrics_any_period", P.category_metrics_any_period,
     S.CATEGORY_METRICS_ANY_PERIOD, {}),
    ("brand_pivot", P.brand_pivot, S.BRAND_PIVOT, {"abs_tol": 1.01e-4}),
    ("category_pivot", P.category_pivot, S.CATEGORY_PIVOT, {"abs_tol": 1.01e-4}),
    ("brand_category_pivot", P.brand_category_pivot, S.BRAND_CATEGORY_PIVOT,
     {"abs_tol": 1.01e-4}),
    ("profile_dropouts", P.profile_dropouts, S.PROFILE_DROPOUTS, {}),
    ("profile_coverage", P.profile_coverage, S.PROFILE_COVERAGE, {}),
    ("category_units_by_country", P.category_units_by_country, S.CATEGORY_UNITS_BY_COUNTRY, {}),
    ("build_profiles", P.build_profiles, S.BUILD_PROFILES, {"abs_tol": 1.01e-4}),
    ("build_profiles_any_period", P.build_profiles_any_period, S.BUILD_PROFILES_ANY_PERIOD,
     {"abs_tol": 1.01e-4}),
    ("profile_country_run", P.profile_country_run, S.PROFILE_COUNTRY_RUN, {"abs_tol": 1.01e-4}),
    ("profile_column_block", P.profile_column_block, S.PROFILE_COLUMN_BLOCK,
     {"abs_tol": 1.01e-4}),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, tol):
    source = data_dir(scale)
    actual = job(spark, source).toPandas()
    expected = run_sql(source, sql)
    assert_same_rows(actual, expected, **tol)
