"""Sales-line reports and calendar tables against their DuckDB reference SQL."""

import pytest

from frames import assert_same_rows, data_dir, run_sql
from segmint.plans import reports as P
from segmint.plans import reports_sql as S

CASES = [
    ("revenue_by_country_period", P.revenue_by_country_period, S.REVENUE_BY_COUNTRY_PERIOD),
    ("late_line_report", P.late_line_report, S.LATE_LINE_REPORT),
    ("latest_period", P.latest_period, S.LATEST_PERIOD),
    ("shared_buyer_codes", P.shared_buyer_codes, S.SHARED_BUYER_CODES),
    ("sale_line_quality_report", P.sale_line_quality_report, S.SALE_LINE_QUALITY_REPORT),
    ("unlisted_sale_codes", P.unlisted_sale_codes, S.UNLISTED_SALE_CODES),
    ("duplicate_product_keys", P.duplicate_product_keys, S.DUPLICATE_PRODUCT_KEYS),
    ("window_coverage", P.window_coverage, S.WINDOW_COVERAGE),
    ("window_periods", P.window_periods, S.WINDOW_PERIODS),
    ("period_shift", P.period_shift, S.PERIOD_SHIFT),
    ("previous_period", P.previous_period, S.PREVIOUS_PERIOD),
    ("window_lines", P.window_lines, S.WINDOW_LINES),
    ("window_lines_lenient", P.window_lines_lenient, S.WINDOW_LINES_LENIENT),
    ("filter_period_range", P.filter_period_range, S.FILTER_PERIOD_RANGE),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    source = data_dir(scale)
    actual = job(spark, source).toPandas()
    expected = run_sql(source, sql)
    assert_same_rows(actual, expected)
