"""Reference SQL (DuckDB dialect) for the sales-line reports and calendar tables.

Campaign labels are computed from the zero-based ordinal
``year * 18 + campaign - 1``.
"""

_ORD = "(CAST(substr({p}, 1, 4) AS INTEGER) * 18 + CAST(substr({p}, 5, 2) AS INTEGER) - 1)"


def _label(ordinal: str) -> str:
    return (f"(lpad(CAST(CAST(floor(({ordinal}) / 18) AS INTEGER) AS VARCHAR), 4, '0') || "
            f"lpad(CAST((({ordinal}) % 18 + 18) % 18 + 1 AS VARCHAR), 2, '0'))")


REVENUE_BY_COUNTRY_PERIOD = """
SELECT country, period, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
       sum(net_amount) AS revenue_local,
       sum(CASE WHEN fx_rate <> 0 THEN CAST(net_amount AS DOUBLE) / CAST(fx_rate AS DOUBLE) END)
           AS revenue_ref,
       count(*) FILTER (WHERE fx_rate IS NULL OR fx_rate = 0) AS unusable_rate_lines
FROM sale_facts GROUP BY country, period
"""

LATE_LINE_REPORT = """
SELECT country, period, ref_period, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
       max(loaded_at) AS max_loaded_at
FROM sale_facts WHERE ref_period IS NULL OR ref_period <> period
GROUP BY country, period, ref_period
"""

LATEST_PERIOD = """
WITH latest AS (SELECT country, max(period) AS latest_period FROM sale_facts GROUP BY country)
SELECT l.country, l.latest_period,
       (SELECT count(*) FROM sale_facts s WHERE s.country = l.country
        AND s.period = l.latest_period) AS lines_in_latest
FROM latest l
"""

SHARED_BUYER_CODES = """
WITH m AS (SELECT entity_id, count(DISTINCT country) AS markets FROM sale_facts
           GROUP BY entity_id HAVING count(DISTINCT country) > 1)
SELECT s.entity_id, s.country, count(*) AS lines, m.markets
FROM sale_facts s JOIN m USING (entity_id) GROUP BY s.entity_id, s.country, m.markets
"""

SALE_LINE_QUALITY_REPORT = """
WITH d AS (SELECT country, period, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM sale_facts) t GROUP BY country, period)
SELECT s.country, s.period, count(*) AS lines,
       count(*) - any_value(d.distinct_rows) AS repeated_lines,
       count(*) FILTER (WHERE ref_period IS NULL OR ref_period <> s.period) AS late_lines,
       count(*) FILTER (WHERE sale_code = '00000') AS sentinel_lines,
       count(*) FILTER (WHERE sale_code IS NULL) AS null_code_lines,
       count(*) FILTER (WHERE fx_rate IS NULL OR fx_rate = 0) AS bad_rate_lines,
       count(*) FILTER (WHERE units < 0) AS return_lines
FROM sale_facts s JOIN d ON d.country = s.country AND d.period = s.period
GROUP BY s.country, s.period
"""

UNLISTED_SALE_CODES = """
WITH codes AS (SELECT DISTINCT country, period, sale_code FROM sale_codes
               WHERE sale_code IS NOT NULL AND sale_code <> '00000'),
unlisted AS (
  SELECT s.country, s.period, s.sale_code FROM sale_facts s
  WHERE s.sale_code IS NOT NULL AND s.sale_code <> '00000'
    AND NOT EXISTS (SELECT 1 FROM codes c WHERE c.country = s.country
                    AND c.period = s.period AND c.sale_code = s.sale_code))
SELECT u.country, u.period, count(*) AS unlisted_lines,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM codes c WHERE c.country = u.country
                        AND c.sale_code = u.sale_code AND c.period <> u.period))
           AS listed_elsewhere_lines
FROM unlisted u GROUP BY u.country, u.period
"""

DUPLICATE_PRODUCT_KEYS = """
SELECT product_id, count(*) AS listings,
       count(DISTINCT (coalesce(brand, '<null>') || '|' || CASE WHEN brand IS NULL THEN 'n'
             ELSE 'v' END || '|' || coalesce(category, '<null>') || '|' ||
             CASE WHEN category IS NULL THEN 'n' ELSE 'v' END)) > 1 AS conflicting
FROM product_master GROUP BY product_id HAVING count(*) > 1
"""

WINDOW_PERIODS = f"""
WITH p AS (SELECT DISTINCT period AS as_of_period FROM sale_facts),
pos AS (SELECT CAST(range AS INTEGER) AS position FROM range(1, 7))
SELECT as_of_period, position, {_label(_ORD.format(p="as_of_period") + " - (6 - position)")}
    AS period
FROM p, pos
"""

PERIOD_SHIFT = f"""
WITH p AS (SELECT DISTINCT period FROM sale_facts),
d AS (SELECT CAST(range AS INTEGER) AS delta FROM range(-40, 41))
SELECT period, delta, {_label(_ORD.format(p="period") + " + delta")} AS shifted
FROM p, d
"""

PREVIOUS_PERIOD = f"""
SELECT DISTINCT ref_period, {_label(_ORD.format(p="ref_period") + " - 1")} AS previous
FROM sale_facts WHERE ref_period IS NOT NULL
"""

WINDOW_LINES = """
SELECT * FROM sale_facts WHERE country = 'MX'
  AND period IN ('202416', '202417', '202418', '202501', '202502', '202503')
"""

WINDOW_LINES_LENIENT = """
SELECT * FROM sale_facts WHERE country = 'UY'
  AND period IN ('202501', '202502', '202503', '202504', '202505', '202506')
"""

FILTER_PERIOD_RANGE = """
SELECT * FROM sale_facts WHERE country = 'CL' AND period BETWEEN '202415' AND '202502'
ORDER BY period
"""

WINDOW_COVERAGE = f"""
WITH present AS (SELECT DISTINCT country, period FROM sale_facts),
pos AS (SELECT CAST(range AS INTEGER) AS position FROM range(1, 7)),
w AS (SELECT p.country, p.period AS as_of_period,
             {_label(_ORD.format(p="p.period") + " - (6 - position)")} AS period
      FROM present p, pos)
SELECT w.country, w.as_of_period,
       CAST(count(x.period) AS INTEGER) AS periods_with_lines,
       coalesce(list_sort(list(w.period) FILTER (WHERE x.period IS NULL)), []) AS missing_periods
FROM w LEFT JOIN present x ON x.country = w.country AND x.period = w.period
GROUP BY w.country, w.as_of_period
"""
