"""Reference SQL (DuckDB dialect) for the profile queries.

Each constant states, over views named after the source tables, what the
job of the same name in :mod:`segmint.plans.profiling` returns for the
default campaign; the tests run both and compare.  Decimal rounding goes
through text so that DuckDB rounds a double's shortest decimal form half-up,
as Spark's cast does.
"""

from segmint.functions.periods import window_labels
from segmint.spec import BLOCKED_OFFER_TYPES, CATEGORY_CODES, PROFILED_BRANDS

_AS_OF = "202503"


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


_BRANDS = _quoted(PROFILED_BRANDS)
_NAMES = _quoted(name for name, _ in CATEGORY_CODES)
_CODE_CASE = "CASE category " + " ".join(
    f"WHEN '{name}' THEN '{code}'" for name, code in CATEGORY_CODES) + " END"

VALID_SALE_CODES = """
SELECT DISTINCT country, period, sale_code
FROM sale_codes
WHERE sale_code IS NOT NULL AND sale_code <> '00000'
"""

VALID_OFFER_TYPES = f"""
SELECT DISTINCT country, offer_type
FROM offer_kinds
WHERE profit_type = '01' AND offer_type IS NOT NULL
  AND offer_type NOT IN ({_quoted(BLOCKED_OFFER_TYPES)})
"""

PRODUCTS_IN_SCOPE = f"""
SELECT product_id, brand, {_CODE_CASE} AS category_code,
       coalesce(brand IN ({_BRANDS}), false) AS brand_scope
FROM product_master
WHERE category IN ({_NAMES})
"""

PRODUCT_GRAIN_KEYS = f"""
SELECT product_id, brand, category, {_CODE_CASE} AS category_code,
       trim(brand) || {_CODE_CASE} AS brand_category
FROM product_master
"""

KNOWN_MARKET_CODES = f"""
SELECT * FROM ({VALID_SALE_CODES}) c
WHERE country IN (SELECT country FROM markets WHERE active)
"""


def _dimensions(as_of: str = _AS_OF) -> str:
    return f"""
codes AS ({VALID_SALE_CODES}),
offers AS ({VALID_OFFER_TYPES}),
prods AS ({PRODUCTS_IN_SCOPE}),
win AS (SELECT * FROM sale_facts WHERE period IN ({_quoted(window_labels(as_of))}))
"""


_DIMENSIONS = _dimensions()

_LINE_COLUMNS = """w.country, w.period, w.ref_period, w.entity_id, w.product_id, w.sale_code,
       w.offer_type, w.units, w.net_amount, w.fx_rate, p.brand, p.category_code"""


def eligible_lines_at(as_of: str) -> str:
    """Eligible lines of the window ending at ``as_of``."""
    return f"""
WITH {_dimensions(as_of)}
SELECT {_LINE_COLUMNS}
FROM win w JOIN prods p ON p.product_id = w.product_id
WHERE w.ref_period = w.period
  AND EXISTS (SELECT 1 FROM codes c WHERE c.country = w.country AND c.period = w.period
              AND c.sale_code = w.sale_code)
  AND EXISTS (SELECT 1 FROM offers o WHERE o.country = w.country AND o.offer_type = w.offer_type)
"""


ELIGIBLE_LINES = eligible_lines_at(_AS_OF)


def eligible_lines_any_period_at(as_of: str) -> str:
    """Lines of the window ending at ``as_of``, matched to the catalog on code alone."""
    return f"""
WITH {_dimensions(as_of)},
copies AS (
  SELECT country, sale_code, CAST(count(DISTINCT period) AS INTEGER) AS copies
  FROM codes WHERE period IN ({_quoted(window_labels(as_of))}) GROUP BY country, sale_code)
SELECT {_LINE_COLUMNS}, k.copies
FROM win w
JOIN prods p ON p.product_id = w.product_id
JOIN copies k ON k.country = w.country AND k.sale_code = w.sale_code
WHERE w.ref_period = w.period
  AND EXISTS (SELECT 1 FROM offers o WHERE o.country = w.country AND o.offer_type = w.offer_type)
"""


ELIGIBLE_LINES_ANY_PERIOD = eligible_lines_any_period_at(_AS_OF)


def _cells(lines_sql: str, key_expr: str, key: str, brand_filter: bool, weight: str) -> str:
    where = f"WHERE brand IN ({_BRANDS})" if brand_filter else ""
    return f"""
WITH lines AS ({lines_sql}),
cells AS (
  SELECT country, entity_id, {key_expr} AS {key},
         count(DISTINCT period) AS n_periods,
         CAST(sum(units * {weight}) AS BIGINT) AS units,
         sum(CASE WHEN fx_rate <> 0
                  THEN CAST(net_amount AS DOUBLE) / CAST(fx_rate AS DOUBLE) END * {weight})
             AS revenue
  FROM lines {where}
  GROUP BY 1, 2, 3)
SELECT country, entity_id, {key}, n_periods, units, revenue,
       units / n_periods AS pup, revenue / n_periods AS psp, revenue / units AS ppu
FROM cells WHERE units > 0
"""


BRAND_METRICS = _cells(ELIGIBLE_LINES, "brand", "brand", True, "1")
CATEGORY_METRICS = _cells(ELIGIBLE_LINES, "category_code", "category_code", False, "1")
BRAND_CATEGORY_METRICS = _cells(ELIGIBLE_LINES, "brand || category_code", "brand_category",
                                True, "1")
CATEGORY_METRICS_ANY_PERIOD = _cells(ELIGIBLE_LINES_ANY_PERIOD, "category_code",
                                     "category_code", False, "copies")
BRAND_CATEGORY_METRICS_ANY_PERIOD = _cells(ELIGIBLE_LINES_ANY_PERIOD, "brand || category_code",
                                           "brand_category", True, "copies")


def _rounded(expr: str) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(12,4))"


def _pivot(cells_sql: str, key: str, values: list[tuple[str, str]]) -> str:
    zero = "CAST(0 AS DECIMAL(12,4))"
    cols = []
    for measure in ("pup", "ppu"):
        for value, suffix in values:
            cols.append(
                f"coalesce(max(CASE WHEN {key} = '{value}' THEN {_rounded(measure)} END), {zero})"
                f" AS {measure}_{suffix}")
    return f"""
SELECT country, entity_id, {", ".join(cols)}
FROM ({cells_sql}) c GROUP BY country, entity_id
"""


_BRAND_VALUES = [(b, b.lower()) for b in PROFILED_BRANDS]
_CATEGORY_VALUES = [(c, c.lower()) for _, c in CATEGORY_CODES]
_CROSS_VALUES = [(b + c, f"{b.lower()}_{c.lower()}") for b in PROFILED_BRANDS
                 for _, c in CATEGORY_CODES]

BRAND_PIVOT = _pivot(BRAND_METRICS, "brand", _BRAND_VALUES)
CATEGORY_PIVOT = _pivot(CATEGORY_METRICS, "category_code", _CATEGORY_VALUES)
BRAND_CATEGORY_PIVOT = _pivot(BRAND_CATEGORY_METRICS, "brand_category", _CROSS_VALUES)


def _profiles(brand_cells: str, category_cells: str, cross_cells: str,
              as_of: str = _AS_OF) -> str:
    measures = []
    for measure in ("pup", "ppu"):
        for values in (_BRAND_VALUES, _CATEGORY_VALUES, _CROSS_VALUES):
            measures += [f"{measure}_{s}" for _, s in values]
    return f"""
SELECT b.country, '{as_of}' AS exposure_period, '{as_of}' AS as_of_period, b.entity_id,
       {", ".join(measures)},
       CAST(0 AS DECIMAL(12,4)) AS pup, CAST(0 AS DECIMAL(12,4)) AS ppu,
       3 AS pup_tercile, 3 AS ppu_tercile
FROM ({_pivot(brand_cells, "brand", _BRAND_VALUES)}) b
JOIN ({_pivot(category_cells, "category_code", _CATEGORY_VALUES)}) c USING (country, entity_id)
JOIN ({_pivot(cross_cells, "brand_category", _CROSS_VALUES)}) x USING (country, entity_id)
"""


BUILD_PROFILES = _profiles(BRAND_METRICS, CATEGORY_METRICS, BRAND_CATEGORY_METRICS)


def build_profiles_at(as_of: str) -> str:
    """Profiles of any as-of campaign (same-campaign catalog rule)."""
    lines = eligible_lines_at(as_of)
    return _profiles(_cells(lines, "brand", "brand", True, "1"),
                     _cells(lines, "category_code", "category_code", False, "1"),
                     _cells(lines, "brand || category_code", "brand_category", True, "1"),
                     as_of)


def build_profiles_any_period_at(as_of: str) -> str:
    """Profiles of any as-of campaign under the any-period catalog rule."""
    lines = eligible_lines_any_period_at(as_of)
    return _profiles(_cells(eligible_lines_at(as_of), "brand", "brand", True, "1"),
                     _cells(lines, "category_code", "category_code", False, "copies"),
                     _cells(lines, "brand || category_code", "brand_category", True, "copies"), as_of)


BUILD_PROFILES_ANY_PERIOD = _profiles(BRAND_METRICS, CATEGORY_METRICS_ANY_PERIOD,
                                      BRAND_CATEGORY_METRICS_ANY_PERIOD)

PROFILE_COUNTRY_RUN = f"SELECT * FROM ({BUILD_PROFILES}) p WHERE country = 'CL'"

PROFILE_COLUMN_BLOCK = f"""
SELECT country, as_of_period, entity_id,
       {", ".join(f"CAST(ppu_{s} AS DOUBLE) AS ppu_{s}" for _, s in _CROSS_VALUES)}
FROM ({BUILD_PROFILES}) p
"""

PROFILE_DROPOUTS = f"""
WITH b AS (SELECT DISTINCT country, entity_id FROM ({BRAND_METRICS}) t),
     c AS (SELECT DISTINCT country, entity_id FROM ({CATEGORY_METRICS}) t),
     x AS (SELECT DISTINCT country, entity_id FROM ({BRAND_CATEGORY_METRICS}) t),
     allk AS (SELECT * FROM b UNION SELECT * FROM c UNION SELECT * FROM x)
SELECT k.country, k.entity_id,
       EXISTS (SELECT 1 FROM b WHERE b.country = k.country AND b.entity_id = k.entity_id)
           AS has_brand,
       EXISTS (SELECT 1 FROM c WHERE c.country = k.country AND c.entity_id = k.entity_id)
           AS has_category,
       EXISTS (SELECT 1 FROM x WHERE x.country = k.country AND x.entity_id = k.entity_id)
           AS has_cross
FROM allk k
WHERE NOT (has_brand AND has_category AND has_cross)
"""

ELIGIBILITY_FUNNEL = f"""
WITH {_DIMENSIONS},
per_line AS (
  SELECT w.country,
         CASE WHEN w.ref_period = w.period THEN 1 ELSE 0 END AS same,
         (SELECT count(*) FROM prods p WHERE p.product_id = w.product_id) AS nprod,
         CASE WHEN EXISTS (SELECT 1 FROM codes c WHERE c.country = w.country
                           AND c.period = w.period AND c.sale_code = w.sale_code)
              THEN 1 ELSE 0 END AS code_ok,
         CASE WHEN EXISTS (SELECT 1 FROM offers o WHERE o.country = w.country
                           AND o.offer_type = w.offer_type) THEN 1 ELSE 0 END AS offer_ok
  FROM win w)
SELECT country, count(*) AS window_lines,
       CAST(sum(same) AS BIGINT) AS same_period_lines,
       CAST(sum(same * nprod) AS BIGINT) AS product_lines,
       CAST(sum(same * nprod * code_ok) AS BIGINT) AS code_lines,
       CAST(sum(same * nprod * code_ok * offer_ok) AS BIGINT) AS eligible_lines
FROM per_line GROUP BY country
"""

CATEGORY_UNITS_BY_COUNTRY = f"""
SELECT country, category_code, count(*) AS buyers, CAST(sum(units) AS BIGINT) AS units,
       sum(revenue) AS revenue
FROM ({CATEGORY_METRICS}) c GROUP BY country, category_code
"""

PROFILE_COVERAGE = f"""
WITH b AS (SELECT DISTINCT country, entity_id FROM ({BRAND_METRICS}) t),
     c AS (SELECT DISTINCT country, entity_id FROM ({CATEGORY_METRICS}) t),
     x AS (SELECT DISTINCT country, entity_id FROM ({BRAND_CATEGORY_METRICS}) t),
     allk AS (SELECT * FROM b UNION SELECT * FROM c UNION SELECT * FROM x),
     full_ AS (SELECT * FROM b INTERSECT SELECT * FROM c INTERSECT SELECT * FROM x),
     k AS (SELECT country, count(*) AS buyers_with_cells FROM allk GROUP BY country),
     p AS (SELECT country, count(*) AS profiled FROM full_ GROUP BY country)
SELECT k.country, k.buyers_with_cells, coalesce(p.profiled, 0) AS profiled,
       k.buyers_with_cells - coalesce(p.profiled, 0) AS dropped,
       coalesce(p.profiled, 0) / k.buyers_with_cells AS profiled_share
FROM k LEFT JOIN p USING (country)
"""

PROFILE_TOTALS_AND_TERCILES = f"""
WITH t AS (
  SELECT country, entity_id, count(DISTINCT period) AS n, sum(units) AS u,
         sum(CASE WHEN fx_rate <> 0 THEN CAST(net_amount AS DOUBLE) / CAST(fx_rate AS DOUBLE) END) AS r
  FROM ({ELIGIBLE_LINES}) l GROUP BY country, entity_id),
v AS (
  SELECT country, p.as_of_period, entity_id,
         {_rounded("CASE WHEN u > 0 THEN CAST(u AS DOUBLE) / n END")} AS pup,
         {_rounded("CASE WHEN u > 0 THEN r / u END")} AS ppu
  FROM ({BUILD_PROFILES}) p JOIN t USING (country, entity_id))
SELECT *, {", ".join(
    f"CASE WHEN {m} IS NOT NULL THEN CAST(1 + 3 * (rank() OVER (PARTITION BY country ORDER BY {m} NULLS LAST) - 1)"
    f" // count({m}) OVER (PARTITION BY country) AS INTEGER) END AS {m}_tercile" for m in ("pup", "ppu"))}
FROM v
"""
