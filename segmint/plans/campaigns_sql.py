"""Reference SQL (DuckDB dialect) for the jobs that look beyond one campaign."""

from segmint.functions.periods import labels_between, shift_label
from segmint.plans.profiling_sql import (
    ELIGIBLE_LINES,
    PRODUCTS_IN_SCOPE,
    VALID_OFFER_TYPES,
    VALID_SALE_CODES,
    build_profiles_any_period_at,
    build_profiles_at,
)
from segmint.plans.segmentation_sql import scored_at, scored_profiles
from segmint.spec import DEFAULT_PROFILE

_UNITS = ", ".join(name for name in DEFAULT_PROFILE.measure_columns() if name.startswith("pup_"))


def _with_segments(profiles_at) -> str:
    return " UNION ALL ".join(
        f"SELECT country, as_of_period, entity_id, segment, ({_UNITS}) AS units FROM ({scored_profiles(profiles_at(as_of))}) s "
        f"JOIN ({profiles_at(as_of)}) p USING (country, as_of_period, entity_id)" for as_of in labels_between("202414", "202506"))


CATALOG_RULE_COMPARISON = f"""
WITH e AS ({_with_segments(build_profiles_at)}),
a AS ({_with_segments(build_profiles_any_period_at)})
SELECT country, as_of_period, count(e.segment) AS exact_profiles, count(a.segment) AS any_profiles,
       count(*) FILTER (e.segment IS NOT NULL AND a.segment IS NOT NULL) AS both_profiles,
       count(*) FILTER (e.segment IS NOT NULL AND a.segment IS NOT NULL AND e.units <> a.units) AS changed_profiles,
       count(*) FILTER (e.segment <> a.segment) AS moved_buyers
FROM e FULL JOIN a USING (country, as_of_period, entity_id) GROUP BY country, as_of_period
"""

_NEXT = " UNION ALL ".join(
    f"SELECT country, as_of_period, '{shift_label(as_of, 1)}' AS next_period, entity_id, CAST(segment AS INTEGER) AS segment "
    f"FROM ({scored_at(as_of)}) s" for as_of in labels_between("202414", "202505"))

SEGMENT_NEXT_CAMPAIGN_SALES = f"""
WITH s AS ({_NEXT}),
b AS (
  SELECT w.country, w.period AS next_period, w.entity_id, sum(w.units) AS units,
         sum(CASE WHEN fx_rate <> 0 THEN CAST(net_amount AS DOUBLE) / CAST(fx_rate AS DOUBLE) END) AS revenue
  FROM sale_facts w JOIN ({PRODUCTS_IN_SCOPE}) p USING (product_id)
  WHERE w.ref_period = w.period AND (w.country, w.period, w.sale_code) IN (SELECT (country, period, sale_code) FROM ({VALID_SALE_CODES}))
    AND (w.country, w.offer_type) IN (SELECT (country, offer_type) FROM ({VALID_OFFER_TYPES}))
  GROUP BY ALL)
SELECT country, as_of_period, next_period, segment, count(*) AS buyers, count(*) FILTER (units > 0) AS active_buyers,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units, coalesce(sum(revenue), 0.0) AS revenue
FROM s LEFT JOIN b USING (country, next_period, entity_id) GROUP BY ALL
"""

NEXT_CAMPAIGN_OFFERS = f"""
WITH s AS (SELECT country, entity_id, CAST(segment AS INTEGER) AS segment FROM ({scored_at("202503")}) x),
b AS (SELECT country, entity_id, product_id FROM ({ELIGIBLE_LINES}) l GROUP BY ALL HAVING sum(units) > 0),
o AS (SELECT DISTINCT country, product_id FROM sale_codes WHERE period = '202504' AND sale_code <> '00000'),
c AS (SELECT country, segment, product_id, count(*) AS segment_buyers
      FROM s JOIN b USING (country, entity_id) JOIN o USING (country, product_id) GROUP BY ALL)
SELECT country, entity_id, segment,
       CAST(row_number() OVER (PARTITION BY country, entity_id ORDER BY segment_buyers DESC, product_id) AS INTEGER) AS position,
       product_id, segment_buyers
FROM s JOIN c USING (country, segment) ANTI JOIN b USING (country, entity_id, product_id)
QUALIFY position <= 5
"""
