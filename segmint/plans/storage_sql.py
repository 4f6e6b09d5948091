"""Reference SQL (DuckDB dialect) for the table-maintenance jobs."""

from segmint.functions.periods import labels_between, window_labels
from segmint.plans.profiling_sql import BUILD_PROFILES, build_profiles_at
from segmint.plans.segmentation_sql import scored_at
from segmint.spec import DEFAULT_PROFILE, KEY_COLUMNS

RERUN_PROFILES_OVERWRITE = BUILD_PROFILES

PROFILES_APPEND_MODE = f"({BUILD_PROFILES}) UNION ALL ({BUILD_PROFILES})"

BACKFILL_PROFILES = "\nUNION ALL\n".join(
    f"({build_profiles_at(as_of)})" for as_of in labels_between("202414", "202506"))

_VALUES = [name for name in DEFAULT_PROFILE.profile_columns() if name not in KEY_COLUMNS]

LATE_LINE_RESTATEMENT = f"""
WITH all_lines AS (SELECT * FROM sale_facts UNION ALL BY NAME SELECT * FROM late_sale_lines),
before AS ({BACKFILL_PROFILES}),
after AS ({BACKFILL_PROFILES.replace("sale_facts", "all_lines")})
SELECT country, as_of_period AS exposure_period, as_of_period, entity_id, {", ".join(f"a.{name}" for name in _VALUES)},
       CASE WHEN b.pup IS NULL THEN 'added' WHEN a.pup IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM before b FULL JOIN after a USING (country, as_of_period, entity_id)
WHERE {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in _VALUES)}
"""


def _label_ok(column: str) -> str:
    return (f"({column} IS NOT NULL AND regexp_full_match({column}, '[0-9]{{6}}') AND "
            f"TRY_CAST(substr({column}, 5, 2) AS INTEGER) BETWEEN 1 AND 18)")


INGEST_SALE_LINES = f"""
SELECT * FROM sale_facts
WHERE entity_id IS NOT NULL AND product_id IS NOT NULL AND units IS NOT NULL
  AND net_amount IS NOT NULL AND fx_rate IS NOT NULL AND fx_rate > 0
  AND {_label_ok("period")} AND {_label_ok("ref_period")}
  AND sale_code IS NOT NULL AND regexp_full_match(sale_code, '[0-9]{{5}}')
  AND offer_type IS NOT NULL AND regexp_full_match(offer_type, '[0-9]{{3}}')
"""

_SCORES = " UNION ALL ".join(
    f"SELECT country, entity_id, as_of_period, CAST(segment AS INTEGER) AS segment FROM ({scored_at(as_of)}) s"
    for as_of in labels_between("202414", "202506"))

CURRENT_SEGMENT_UPSERT = f"""
WITH scores AS ({_SCORES})
SELECT country, entity_id, arg_max(as_of_period, as_of_period) AS as_of_period,
       arg_max(segment, as_of_period) AS segment
FROM scores GROUP BY country, entity_id
"""

SEGMENT_HISTORY = f"""
WITH scores AS ({_SCORES}),
numbered AS (
  SELECT *, CAST(substr(as_of_period, 1, 4) AS INTEGER) * 18 + CAST(substr(as_of_period, 5, 2) AS INTEGER) AS nr
  FROM scores),
marked AS (
  SELECT *, lag(nr) OVER buyer IS DISTINCT FROM nr - 1 OR lag(segment) OVER buyer <> segment AS begins
  FROM numbered WINDOW buyer AS (PARTITION BY country, entity_id ORDER BY nr)),
spells AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY country, entity_id ORDER BY nr) AS spell FROM marked)
SELECT country, entity_id, min(as_of_period) AS from_period, max(as_of_period) AS to_period,
       any_value(segment) AS segment, CAST(count(*) AS INTEGER) AS campaigns
FROM spells GROUP BY country, entity_id, spell
"""

_WINDOWS = ", ".join(f"('{as_of}', '{period}')" for as_of in labels_between("202409", "202506")
                     for period in window_labels(as_of))

PROFILE_MARKETS_RUN = f"""
WITH w(as_of_period, period) AS (VALUES {_WINDOWS}),
tries AS (
  SELECT m.country, as_of_period,
         CAST(count(*) FILTER ((m.country, period) NOT IN (SELECT (country, period) FROM sale_facts)) AS INTEGER) AS missing_sales,
         CAST(count(*) FILTER ((m.country, period) NOT IN (SELECT (country, period) FROM sale_codes)) AS INTEGER) AS missing_catalog
  FROM markets m, w WHERE m.active GROUP BY m.country, as_of_period),
p AS (SELECT country, as_of_period, count(*) AS profiles FROM ({BACKFILL_PROFILES}) b GROUP BY country, as_of_period)
SELECT country, as_of_period, missing_sales, missing_catalog, missing_sales + missing_catalog > 0 AS refused,
       CASE WHEN missing_sales + missing_catalog = 0 THEN coalesce(profiles, 0) END AS profiles
FROM tries LEFT JOIN p USING (country, as_of_period)
"""
