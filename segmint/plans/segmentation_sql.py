"""Reference SQL (DuckDB dialect) for feature, outlier and scoring queries.

Profiles come from :data:`segmint.plans.profiling_sql.BUILD_PROFILES`;
stored centres from the ``segment_centres`` view.  Quartiles use
``quantile_cont``, which interpolates at rank ``p * (n - 1)``.
"""

from segmint.functions.periods import labels_between
from segmint.plans.profiling_sql import BUILD_PROFILES, ELIGIBLE_LINES, build_profiles_at
from segmint.spec import CATEGORY_CODES, MODEL_FEATURES, PROFILED_BRANDS

_B = [b.lower() for b in PROFILED_BRANDS]
_C = [c.lower() for _, c in CATEGORY_CODES]
_ALL = _B + _C
FEATURES = [f"share_{s}" for s in _ALL] + [f"price_{s}" for s in _ALL]


def _features(profiles_sql: str, extents_sql: str | None = None) -> str:
    doubles = ", ".join(f"CAST(pup_{s} AS DOUBLE) AS pup_{s}, CAST(ppu_{s} AS DOUBLE) AS ppu_{s}"
                        for s in _ALL)
    tb = " + ".join(f"pup_{s}" for s in _B)
    tc = " + ".join(f"pup_{s}" for s in _C)
    shares = [f"CASE WHEN tb <> 0 THEN pup_{s} / tb END AS share_{s}" for s in _B]
    shares += [f"CASE WHEN tc <> 0 THEN pup_{s} / tc END AS share_{s}" for s in _C]
    prices = [f"CASE WHEN max_{s} <> min_{s} THEN (ppu_{s} - min_{s}) / (max_{s} - min_{s}) END"
              f" AS price_{s}" for s in _ALL]
    if extents_sql is None:
        extents_sql = ("SELECT country, " + ", ".join(
            f"min(ppu_{s}) AS min_{s}, max(ppu_{s}) AS max_{s}" for s in _ALL)
            + " FROM d GROUP BY country")
    return f"""
WITH d AS (SELECT country, exposure_period, as_of_period, entity_id, {doubles}
           FROM ({profiles_sql}) p),
s AS (SELECT *, {tb} AS tb, {tc} AS tc FROM d),
e AS ({extents_sql})
SELECT country, exposure_period, as_of_period, entity_id, {", ".join(shares + prices)}
FROM s JOIN e USING (country)
"""


def _extents(profiles_sql: str) -> str:
    return ("SELECT country, " + ", ".join(
        f"min(CAST(ppu_{s} AS DOUBLE)) AS min_{s}, max(CAST(ppu_{s} AS DOUBLE)) AS max_{s}"
        for s in _ALL) + f" FROM ({profiles_sql}) p GROUP BY country")


FEATURES_ALL = _features(BUILD_PROFILES)

SEGMENT_FEATURES = f"""
SELECT country, as_of_period, entity_id, {", ".join(FEATURES)} FROM ({FEATURES_ALL}) f
"""

PRICE_EXTENTS = _extents(BUILD_PROFILES)

FILLED_FEATURES = f"""
SELECT country, as_of_period, entity_id,
       {", ".join(f"coalesce({f}, 0.0) AS {f}" for f in FEATURES)}
FROM ({FEATURES_ALL}) f
"""

_LONG = f"""
SELECT country, as_of_period, entity_id, feature, value
FROM (UNPIVOT ({FILLED_FEATURES}) ON {", ".join(FEATURES)} INTO NAME feature VALUE value) u
"""

EXACT_QUARTILES = f"""
SELECT country, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM ({_LONG}) l GROUP BY country, feature
"""

IQR_FENCES = f"""
SELECT country, feature, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM ({EXACT_QUARTILES}) q
"""

_WIDE_FENCES = "SELECT country, " + ", ".join(
    f"max(CASE WHEN feature = '{f}' THEN lower END) AS lower_{f}, "
    f"max(CASE WHEN feature = '{f}' THEN upper END) AS upper_{f}" for f in FEATURES
) + f" FROM ({IQR_FENCES}) q GROUP BY country"

MASKED_FEATURES = f"""
SELECT f.country, f.as_of_period, f.entity_id,
       {", ".join(f"CASE WHEN {f} BETWEEN lower_{f} AND upper_{f} THEN {f} END AS {f}"
                  for f in FEATURES)}
FROM ({FILLED_FEATURES}) f JOIN ({_WIDE_FENCES}) w USING (country)
"""

FLAG_OUTLIERS = f"""
SELECT f.country, f.as_of_period, f.entity_id,
       CAST({" OR ".join(f"NOT ({f} BETWEEN lower_{f} AND upper_{f})" for f in FEATURES)}
            AS INTEGER) AS outlier
FROM ({FILLED_FEATURES}) f JOIN ({_WIDE_FENCES}) w USING (country)
"""

OUTLIER_SUMMARY = f"""
WITH o AS (SELECT country, CAST(sum(outlier) AS BIGINT) AS outlier_profiles
           FROM ({FLAG_OUTLIERS}) x GROUP BY country)
SELECT l.country, l.feature, count(*) AS profiles,
       CAST(sum(CASE WHEN value BETWEEN lower AND upper THEN 0 ELSE 1 END) AS BIGINT) AS outside,
       any_value(o.outlier_profiles) AS outlier_profiles
FROM ({_LONG}) l JOIN ({IQR_FENCES}) q USING (country, feature) JOIN o USING (country)
GROUP BY l.country, l.feature
"""

TRAINING_INLIERS = f"""
SELECT f.country, f.as_of_period, f.entity_id, {", ".join(f"f.{c}" for c in MODEL_FEATURES)}
FROM ({FILLED_FEATURES}) f JOIN ({FLAG_OUTLIERS}) o USING (country, as_of_period, entity_id)
WHERE o.outlier = 0
"""

TRAINING_READINESS = f"""
WITH c AS (SELECT country, count(*) AS profiles, CAST(sum(1 - outlier) AS BIGINT) AS inliers
           FROM ({FLAG_OUTLIERS}) o GROUP BY country),
d AS (SELECT country, count(*) AS distinct_points FROM
        (SELECT DISTINCT country, {", ".join(MODEL_FEATURES)} FROM ({TRAINING_INLIERS}) t) x
      GROUP BY country)
SELECT c.country, c.profiles, c.inliers, coalesce(d.distinct_points, 0) AS distinct_points,
       coalesce(d.distinct_points, 0) >= 6 AS ready
FROM c LEFT JOIN d USING (country)
"""

_SQDIST = " + ".join(f"(coalesce(f.{c}, 0.0) - z.{c}) * (coalesce(f.{c}, 0.0) - z.{c})"
                     for c in MODEL_FEATURES)


def _scored(features_sql: str) -> str:
    return f"""
SELECT * FROM (
  SELECT f.*, z.segment, sqrt({_SQDIST}) AS distance,
         row_number() OVER (PARTITION BY f.country, f.entity_id
                            ORDER BY {_SQDIST}, z.segment) AS rn
  FROM ({features_sql}) f JOIN segment_centres z USING (country)) t
WHERE rn = 1
"""


_SCORED = _scored(FEATURES_ALL)
_SEGMENT_COLUMNS = ("country, exposure_period, as_of_period, entity_id, "
                    + ", ".join(FEATURES) + ", CAST(segment AS INTEGER) AS segment")

SCORE_SEGMENTS = f"SELECT {_SEGMENT_COLUMNS} FROM ({_SCORED}) s"

NEAREST_CENTRE_DISTANCE = f"""
SELECT country, as_of_period, entity_id, CAST(segment AS INTEGER) AS segment, distance
FROM ({_SCORED}) s
"""

SEGMENT_SIZES = f"""
WITH s AS ({_SCORED}),
t AS (SELECT country, count(*) AS scored FROM s GROUP BY country),
b AS (SELECT country, segment, count(*) AS buyers FROM s GROUP BY country, segment)
SELECT z.country, CAST(z.segment AS INTEGER) AS segment, coalesce(b.buyers, 0) AS buyers,
       CAST(coalesce(b.buyers, 0) AS DOUBLE) / t.scored AS share
FROM (SELECT DISTINCT country, segment FROM segment_centres) z
LEFT JOIN b USING (country, segment) LEFT JOIN t USING (country)
"""

SEGMENT_FEATURE_MEANS = f"""
SELECT country, CAST(segment AS INTEGER) AS segment, count(*) AS buyers,
       {", ".join(f"avg({f}) AS mean_{f}" for f in FEATURES)}
FROM ({_SCORED}) s GROUP BY country, segment
"""

STORED_MODEL_COST = f"""
WITH i AS ({TRAINING_INLIERS}),
d AS (SELECT i.country, i.entity_id,
             min({_SQDIST.replace("f.", "i.")}) AS d2
      FROM i JOIN segment_centres z USING (country) GROUP BY i.country, i.entity_id)
SELECT country, count(*) AS inliers, sum(d2) AS cost FROM d GROUP BY country
"""

BRAND_PENETRATION = "\nUNION ALL\n".join(
    f"SELECT country, '{b}' AS brand, CAST(sum(CASE WHEN pup_{b.lower()} > 0 THEN 1 ELSE 0 END)"
    f" AS BIGINT) AS buyers, avg(CASE WHEN pup_{b.lower()} > 0 THEN 1.0 ELSE 0.0 END) AS share"
    f" FROM ({BUILD_PROFILES}) p GROUP BY country"
    for b in PROFILED_BRANDS)


SCORE_WITH_TRAINING_EXTENTS = f"""
SELECT {_SEGMENT_COLUMNS}
FROM ({_scored(_features(BUILD_PROFILES, _extents(build_profiles_at("202418"))))}) s
"""

SEGMENT_MIGRATION = f"""
WITH a AS ({_scored(_features(build_profiles_at("202502")))}),
b AS ({_SCORED})
SELECT a.country, CAST(a.segment AS INTEGER) AS from_segment,
       CAST(b.segment AS INTEGER) AS to_segment, count(*) AS buyers
FROM a JOIN b ON a.country = b.country AND a.entity_id = b.entity_id
GROUP BY 1, 2, 3
"""


def scored_profiles(profiles_sql: str) -> str:
    """Profiles with the segment of their nearest stored centre."""
    return _scored(_features(profiles_sql))


def scored_at(as_of: str) -> str:
    """Scored profiles of any as-of campaign, with the stored centres."""
    return _scored(_features(build_profiles_at(as_of)))


SEGMENT_TOP_PRODUCTS = f"""
WITH s AS (SELECT country, entity_id, CAST(segment AS INTEGER) AS segment FROM ({_SCORED}) x),
b AS (SELECT country, entity_id, product_id FROM ({ELIGIBLE_LINES}) l
      GROUP BY country, entity_id, product_id HAVING sum(units) > 0),
c AS (SELECT country, segment, product_id, count(*) AS buyers
      FROM s JOIN b USING (country, entity_id) GROUP BY country, segment, product_id),
z AS (SELECT country, segment, count(*) AS size FROM s GROUP BY country, segment)
SELECT country, segment,
       CAST(row_number() OVER (PARTITION BY country, segment ORDER BY buyers DESC, product_id) AS INTEGER) AS position,
       product_id, buyers, CAST(buyers AS DOUBLE) / size AS share
FROM c JOIN z USING (country, segment)
QUALIFY position <= 10
"""


def _distances(extents_sql: str | None, name: str) -> str:
    """The largest gap between the running shares of a campaign and of 202418, per feature."""
    filled = ", ".join(f"coalesce(round({f}, 9), 0.0) AS {f}" for f in FEATURES)
    features = " UNION ALL ".join(f"SELECT country, as_of_period, {filled} FROM ({_features(build_profiles_at(as_of), extents_sql)}) f"
                                  for as_of in labels_between("202414", "202506"))
    return f"""
WITH v AS (SELECT * FROM (UNPIVOT ({features}) ON {", ".join(FEATURES)} INTO NAME feature VALUE value)),
n AS (SELECT country, as_of_period, feature, count(*) AS profiles FROM v GROUP BY ALL),
steps AS (
  SELECT country, as_of_period, feature, value, 1 / profiles AS step FROM v JOIN n USING (country, as_of_period, feature)
  UNION ALL
  SELECT n.country, n.as_of_period, n.feature, value, -1 / t.profiles
  FROM n JOIN n t ON t.country = n.country AND t.feature = n.feature AND t.as_of_period = '202418'
  JOIN v ON v.country = n.country AND v.feature = n.feature AND v.as_of_period = '202418'),
sums AS (SELECT country, as_of_period, feature, value, sum(step) AS step FROM steps GROUP BY ALL),
gaps AS (SELECT *, abs(sum(step) OVER (PARTITION BY country, as_of_period, feature ORDER BY value)) AS gap FROM sums)
SELECT country, as_of_period, feature, any_value(profiles) AS profiles, max(gap) AS {name}
FROM gaps JOIN n USING (country, as_of_period, feature) GROUP BY ALL
"""


FEATURE_DRIFT = f"""
SELECT country, as_of_period, feature, profiles, drift, input_drift
FROM ({_distances(_extents(build_profiles_at("202418")), "drift")}) d
JOIN ({_distances(None, "input_drift")}) i USING (country, as_of_period, feature, profiles)
"""
