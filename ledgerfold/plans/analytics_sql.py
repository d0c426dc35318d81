"""Reference SQL (DuckDB dialect) for the analyses whose result is exact.

Patients are islands of consecutive birth years per name key (year minus
its rank is constant along a run); the fuzzy repair scores every unknown key
against every dictionary key. Both are written independently of the Spark
plans, the first over a view ``curated_treatments`` of the classified table.
"""

from __future__ import annotations

from ..functions import rules as R
from .reference_sql import SITE_VALUES

PATIENT_RESOLUTION = """
WITH nodes AS (
  SELECT regexp_replace(name, '[^a-z]+', '', 'g') AS name_key, approx_year_of_birth,
         CAST(count(*) AS BIGINT) AS n_rows
  FROM curated_treatments
  WHERE approx_year_of_birth IS NOT NULL AND regexp_replace(name, '[^a-z]+', '', 'g') <> ''
  GROUP BY 1, 2),
islands AS (
  SELECT *, approx_year_of_birth - row_number() OVER (PARTITION BY name_key ORDER BY approx_year_of_birth)
            AS island
  FROM nodes)
SELECT name_key, approx_year_of_birth,
       CAST(min(approx_year_of_birth) OVER (PARTITION BY name_key, island) AS INTEGER) AS patient_birth_year,
       n_rows
FROM islands
"""

_SITE_KEYS = " UNION ALL ".join(
    f"SELECT regexp_replace(lower({c}), '[^a-z]+', '', 'g') AS key FROM {t}"
    for t in ("treatments_recent", "treatments_middle", "treatments_first") for c in ("site",))

SITE_FUZZY_RECODE = f"""
WITH dict(dkey, label) AS {SITE_VALUES},
unknown AS (
  SELECT DISTINCT key FROM ({_SITE_KEYS})
  WHERE key IS NOT NULL AND key <> '' AND key NOT IN (SELECT dkey FROM dict)),
scored AS (
  SELECT u.key, d.dkey, d.label, levenshtein(u.key, d.dkey) AS distance,
         row_number() OVER (PARTITION BY u.key ORDER BY levenshtein(u.key, d.dkey), d.dkey COLLATE "C") AS rk
  FROM unknown u, dict d)
SELECT key, dkey AS nearest_key, CAST(distance AS INTEGER) AS distance,
       CASE WHEN distance <= 2 THEN label ELSE {R.SITE_DEFAULT!r} END AS suggested_site
FROM scored WHERE rk = 1
"""

ANALYTICS_SQL = {
    "site_fuzzy_recode": SITE_FUZZY_RECODE,
}
