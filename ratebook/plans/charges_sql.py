"""DuckDB reference queries for the ``charges`` reports; tests compare the two implementations."""

_LISTED_CHARGES = """
listed_charges AS (
    SELECT DISTINCT *, year(service_date)::INT AS yr FROM charges
    WHERE unit_code IN (SELECT unit_code FROM accounting_units)
)"""

WITH_VALUED_CHARGES = f"""
WITH {_LISTED_CHARGES},
valued AS (
    SELECT c.*, h.unit_value AS rate, h.start_date AS rate_start,
           (c.quantity * h.unit_value)::DECIMAL(38, 6) AS rvu
    FROM listed_charges c
    LEFT JOIN rate_history h
      ON h.code = c.code AND h.yr = c.yr AND h.unit_value IS NOT NULL
     AND h.start_date <= c.service_date AND coalesce(h.end_date, 'infinity') > c.service_date
    QUALIFY row_number() OVER (
        PARTITION BY c.charge_id ORDER BY h.start_date DESC, h.unit_value DESC) = 1
)"""

BILLED_CODES = (
    "SELECT DISTINCT code FROM charges JOIN accounting_units USING (unit_code)"
)

UNIT_CHARGE_SCOPE = """
WITH units AS (
    SELECT unit_code, bool_or(listed) AS listed
    FROM (SELECT unit_code, false AS listed FROM charges
          UNION SELECT unit_code, true FROM accounting_units)
    WHERE unit_code IS NOT NULL GROUP BY unit_code
),
usage AS (SELECT unit_code, code, count(DISTINCT charge_id) AS n FROM charges GROUP BY ALL)
SELECT u.unit_code, u.listed, coalesce(sum(c.n), 0)::BIGINT AS n_charges, count(c.code) AS n_codes,
       count(c.code) FILTER (NOT EXISTS (
           FROM usage o JOIN accounting_units USING (unit_code)
           WHERE o.code = c.code AND o.unit_code <> c.unit_code)) AS n_sole_codes
FROM units u LEFT JOIN usage c ON c.unit_code = u.unit_code
GROUP BY u.unit_code, u.listed
"""

_NORMALIZED_CODE = (
    "ltrim(translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz',"
    " 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')"
)

NEAR_MISS_CODES = f"""
WITH {_LISTED_CHARGES},
known AS (SELECT DISTINCT code, {_NORMALIZED_CODE} AS plain FROM rate_history WHERE code IS NOT NULL),
unknown AS (
    SELECT code, {_NORMALIZED_CODE} AS plain, count(*) AS n_charges FROM listed_charges
    WHERE code NOT IN (SELECT code FROM known) GROUP BY code
)
SELECT u.code, k.code AS history_code, n_charges,
       count(*) OVER (PARTITION BY u.code) AS n_candidates
FROM unknown u JOIN known k USING (plain) WHERE plain <> ''
"""

VALUE_CHARGES = f"""{WITH_VALUED_CHARGES}
SELECT charge_id, code, unit_code, service_date, quantity, rate, rate_start, rvu FROM valued
"""

UNRATED_CHARGES = f"""{WITH_VALUED_CHARGES}
SELECT code, yr,
       CASE WHEN code IS NULL THEN 'no_code'
            WHEN yr IS NULL THEN 'no_date'
            WHEN NOT EXISTS (FROM rate_history h WHERE h.code = v.code) THEN 'unknown_code'
            WHEN NOT EXISTS (FROM rate_history h WHERE h.code = v.code AND h.yr = v.yr)
                THEN 'no_year'
            ELSE 'no_version' END AS reason,
       count(*) AS n_charges, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM valued v WHERE rate IS NULL GROUP BY code, yr
"""

UNIT_RVU_ROLLUP = f"""{WITH_VALUED_CHARGES}
SELECT CASE grouping(unit_code, yr, mo)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'unit' ELSE 'all' END AS grain,
       unit_code, yr, mo, count(*) AS n_charges, count(*) - count(rate) AS n_unrated,
       coalesce(sum(rvu), 0)::DECIMAL(38, 6) AS rvu,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM (SELECT *, month(service_date)::INT AS mo FROM valued)
GROUP BY ROLLUP (unit_code, yr, mo) HAVING count(*) > 0
"""

PROVIDER_PRODUCTIVITY = f"""{WITH_VALUED_CHARGES},
providers AS (
    SELECT unit_code, yr, provider_id, coalesce(sum(rvu), 0)::DECIMAL(38, 6) AS rvu,
           count(DISTINCT encounter_id) AS n_encounters, count(DISTINCT service_date) AS n_days
    FROM valued WHERE provider_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
)
SELECT *, rvu::DOUBLE / nullif(n_encounters, 0) AS rvu_per_encounter,
       rank() OVER (PARTITION BY unit_code, yr ORDER BY rvu DESC)::INT AS unit_rank
FROM providers
"""

_CODE_TOTALS = """
code_totals AS (
    SELECT unit_code, yr, code, count(*) AS n_charges, sum(quantity) AS quantity, sum(rvu) AS rvu
    FROM valued WHERE rvu IS NOT NULL GROUP BY ALL
)"""

TOP_CODES_BY_UNIT = f"""{WITH_VALUED_CHARGES}, {_CODE_TOTALS}
SELECT unit_code, yr,
       row_number() OVER (PARTITION BY unit_code, yr ORDER BY rvu DESC, code)::INT AS place,
       code, n_charges, rvu,
       rvu::DOUBLE / nullif(sum(rvu) OVER (PARTITION BY unit_code, yr), 0)::DOUBLE AS rvu_share
FROM code_totals QUALIFY place <= 10
"""

# DuckDB divides decimals as doubles, so this uses integer arithmetic scaled by one million.
RVU_GROWTH_SPLIT = f"""{WITH_VALUED_CHARGES}, {_CODE_TOTALS},
pairs AS (
    SELECT unit_code, yr, coalesce(a.quantity, 0) AS q0, coalesce(b.quantity, 0) AS q1,
           (coalesce(a.rvu, 0) * 1000000)::HUGEINT AS r0,
           (coalesce(b.rvu, 0) * 1000000)::HUGEINT AS r1,
           CASE WHEN q0 <> 0 AND q1 <> 0
                THEN sign(q1 * r0 * q0) * ((2 * abs(q1 * r0) + abs(q0)) // (2 * abs(q0))) END AS c
    FROM (SELECT * REPLACE (yr + 1 AS yr) FROM code_totals) a
    FULL JOIN code_totals b USING (unit_code, yr, code)
)
SELECT unit_code, yr,
       sum(r1 - r0) * 0.000001 AS rvu_change,
       coalesce(sum(c - r0), 0) * 0.000001 AS volume_effect,
       coalesce(sum(r1 - c), 0) * 0.000001 AS rate_effect,
       coalesce(sum(r1 - r0) FILTER (c IS NULL), 0) * 0.000001 AS code_effect
FROM pairs
WHERE (unit_code, yr) IN (SELECT (unit_code, yr) FROM code_totals)
  AND (unit_code, yr - 1) IN (SELECT (unit_code, yr) FROM code_totals)
GROUP BY unit_code, yr
"""

RESTATED_CHARGES = f"""{WITH_VALUED_CHARGES},
known_then AS (
    SELECT c.charge_id, h.unit_value AS rate_then
    FROM listed_charges c JOIN rate_history h USING (code, yr)
    WHERE h.unit_value IS NOT NULL AND h.start_date <= c.service_date
      AND coalesce(h.insert_dttm <= c.posted_at, true)
      AND (coalesce(h.end_date > c.service_date, true) OR EXISTS (
          FROM rate_history later
          WHERE later.code = h.code AND later.yr = h.yr AND later.start_date = h.end_date
            AND later.insert_dttm > c.posted_at))
    QUALIFY row_number() OVER (
        PARTITION BY c.charge_id ORDER BY h.start_date DESC, h.unit_value DESC) = 1
)
SELECT charge_id, code, service_date, posted_at, rate_then, rate AS rate_now
FROM valued LEFT JOIN known_then USING (charge_id) WHERE rate_then IS DISTINCT FROM rate
"""
