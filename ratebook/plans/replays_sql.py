"""DuckDB reference queries for ``replays``, compared with the final streaming output in tests."""

from ratebook.plans.charges_sql import WITH_VALUED_CHARGES
from ratebook.plans.staged_sql import WITH_TYPED_ROWS

BILLED_CODE_POSTINGS = """
SELECT code, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       min(service_date) AS first_service_date
FROM charges JOIN accounting_units USING (unit_code) WHERE code IS NOT NULL GROUP BY code
"""

LATEST_RATES = f"""{WITH_TYPED_ROWS}
SELECT yr, code, unit_value, start_date AS effective_date, release_name,
       count(DISTINCT unit_value) OVER (PARTITION BY yr, code) AS n_values
FROM typed WHERE fault IS NULL OR fault = 'repeated_key'
QUALIFY row_number() OVER (
    PARTITION BY yr, code ORDER BY start_date DESC, release_name DESC, unit_value DESC) = 1
"""

DAILY_UNIT_RVU = f"""{WITH_VALUED_CHARGES}
SELECT unit_code, service_date, count(*) AS n_charges, count(*) - count(rate) AS n_unrated,
       coalesce(sum(rvu), 0)::DECIMAL(38, 6) AS rvu
FROM valued WHERE service_date IS NOT NULL GROUP BY unit_code, service_date
"""

RUN_ALERTS = """
WITH starts AS (
    SELECT DISTINCT source_name, logged_at AS started_at, logged_at + INTERVAL 1 HOUR AS deadline
    FROM process_log WHERE event_name = 'Start'
)
SELECT s.source_name, started_at, count(e.logged_at) AS n_errors, min(e.logged_at) AS first_error_at
FROM starts s
LEFT JOIN (SELECT DISTINCT * FROM error_log) e
  ON e.source_name = s.source_name AND e.logged_at BETWEEN started_at AND deadline
WHERE NOT EXISTS (
    FROM process_log p WHERE p.source_name = s.source_name AND p.event_name = 'End'
     AND p.logged_at BETWEEN started_at AND deadline)
GROUP BY s.source_name, started_at
"""
