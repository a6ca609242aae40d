"""The reports of ``monitoring`` stated directly in DuckDB's SQL; the tests compare the two."""

RUN_OUTCOMES = """
WITH spans AS (
    SELECT source_name, logged_at AS started_at,
           lead(logged_at, 1, 'infinity') OVER (PARTITION BY source_name ORDER BY logged_at)
               AS next_start
    FROM (SELECT DISTINCT * FROM process_log WHERE event_name = 'Start')
),
runs AS (
    SELECT source_name, started_at,
           (SELECT min(logged_at) FROM process_log p
            WHERE p.source_name = s.source_name AND event_name = 'End'
              AND logged_at >= started_at AND logged_at < next_start) AS ended_at,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM error_log) e
            WHERE e.source_name = s.source_name
              AND logged_at >= started_at AND logged_at < next_start) AS n_errors
    FROM spans s
)
SELECT source_name, started_at, ended_at,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_us, n_errors,
       CASE WHEN ended_at IS NOT NULL THEN 'ended'
            WHEN n_errors > 0 THEN 'failed' ELSE 'silent' END AS outcome
FROM runs
"""

ERROR_SUMMARY = """
SELECT date_trunc('month', logged_at)::DATE AS month_start, split_part(error_desc, ':', 1) AS stage,
       count(*) AS n_errors, count(DISTINCT source_name) AS n_sources,
       max(logged_at) AS last_logged_at,
       first(error_desc ORDER BY logged_at DESC, error_desc DESC) AS last_error
FROM (SELECT DISTINCT * FROM error_log) GROUP BY ALL
"""
