"""The results of ``history`` stated directly in DuckDB's SQL; the tests compare the two."""

CREATE_RATE_TABLES = """
FROM rate_history WHERE coalesce(length(code), 0) <= 50
QUALIFY row_number() OVER (
    PARTITION BY code, start_date, end_date
    ORDER BY insert_dttm NULLS LAST, unit_value NULLS LAST, yr NULLS LAST) = 1
"""

ROLL_BACK_HISTORY = """
SELECT * REPLACE (
    CASE WHEN NOT EXISTS (
        FROM rate_history later
        WHERE later.insert_dttm > TIMESTAMP '2021-06-01'
          AND later.yr = h.yr AND later.code = h.code AND later.start_date = h.end_date)
    THEN end_date END AS end_date)
FROM rate_history h WHERE insert_dttm IS NULL OR insert_dttm <= TIMESTAMP '2021-06-01'
"""

REPAIR_HISTORY = """
WITH kept AS (
    FROM rate_history
    WHERE length(code) <= 50 AND unit_value IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code, start_date
        ORDER BY insert_dttm NULLS LAST, unit_value, end_date NULLS LAST) = 1
)
SELECT * REPLACE (
    year(start_date)::INT AS yr,
    least(CASE WHEN end_date > start_date THEN end_date END,
          lead(start_date) OVER (PARTITION BY code, year(start_date) ORDER BY start_date)
    ) AS end_date)
FROM kept
"""

HISTORY_KEY_VIOLATIONS = """
SELECT code, start_date, end_date, count(*) AS n_rows, count(DISTINCT unit_value) AS n_values
FROM rate_history GROUP BY ALL HAVING count(*) > 1
"""

HISTORY_INTERVAL_AUDIT = """
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, dense_rank() OVER (ORDER BY yr, code) AS chain
    FROM rate_history
),
intervals AS (
    SELECT id, chain, start_date AS lo, coalesce(end_date, 'infinity') AS hi
    FROM numbered WHERE lo < hi
),
counted AS (
    SELECT yr, code, count(*) AS n_rows, count(*) - count(end_date) AS n_open,
           count(*) FILTER (yr IS NULL OR code IS NULL OR unit_value IS NULL
                            OR start_date IS NULL) AS n_incomplete,
           count(*) FILTER (year(start_date) <> yr) AS n_wrong_year,
           count(*) FILTER (end_date <= start_date) AS n_inverted,
           (SELECT count(*) FROM intervals a JOIN intervals b USING (chain)
            WHERE chain = n.chain AND a.id < b.id AND a.lo < b.hi AND b.lo < a.hi) AS n_overlaps,
           (SELECT count(DISTINCT hi) FROM intervals a
            WHERE a.chain = n.chain
              AND EXISTS (FROM intervals b WHERE b.chain = a.chain AND b.lo > a.hi)
              AND NOT EXISTS (
                  FROM intervals b WHERE b.chain = a.chain AND b.lo <= a.hi AND a.hi < b.hi)
           ) AS n_gaps
    FROM numbered n GROUP BY yr, code, chain
)
FROM counted
WHERE n_open <> 1 OR greatest(n_incomplete, n_wrong_year, n_inverted, n_overlaps, n_gaps) > 0
"""

HISTORY_STATISTICS = """
SELECT 'code' AS column_name, count(*) AS n_rows, count(*) - count(code) AS n_null,
       count(DISTINCT code) AS n_distinct, min(code) AS min_value, max(code) AS max_value
FROM rate_history
UNION ALL
SELECT 'start_date', count(*), count(*) - count(start_date), count(DISTINCT start_date),
       strftime(min(start_date), '%Y-%m-%d %H:%M:%S.%f'),
       strftime(max(start_date), '%Y-%m-%d %H:%M:%S.%f')
FROM rate_history
UNION ALL
SELECT 'end_date', count(*), count(*) - count(end_date), count(DISTINCT end_date),
       strftime(min(end_date), '%Y-%m-%d %H:%M:%S.%f'),
       strftime(max(end_date), '%Y-%m-%d %H:%M:%S.%f')
FROM rate_history
UNION ALL
SELECT 'joint', count(*), count(*) FILTER (code IS NULL OR start_date IS NULL OR end_date IS NULL),
       count(DISTINCT (code, start_date, end_date)), NULL, NULL
FROM rate_history
"""

_RATE_ON_DAY = """(
    SELECT h.unit_value FROM rate_history h
    WHERE h.code = d.code AND h.yr = year(d.day) AND h.unit_value IS NOT NULL
      AND h.start_date <= d.day AND coalesce(h.end_date > d.day, true)
    ORDER BY h.start_date DESC, h.unit_value DESC LIMIT 1
)"""

QUARTERLY_RATE_SNAPSHOTS = f"""
WITH days AS (
    SELECT yr, code, mo, try(make_date(yr, mo, 1)) AS day
    FROM (SELECT DISTINCT yr, code, unnest([1, 4, 7, 10]) AS mo FROM rate_history
          WHERE yr IS NOT NULL AND code IS NOT NULL)
)
SELECT yr, code, max(rate) FILTER (mo = 1) AS q1_value, max(rate) FILTER (mo = 4) AS q2_value,
       max(rate) FILTER (mo = 7) AS q3_value, max(rate) FILTER (mo = 10) AS q4_value
FROM (SELECT *, {_RATE_ON_DAY} AS rate FROM days d) GROUP BY yr, code
"""

# A rate can change only at New Year, or on or just after the day of a start or an end.
CONTINUOUS_RATE_TIMELINE = f"""
WITH days AS (
    SELECT DISTINCT code, unnest([make_date(yr, 1, 1), make_date(yr + 1, 1, 1), start_date::DATE,
                                  start_date::DATE + 1, end_date::DATE, end_date::DATE + 1]) AS day
    FROM rate_history WHERE yr BETWEEN 1 AND 9998
),
changes AS (
    FROM (SELECT *, CASE WHEN year(day) < 9999 THEN {_RATE_ON_DAY} END AS rate
          FROM days d WHERE day IS NOT NULL)
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY code ORDER BY day)
)
SELECT code, day AS valid_from, lead(day) OVER (PARTITION BY code ORDER BY day) AS valid_to,
       rate AS unit_value
FROM changes QUALIFY rate IS NOT NULL
"""

YEAR_OVER_YEAR_RATES = """
WITH openings AS (
    SELECT yr, code, first(unit_value ORDER BY start_date, unit_value DESC) AS opening_value,
           count(DISTINCT unit_value) AS n_values
    FROM rate_history
    WHERE yr IS NOT NULL AND code IS NOT NULL AND unit_value IS NOT NULL AND start_date IS NOT NULL
    GROUP BY yr, code
)
SELECT o.*, p.opening_value AS prior_value, o.opening_value - p.opening_value AS value_change,
       value_change::DOUBLE / nullif(p.opening_value, 0)::DOUBLE AS relative_change
FROM openings o LEFT JOIN openings p ON p.code = o.code AND p.yr = o.yr::BIGINT - 1
"""
