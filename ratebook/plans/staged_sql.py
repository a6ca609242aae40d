"""The results of ``staged`` stated directly in DuckDB's SQL; the tests compare the two."""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

WITH_TYPED_ROWS = f"""
WITH parsed AS (
    SELECT *,
           CASE WHEN length(rvu) <= 50 AND regexp_full_match(rvu, '{_NUMBER_PATTERN}')
                THEN try_cast(rvu AS DECIMAL(38, 6)) END AS unit_value,
           CASE WHEN regexp_full_match(effective_date, '{_TIMESTAMP_PATTERN}')
                THEN try_cast(effective_date AS TIMESTAMP) END AS start_date,
           CASE WHEN regexp_full_match(insert_dttm, '{_TIMESTAMP_PATTERN}')
                THEN try_cast(insert_dttm AS TIMESTAMP) END AS inserted_at
    FROM staged_rates
),
typed AS (
    SELECT *, year(start_date)::INT AS yr,
           CASE WHEN code IS NULL OR length(code) > 50 THEN 'bad_code'
                WHEN unit_value IS NULL THEN 'bad_value'
                WHEN start_date IS NULL OR inserted_at IS NULL THEN 'bad_date'
                WHEN count(*) OVER (PARTITION BY release_name, code, start_date) > 1
                    THEN 'repeated_key' END AS fault
    FROM parsed
),
sound AS (FROM typed WHERE fault IS NULL)"""

TYPED_STAGING = f"""{WITH_TYPED_ROWS}
SELECT release_name, yr, code, unit_value, start_date, inserted_at AS insert_dttm, fault FROM typed
"""

STAGING_KEY_VIOLATIONS = """
SELECT release_name, code, effective_date, count(*) AS n_rows, count(DISTINCT rvu) AS n_values
FROM staged_rates GROUP BY ALL HAVING count(*) > 1
"""

STAGE_TO_DATABASE = f"""{WITH_TYPED_ROWS}
SELECT release_name, code, rvu, effective_date, insert_dttm FROM sound
"""

MERGE_PREVIEW = f"""{WITH_TYPED_ROWS}
SELECT s.release_name, s.code, s.start_date, s.yr, s.unit_value,
       CASE WHEN count(h.code) = 0 THEN 'new_code'
            WHEN count(*) FILTER (h.yr = s.yr) = 0 THEN 'new_year'
            WHEN count(*) FILTER (h.yr = s.yr AND h.unit_value = s.unit_value) = 0 THEN 'new_value'
            ELSE 'close_only' END AS action,
       count(*) FILTER (h.yr = s.yr AND h.end_date IS NULL
                        AND h.unit_value <> s.unit_value) AS n_closed
FROM sound s LEFT JOIN rate_history h ON h.code = s.code
GROUP BY s.release_name, s.code, s.start_date, s.yr, s.unit_value
HAVING action <> 'close_only' OR n_closed > 0
"""

REBUILD_HISTORY_BY_DATE = f"""{WITH_TYPED_ROWS},
winners AS (
    FROM sound QUALIFY release_name = max(release_name) OVER (PARTITION BY code, start_date)
),
changes AS (
    FROM winners QUALIFY unit_value IS DISTINCT FROM
        lag(unit_value) OVER (PARTITION BY code, yr ORDER BY start_date)
)
SELECT yr, code, unit_value, start_date,
       lead(start_date) OVER (PARTITION BY code, yr ORDER BY start_date) AS end_date,
       inserted_at AS insert_dttm, release_name
FROM changes
"""

REVERTED_VALUES = f"""{WITH_TYPED_ROWS}
SELECT release_name, code, start_date, unit_value,
       lag(unit_value) OVER (PARTITION BY code, yr ORDER BY release_name, start_date)
           AS previous_value,
       first_value(release_name) OVER same_value AS first_release
FROM sound
WINDOW same_value AS (PARTITION BY code, yr, unit_value ORDER BY release_name, start_date)
QUALIFY unit_value <> previous_value AND row_number() OVER same_value > 1
"""

OUT_OF_ORDER_RELEASES = f"""{WITH_TYPED_ROWS}
SELECT release_name, count(*) AS n_rows, count(newest) AS n_overtaken, max(newest) AS newest_date
FROM (SELECT release_name,
             (SELECT max(o.start_date) FROM sound o
              WHERE o.code = s.code AND o.yr = s.yr AND o.start_date > s.start_date
                AND o.release_name < s.release_name) AS newest
      FROM sound s)
GROUP BY release_name HAVING n_overtaken > 0
"""

RELEASE_LOAD_GROUPS = f"""{WITH_TYPED_ROWS},
links AS (
    SELECT DISTINCT a.release_name AS here, b.release_name AS there
    FROM sound a JOIN sound b USING (code, yr)
),
grouped AS (
    WITH RECURSIVE reach AS (
        SELECT release_name, release_name AS here FROM staged_rates
        UNION
        SELECT release_name, there FROM reach JOIN links USING (here)
    )
    SELECT release_name, min(here) AS group_name FROM reach GROUP BY release_name
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size,
       row_number() OVER (PARTITION BY group_name ORDER BY release_name) AS load_seq
FROM grouped
"""
