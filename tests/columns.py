"""Expected output schemas for the jobs."""

_HISTORY_DDL = (
    "yr int, code string, unit_value decimal(38,6), start_date timestamp_ntz, "
    "end_date timestamp_ntz, insert_dttm timestamp_ntz"
)
