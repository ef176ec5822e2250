"""DuckDB reference queries for ``plans.ingest``."""

from wristflow.plans.inputs_sql import (
    CLEANED,
    SENSOR_SELECT_LIST,
    STAGED_RECORDS,
    with_utc_timestamps,
    utc_date_sql,
)
from wristflow.schema import LABEL, MEASUREMENTS, SENSOR_COLUMNS

_IS_COMPLETE = " AND ".join(
    [f"{name} IS NOT NULL" for name in SENSOR_COLUMNS]
    + [f"NOT isnan({name})" for name in MEASUREMENTS]
)
_FINITE_MEASUREMENTS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in MEASUREMENTS
)

LABELLED_RECORDS = with_utc_timestamps(
    f"SELECT {SENSOR_SELECT_LIST} FROM {STAGED_RECORDS} WHERE well_formed AND {LABEL} IS NOT NULL",
    "stamp",
)

COMPLETE_SAMPLES = with_utc_timestamps(
    f"SELECT sample_id, {SENSOR_SELECT_LIST} FROM watch_samples WHERE {_IS_COMPLETE}",
    "stamp",
)

MALFORMED_RECORDS = f"""
SELECT file_name, line_no,
       CASE WHEN len(fields) != 20 THEN 'field_count'
            WHEN bad_column = 'stamp' THEN 'bad_stamp' ELSE 'bad_number' END AS reason,
       bad_column, line_text
FROM {STAGED_RECORDS} WHERE NOT well_formed"""

CLEAN_RATIOS = f"""
SELECT *, 100.0::DOUBLE * n_labelled / nullif(n_well_formed, 0) AS pct_labelled,
          100.0::DOUBLE * n_complete / nullif(n_well_formed, 0) AS pct_complete
FROM (
    SELECT file_name, count(line_no) AS n_records,
           count(*) FILTER (well_formed) AS n_well_formed,
           count(*) FILTER (well_formed AND {LABEL} IS NOT NULL) AS n_labelled,
           count(*) FILTER (well_formed AND {_IS_COMPLETE}) AS n_complete
    FROM (SELECT DISTINCT file_name FROM staging_lines)
    LEFT JOIN {STAGED_RECORDS} USING (file_name)
    GROUP BY ROLLUP (file_name))"""

EXPORTED_SAMPLES = with_utc_timestamps(
    f"SELECT * REPLACE ({_FINITE_MEASUREMENTS}) FROM (SELECT sample_id, {SENSOR_SELECT_LIST} FROM {CLEANED})",
    "stamp",
)

ACTIVITY_SUMMARY = with_utc_timestamps(
    f"""
SELECT {LABEL}, count(*) AS n_samples, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT watch_id) AS n_watches,
       avg(speed::DOUBLE) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed,
       min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM {CLEANED} GROUP BY {LABEL}""",
    "first_stamp",
    "last_stamp",
)

LABEL_COVERAGE = f"""
SELECT watch_id, n_samples, n_labelled, 100.0::DOUBLE * n_labelled / n_samples AS pct_labelled,
       n_days, n_activities, top_activity, n_top / n_labelled AS top_share
FROM (
    SELECT watch_id, count(*) AS n_samples, count({LABEL}) AS n_labelled,
           count(DISTINCT {utc_date_sql("stamp")}) AS n_days, count(DISTINCT {LABEL}) AS n_activities
    FROM watch_samples GROUP BY watch_id)
LEFT JOIN (
    SELECT watch_id, {LABEL} AS top_activity, count(*) AS n_top
    FROM {CLEANED} GROUP BY watch_id, {LABEL}
    QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY count(*) DESC, {LABEL}) = 1
) USING (watch_id)"""

ACTIVITY_BOUTS = with_utc_timestamps(
    f"""
SELECT watch_id, bout_no, {LABEL}, min(stamp) AS started_at, max(stamp) AS ended_at,
       count(*) AS n_samples
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY watch_id ORDER BY stamp, sample_id)::BIGINT AS bout_no
    FROM (
        SELECT *, CASE WHEN {LABEL} = lag({LABEL}) OVER in_time
                        AND epoch_us(stamp) - lag(epoch_us(stamp)) OVER in_time <= 60000000
                       THEN 0 ELSE 1 END AS starts
        FROM {CLEANED} WHERE stamp IS NOT NULL
        WINDOW in_time AS (PARTITION BY watch_id ORDER BY stamp, sample_id)))
GROUP BY watch_id, bout_no, {LABEL}""",
    "started_at",
    "ended_at",
)
