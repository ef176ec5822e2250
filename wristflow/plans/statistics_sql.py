"""DuckDB SQL equivalents of the queries in ``plans.statistics`` that have exact results."""

from itertools import combinations

from wristflow.plans.inputs_sql import (
    CLEANED,
    DECODED_MESSAGES,
    VALID_MESSAGES,
    unpivot_measurements_sql,
    unpivot_text_columns_sql,
)
from wristflow.schema import CATEGORIES, LABEL, MEASUREMENTS


def moments_sql(source: str) -> str:
    """Build a query for summary statistics per activity and measurement in ``source``."""
    return f"""
SELECT {LABEL}, column_name, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM {unpivot_measurements_sql(source)} GROUP BY {LABEL}, column_name"""


SAMPLE_STATISTICS = moments_sql(CLEANED)

CATEGORY_SHARES = f"""
SELECT *, n / sum(n) OVER label AS share,
       sum(n) OVER label / sum(n) OVER (PARTITION BY column_name) AS label_share
FROM (SELECT *, count(*) AS n FROM {unpivot_text_columns_sql(CLEANED, CATEGORIES)} GROUP BY ALL)
WINDOW label AS (PARTITION BY {LABEL}, column_name)"""

CORRELATIONS = " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM {CLEANED} WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in combinations(sorted(MEASUREMENTS), 2)
)

MEASUREMENT_DRIFT = f"""
WITH sides AS (
    SELECT column_name, x, true AS base FROM {unpivot_measurements_sql(CLEANED)}
    UNION ALL SELECT column_name, x, false FROM {unpivot_measurements_sql(VALID_MESSAGES)}),
gaps AS (
    SELECT *, abs(
        count(*) FILTER (base) OVER so_far / nullif(count(*) FILTER (base) OVER whole, 0)
        - count(*) FILTER (NOT base) OVER so_far / nullif(count(*) FILTER (NOT base) OVER whole, 0)
    ) AS gap
    FROM sides WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x))
SELECT column_name, count(x) FILTER (base) AS n_base, count(x) FILTER (NOT base) AS n_topic,
       avg(x) FILTER (base) AS mean_base, avg(x) FILTER (NOT base) AS mean_topic,
       max(gap) AS ks_distance
FROM (SELECT unnest({list(MEASUREMENTS)}) AS column_name) LEFT JOIN gaps USING (column_name)
GROUP BY column_name"""

CATEGORY_DRIFT = f"""
SELECT *, n_base / nullif(sum(n_base) OVER (PARTITION BY column_name), 0) AS share_base,
       n_topic / nullif(sum(n_topic) OVER (PARTITION BY column_name), 0) AS share_topic,
       n_base = 0 AS unseen
FROM (
    SELECT column_name, category_value,
           count(*) FILTER (base) AS n_base, count(*) FILTER (NOT base) AS n_topic
    FROM (SELECT *, true AS base FROM {unpivot_text_columns_sql(CLEANED)}
          UNION ALL SELECT *, false FROM {unpivot_text_columns_sql(VALID_MESSAGES)})
    WHERE category_value IS NOT NULL GROUP BY column_name, category_value)"""

TOPIC_HEALTH = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(published_at))) AS hour_start,
       count(*) AS n_messages, count(*) FILTER (status = 'bad_payload') AS n_bad_payload,
       count(*) FILTER (status = 'no_key') AS n_no_key,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(published_at) - epoch_us(stamp)) / 1e6 AS delay FROM {DECODED_MESSAGES})
GROUP BY hour_start"""
