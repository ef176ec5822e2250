"""DuckDB SQL for intermediate results shared by several queries.

This SQL favours readability over performance. Timestamps are returned as timezone-naive UTC
values.
"""

from wristflow.schema import (
    CATEGORIES,
    LABEL,
    MEASUREMENTS,
    SENSOR_COLUMNS,
    STAMP,
    TEXT_COLUMNS,
)

SENSOR_SELECT_LIST = ", ".join(SENSOR_COLUMNS)
CLEANED = f"(SELECT * FROM watch_samples WHERE {LABEL} IS NOT NULL)"
IS_HOLDOUT = "md5('42:split:' || sample_id) >= 'cccccccd'"


def with_utc_timestamps(query: str, *columns: str) -> str:
    """Wrap ``query`` to convert the given columns to timezone-naive UTC timestamps."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM ({query})"


def utc_date_sql(column: str) -> str:
    """Build an expression for the UTC date of a timestamp column."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def finite_or_null(column: str) -> str:
    """Build an expression that casts finite values to double and returns null otherwise."""
    return f"CASE WHEN isfinite({column}) THEN CAST({column} AS DOUBLE) END"


def latest_per_key_sql(keys: str, source: str, *order_columns: str) -> str:
    """Build a subquery that deduplicates ``source``, keeping the latest row per key."""
    order_by = ", ".join(f"{name} DESC" for name in order_columns)
    window = f"PARTITION BY {keys} ORDER BY {order_by}"
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER ({window}) = 1)"


def unpivot_measurements_sql(source: str) -> str:
    """Unpivot measurements into rows of label, ``column_name`` and ``x`` (null if not finite)."""
    names = ", ".join(f"'{name}'" for name in MEASUREMENTS)
    values = ", ".join(map(finite_or_null, MEASUREMENTS))
    select_list = f"{LABEL}, unnest([{names}]) AS column_name, unnest([{values}]) AS x"
    return f"(SELECT {select_list} FROM {source})"


def unpivot_text_columns_sql(
    source: str, columns: tuple[str, ...] = TEXT_COLUMNS
) -> str:
    """Unpivot text columns into rows of label, ``column_name`` and ``category_value``."""
    names = ", ".join(f"'{name}'" for name in columns)
    unnest_exprs = f"unnest([{names}]) AS column_name, unnest([{', '.join(columns)}]) AS category_value"
    return f"(SELECT {LABEL}, {unnest_exprs} FROM {source})"


def _parse_timestamp_sql(expr: str) -> str:
    tz_pattern = r"(Z|[+-]\d\d:\d\d)"
    timestamp_pattern = (
        rf"\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?{tz_pattern}?"
    )
    expr_with_tz = f"CASE WHEN regexp_matches({expr}, '{tz_pattern}$') THEN {expr} ELSE {expr} || 'Z' END"
    return f"CASE WHEN {expr} SIMILAR TO '{timestamp_pattern}' THEN try_cast({expr_with_tz} AS TIMESTAMPTZ) END"


def _csv_value_sql(name: str) -> str:
    field = f"fields[{SENSOR_COLUMNS.index(name) + 1}]"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf"
    if name in MEASUREMENTS:
        return f"CASE WHEN {field} SIMILAR TO '{number_pattern}' THEN try_cast({field} AS FLOAT) END"
    return _parse_timestamp_sql(field) if name == STAMP else field


_CSV_FIELDS = """list_transform(
    regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
    lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1'), ''))"""
_BAD_COLUMN_CASES = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for position, name in enumerate(SENSOR_COLUMNS, start=1)
)

STAGED_RECORDS = f"""(
SELECT *, len(fields) = 20 AND bad_column IS NULL AS well_formed
FROM (
    SELECT *, CASE WHEN len(fields) != 20 THEN NULL {_BAD_COLUMN_CASES} END AS bad_column
    FROM (
        SELECT *, {", ".join(f"{_csv_value_sql(name)} AS {name}" for name in SENSOR_COLUMNS)}
        FROM (
            SELECT *, {_CSV_FIELDS} AS fields
            FROM staging_lines
            WHERE trim(line_text, ' ') != ''
            QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1))))"""


def _json_value_sql(name: str) -> str:
    raw_value = f"json_extract_string(body, '$.{name}')"
    if name in MEASUREMENTS:
        return f"try_cast({raw_value} AS FLOAT)"
    return _parse_timestamp_sql(raw_value) if name == STAMP else raw_value


def _json_type_check_sql(name: str) -> str:
    json_type = f"coalesce(json_type(body, '$.{name}'), 'NULL')"
    if name in MEASUREMENTS:
        is_non_finite = (
            f"json_extract_string(body, '$.{name}') IN ('NaN', 'Infinity', '-Infinity')"
        )
        return f"({json_type} IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') OR {is_non_finite})"
    return f"({json_type} = 'NULL' OR ({json_type} = 'VARCHAR' AND {_json_value_sql(name)} IS NOT NULL))"


_VALUES_IF_OK = ", ".join(
    f"CASE WHEN status = 'ok' THEN {_json_value_sql(name)} END AS {name}"
    for name in SENSOR_COLUMNS
)

DECODED_MESSAGES = f"""(
SELECT topic_partition, topic_offset, published_at, sample_id, status, {_VALUES_IF_OK}
FROM (
    SELECT *,
           CASE WHEN (json_type(body) = 'OBJECT'
                      AND {" AND ".join(map(_json_type_check_sql, SENSOR_COLUMNS))}) IS NOT TRUE
                THEN 'bad_payload' WHEN sample_id IS NULL THEN 'no_key' ELSE 'ok' END AS status
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM topic_messages)))"""

VALID_MESSAGES = f"(SELECT * FROM {DECODED_MESSAGES} WHERE status = 'ok')"
LATEST_MESSAGES = latest_per_key_sql(
    "sample_id", VALID_MESSAGES, "published_at", "topic_partition", "topic_offset"
)

LATEST_PREDICTIONS = latest_per_key_sql(
    "sample_id", "prediction_log", "scored_at", "prediction_id"
)
LATEST_PREDICTIONS_PER_VERSION = latest_per_key_sql(
    "model_version, sample_id", "prediction_log", "scored_at", "prediction_id"
)
LATEST_LABELS = latest_per_key_sql(
    "sample_id",
    "annotations WHERE corrected_label IS NOT NULL",
    "annotated_at",
    "annotation_id",
)
LATEST_ENTRIES = latest_per_key_sql(
    "sample_id", "feature_store", "annotated_at", "annotation_id"
)

SERVING_MODELS = """(
SELECT * FROM model_registry
WHERE promoted_at IS NOT NULL AND model_version IN (SELECT model_version FROM forest_nodes))"""
CURRENT_VERSION = f"(SELECT arg_max(model_version, promoted_at) FROM {SERVING_MODELS})"

_MEASUREMENT_CASES = " ".join(
    f"WHEN '{name}' THEN {finite_or_null('s.' + name)}" for name in MEASUREMENTS
)
_CATEGORY_SPLIT_CASES = " ".join(
    f"WHEN '{name}' THEN list_contains(n.left_values, s.{name})" for name in CATEGORIES
)


def leaf_ctes_sql(samples_sql: str) -> str:
    """Build CTEs that number the samples (``routed``) and find their leaf nodes (``leaves``)."""
    return f"""
WITH RECURSIVE routed AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({samples_sql})),
walk(row_no, model_version, tree_no, node_no) AS (
    SELECT row_no, model_version, tree_no, node_no
    FROM routed JOIN forest_nodes USING (model_version) WHERE node_no = 0
    UNION ALL
    SELECT w.row_no, w.model_version, w.tree_no,
           CASE WHEN coalesce(CASE n.feature_name {_CATEGORY_SPLIT_CASES}
                              ELSE (CASE n.feature_name {_MEASUREMENT_CASES} END) <= n.threshold END,
                              n.missing_left)
                THEN n.left_no ELSE n.right_no END
    FROM walk w JOIN forest_nodes n USING (model_version, tree_no, node_no)
    JOIN routed s ON s.row_no = w.row_no
    WHERE n.left_no >= 0),
leaves AS (
    SELECT row_no, tree_no, class_shares
    FROM walk JOIN forest_nodes USING (model_version, tree_no, node_no) WHERE left_no < 0)"""


def score_samples_sql(samples_sql: str) -> str:
    """Build a subquery that scores each sample with the stored forest for its ``model_version``."""
    return f"""({leaf_ctes_sql(samples_sql)},
shares AS (
    SELECT row_no, slot, sum(share ORDER BY tree_no) / count(*) AS p
    FROM (SELECT row_no, tree_no, unnest(class_shares) AS share,
                 generate_subscripts(class_shares, 1) AS slot FROM leaves)
    GROUP BY row_no, slot)
SELECT routed.*, probabilities, list_max(probabilities) AS confidence,
       class_labels[list_position(probabilities, list_max(probabilities))] AS predicted_activity
FROM (SELECT row_no, list(p ORDER BY slot) AS probabilities FROM shares GROUP BY row_no)
JOIN routed USING (row_no) JOIN model_registry USING (model_version))"""
