"""DuckDB reference queries for ``plans.features``."""

from wristflow.plans.inputs_sql import CLEANED, finite_or_null, unpivot_text_columns_sql
from wristflow.schema import CATEGORIES, LABEL, MEASUREMENTS

VOCABULARIES = f"""
SELECT column_name, category_value,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value)::INT - 1
           AS category_index,
       count(*) AS n
FROM {unpivot_text_columns_sql(CLEANED)} WHERE category_value IS NOT NULL GROUP BY column_name, category_value"""

_KNOWN_VALUES = ", ".join(
    f"coalesce(list(category_value ORDER BY category_index) FILTER (column_name = '{name}'), [])"
    f" AS known_{name}"
    for name in CATEGORIES
)
_MEANS = ", ".join(
    f"avg({finite_or_null(name)}) AS mean_{name}" for name in MEASUREMENTS
)

# A single row with the vocabularies and means fitted on the cleaned samples.
ENCODING = (
    f"(SELECT {_KNOWN_VALUES} FROM ({VOCABULARIES})), (SELECT {_MEANS} FROM {CLEANED})"
)


def _one_hot_sql(name: str) -> str:
    return f"list_transform(known_{name}, lambda v: (v IS NOT DISTINCT FROM {name})::DOUBLE)"


_IMPUTED_MEASUREMENTS = ", ".join(
    f"coalesce({finite_or_null(name)}, mean_{name}, 0)" for name in MEASUREMENTS
)
FEATURE_ARRAY = " || ".join(
    [f"[{_IMPUTED_MEASUREMENTS}]", *map(_one_hot_sql, CATEGORIES)]
)

_INDEXES = ", ".join(
    f"coalesce(list_position(known_{name}, {name}) - 1, len(known_{name}))::DOUBLE"
    f" AS {name}_indexed"
    for name in CATEGORIES
)
INDEXED_CATEGORIES = f"""
SELECT sample_id, {", ".join(CATEGORIES)}, {_INDEXES} FROM {CLEANED}, {ENCODING}"""

ONE_HOT_VECTORS = f"""
SELECT sample_id,
       {", ".join(f"array_pop_back({_one_hot_sql(name)}) AS {name}_vector" for name in CATEGORIES)}
FROM {CLEANED}, {ENCODING} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in CATEGORIES)}"""

FEATURE_VECTORS = f"""
SELECT sample_id, {LABEL}, {FEATURE_ARRAY} AS features FROM {CLEANED}, {ENCODING}"""

INDEXED_SLOTS = f"""
WITH cells AS (
    SELECT sample_id, unnest(range({len(MEASUREMENTS)}))::INT AS slot,
           unnest([{", ".join(MEASUREMENTS)}])::DOUBLE AS x
    FROM {CLEANED} WHERE {" AND ".join(f"isfinite({name})" for name in MEASUREMENTS)}),
numbers AS (
    SELECT slot, x, row_number() OVER (PARTITION BY slot ORDER BY x != 0, x) - 1 AS number
    FROM (SELECT DISTINCT slot, x FROM cells) QUALIFY count(*) OVER (PARTITION BY slot) <= 20)
SELECT sample_id, list(coalesce(number, x) ORDER BY slot) AS features,
       (SELECT coalesce(list(DISTINCT slot ORDER BY slot), []) FROM numbers) AS categorical_slots
FROM cells LEFT JOIN numbers USING (slot, x) GROUP BY sample_id"""

_SEPARATOR = r"[ \t\n\x0B\f\r]"
LABEL_TOKENS = f"""
SELECT sample_id, tokens, len(tokens)::INT AS n_tokens
FROM (
    SELECT sample_id, regexp_replace(lower({LABEL}), '{_SEPARATOR}+$', '') AS words,
           CASE WHEN words = '' AND {LABEL} != '' THEN []
                ELSE regexp_split_to_array(words, '{_SEPARATOR}') END AS tokens
    FROM {CLEANED})"""
