"""Reference implementations and order-insensitive table assertions with float tolerance."""

import hashlib
import math
import os
from collections import Counter
from datetime import datetime

import duckdb

from wristflow.schema import LABEL
from wristflow.sources.tables import TABLE_SCHEMAS, table_path


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, datetime):
        return (1, value.replace(tzinfo=None))
    return (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return _sort_key(left) == _sort_key(right)


def _sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=_sort_key
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists have the same rows in any order, counting duplicates."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def is_held_out(sample_id: int) -> bool:
    """Return whether a sample is in the holdout split, computed without Spark."""
    return hashlib.md5(f"42:split:{sample_id}".encode()).hexdigest() >= "cccccccd"


def assign_fold(key: int) -> int:
    """Assign a key to one of three folds, computed without Spark."""
    return int(hashlib.md5(f"42:fold:{key}".encode()).hexdigest()[:8], 16) % 3


def accuracy(
    rows: list, prediction_col: str = "predicted_activity", label_col: str = LABEL
) -> float:
    return sum(row[prediction_col] == row[label_col] for row in rows) / len(rows)


def reference_weighted_f1(
    rows: list, prediction_col: str = "predicted_activity"
) -> float:
    """Compute the support-weighted F1 score from collected rows."""
    support, predicted_counts = (
        Counter(row[name] for row in rows) for name in (LABEL, prediction_col)
    )
    true_positives = Counter(
        row[LABEL] for row in rows if row[LABEL] == row[prediction_col]
    )
    scores = (
        n * 2 * true_positives[label] / (n + predicted_counts[label])
        for label, n in support.items()
    )
    return sum(scores) / len(rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB result of ``sql``."""
    columns, rows = run_sql(sql, data_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, rows)
