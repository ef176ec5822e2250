"""Tests that synthetic samples match the real distribution and depend only on profile and seed."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from wristflow.operators.profiling import value_counts
from wristflow.plans import statistics
from wristflow.plans.inputs import load_cleaned_samples
from wristflow.schema import CATEGORIES, LABEL, MEASUREMENTS


def group_by_label(rows: list) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[LABEL]].append(row)
    return groups


def finite_values(rows: list, column: str) -> np.ndarray:
    values = np.array([row[column] for row in rows], dtype=float)
    return np.sort(values[np.isfinite(values)])


def assert_same_category_frequencies(
    synthetic: list, real: list, column: str, tolerance: float
) -> None:
    synthetic_counts, real_counts = (
        Counter(row[column] for row in rows) for rows in (synthetic, real)
    )
    assert synthetic_counts.keys() <= real_counts.keys()
    for value, count in real_counts.items():
        assert (
            abs(synthetic_counts[value] / len(synthetic) - count / len(real))
            <= tolerance
        )


def assert_same_numeric_distribution(
    synthetic: list, real: list, column: str, tolerance: float
) -> None:
    synthetic_values = finite_values(synthetic, column)
    real_values = finite_values(real, column)
    assert len(synthetic_values) == sum(row[column] is not None for row in synthetic)
    assert (
        not len(synthetic_values)
        or real_values[0]
        <= synthetic_values[0]
        <= synthetic_values[-1]
        <= real_values[-1]
    )
    points = np.concatenate([synthetic_values, real_values, [np.inf]])
    synthetic_cdf = np.searchsorted(synthetic_values, points, "right") / len(synthetic)
    real_cdf = np.searchsorted(real_values, points, "right") / len(real)
    assert np.abs(synthetic_cdf - real_cdf).max() <= tolerance


def assert_same_distribution(synthetic: list, real: list) -> None:
    assert_same_category_frequencies(synthetic, real, LABEL, 3 / len(synthetic) ** 0.5)
    real_groups = group_by_label(real)
    for label, rows in group_by_label(synthetic).items():
        tolerance = 0.02 + 3 / len(rows) ** 0.5
        for column in CATEGORIES:
            assert_same_category_frequencies(
                rows, real_groups[label], column, tolerance
            )
        for column in MEASUREMENTS:
            assert_same_numeric_distribution(
                rows, real_groups[label], column, tolerance
            )


def test_fidelity_report_ks_distances_are_within_tolerance(spark, data_dir):
    real = load_cleaned_samples(spark, data_dir).collect()
    report = statistics.synthetic_sample_fidelity(spark, data_dir).collect()
    assert sorted(row.column_name for row in report) == sorted(MEASUREMENTS)
    for row in report:
        assert row.n_real == len(finite_values(real, row.column_name))
        assert 0 < row.ks_distance <= 0.02 + 3 / row.n_generated**0.5
