"""Pairwise measurement correlations, computed over the rows where both values are finite.

MLlib's correlation matrix requires complete rows, and 120 separate ``corr`` aggregates are several
times slower than vectorized arithmetic. Instead, each task reduces its Arrow batches to centered
sums per column pair, which Spark then merges. Centering limits precision loss from large outliers.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wristflow.operators.sizing import create_local_dataframe
from wristflow.schema import MEASUREMENTS

_PAIR_STAT_FIELDS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
)


def _compute_pair_stats(a: np.ndarray, b: np.ndarray) -> tuple[float, ...]:
    mean_a, mean_b = a.mean(), b.mean()
    dev_a, dev_b = a - mean_a, b - mean_b
    products = ((dev_a * dev_a).sum(), (dev_b * dev_b).sum(), (dev_a * dev_b).sum())
    return (
        float(len(a)),
        mean_a,
        mean_b,
        *products,
        a.min(),
        b.min(),
        a.max(),
        b.max(),
    )


def _merge_pair_stats(stats: np.ndarray) -> list[float]:
    """Merge rows of partial statistics, laid out as ``_PAIR_STAT_FIELDS``, into one row."""
    n, means = stats[:, 0], stats[:, 1:3]
    mean = np.average(means, axis=0, weights=n)
    dev_a, dev_b = (means - mean).T
    correction = [
        (n * dev_a * dev_a).sum(),
        (n * dev_b * dev_b).sum(),
        (n * dev_a * dev_b).sum(),
    ]
    products = stats[:, 3:6].sum(axis=0) + correction
    return [
        n.sum(),
        *mean,
        *products,
        *stats[:, 6:8].min(axis=0),
        *stats[:, 8:].max(axis=0),
    ]


def _aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into at most one row of statistics per column pair."""
    partials: dict[int, list] = {}
    for batch in batches:
        values = [
            column.to_numpy(zero_copy_only=False).astype(float)
            for column in batch.columns
        ]
        is_finite = [np.isfinite(column) for column in values]
        for pair, (a, b) in enumerate(combinations(range(len(values)), 2)):
            mask = is_finite[a] & is_finite[b]
            if mask.any():
                partials.setdefault(pair, []).append(
                    _compute_pair_stats(values[a][mask], values[b][mask])
                )
    if partials:
        stats = np.array(
            [_merge_pair_stats(np.array(rows)) for rows in partials.values()]
        )
        yield pa.RecordBatch.from_pydict(
            {"pair": list(partials), **dict(zip(_PAIR_STAT_FIELDS, stats.T))}
        )


def compute_correlations(
    samples: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n`` and the Pearson ``correlation`` per column pair.

    The coefficient is null if the pair has no valid rows or either column is constant over them.
    """
    names = sorted(columns)
    ddl = "pair bigint, " + ", ".join(f"{name} double" for name in _PAIR_STAT_FIELDS)
    partition_stats = samples.select(*names).mapInArrow(_aggregate_partition, ddl)

    def center_mean(mean_col: str):
        window = Window.partitionBy("pair")
        return col(mean_col) - F.sum(expr(f"n * {mean_col}")).over(window) / F.sum(
            "n"
        ).over(window)

    coefficient = (
        "try_divide(sum(ab + n * off_a * off_b), "
        "sqrt(sum(aa + n * off_a * off_a)) * sqrt(sum(bb + n * off_b * off_b)))"
    )
    has_variance = "min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    correlations = (
        partition_stats.withColumns(
            {"off_a": center_mean("mean_a"), "off_b": center_mean("mean_b")}
        )
        .groupBy("pair")
        .agg(
            expr("bigint(sum(n)) AS n"),
            expr(
                f"IF({has_variance}, greatest(-1D, least(1D, {coefficient})), NULL) AS correlation"
            ),
        )
    )
    pairs = create_local_dataframe(
        samples.sparkSession,
        [(pair, a, b) for pair, (a, b) in enumerate(combinations(names, 2))],
        "pair bigint, column_a string, column_b string",
    )
    return pairs.join(correlations, "pair", "left").selectExpr(
        "column_a", "column_b", "coalesce(n, 0) AS n", "correlation"
    )
