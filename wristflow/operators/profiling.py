"""Descriptive statistics of samples. Null, NaN and infinite measurements all count as missing.

Each function aggregates map-side, so only partial aggregates per activity and column are shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, inline, posexplode, try_divide

from wristflow.functions.values import finite, finite_sql, quoted, string_array_literal
from wristflow.operators.sizing import coalesce_for_aggregation
from wristflow.schema import CATEGORIES, LABEL, MEASUREMENTS, SENSOR_COLUMNS

QUANTILE_STEPS = 100

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# A single task merges all sketches for a given group and scan. Scanning columns in small batches
# parallelizes the merge and adds almost no I/O on a columnar table.
_SKETCHES_PER_SCAN = 4
# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def unpivot_measurements(
    samples: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per sample and measurement.

    ``slot`` is the measurement's index in ``columns``, and ``value`` is null unless finite. A few
    aggregates in long format generate much less code than repeating them for sixteen columns.
    """
    values_sql = ", ".join(map(finite_sql, columns))
    return samples.selectExpr(
        *map(quoted, id_columns), f"posexplode(array({values_sql})) AS (slot, value)"
    )


def slot_name(columns: Sequence[str]) -> Column:
    """Map a ``slot`` index to its ``column_name``."""
    return get(string_array_literal(columns), "slot").alias("column_name")


def _sketch_columns(
    samples: DataFrame, columns: Sequence[str], agg_template: str, by: Sequence[str]
) -> DataFrame:
    """Aggregate the columns in wide format, then unpivot to one row per group and column.

    ``agg_template`` lists SQL aggregates with ``{x}`` as the column placeholder. The input is not
    unpivoted first, because Spark falls back to sort-based aggregation for sketches once a task
    sees more than 128 groups.
    """
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {agg_template.format(x=quoted(name))})"
        for name in columns
    )
    wide_df = (
        coalesce_for_aggregation(samples)
        .groupBy(*by)
        .agg(F.expr(f"array({structs_sql})").alias("columns"))
    )
    return wide_df.select(*by, inline("columns"))


def compute_moments(
    samples: DataFrame,
    columns: Sequence[str] = MEASUREMENTS,
    by: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Compute ``n``, ``n_missing``, ``mean``, sample ``stddev`` and min/max per group and column."""
    statistics = {
        "n": "count(value)",
        "n_missing": "count(*) - count(value)",
        "mean": "avg(value)",
        "stddev": "stddev_samp(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return (
        unpivot_measurements(samples, columns, by)
        .groupBy(*by, "slot")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in statistics.items()))
        .select(*by, slot_name(columns), *statistics)
    )


def merge_moments(
    first: DataFrame, second: DataFrame, by: Sequence[str] = (LABEL,)
) -> DataFrame:
    """Merge two ``compute_moments`` results into the moments of the combined samples."""
    keys = [*by, "column_name"]
    group_window = Window.partitionBy(*keys)
    joint_mean = try_divide(
        F.sum(F.expr("n * mean")).over(group_window), F.sum("n").over(group_window)
    )
    sum_of_squares_sql = (
        "(n - 1) * coalesce(stddev * stddev, 0) + n * pow(mean - joint_mean, 2)"
    )
    return (
        first.unionByName(second)
        .withColumn("joint_mean", joint_mean)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n_missing) AS n_missing"),
            F.expr("max(joint_mean) AS mean"),
            F.expr(
                f"sqrt(try_divide(sum({sum_of_squares_sql}), sum(n) - 1)) AS stddev"
            ),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
        )
    )


def inner_quantile_probabilities_sql() -> str:
    """Return a SQL array of the quantile curve's probabilities, excluding 0 and 1."""
    return f"array({', '.join(f'{step / QUANTILE_STEPS}D' for step in range(1, QUANTILE_STEPS))})"


def quantile_curve_sql(expr: str) -> str:
    """Return a SQL aggregate that yields the 101 quantiles of ``expr``, or null if it has no values."""
    inner_quantiles_sql = f"percentile_approx({expr}, {inner_quantile_probabilities_sql()}, {_QUANTILE_ACCURACY})"
    return f"concat(array(min({expr})), {inner_quantiles_sql}, array(max({expr})))"


def compute_quantile_curves(
    samples: DataFrame,
    columns: Sequence[str] = MEASUREMENTS,
    by: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Compute ``n`` and an array of 101 ``quantiles`` for each group and column with finite values.

    The endpoints are the exact minimum and maximum; the rest are estimated with a mergeable sketch.
    """
    agg_template = f"count({{x}}) AS n, {quantile_curve_sql('{x}')} AS quantiles"
    finite_values = samples.select(*by, *map(finite, columns))
    batch_curves = (
        _sketch_columns(
            finite_values, columns[start : start + _SKETCHES_PER_SCAN], agg_template, by
        )
        for start in range(0, len(columns), _SKETCHES_PER_SCAN)
    )
    return reduce(DataFrame.union, batch_curves).filter("n > 0")


def compute_quantiles(
    samples: DataFrame,
    columns: Sequence[str] = MEASUREMENTS,
    by: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Compute the quantile curves, exploded to one row per integer ``pct`` from 0 to 100."""
    exploded_quantiles = posexplode("quantiles").alias("pct", "quantile_value")
    quantiles_df = compute_quantile_curves(samples, columns, by).select(
        *by, "column_name", "n", exploded_quantiles
    )
    return quantiles_df.select(*by, "column_name", "pct", "n", "quantile_value")


def value_counts(
    samples: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per group, ``column_name`` and ``category_value``, including nulls."""
    long_df = samples.unpivot(list(by), list(columns), "column_name", "category_value")
    return long_df.groupBy(*by, "column_name", "category_value").agg(
        count("*").alias("n")
    )


def compute_category_shares(
    samples: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute each category value's ``share`` of its activity and the activity's ``label_share``."""
    counts = value_counts(samples, columns, [LABEL])
    # Every sample is counted once per column, so the activity totals can be derived from the counts.
    label_counts = counts.groupBy(LABEL).agg(
        F.expr(f"sum(n) DIV {len(columns)} AS n_label")
    )
    n_total = label_counts.agg(F.sum("n_label")).scalar()
    return (
        counts.join(label_counts, LABEL)
        .withColumns(
            {"share": F.expr("n / n_label"), "label_share": col("n_label") / n_total}
        )
        .drop("n_label")
    )


def estimate_distinct_counts(
    samples: DataFrame, columns: Sequence[str] = SENSOR_COLUMNS
) -> DataFrame:
    """Compute exact present and missing counts and an approximate distinct count per column."""

    def hash_column_sql(name: str) -> str:
        # Adding zero normalizes -0.0 to 0.0. Hashing lets the sketch count empty strings and timestamps.
        value_sql = f"{finite_sql(name)} + 0D" if name in MEASUREMENTS else quoted(name)
        return f"IF({value_sql} IS NULL, NULL, xxhash64({value_sql})) AS {quoted(name)}"

    agg_template = (
        "count({x}) AS n_present, count(*) - count({x}) AS n_absent, "
        f"hll_sketch_estimate(hll_sketch_agg({{x}}, {_SKETCH_BITS})) AS approx_distinct"
    )
    return _sketch_columns(
        samples.selectExpr(*map(hash_column_sql, columns)), columns, agg_template, by=()
    )
