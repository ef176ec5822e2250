"""Parsing and cleaning of staged CSV lines, with data quality reports on the dropped records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    try_divide,
    when,
)

from wristflow.functions import csv_records
from wristflow.functions.hashing import sensor_content_hash
from wristflow.functions.values import expand_struct, quoted
from wristflow.schema import LABEL, MEASUREMENTS, SENSOR_COLUMNS, STAMP

# Required columns for each cleaning policy.
CLEANING_POLICIES = {"labelled": (LABEL,), "complete": SENSOR_COLUMNS}


def _has_values(columns: Sequence[str]) -> Column:
    null_checks = [f"{quoted(name)} IS NOT NULL" for name in columns]
    nan_checks = [
        f"NOT isnan({quoted(name)})" for name in columns if name in MEASUREMENTS
    ]
    return expr(" AND ".join(null_checks + nan_checks))


def is_clean(policy: str) -> Column:
    """Return a predicate that is true for samples that satisfy the cleaning policy."""
    if policy not in CLEANING_POLICIES:
        raise ValueError(
            f"Unknown cleaning policy {policy!r}; choose from {sorted(CLEANING_POLICIES)}"
        )
    return _has_values(CLEANING_POLICIES[policy])


def keep_labelled(samples: DataFrame) -> DataFrame:
    """Return the samples that have a label. Other columns may have missing values."""
    return samples.filter(is_clean("labelled"))


def keep_complete(
    samples: DataFrame, columns: Sequence[str] = SENSOR_COLUMNS
) -> DataFrame:
    """Return the samples with no null or NaN in ``columns``. Infinite values are allowed."""
    return samples.filter(_has_values(columns))


def clean_ratio_metrics(policy: str) -> list[Column]:
    """Return aggregates ``n_total``, ``n_clean`` and ``pct_clean`` for ``agg`` or ``observe``."""
    n_total = count("*")
    n_clean = count_if(is_clean(policy))
    return [
        n_total.alias("n_total"),
        n_clean.alias("n_clean"),
        try_divide(n_clean * 100.0, n_total).alias("pct_clean"),
    ]


def with_sample_id(samples: DataFrame) -> DataFrame:
    """Add ``sample_id`` as a content hash of the readings, unless the column already exists.

    Identical readings share an id, so a duplicated file cannot leak data across a holdout split.
    """
    if "sample_id" in samples.columns:
        return samples
    return samples.select(sensor_content_hash().alias("sample_id"), "*")


def parse_records(records: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the twenty typed sensor columns, dropping malformed records."""
    line = col("line_text")
    passthrough_columns = [name for name in records.columns if name != "line_text"]
    well_formed = records.filter(csv_records.is_well_formed(line))
    return well_formed.select(
        *passthrough_columns, expand_struct(csv_records.parse_record(line))
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~csv_records.is_blank(col("line_text")))


def find_header_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``line_no`` of each file's header (its first non-blank line)."""
    return (
        _drop_blank_lines(lines)
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
    )


def find_malformed_records(lines: DataFrame) -> DataFrame:
    """Return the records that fail to parse, with the rejection reason and the offending column.

    ``lines`` has ``file_name``, ``line_no`` and ``line_text``. Only rejected lines reach the
    anti-join that excludes headers. Its key includes the line number, so large files cause no skew.
    """
    line = col("line_text")
    bad_column = col("bad_column")
    reason = (
        when(bad_column.isNull(), "field_count")
        .when(bad_column == STAMP, "bad_stamp")
        .otherwise("bad_number")
    )
    return (
        _drop_blank_lines(lines)
        .filter(~csv_records.is_well_formed(line))
        .join(find_header_lines(lines), ["file_name", "line_no"], "left_anti")
        .withColumn("bad_column", csv_records.first_unreadable_column(line))
        .select(
            "file_name", "line_no", reason.alias("reason"), "bad_column", "line_text"
        )
    )


def compute_clean_ratio_by_file(lines: DataFrame) -> DataFrame:
    """Count the records each policy keeps per file, plus a total row with a null ``file_name``.

    Each line's grade is the number of quality checks it passes. Headers are counted as records and
    then subtracted using the grade of each file's first non-blank line, so the lines are scanned
    once and never shuffled.
    """
    line = col("line_text")
    count_columns = ("n_records", "n_well_formed", "n_labelled", "n_complete")
    parsed = lines.withColumn("well_formed", csv_records.is_well_formed(line)).select(
        "file_name",
        when(~csv_records.is_blank(line), col("line_no")).alias("position"),
        "well_formed",
        expand_struct(when(col("well_formed"), csv_records.parse_record(line))),
    )
    quality_checks = (
        isnotnull("position"),
        col("well_formed"),
        is_clean("labelled"),
        is_clean("complete"),
    )
    graded = parsed.withColumn(
        "grade", sum(check.cast("int") for check in quality_checks)
    )
    header_grade = "coalesce(min_by(grade, position), 0)"
    per_file = graded.groupBy("file_name").agg(
        *(
            expr(
                f"count_if(grade >= {grade}) - int({header_grade} >= {grade}) AS {name}"
            )
            for grade, name in enumerate(count_columns, start=1)
        )
    )
    # A rollup of empty input returns no rows, so seed the total row.
    seed_row = lines.sparkSession.sql("SELECT string(NULL) AS file_name")
    return (
        per_file.selectExpr(
            "explode(array(file_name, NULL)) AS file_name", *count_columns
        )
        .unionByName(seed_row, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .selectExpr(
            "*",
            "try_divide(100D * n_labelled, n_well_formed) AS pct_labelled",
            "try_divide(100D * n_complete, n_well_formed) AS pct_complete",
        )
    )
