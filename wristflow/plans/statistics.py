"""Queries for sample profiling, synthetic data generation and stream drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from wristflow.jobs.statistics import publish_statistics, synthesize_folder
from wristflow.operators import drift, profiling
from wristflow.operators.correlation import compute_correlations
from wristflow.operators.messages import compute_hourly_health, decode_valid_samples
from wristflow.operators.synthesis import SampleGenerator
from wristflow.plans.inputs import (
    load_cleaned_samples,
    publish_and_load_profile,
    statistics_table,
    topic_messages,
)
from wristflow.schema import MEASUREMENTS
from wristflow.sources.storage import materialize, scratch_folder


def publish_sample_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return count, mean, standard deviation and range per activity and measurement.

    Also publishes the sample generator's profile to the same catalog database.
    """
    table_name = statistics_table(spark, data_dir, "sample_statistics")
    publish_statistics(
        load_cleaned_samples(spark, data_dir),
        table_name.partition(".")[0],
        "sample_profile",
    )
    return spark.table(table_name)


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a catalog table of 101 quantiles per activity and measurement."""
    return spark.table(statistics_table(spark, data_dir, "sample_quantiles"))


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a catalog table of category counts and proportions per activity."""
    return spark.table(statistics_table(spark, data_dir, "sample_categories"))


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each sensor column."""
    return profiling.estimate_distinct_counts(load_cleaned_samples(spark, data_dir))


def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measurements."""
    return compute_correlations(load_cleaned_samples(spark, data_dir))


def synthesize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate twice as many samples as the cleaned data has, using only its saved profile."""
    n_samples = 2 * load_cleaned_samples(spark, data_dir).count()
    folder = scratch_folder(spark, "synthetic")
    return synthesize_folder(
        publish_and_load_profile(spark, data_dir), folder, n_samples
    )


def synthetic_sample_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measurement distributions between real and synthetic datasets of equal size."""
    generator = SampleGenerator.from_profile(publish_and_load_profile(spark, data_dir))
    synthetic_samples = generator.table(generator.n_source_samples)
    return drift.compute_measurement_drift(
        load_cleaned_samples(spark, data_dir), synthetic_samples
    ).toDF(
        "column_name",
        "n_real",
        "n_generated",
        "mean_real",
        "mean_generated",
        "ks_distance",
    )


def topic_measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution drift per measurement between the cleaned data and the topic."""
    # The comparison scans each input twice, and materializing is cheaper than decoding again.
    measurements = decode_valid_samples(topic_messages(spark, data_dir)).selectExpr(
        *MEASUREMENTS
    )
    materialized_measurements = materialize(measurements, "streamed-measurements")
    return drift.compute_measurement_drift(
        load_cleaned_samples(spark, data_dir), materialized_measurements
    )


def topic_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category and activity distributions between the cleaned data and the topic."""
    topic_samples = decode_valid_samples(topic_messages(spark, data_dir))
    return drift.compute_category_drift(
        load_cleaned_samples(spark, data_dir), topic_samples
    )


def topic_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, invalid message counts and latency to detect a failing producer."""
    return compute_hourly_health(topic_messages(spark, data_dir))
