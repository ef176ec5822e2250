"""Feature engineering queries over the cleaned samples."""

from pyspark.sql import DataFrame, SparkSession

from wristflow.jobs.training import index_processed
from wristflow.operators import features
from wristflow.operators.encoding import FeatureEncoder
from wristflow.plans.inputs import load_cleaned_samples, samples_path
from wristflow.schema import CATEGORIES, LABEL, MEASUREMENTS, TEXT_COLUMNS
from wristflow.sources.storage import overwrite_folder, scratch_folder


def fit_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a frequency-ordered vocabulary for both categorical columns and the label."""
    vocabulary = features.build_vocabulary_table(
        load_cleaned_samples(spark, data_dir), TEXT_COLUMNS
    )
    return overwrite_folder(vocabulary, scratch_folder(spark, "vocabulary"))


def index_processed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categorical columns of the processed samples; nulls get the next unused index."""
    indexed = index_processed(spark, samples_path(data_dir), handle_invalid="keep")
    return indexed.select(
        "sample_id", *CATEGORIES, *(f"{name}_indexed" for name in CATEGORIES)
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode both categorical columns, dropping the rarest level and rows with nulls."""
    samples = load_cleaned_samples(spark, data_dir).select("sample_id", *CATEGORIES)
    return features.one_hot_encode(
        samples.dropna(), features.fit_vocabularies(samples)
    ).drop(*CATEGORIES)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each sample's classifier input from imputed measurements and one-hot categories."""
    samples = load_cleaned_samples(spark, data_dir)
    return samples.select("sample_id", LABEL, FeatureEncoder().fit(samples).as_array())


def index_vector_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build measurement vectors, indexing slots with at most 20 distinct values as categorical."""
    samples = load_cleaned_samples(spark, data_dir).selectExpr(
        "sample_id", *MEASUREMENTS
    )
    return features.index_slots(samples)


def tokenize_activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sample's label into lowercase tokens."""
    labels = load_cleaned_samples(spark, data_dir).select("sample_id", LABEL)
    return features.tokenize(labels, LABEL).drop(LABEL)
