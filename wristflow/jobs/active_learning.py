"""Active learning by uncertainty sampling: request labels for low-confidence samples and retrain."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wristflow.operators import classifier
from wristflow.operators.annotation import LOW_CONFIDENCE_THRESHOLD, get_latest_labels
from wristflow.operators.classifier import ForestSettings
from wristflow.operators.encoding import Census
from wristflow.operators.messages import with_latest_sample
from wristflow.schema import FEATURES, LABEL
from wristflow.sources import storage
from wristflow.sources.model_store import ModelStore


def get_annotated_pool(messages_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Return the latest version of each annotated sample in the stream, with its latest label."""
    labelled_df = with_latest_sample(get_latest_labels(annotations_df), messages_df)
    return labelled_df.selectExpr("sample_id", *FEATURES, f"corrected_label AS {LABEL}")


def run_active_learning(
    samples_df: DataFrame,
    pool_df: DataFrame,
    store_path: str,
    max_rounds: int = 3,
    threshold: float = LOW_CONFIDENCE_THRESHOLD,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Iteratively move low-confidence samples from the pool to the training set and retrain.

    Returns the pool with ``picked_round``, ``last_confidence`` and ``final_prediction``.
    ``store_path`` is a model store in which version n + 1 is the model trained after n rounds, and
    ``<store_path>/picks/<n>`` holds the scores and selections from round n. A rerun resumes from
    the last saved model.
    """
    spark = samples_df.sparkSession
    model_store = ModelStore(spark, store_path)
    remaining_df = pool_df.selectExpr(
        "*", "double(NULL) AS last_confidence", "int(NULL) AS picked_round"
    )
    selected_dfs: list[DataFrame] = []
    training_stats = classifier.training_census(samples_df)
    model = _load_or_fit_model(
        selected_dfs, samples_df, training_stats, model_store, settings
    )
    for round_number in range(1, max_rounds + 1):
        round_path = f"{store_path}/picks/{round_number}"
        if round_number + 1 not in model_store.versions():
            classifier.predict(remaining_df, model).select(
                *pool_df.columns,
                col("confidence").alias("last_confidence"),
                when(col("confidence") < threshold, round_number).alias("picked_round"),
            ).write.mode("overwrite").parquet(round_path)
        scored_df = storage.read_folder(spark, round_path, remaining_df.schema)
        selected_df = scored_df.filter("picked_round IS NOT NULL")
        remaining_df = scored_df.filter("picked_round IS NULL")
        if selected_df.isEmpty():
            break
        selected_dfs.append(selected_df)
        training_stats += classifier.training_census(selected_df)
        model = _load_or_fit_model(
            selected_dfs, samples_df, training_stats, model_store, settings
        )
    model_store.promote(len(selected_dfs) + 1)
    full_pool_df = reduce(DataFrame.union, selected_dfs, remaining_df)
    return classifier.with_predictions(full_pool_df, final_prediction=model)


def _load_or_fit_model(
    selected_dfs: Sequence[DataFrame],
    samples_df: DataFrame,
    training_stats: Census,
    model_store: ModelStore,
    settings: ForestSettings,
) -> PipelineModel:
    """Load this round's model if an earlier run saved it; otherwise fit and save it."""
    version = len(selected_dfs) + 1
    if version in model_store.versions():
        return model_store.load(version)
    columns = ("string(sample_id) AS sample_id", *FEATURES, LABEL)
    training_dfs = (df.selectExpr(*columns) for df in (samples_df, *selected_dfs))
    model = classifier.train_classifier(
        reduce(DataFrame.union, training_dfs), settings, training_stats
    )
    model_store.save(model)
    return model
