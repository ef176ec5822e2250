"""Streaming ingestion of raw data from new CSV files and topic messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wristflow.operators import profiling, synthesis
from wristflow.operators.cleaning import is_clean, keep_labelled
from wristflow.operators.messages import (
    decode_keeping_invalid_payloads,
    decode_valid_samples,
)
from wristflow.schema import MESSAGE_DDL, MESSAGE_KEY, SENSOR_DDL
from wristflow.sources import storage
from wristflow.sources.model_store import load_encoding
from wristflow.sources.staging import stream_staged_samples
from wristflow.streaming import runner

CLEANED_DDL = f"file_name string, {SENSOR_DDL}"
DECODED_DDL = f"{MESSAGE_DDL}, status string, {SENSOR_DDL}"
ENCODED_DDL = "topic_partition bigint, topic_offset bigint, sample_id bigint, features array<double>"


def start_cleaning(
    spark: SparkSession,
    staging_folder: str,
    processed_folder: str,
    policy: str = "labelled",
    interval: str | None = None,
) -> StreamingQuery:
    """Clean staged files as they arrive and append their samples with schema ``CLEANED_DDL``."""
    samples = stream_staged_samples(spark, staging_folder)
    return runner.append_to_folder(
        samples.filter(is_clean(policy)), processed_folder, interval
    )


def start_decoding(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Decode messages into a table with schema ``DECODED_DDL``, partitioned by status.

    Typed samples go to ``status=ok``. The other partitions quarantine invalid messages and are the
    only ones to retain the raw payload. A single sink writes both, so each message is parsed and
    committed once.
    """
    partitioned_writer = decode_keeping_invalid_payloads(
        messages
    ).writeStream.partitionBy("status")
    writer = partitioned_writer.format("parquet").option("path", folder)
    return runner.start(writer, folder, interval)


def start_encoding(
    messages: DataFrame, encoding_path: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Apply a saved encoding to valid messages and append features with schema ``ENCODED_DDL``."""
    features = load_encoding(messages.sparkSession, encoding_path).as_array()
    encoded_df = decode_valid_samples(messages).select(
        *MESSAGE_KEY, "sample_id", features
    )
    return runner.append_to_folder(encoded_df, folder, interval)


def start_statistics_updates(
    messages: DataFrame, statistics_table: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update a table of ``profiling.compute_moments`` statistics from labelled messages."""
    moments = profiling.compute_moments(keep_labelled(decode_valid_samples(messages)))
    return _start_table_refresh(
        moments, profiling.merge_moments, statistics_table, folder, interval
    )


def start_profile_updates(
    messages: DataFrame, profile_table: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the saved profile from labelled messages so that synthetic data reflects them too."""
    profile = synthesis.running_profile(keep_labelled(decode_valid_samples(messages)))
    return _start_table_refresh(
        profile, synthesis.merge_profiles, profile_table, folder, interval
    )


def _start_table_refresh(
    aggregate_df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    table: str,
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Continuously refresh a catalog table by merging its baseline with a streaming aggregate.

    The first run snapshots the table to ``folder`` as the baseline, and Spark's state store holds
    the streaming aggregate. Each micro-batch overwrites the table with the merge of the two, so
    replays do not double-count and rounding errors do not accumulate.
    """
    spark = aggregate_df.sparkSession
    baseline_path = f"{folder}/baseline"
    if not storage.exists(spark, f"{folder}/baseline.json"):
        storage.overwrite_folder(spark.table(table), baseline_path)
        storage.write_json_record(spark, f"{folder}/baseline.json", {"table": table})

    def refresh_table(batch_df: DataFrame, _: int) -> None:
        baseline_df = storage.read_folder(spark, baseline_path, batch_df.schema)
        merge(baseline_df, batch_df).write.insertInto(table, overwrite=True)

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(refresh_table)
    return runner.start(writer, folder, interval)
