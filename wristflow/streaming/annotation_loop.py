"""Annotation feedback loop: score, queue, store corrections, retrain monthly, promote if better.

Messages and annotations arrive as a single event stream ordered by month. Retraining is triggered
by event time rather than processing time, so replaying recorded events reproduces the decisions of
the live run. Each month of a micro-batch is a step that writes its own partitions and never reads
data from later steps. A month's serving decision is persisted before it takes effect and reused on
retry, so a restart causes no data loss, duplicates or changed results.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from wristflow.functions.clock import next_utc_month
from wristflow.functions.hashing import is_held_out
from wristflow.jobs.training import challenge
from wristflow.operators import classifier, corrections
from wristflow.operators.annotation import LOW_CONFIDENCE_THRESHOLD, get_latest_labels
from wristflow.operators.classifier import ForestSettings, NoTrainingData
from wristflow.operators.messages import decode_valid_samples
from wristflow.operators.ordering import get_latest_per_key
from wristflow.operators.sizing import cached, collect_bounded, prefilter_by_keys
from wristflow.schema import (
    ANNOTATION_DDL,
    FEATURE_STORE_DDL,
    LABEL,
    MESSAGE_DDL,
    MESSAGE_KEY,
    SENSOR_DDL,
    select_ddl,
)
from wristflow.sources import storage
from wristflow.sources.model_store import ModelStore
from wristflow.streaming import runner
from wristflow.streaming.predictor import SCORED_DDL

_TABLE_SCHEMAS = {
    "predictions": f"{SCORED_DDL}, queued boolean, n_corrections bigint, candidate_f1 double",
    "annotation_queue": f"{SCORED_DDL}, published_at timestamp, {SENSOR_DDL}",
    "labels": ANNOTATION_DDL,
    "feature_store": FEATURE_STORE_DDL,
}
# Upper bound on the number of months between the years 1 and 9999.
_MAX_MONTHS = 120_000


def union_as_events(messages: DataFrame, annotations: DataFrame) -> DataFrame:
    """Union both inputs and add ``month``, the end of each row's UTC month in epoch seconds."""
    events = messages.unionByName(annotations, allowMissingColumns=True)
    timestamped_df = events.withColumn("time", coalesce("published_at", "annotated_at"))
    return timestamped_df.withColumn(
        "month", unix_seconds(next_utc_month("time"))
    ).drop("time")


class Step(NamedTuple):
    micro_batch: int
    month: int


class ServingDecision(NamedTuple):
    """The model version serving a month, and the results of any retraining that preceded it."""

    serving_version: int
    n_corrections: int | None = None
    candidate_f1: float | None = None
    former_f1: float | None = None
    promoted: bool = False


@dataclass(frozen=True)
class AnnotationLoop:
    """A streaming job that scores messages, stores label corrections and retrains monthly.

    ``samples`` holds the labelled recordings, and ``models`` must have a serving version.
    """

    samples: DataFrame
    models: ModelStore
    folder: str
    threshold: float = LOW_CONFIDENCE_THRESHOLD
    settings: ForestSettings = ForestSettings()

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on the output of ``union_as_events``."""
        return runner.for_each_batch(events, self._work_off, self.folder, interval)

    def read(self, table: str, up_to: Step | None = None) -> DataFrame:
        """Read an output table, optionally up to and including a given step.

        ``table`` is ``predictions``, ``annotation_queue``, ``labels`` or ``feature_store``.
        """
        ddl = f"{_TABLE_SCHEMAS[table]}, micro_batch bigint, month bigint"
        df = storage.read_folder(self.models.spark, f"{self.folder}/{table}", ddl)
        if up_to:
            same_batch_filter = (
                f"micro_batch = {up_to.micro_batch} AND month <= {up_to.month}"
            )
            df = df.filter(f"micro_batch < {up_to.micro_batch} OR {same_batch_filter}")
        return df.drop(*Step._fields)

    def report(self) -> DataFrame:
        """Return all predictions, with ``stored_label`` populated for corrected samples."""
        entries = corrections.current_entries(self.read("feature_store"))
        stored_labels = entries.selectExpr("sample_id", f"{LABEL} AS stored_label")
        return self.read("predictions").join(stored_labels, "sample_id", "left")

    def _write(self, df: DataFrame, table: str, step: Step) -> DataFrame:
        path = (
            f"{self.folder}/{table}/micro_batch={step.micro_batch}/month={step.month}"
        )
        storage.overwrite_folder(select_ddl(df, _TABLE_SCHEMAS[table]), path)
        return storage.read_folder(self.models.spark, path, _TABLE_SCHEMAS[table])

    def _work_off(self, batch_df: DataFrame, batch_id: int) -> None:
        months = collect_bounded(
            batch_df.select("month").distinct(), _MAX_MONTHS, "months"
        )
        for step in sorted(Step(batch_id, row.month) for row in months):
            events = batch_df.filter(col("month") == step.month)
            labels = self._write(
                events.filter("corrected_label IS NOT NULL"), "labels", step
            )
            queued_ids = self._score(events.filter("published_at IS NOT NULL"), step)
            self._store_corrections(labels.select("sample_id").union(queued_ids), step)

    def _score(self, messages: DataFrame, step: Step) -> DataFrame:
        """Score valid messages and return the IDs of the samples queued for annotation."""
        with cached(
            decode_valid_samples(select_ddl(messages, MESSAGE_DDL))
        ) as valid_df:
            if not valid_df.count():
                return storage.create_empty_dataframe(
                    self.models.spark, "sample_id bigint"
                )
            decision = self._decide(step)
            scored_df = classifier.predict(
                valid_df, self.models.load(decision.serving_version)
            )
            predictions = scored_df.withColumns(
                {
                    "model_version": lit(decision.serving_version).cast("bigint"),
                    "queued": col("confidence") < self.threshold,
                    "n_corrections": lit(decision.n_corrections).cast("bigint"),
                    "candidate_f1": lit(decision.candidate_f1).cast("double"),
                }
            )
            with cached(predictions):
                self._write(predictions, "predictions", step)
                queued_df = self._write(
                    predictions.filter("queued"), "annotation_queue", step
                )
        return queued_df.select("sample_id")

    def _store_corrections(self, affected_ids: DataFrame, step: Step) -> None:
        """Store the latest label of each affected sample that ever had a label/prediction mismatch."""
        queue, labels = (
            prefilter_by_keys(self.read(table, step), affected_ids, "sample_id")
            for table in ("annotation_queue", "labels")
        )
        activities = queue.selectExpr(
            "sample_id", "predicted_activity AS activity"
        ).union(labels.select("sample_id", "corrected_label"))
        # If a sample has more than one distinct activity, some label differs from some prediction.
        mismatch_flags = activities.groupBy("sample_id").agg(
            expr("min(activity) < max(activity) AS yes")
        )
        existing_entries = self.read(
            "feature_store", step._replace(month=step.month - 1)
        )
        new_entries = (
            get_latest_labels(labels)
            .join(mismatch_flags.filter("yes"), "sample_id", "left_semi")
            .join(
                get_latest_per_key(
                    queue, ["sample_id"], ["published_at", *MESSAGE_KEY]
                ),
                "sample_id",
            )
            .join(
                existing_entries.select("annotation_id"), "annotation_id", "left_anti"
            )
        )
        self._write(corrections.as_entries(new_entries), "feature_store", step)

    def _decide(self, step: Step) -> ServingDecision:
        """Load and apply the month's serving decision, creating it on the first valid message."""
        spark = self.models.spark
        folder = f"{self.folder}/decisions"
        path = f"{folder}/{step.month}.json"
        months = [
            int(name.removesuffix(".json"))
            for name in storage.list_names(spark, folder)
        ]
        if step.month not in months:
            new_decision = (
                self._retrain(step)
                if months
                else ServingDecision(self.models.current_version())
            )
            storage.write_json_record(spark, path, new_decision._asdict())
        decision = ServingDecision(**storage.read_json_record(spark, path))
        if (
            decision.promoted
            and decision.serving_version > self.models.current_version()
        ):
            self.models.promote(decision.serving_version)
        return decision

    def _retrain(self, step: Step) -> ServingDecision:
        feature_store_df = self.read(
            "feature_store", step._replace(month=step.month - 1)
        )
        n_corrections = feature_store_df.select("sample_id").distinct().count()
        serving_version = self.models.current_version()
        training_df = corrections.corrected_samples(
            self.samples.filter(~is_held_out()), feature_store_df
        )
        try:
            with cached(training_df):
                candidate = classifier.train_classifier(training_df, self.settings)
        except NoTrainingData:
            return ServingDecision(serving_version, n_corrections, 0.0)
        result = challenge(candidate, self.models, self.samples.filter(is_held_out()))
        if result.promoted:
            serving_version = self.models.save(candidate, weighted_f1=result.new_f1)
        return ServingDecision(
            serving_version,
            n_corrections,
            result.new_f1,
            result.old_f1,
            result.promoted,
        )
