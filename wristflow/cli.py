"""CLI with one subcommand per job. Relative paths resolve against the ``BUCKET`` root."""

import argparse
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wristflow.functions.hashing import DEFAULT_SEED
from wristflow.jobs import (
    experiments,
    feature_store,
    ingest,
    retraining,
    statistics,
    training,
)
from wristflow.operators.annotation import LOW_CONFIDENCE_THRESHOLD
from wristflow.operators.classifier import ForestSettings
from wristflow.operators.cleaning import CLEANING_POLICIES
from wristflow.plans.index import all_queries
from wristflow.schema import ANNOTATION_DDL, PREDICTION_LOG_DDL
from wristflow.settings import Settings
from wristflow.sources import storage
from wristflow.sources.model_store import ModelStore
from wristflow.sources.staging import read_staged_lines
from wristflow.sources.topic import DEFAULT_TOPIC_NAME, Topic, open_topic
from wristflow.sources.warehouse import Database, session_database
from wristflow.streaming import intake, monitoring, predictor, runner
from wristflow.streaming.annotation_loop import AnnotationLoop, union_as_events
from wristflow.streaming.live import LiveApplication
from wristflow.streaming.producer import Producer

OPTIONS = {
    "archives": {"default": "data/archives", "help": "folder of zip files"},
    "loads": {
        "default": "data/loads",
        "help": "folder in which each bulk load is staged",
    },
    "version": {
        "type": int,
        "required": True,
        "help": "number of a saved model version",
    },
    "processed": {"help": "folder of cleaned samples; by default PROCESSED_PATH"},
    "output": {"required": True, "help": "folder to write to"},
    "policy": {
        "default": "labelled",
        "choices": sorted(CLEANING_POLICIES),
        "help": "samples to keep",
    },
    "invalid": {
        "default": "error",
        "choices": ["error", "keep", "skip"],
        "help": "what becomes of a null category",
    },
    "models": {"default": "models", "help": "folder of model versions"},
    "trees": {
        "type": int,
        "default": ForestSettings.num_trees,
        "help": "trees in the forest",
    },
    "depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "greatest tree depth",
    },
    "seed": {"type": int, "default": DEFAULT_SEED, "help": "random seed"},
    "statistics-table": {
        "default": "sample_profile",
        "help": "table of the saved profile",
    },
    "statistics-url": {
        "help": "JDBC URL, if the profile is kept in a SQL database as well"
    },
    "rows": {"type": int, "required": True, "help": "samples to generate"},
    "rate": {
        "type": int,
        "default": Producer.rate,
        "help": "samples to generate per micro-batch",
    },
    "first-id": {
        "type": int,
        "default": 2**62,
        "help": "id of the first generated sample",
    },
    "topic": {
        "default": f"topics/{DEFAULT_TOPIC_NAME}",
        "help": "kafka://host:port/name, or a folder that stands in for the topic",
    },
    "jdbc-url": {"help": "SQL database; by default the session's, or an embedded one"},
    "threshold": {
        "type": float,
        "default": LOW_CONFIDENCE_THRESHOLD,
        "help": "queue below this confidence",
    },
    "streams": {
        "default": "streams",
        "help": "folder for the streams' checkpoints and output",
    },
    "interval": {"default": "1 second", "help": "time between micro-batches"},
    "once": {"action": "store_true", "help": "work off what is there, then stop"},
    "annotations": {
        "default": "data/annotations",
        "help": "folder of the annotators' labels",
    },
    "feature-store": {
        "default": "data/feature_store",
        "help": "folder of corrected samples",
    },
    "retrain-every": {
        "type": float,
        "default": 3600,
        "help": "seconds between looks for labels",
    },
    "name": {
        "required": True,
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
    "data": {"required": True, "help": "folder of Parquet tables"},
}
_TRAINING_OPTIONS = ("processed", "models", "trees", "depth", "seed")
_PROFILE_OPTIONS = ("statistics-table", "statistics-url")
_PRODUCER_OPTIONS = (
    *_PROFILE_OPTIONS,
    "topic",
    "rate",
    "first-id",
    "seed",
    "streams",
    "interval",
)
_PREDICTOR_OPTIONS = ("topic", "models", "jdbc-url", "threshold", "streams", "interval")


@dataclass(frozen=True)
class Run:
    """Command context: the Spark session, settings and options, with resource accessors."""

    spark: SparkSession
    settings: Settings
    options: argparse.Namespace

    def path(self, option: str) -> str:
        return self.settings.resolve(getattr(self.options, option))

    def processed(self) -> str:
        return (
            self.path("processed")
            if self.options.processed
            else self.settings.processed
        )

    def samples(self) -> DataFrame:
        return training.read_training_samples(self.spark, self.processed())

    def corrections(self) -> DataFrame:
        return feature_store.read_feature_store(self.spark, self.path("feature_store"))

    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.path("models"))

    def forest(self) -> ForestSettings:
        return ForestSettings(
            self.options.trees, self.options.depth, seed=self.options.seed
        )

    def topic(self) -> Topic:
        return open_topic(self.path("topic"))

    def database(self) -> Database:
        if self.options.jdbc_url:
            return Database(self.options.jdbc_url)
        return session_database(self.spark, self.settings.resolve("database"))

    def profile(self) -> DataFrame:
        table = self.options.statistics_table
        url = self.options.statistics_url
        if url:
            return statistics.load_profile(self.spark, table, Database(url))
        qualified_name = table if "." in table else f"{self.settings.database}.{table}"
        return statistics.load_profile(self.spark, qualified_name)

    def interval(self) -> str | None:
        return None if self.options.once else self.options.interval

    def stream_folder(self, job_name: str) -> str:
        return f"{self.path('streams')}/{job_name}"

    def producer(self) -> Producer:
        return Producer(
            self.profile(),
            self.topic(),
            self.stream_folder("producer"),
            self.options.first_id,
            self.options.rate,
            self.options.seed,
        )


COMMANDS: dict[str, tuple[Callable[[Run], None], tuple[str, ...]]] = {}


def command(*option_names: str) -> Callable:
    """Register a function as a subcommand named after it that accepts the given ``OPTIONS``."""

    def register(job: Callable[[Run], None]) -> Callable[[Run], None]:
        COMMANDS[job.__name__.replace("_", "-")] = (
            job,
            tuple(dict.fromkeys(option_names)),
        )
        return job

    return register


@command("archives")
def stage(run: Run) -> None:
    """Extract zip archives into the staging folder."""
    manifest_df = ingest.stage_archives(
        run.spark, run.path("archives"), run.settings.staging
    )
    storage.overwrite_folder(manifest_df, f"{run.settings.staging}/_manifest")


@command("archives", "output")
def load_archives(run: Run) -> None:
    """Load samples from zip archives directly into a Parquet folder."""
    ingest.load_archives(run.spark, run.path("archives"), run.path("output"))


@command("processed", "policy")
def clean(run: Run) -> None:
    """Clean the staged data and overwrite the processed folder and its catalog table."""
    settings = run.settings
    policy = run.options.policy
    ingest.clean_staging_folder(
        run.spark,
        settings.staging,
        run.processed(),
        settings.database,
        settings.table,
        policy,
    )


@command("processed", "policy", "interval", "once")
def clean_new_files(run: Run) -> None:
    """Clean staged files as they arrive. No other job may write to the processed folder."""
    staging_path = run.settings.staging
    policy = run.options.policy
    intake.start_cleaning(
        run.spark, staging_path, run.processed(), policy, interval=run.interval()
    ).awaitTermination()


@command("output")
def quarantine(run: Run) -> None:
    """Quarantine malformed staged records with their source location and failure reason."""
    lines_df = read_staged_lines(run.spark, run.settings.staging)
    ingest.quarantine_records(lines_df, run.path("output"))


@command("jdbc-url")
def export(run: Run) -> None:
    """Copy the cleaned catalog table to a SQL database table of the same name."""
    database = run.settings.database
    table = run.settings.table
    ingest.export_table(run.spark, f"{database}.{table}", run.database(), table)


@command("archives", "loads", "processed", "jdbc-url")
def load_warehouse(run: Run) -> None:
    """Stage and clean the archives, and mirror the catalog table in the SQL database."""
    table = f"{run.settings.database}.{run.settings.table}"
    ingest.load_warehouse(
        run.spark,
        run.path("archives"),
        run.path("loads"),
        run.processed(),
        table,
        run.database(),
    )


@command("processed", "statistics-url")
def publish_statistics(run: Run) -> None:
    """Save the processed samples' statistics, quantiles, category proportions and profile."""
    samples_df = run.samples()
    database = run.settings.database
    for name in statistics.STATISTICS:
        statistics.publish_statistics(samples_df, database, name)
    if url := run.options.statistics_url:
        profile_df = statistics.load_profile(run.spark, f"{database}.sample_profile")
        statistics.export_profile(profile_df, Database(url), "sample_profile")


@command(*_PROFILE_OPTIONS, "rows", "seed", "output")
def synthesize(run: Run) -> None:
    """Generate synthetic samples from the saved profile and write them as Parquet."""
    n_rows, seed = run.options.rows, run.options.seed
    statistics.synthesize_folder(run.profile(), run.path("output"), n_rows, seed)


@command("processed", "invalid", "output")
def index(run: Run) -> None:
    """Write the processed samples with their categorical columns indexed."""
    indexed_df = training.index_processed(
        run.spark, run.processed(), run.options.invalid
    )
    storage.overwrite_folder(indexed_df, run.path("output"))


@command(*_TRAINING_OPTIONS)
def train(run: Run) -> None:
    """Train and save the activity model; promote it only if it outperforms the current model."""
    training.train_model(run.spark, run.processed(), run.path("models"), run.forest())


@command("processed", "models")
def tune(run: Run) -> None:
    """Cross-validate tree counts and depths; promote the best model if it beats the current one."""
    scores_df = experiments.tune_forest(run.samples(), run.models())
    scores_df.show()
    best_settings = ForestSettings(
        *scores_df.filter("chosen").select("num_trees", "max_depth").first()
    )
    training.train_model(run.spark, run.processed(), run.path("models"), best_settings)


@command("models", "version")
def promote(run: Run) -> None:
    """Promote a saved model version without evaluating it, for example to roll back."""
    run.models().promote(run.options.version)


@command("models", "data")
def export_models(run: Run) -> None:
    """Export the saved models to a data folder as registry and node tables."""
    training.export_models(run.models(), run.path("data"))


@command(*_PRODUCER_OPTIONS, "once")
def generate(run: Run) -> None:
    """Publish a stream of synthetic samples to the topic."""
    run.producer().start(run.interval()).awaitTermination()


@command("topic", "streams", "interval", "once")
def decode(run: Run) -> None:
    """Decode topic messages into typed Parquet rows and quarantine invalid messages."""
    messages_df = run.topic().read(run.spark)
    output_path = run.stream_folder("decoded")
    intake.start_decoding(messages_df, output_path, run.interval()).awaitTermination()


@command("topic", "streams", "interval", "once")
def update_statistics(run: Run) -> None:
    """Update the saved statistics and generator profile with the topic's labelled samples."""
    messages_df = run.topic().read(run.spark)
    database = run.settings.database
    jobs = {
        "statistics": intake.start_statistics_updates,
        "profile": intake.start_profile_updates,
    }
    runner.wait_for_all(
        [
            start_query(
                messages_df,
                f"{database}.sample_{name}",
                run.stream_folder(name),
                run.interval(),
            )
            for name, start_query in jobs.items()
        ]
    )


@command(*_PREDICTOR_OPTIONS, "once")
def predict(run: Run) -> None:
    """Score topic messages, save predictions and queue low-confidence samples for annotation."""
    predictor.start_predicting(
        run.topic().read(run.spark),
        run.models(),
        predictor.prediction_table(run.database()),
        run.stream_folder("predictor"),
        run.options.threshold,
        run.interval(),
    ).awaitTermination()


@command("streams", "annotations", "jdbc-url", "threshold", "interval", "once")
def monitor(run: Run) -> None:
    """Monitor the prediction log: annotation queue, latest predictions, hourly totals and misclassifications."""
    log_path = predictor.prediction_log_path(run.stream_folder("predictor"))
    log_df = storage.stream_folder(run.spark, log_path, PREDICTION_LOG_DDL)
    labels_df = storage.stream_folder(
        run.spark, run.path("annotations"), ANNOTATION_DDL
    )
    latest_table = monitoring.latest_prediction_table(run.database())
    threshold = run.options.threshold
    interval = run.interval()
    stream_folder = run.stream_folder
    runner.wait_for_all(
        [
            monitoring.start_annotation_queue(
                log_df, stream_folder("queue"), threshold, interval
            ),
            monitoring.start_latest_predictions(
                log_df, latest_table, stream_folder("latest"), interval
            ),
            monitoring.start_hourly_totals(
                log_df, stream_folder("hourly"), threshold, interval
            ),
            monitoring.start_matching(
                log_df, labels_df, stream_folder("matches"), interval=interval
            ),
        ]
    )


@command("topic", "streams", "annotations", "feature-store")
def merge_corrections(run: Run) -> None:
    """Append the streamed samples that annotators corrected to the feature store."""
    feature_store.merge_corrections(
        run.topic().content(run.spark),
        predictor.read_prediction_log(run.spark, run.stream_folder("predictor")),
        storage.read_folder(run.spark, run.path("annotations"), ANNOTATION_DDL),
        run.path("feature_store"),
    )


@command("feature-store", *_TRAINING_OPTIONS)
def retrain(run: Run) -> None:
    """Retrain with the feature store's corrections; promote the new model only if it is better."""
    retraining.retrain(run.samples(), run.corrections(), run.models(), run.forest())


@command("feature-store", *_TRAINING_OPTIONS)
def catch_up(run: Run) -> None:
    """Retrain once for each month of corrections that has no recorded run yet."""
    retraining.catch_up_monthly(
        run.samples(), run.corrections(), run.models(), run.forest()
    ).show()


@command(
    *_PRODUCER_OPTIONS,
    *_PREDICTOR_OPTIONS,
    *_TRAINING_OPTIONS,
    "annotations",
    "feature-store",
    "retrain-every",
)
def live(run: Run) -> None:
    """Run the producer and predictor together, retraining when new corrections arrive."""
    application = LiveApplication(
        run.producer(),
        run.samples(),
        run.models(),
        predictor.prediction_table(run.database()),
        run.stream_folder("predictor"),
        run.options.threshold,
        run.forest(),
        run.options.interval,
    )
    annotations_path = run.path("annotations")
    store_path = run.path("feature_store")
    application.run(
        application.follow_annotations(
            annotations_path, store_path, run.options.retrain_every
        )
    )


@command(
    *_TRAINING_OPTIONS,
    "topic",
    "annotations",
    "threshold",
    "streams",
    "interval",
    "once",
)
def close_loop(run: Run) -> None:
    """Score topic messages, store corrections to queued samples and retrain at the start of each month."""
    loop_path = run.stream_folder("loop")
    threshold = run.options.threshold
    loop = AnnotationLoop(
        run.samples(), run.models(), loop_path, threshold, run.forest()
    )
    labels_df = storage.stream_folder(
        run.spark, run.path("annotations"), ANNOTATION_DDL
    )
    loop.start(
        union_as_events(run.topic().read(run.spark), labels_df), run.interval()
    ).awaitTermination()


@command("name", "data", "output")
def query(run: Run) -> None:
    """Run a predefined query over a data folder and write its result as Parquet."""
    result_df = all_queries()[run.options.name](run.spark, run.path("data"))
    storage.overwrite_folder(result_df, run.path("output"))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="wristflow", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for option in option_names:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    """Return the active session, or create one with Hive support so tables persist across runs."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"wristflow {options.command}")
        .config("spark.ui.enabled", options.ui)
        .enableHiveSupport()
        .getOrCreate()
    )


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> None:
    """Run one command. Master, metastore and memory settings come from ``spark-submit``."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wristflow").setLevel(logging.INFO)
    job, _ = COMMANDS[options.command]
    job(
        Run(
            _get_or_create_session(options),
            Settings.from_environment(environment),
            options,
        )
    )
