"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
contains the ``labels`` table used to fit the quality and toxicity filters. All stages but the last
preserve their input columns. Null text is treated as empty, rows with a null id pass through,
duplicate rows are deduplicated by the third stage, and empty input produces empty output. See the
individual operators for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wristflow.llm.near_duplicates import drop_near_duplicates
from wristflow.llm.pii import redact_pii
from wristflow.llm.queries import pack_for_training, resample_towards_labelled
from wristflow.llm.tables import read_table
from wristflow.llm.toxicity import drop_toxic, fit_toxicity
from wristflow.operators.sizing import repartition_if_small
from wristflow.sources.storage import materialize
from wristflow.sources.workspace import Workspace


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, keeping all if none is labelled high quality."""
    sample = resample_towards_labelled(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(sample.is_kept)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a packed sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality", select_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet and reading it back."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    *cleaning_stages, (final_name, final_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir)).rows
        return materialize(final_stage(spark, docs, sf_dir), final_name)
