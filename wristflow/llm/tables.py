"""Read the Parquet tables of a corpus directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from wristflow.llm.batches import limit_arrow_batch_size
from wristflow.operators.sizing import repartition_if_small
from wristflow.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) or ``embeddings``.

    Also limits the session's Arrow batch size, because these rows are wide.
    """
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the table is too small to use every core."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
