"""I/O helpers for folders and small JSON records on any Hadoop-compatible file system."""

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default a file stream ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"
_BATCH_BYTES_PER_CORE = 256 * 2**20
# Matches the data files, markers, temporary files and checksums produced by a Spark write.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc}"


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return True in local mode, where tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder that all executors can reach, under ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wristflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/wristflow/{purpose}-{uuid.uuid4().hex}"


def overwrite_folder(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and read the result back.

    Spark's overwrite mode clears the whole folder, so this raises ``FileExistsError`` if it
    contains anything other than Spark output. This prevents data loss from a misconfigured path.
    """
    if _has_non_spark_files(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are no earlier result; not replacing it"
        )
    return _write(rows, path, "overwrite")


def overwrite_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Write ``rows`` as Parquet with dynamic partition overwrite, preserving other partitions."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared storage to avoid recomputation, even after executor loss."""
    return _write(rows, scratch_folder(rows.sparkSession, purpose), "errorifexists")


def _write(rows: DataFrame, path: str, mode: str) -> DataFrame:
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _has_non_spark_files(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    spark_output_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        _SPARK_OUTPUT_GLOB
    )
    return len(fs.listStatus(hadoop_path, spark_output_filter)) < len(
        fs.listStatus(hadoop_path)
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if nothing has been written yet."""
    if not exists(spark, path):
        return create_empty_dataframe(spark, schema)
    struct_type = (
        schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    )
    return spark.read.schema(struct_type).parquet(path).selectExpr(*struct_type.names)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time.

    Micro-batches are capped at a few tasks per core so a backlog is not processed in one batch.
    """
    max_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def stream_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``."""
    return file_stream_reader(spark).schema(schema).parquet(path)


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Like ``stream_files``, but create the folder first in case its writer has not yet."""
    make_folder(spark, folder)
    return stream_files(spark, folder, schema)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the non-hidden entries of a small folder, or return an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON record at ``path``, or return None if the file does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a new JSON record atomically, so it can serve as a commit marker."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by another job")
