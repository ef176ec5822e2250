"""Job-scoped intermediate tables, written to shared storage and deleted when the job ends."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id

from wristflow.operators import sizing
from wristflow.sources.storage import list_names, resolve_hadoop_path, scratch_folder


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame materialized to storage, so it is cheap to count and reread."""

    rows: DataFrame

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    def lookup(self) -> DataFrame:
        """Return the table for a join, with a broadcast hint if its row count is low enough.

        Assumes narrow rows of a few numeric columns. A larger table is shuffled as a plain scan,
        which lets Spark split skewed join keys.
        """
        return (
            broadcast(self.rows)
            if self.count <= sizing.MAX_BROADCAST_KEYS
            else self.rows
        )


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the ``with`` block ends.

    Saving a table cuts its lineage, and no lost executor takes a part of it along. Whatever the
    job returns must be written elsewhere, for example by ``storage.materialize``.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_folder(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.folder)
        file_system.delete(hadoop_path, True)

    def save(self, df: DataFrame) -> MaterializedTable:
        """Materialize ``df`` as Parquet so that it is computed only once."""
        path = f"{self.folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return MaterializedTable(self.spark.read.schema(df.schema).parquet(path))

    def cut(
        self, table: MaterializedTable, order_by: Sequence[str], n_chunks: int
    ) -> Iterator[DataFrame]:
        """Range-partition a table into similarly sized chunks that can be read independently."""
        if n_chunks <= 1:
            return iter([table.rows] * n_chunks)
        path = f"{self.folder}/{next(self._numbers)}"
        partitioned_df = table.rows.repartitionByRange(n_chunks, *order_by)
        chunked_df = partitioned_df.withColumn("stretch", spark_partition_id())
        chunked_df.write.partitionBy("stretch").parquet(path)
        reader = self.spark.read.schema(table.rows.schema)
        return (
            reader.parquet(f"{path}/{name}") for name in list_names(self.spark, path)
        )
