"""Parquet-backed state that streaming jobs keep across micro-batches.

These jobs must deduplicate and join arbitrarily late data, so they cannot evict state with a
watermark. Spark's state store would then grow without bound and send each hot key to a single task.
A table uses no executor resources between batches, and batch joins against it benefit from Spark's
skew handling. Tables are partitioned by event-time week, a replayed batch overwrites its earlier
output, and each week's small segments are compacted as they accumulate. The number of folders a
micro-batch lists and opens therefore grows only logarithmically with the age of the stream.

A job deletes only the superseded folders that it wrote during the current run. The few orphaned by
each restart are ignored.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_micros
from pyspark.sql.types import StructType

from wristflow.functions.clock import DAY_MICROS
from wristflow.operators.sizing import collect_bounded, create_local_dataframe
from wristflow.sources import storage

# Inclusive (start, end) event-time ranges, in epoch microseconds.
Spans = list[tuple[int, int]]

_MICROS_PER_WEEK = 7 * DAY_MICROS
# Upper bound on the number of weeks between the years 1 and 9999.
_MAX_WEEKS = 1_000_000
_SEGMENTS_PER_COMPACTION = 8
_PARTITION_COLUMNS_DDL = "week bigint, segment string, micro_batch bigint"


def epoch_week(time_column: str) -> Column:
    """Return a timestamp's week index, counted in seven-day periods from the Unix epoch."""
    micros_sql = f"unix_micros({time_column})"
    return expr(
        f"({micros_sql} - pmod({micros_sql}, {_MICROS_PER_WEEK})) DIV {_MICROS_PER_WEEK} AS week"
    )


class _Segment(NamedTuple):
    """A folder of one week's rows from consecutive micro-batches, with its event-time bounds."""

    week: int
    first_batch: int
    last_batch: int
    merges: int
    since: int
    until: int

    @property
    def name(self) -> str:
        return "_".join(map(str, self[1:]))

    def path(self, folder: str) -> str:
        return f"{folder}/week={self.week}/segment={self.name}"


def _list_active_segments(
    spark: SparkSession, folder: str, week: int
) -> list[_Segment]:
    """List a week's segments, oldest first, excluding those superseded by compaction."""
    names = storage.list_names(spark, f"{folder}/week={week}")
    segments = (
        _Segment(week, *map(int, name.partition("=")[2].split("_"))) for name in names
    )
    active = []
    for segment in sorted(segments, key=lambda s: (s.first_batch, -s.last_batch)):
        if not active or segment.first_batch > active[-1].last_batch:
            active.append(segment)
    return active


def _read_segments(
    spark: SparkSession, folder: str, segments: Sequence[_Segment], ddl: str
) -> DataFrame:
    if not segments:
        return storage.create_empty_dataframe(spark, ddl)
    return spark.read.schema(ddl).parquet(
        *(segment.path(folder) for segment in segments)
    )


def read_history(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Read all rows that a ``HistoryStore`` has written to ``folder``."""
    weeks = _list_partition_values(spark, folder)
    segments = [
        segment
        for week in weeks
        for segment in _list_active_segments(spark, folder, week)
    ]
    return _read_segments(spark, folder, segments, ddl)


def _delete_owned_paths(
    spark: SparkSession, owned_paths: set[str], paths: Sequence[str]
) -> None:
    for path in owned_paths.intersection(paths):
        file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        owned_paths.remove(path)


@dataclass(frozen=True)
class HistoryStore:
    """Rows with ``schema``, deduplicated by ``key`` and partitioned on a non-null ``time_column``.

    Rows with the same key must be identical, so that duplicates share an event time. In-order data
    therefore scans very few existing files, and a late row scans only those covering its timestamp.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    time_column: str
    _own_folders: set[str] = field(default_factory=set, init=False, repr=False)

    def add_unseen(self, batch_df: DataFrame, batch_id: int) -> Spans:
        """Store a micro-batch's new rows and return the event-time spans of the entire batch."""
        timestamped_df = batch_df.select(
            "*",
            epoch_week(self.time_column),
            unix_micros(self.time_column).alias("event_micros"),
        )
        bounds_df = timestamped_df.groupBy("week").agg(
            F.min("event_micros"), F.max("event_micros")
        )
        week_bounds = collect_bounded(bounds_df, _MAX_WEEKS, "weeks")
        new_segments = [
            _Segment(week, batch_id, batch_id, 0, *time_bounds)
            for week, *time_bounds in week_bounds
        ]
        spans = [(segment.since, segment.until) for segment in new_segments]
        if new_segments:
            for segment in new_segments:
                self._compact(segment.week, batch_id)
            existing_keys = self.read(spans, range(batch_id)).select(self.key)
            partition_values = [
                (segment.week, segment.name, batch_id) for segment in new_segments
            ]
            partitions_df = create_local_dataframe(
                self.spark, partition_values, _PARTITION_COLUMNS_DDL
            )
            new_df = (
                timestamped_df.distinct()
                .join(existing_keys, self.key, "left_anti")
                .join(partitions_df, "week")
            )
            storage.overwrite_partitions(
                _cluster_by_time(new_df), self.folder, "week", "segment"
            )
            self._own_folders.update(
                segment.path(self.folder) for segment in new_segments
            )
        return spans

    def read(self, spans: Spans, batch_ids: range) -> DataFrame:
        """Read rows added by ``batch_ids`` within ``spans``. May include rows between the spans."""
        if not spans or not batch_ids:
            return storage.create_empty_dataframe(self.spark, self.schema)
        weeks = {
            week
            for start, end in spans
            for week in range(start // _MICROS_PER_WEEK, end // _MICROS_PER_WEEK + 1)
        }
        segments = [
            segment
            for week in sorted(weeks)
            for segment in _list_active_segments(self.spark, self.folder, week)
            if segment.first_batch <= batch_ids[-1]
            and segment.last_batch >= batch_ids[0]
            if any(
                segment.since <= end and segment.until >= start for start, end in spans
            )
        ]
        return (
            self._rows(segments)
            .filter(f"micro_batch BETWEEN {batch_ids[0]} AND {batch_ids[-1]}")
            .filter(f"event_micros BETWEEN {min(spans)[0]} AND {max(spans)[1]}")
            .selectExpr(*self.schema.names)
        )

    def _rows(self, segments: Sequence[_Segment]) -> DataFrame:
        ddl = f"{self.schema.toDDL()}, event_micros bigint, micro_batch bigint"
        return _read_segments(self.spark, self.folder, segments, ddl)

    def _compact(self, week: int, batch_id: int) -> None:
        """Merge a week's latest committed segments while enough share the same compaction level."""
        committed = [
            s
            for s in _list_active_segments(self.spark, self.folder, week)
            if s.last_batch < batch_id
        ]
        while (
            len(candidates := committed[-_SEGMENTS_PER_COMPACTION:])
            == _SEGMENTS_PER_COMPACTION
        ):
            oldest, newest = candidates[0], candidates[-1]
            if oldest.merges != newest.merges:
                return
            time_bounds = min(s.since for s in candidates), max(
                s.until for s in candidates
            )
            batch_bounds = oldest.first_batch, newest.last_batch
            compacted = _Segment(week, *batch_bounds, oldest.merges + 1, *time_bounds)
            temp_path = f"{self.folder}/_merging-{uuid.uuid4().hex}"
            _cluster_by_time(self._rows(candidates)).write.parquet(temp_path)
            storage.move(self.spark, temp_path, compacted.path(self.folder))
            self._own_folders.add(compacted.path(self.folder))
            _delete_owned_paths(
                self.spark, self._own_folders, [s.path(self.folder) for s in candidates]
            )
            committed[-_SEGMENTS_PER_COMPACTION:] = [compacted]


def _cluster_by_time(df: DataFrame) -> DataFrame:
    """Cluster rows into a few files by event time, so Parquet statistics enable data skipping."""
    return df.repartitionByRange("event_micros").sortWithinPartitions("event_micros")


@dataclass(frozen=True)
class RunningSums:
    """Running sums by ``week`` and ``keys``. Each micro-batch snapshots the weeks it updates."""

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    _own_folders: set[str] = field(default_factory=set, init=False, repr=False)

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Accumulate a micro-batch's non-key columns and return the sums for the affected weeks."""
        affected_weeks = collect_bounded(
            batch_df.select("week").distinct(), _MAX_WEEKS, "weeks"
        )
        week_paths = [f"{self.folder}/week={row.week}" for row in affected_weeks]
        value_columns = [
            name for name in batch_df.columns if name not in ("week", *self.keys)
        ]
        sums_df = (
            batch_df.union(self._as_before(batch_id, week_paths, batch_df.schema))
            .groupBy("week", *self.keys)
            .agg(*(F.sum(name).alias(name) for name in value_columns))
            .withColumn("micro_batch", lit(batch_id))
        )
        storage.overwrite_partitions(sums_df, self.folder, "week", "micro_batch")
        for week_path in week_paths:
            self._own_folders.add(f"{week_path}/micro_batch={batch_id}")
            # Replaying this batch needs only the previous snapshot, so older ones can be deleted.
            prior_batch_ids = sorted(
                n for n in _list_partition_values(self.spark, week_path) if n < batch_id
            )
            stale_paths = [f"{week_path}/micro_batch={n}" for n in prior_batch_ids[:-1]]
            _delete_owned_paths(self.spark, self._own_folders, stale_paths)
        return self._as_before(batch_id + 1, week_paths, batch_df.schema)

    def _as_before(
        self, batch_id: int, week_paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        snapshot_paths = []
        for week_path in week_paths:
            if prior_batch_ids := [
                n for n in _list_partition_values(self.spark, week_path) if n < batch_id
            ]:
                snapshot_paths.append(f"{week_path}/micro_batch={max(prior_batch_ids)}")
        if not snapshot_paths:
            return storage.create_empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*snapshot_paths).selectExpr(*schema.names)


def _list_partition_values(spark: SparkSession, folder: str) -> list[int]:
    return [int(name.partition("=")[2]) for name in storage.list_names(spark, folder)]
