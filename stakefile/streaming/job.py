"""Base class and helpers for streaming jobs: checkpointing and exactly-once table writes."""

from __future__ import annotations

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.runtime import get_task_count, unless_set
from stakefile.sinks.tables import Table
from stakefile.sources.warehouse import get_schema_ddl
from stakefile.storage import SharedPath

# Late rows are never dropped, so state is unbounded. Use RocksDB to keep it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


def read_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files under `path` as a stream, using the table's declared schema."""
    return spark.readStream.schema(get_schema_ddl(table_name)).parquet(path)


class StreamJob(ABC):
    """Base class for jobs that stream `sources` into tables under `root`, with a checkpoint.

    After a restart, Spark redelivers the unfinished batch. Each table commits its last batch id
    with its rows, so it can skip a batch it has already applied. The last table a job declares is
    written last and marks the batch as complete, so a retried batch sees that table unchanged.
    """

    sources: tuple[str, ...]
    arrival = "loaded_at"
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._tables: list[Table] = []

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per source."""
        return union_all(*streams)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current results."""

    def inbox(self, source: str) -> str:
        """Return a source's landing directory, which has one subdirectory per delivery."""
        return f"{self.root}/inbox/{source}"

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, reading from its landing directories unless `streams` are given.

        `trigger` is passed to `DataStreamWriter.trigger`, for example `processingTime="1 minute"`.
        """
        if not streams:
            streams = tuple(
                read_stream(self.spark, f"{self.inbox(s)}/*", s) for s in self.sources
            )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self._take)
        )
        defaults = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_task_count(self.spark)),
        }
        started_batch_ids = SharedPath(
            self.spark, f"{self.root}/progress/offsets"
        ).glob("[0-9]*")
        if started_batch_ids:
            self._outwait(max(map(int, started_batch_ids)))
        with _START_LOCK, unless_set(self.spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def table(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> Table:
        self._tables.append(
            Table(self.spark, f"{self.root}/{name}", schema, partition_by)
        )
        return self._tables[-1]

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self._tables[-1], batch_id):
            self.store(batch_df, batch_id)
        else:
            # Spark only updates its state store when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        self._outwait(batch_id)

    def _outwait(self, batch_id: int) -> None:
        """Sleep until the next batch would get a later timestamp, even if the clock moved back."""
        offset_log = SharedPath(
            self.spark, f"{self.root}/progress/offsets/{batch_id}"
        ).read_text()
        batch_timestamp_ms = int(re.search(r'"batchTimestampMs":(\d+)', offset_log)[1])
        while (wait_seconds := (batch_timestamp_ms + 1) / 1000 - time.time()) > 0:
            time.sleep(wait_seconds)


def is_batch_pending(table: Table, batch_id: int) -> bool:
    return table.progress.get("batch_id", -1) < batch_id


def merge_into_totals(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    **agg_functions: str,
) -> None:
    """Merge a batch into an aggregate table. Columns are summed unless listed in `agg_functions`."""
    if is_batch_pending(table, batch_id):
        existing_df = table.read()
        aggregates = {
            c: f"{agg_functions.get(c, 'sum')}({c})"
            for c in existing_df.columns
            if c not in keys
        }
        totals_df = (
            union_all(existing_df, batch_df)
            .groupBy(*keys)
            .agg(*to_aliased_columns(**aggregates))
        )
        table.replace(totals_df, batch_id=batch_id)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Emit each key once, in the batch where it first appears. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a hot key to one task, whereas an aggregation
    combines them map-side. In a stream, `current_timestamp()` is the checkpointed batch timestamp,
    which `StreamJob` keeps strictly increasing, so a key is new if it has only one such timestamp.
    """
    return (
        stream.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                is_new="min(batch_time) = max(batch_time)", **aggregates
            )
        )
        .filter("is_new")
        .drop("is_new")
    )
