"""Versioned Parquet tables with atomic commits, so a write can be interrupted safely.

    <table>/data/write=<version>-<id>/<partition directories>/*.parquet
    <table>/versions/<number>.json

Each write goes to a new directory and is committed by creating a version file that lists it along
with the job's progress. Readers see the previous version until the commit, and a restarted job
can resume from its recorded progress. Files are never overwritten or deleted.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stakefile.operators.grouping import union_all
from stakefile.runtime import create_local_df, get_task_count
from stakefile.storage import SharedPath

_VERSION_FILE = "versions/{:010d}.json"
_WRITES_PER_COMPACTION = 8


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the write IDs of each partition and the job's progress metadata."""

    number: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table with a declared schema and optional partitioning.

    Set `small_partitions` when a single task can write a whole partition, such as for aggregates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        small_partitions: bool = False,
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = schema
        self._fields = StructType.fromDDL(schema).fields
        self._partition_by = list(partition_by)
        self._small_partitions = small_partitions
        self._version = TableVersion()

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return SharedPath(spark, f"{path}/{_VERSION_FILE.format(1)}").exists()

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata of the latest commit. Empty before the first commit."""
        return self._latest().progress

    def read(self, **progress: Any) -> DataFrame:
        """Read the latest version, or the latest one whose metadata matches `progress`.

        The returned DataFrame is a snapshot and is unaffected by later writes.
        """
        version = self._latest()
        while version.number and not progress.items() <= version.progress.items():
            version = self._stored(version.number - 1)
        return self._read(version.partitions)

    def replace(
        self, df: DataFrame, expected_rows: int | None = None, **progress: Any
    ) -> None:
        """Overwrite the table with `df`, checking `expected_rows` (if given) before committing."""
        base, written = self._latest(), self._write(df)
        if (
            expected_rows is not None
            and (row_count := self._read(written).count()) != expected_rows
        ):
            raise RuntimeError(
                f"stored {row_count} rows in {self._root.uri}, not {expected_rows}"
            )
        self._commit(base, written, progress)

    def replace_partitions(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        base = self._latest()
        self._commit(base, {**base.partitions, **self._write(df)}, progress)

    def append(
        self,
        df: DataFrame,
        expired: Callable[[str], bool] | None = None,
        **progress: Any,
    ) -> None:
        """Append `df` and drop existing partitions whose directory name satisfies `expired`.

        Every 8th version compacts the writes of the previous 7, every 64th those of the previous
        63, and so on, so the directories to list grow logarithmically with the number of appends.
        """
        base, span = self._latest(), 1
        while (base.number + 1) % (span * _WRITES_PER_COMPACTION) == 0:
            span *= _WRITES_PER_COMPACTION
        compact_from = f"{base.number + 2 - span:010d}"
        retained = {}
        to_compact = {}
        for partition, write_ids in base.partitions.items():
            for write_id in write_ids if not (expired and expired(partition)) else ():
                (retained if write_id < compact_from else to_compact).setdefault(
                    partition, []
                ).append(write_id)
        written = self._write(
            union_all(df, self._read(to_compact)) if to_compact else df
        )
        updated = {
            p: retained.get(p, []) + write_ids for p, write_ids in written.items()
        }
        self._commit(base, {**retained, **updated}, progress)

    def unused_folders(self) -> list[str]:
        """List write directories unreferenced by the latest version, for retention cleanup."""
        used = {
            f"data/write={w}"
            for write_ids in self._latest().partitions.values()
            for w in write_ids
        }
        return [
            f"{self._root.uri}/{w}"
            for w in self._root.glob("data/write=*")
            if w not in used
        ]

    def _read(self, partitions: dict[str, list[str]]) -> DataFrame:
        if not partitions:
            return create_local_df(self._spark, [], self._schema)
        data_dir = f"{self._root.uri}/data"
        paths = [
            f"{data_dir}/write={w}/{p}"
            for p, write_ids in partitions.items()
            for w in write_ids
        ]
        reader = self._spark.read.schema(f"{self._schema}, write string").option(
            "basePath", data_dir
        )
        return reader.parquet(*paths).selectExpr(
            *(column.name for column in self._fields)
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        write_id = f"{self._version.number + 1:010d}-{uuid.uuid4().hex}"
        target = self._root / f"data/write={write_id}"
        df = df.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self._fields
            )
        )
        if self._small_partitions:
            df = df.repartition(get_task_count(self._spark), *self._partition_by)
        elif self._partition_by:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            df = df.hint("rebalance", *self._partition_by)
        df.write.partitionBy(*self._partition_by).parquet(target.uri)
        if not self._partition_by:
            return {"": [write_id]}
        pattern = "/".join(f"{column}=*" for column in self._partition_by)
        return {partition: [write_id] for partition in target.glob(pattern)}

    def _commit(
        self,
        base: TableVersion,
        partitions: dict[str, list[str]],
        progress: dict[str, Any],
    ) -> None:
        version = TableVersion(
            base.number + 1, partitions, {**base.progress, **progress}
        )
        self._version_file(version.number).write_text(json.dumps(asdict(version)))
        self._version = version

    def _latest(self) -> TableVersion:
        # Versions are consecutive, so exponential search finds the latest without listing files.
        number, step = self._version.number, 1
        while step:
            if self._version_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._version.number:
            self._version = self._stored(number)
        return self._version

    def _stored(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._version_file(number).read_text()) if number else {}
        )

    def _version_file(self, number: int) -> SharedPath:
        return self._root / _VERSION_FILE.format(number)
