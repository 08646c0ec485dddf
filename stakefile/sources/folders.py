"""Read a directory tree as a DataFrame of files.

Spark's `binaryFile` source skips empty files and names that start with a dot or an underscore.
An inventory must include those, so Spark tasks list the directories directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.layout import MIB
from stakefile.operators.per_file import map_files
from stakefile.runtime import create_local_df, get_task_count
from stakefile.sinks.files import STAGING_FOLDER, FileTree
from stakefile.storage import SharedPath

# Options for storing file content in Parquet. Readers load a whole row group at once, and by
# default a row group can hold 100 full report files before the writer first checks its size.
ARCHIVE_WRITE_OPTIONS = {
    "parquet.block.size": 16 * MIB,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}

_ENTRY_SCHEMA = "path string, bytes bigint, modified_ns bigint"
# Depth of the daily directories. Higher levels of a report tree contain only directories, and
# their count is bounded by the number of dates.
_FAN_OUT_DEPTH = 5
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, root: str, subdir: str = "") -> DataFrame:
    """Recursively list files in `subdir` with `path` (from `root`), `bytes` and `modified_at`."""
    tree = FileTree(SharedPath(spark, root))
    top_entries = _expand_folders(
        create_local_df(spark, [{"path": subdir}], _ENTRY_SCHEMA), tree, _FAN_OUT_DEPTH
    )
    files = _expand_folders(
        top_entries.repartition(get_task_count(spark), "path"), tree, None
    )
    return files.filter(f"NOT startswith(path, '{STAGING_FOLDER}/')").selectExpr(
        "path",
        "bytes",
        "CAST(timestamp_micros(modified_ns DIV 1000) AS timestamp_ntz) AS modified_at",
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under `<root>/Reports` into a DataFrame with the `report_archive` schema."""
    tree = FileTree(SharedPath(spark, root))

    def read_file(path: str) -> dict[str, bytes]:
        with tree.open(path) as stream:
            return {"content": stream.read()}

    listing = list_files(spark, root, "Reports").repartition(
        get_task_count(spark), "path"
    )
    return map_files(
        listing, read_file, ["path"], "content binary", keep=["path", "modified_at"]
    )


def _expand_folders(
    entries: DataFrame, tree: FileTree, max_depth: int | None
) -> DataFrame:
    """Recursively replace directory entries (null `bytes`) with their contents, to `max_depth`."""

    def walk(entry: dict[str, Any]) -> Iterator[dict[str, Any]]:
        path = entry["path"]
        if entry["bytes"] is not None or path.count("/") + 1 == max_depth:
            yield entry
            return
        selector = fs.FileSelector(
            tree.locate(path) if path else tree.base, allow_not_found=True
        )
        for info in tree.storage.get_file_info(selector):
            rel_path = info.path[len(tree.base) + 1 :]
            size = info.size if info.is_file else None
            yield from walk(
                {"path": rel_path, "bytes": size, "modified_ns": info.mtime_ns}
            )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expanded = (entry for row in batch.to_pylist() for entry in walk(row))
            for chunk in batched(expanded, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA)
