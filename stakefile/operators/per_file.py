"""Apply a small Python function to a DataFrame with one row per file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakefile.functions.layout import MIB

# Target size of an output batch, regardless of the size of individual files.
_RESULT_BYTES = 4 * MIB
_MAX_RESULTS_PER_BATCH = 256


def map_files(
    files: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    input_columns: Sequence[str],
    result_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call `func` on each row's `input_columns` and return the `keep` columns plus its result.

    `result_ddl` is the schema of the result; columns that `func` omits are null. Unlike a scalar
    UDF, this runs exactly once per row however the output is filtered, and file contents are only
    sent back to the JVM if requested.
    """
    return flat_map_files(
        files, lambda *args: [func(*args)], input_columns, result_ddl, keep
    )


def flat_map_files(
    files: DataFrame,
    func: Callable[..., Iterable[Mapping[str, Any]]],
    input_columns: Sequence[str],
    result_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like `map_files`, but `func` yields any number of results per row, which are consumed lazily."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = 1
        for batch in batches:
            results = (
                (row_index, result)
                for row_index, args in enumerate(
                    zip(*(batch[name] for name in input_columns))
                )
                for result in func(*(value.as_py() for value in args))
            )
            while chunk := list(_take_batch(islice(results, batch_size))):
                row_indices, rows = zip(*chunk)
                result_batch = pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield pa.record_batch(
                    [
                        *(batch[name].take(list(row_indices)) for name in keep),
                        *result_batch.columns,
                    ],
                    names=[*keep, *arrow_schema.names],
                )
                batch_size = (
                    min(batch_size * 4, _MAX_RESULTS_PER_BATCH)
                    if result_batch.nbytes < _RESULT_BYTES
                    else 1
                )

    input_df = files.select(*dict.fromkeys([*keep, *input_columns]))
    return input_df.mapInArrow(
        process_batches,
        StructType([*(input_df.schema[name] for name in keep), *result_schema]),
    )


def _take_batch(
    results: Iterable[tuple[int, Mapping]],
) -> Iterator[tuple[int, Mapping]]:
    """Yield results until their binary content reaches `_RESULT_BYTES`.

    This bounds the batch size when results containing whole files follow a run of small ones.
    """
    total_bytes = 0
    for row_index, result in results:
        yield row_index, result
        if (total_bytes := total_bytes + _get_content_size(result)) >= _RESULT_BYTES:
            return


def _get_content_size(value: Any) -> int:
    if isinstance(value, dict):
        return sum(map(_get_content_size, value.values()))
    return len(value) if isinstance(value, bytes) else 0
