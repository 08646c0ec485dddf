"""Run user-supplied SQL against the warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from stakefile.sources.warehouse import SCHEMAS, Warehouse

# Temp views are session-scoped, so a query must be resolved before another call replaces them.
_TEMP_VIEW_LOCK = Lock()


def run_sql(
    warehouse: Warehouse, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL with `:name` parameters, which are bound as values and never interpolated.

    Tables referenced in the query are registered as temporary views with their declared schemas.
    """
    tables = sorted(SCHEMAS.keys() & set(re.findall(r"\w+", query.lower())))
    dfs = warehouse.open(*tables)
    with _TEMP_VIEW_LOCK:
        for table, df in zip(tables, dfs):
            df.createOrReplaceTempView(table)
        return warehouse.spark.sql(query, args=dict(parameters or {}))
