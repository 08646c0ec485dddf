"""Registry of built-in queries by name. Each takes a session and a folder of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stakefile.analytics import queries as analytics
from stakefile.archive import queries as archive
from stakefile.audits import queries as audits
from stakefile.loads import queries as loads
from stakefile.models import queries as models
from stakefile.plans import queries as plans
from stakefile.reports import queries as reports
from stakefile.sources import queries as sources
from stakefile.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        reports,
        sources,
        archive,
        audits,
        loads,
        streaming,
        analytics,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
