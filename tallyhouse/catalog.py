"""Registry of queries that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import queries as model_queries
from tallyhouse.operators import queries as step_queries
from tallyhouse.plans import queries as job_queries
from tallyhouse.quality import queries as quality_queries
from tallyhouse.reports import queries as report_queries
from tallyhouse.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    step_queries,
    job_queries,
    report_queries,
    quality_queries,
    model_queries,
    stream_queries,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
