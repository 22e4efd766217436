"""Registry of built-in queries by name. Each takes a session and a data directory path."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatecast.jobs import queries as jobs
from gatecast.models import queries as models
from gatecast.plans import queries as plans
from gatecast.quality import queries as quality
from gatecast.reports import queries as reports
from gatecast.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, jobs, reports, quality, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
