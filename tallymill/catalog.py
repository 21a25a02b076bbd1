"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallymill.incremental import ratings as rating_merges
from tallymill.incremental import visits as visit_merges
from tallymill.plans import (
    airports,
    averages,
    browsing,
    flight_models,
    flights,
    graph_quality,
    ingest,
    ratings,
    recommendations,
    social,
    students,
    words,
)
from tallymill.streaming import browsing as browsing_streams
from tallymill.streaming import flights as flight_streams
from tallymill.streaming import ratings as rating_streams
from tallymill.streaming import students as student_streams
from tallymill.streaming import totals as total_streams

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data) -> DataFrame`` functions defined in the given modules."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _has_job_signature(function)
    }


def _has_job_signature(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data"]
    return has_job_params and signature.return_annotation is DataFrame


BATCH_JOBS = discover_jobs(
    words,
    browsing,
    averages,
    students,
    ingest,
    ratings,
    recommendations,
    social,
    airports,
    graph_quality,
    flights,
    flight_models,
)
MERGE_JOBS = discover_jobs(rating_merges, visit_merges)
STREAM_JOBS = discover_jobs(
    total_streams, browsing_streams, student_streams, rating_streams, flight_streams
)
JOBS = BATCH_JOBS | MERGE_JOBS | STREAM_JOBS
