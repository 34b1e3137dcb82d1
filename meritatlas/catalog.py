"""Registry of all jobs that need only a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meritatlas.plans import (
    caches,
    geocoding,
    map_runs,
    maps,
    merit,
    models,
    pages,
    places,
    repairs,
    run_reports,
    yearly,
)
from meritatlas.streaming import geocoder as geocoder_streams
from meritatlas.streaming import live_map
from meritatlas.streaming import pages as page_streams
from meritatlas.streaming import results as result_streams

_BATCH = (
    map_runs,
    run_reports,
    merit,
    maps,
    caches,
    pages,
    geocoding,
    yearly,
    places,
    repairs,
    models,
)
_STREAMING = (result_streams, page_streams, geocoder_streams, live_map)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_BATCH, *_STREAMING)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
