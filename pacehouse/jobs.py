"""Registry of jobs by name. Each job takes ``(spark, source_dir, warehouse_dir=None)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pacehouse.analytics import community, places, recordings, sketches, training
from pacehouse.models import anomalies, athletes, duration, forecast, sport
from pacehouse.monitoring import delivery, quality, restatements, source_gaps
from pacehouse.plans import (
    deletion,
    elt,
    erasure,
    extract,
    ingest,
    load,
    maintenance,
    transform,
)
from pacehouse.streaming import chain, extracting, loading, triggers, webhooks

_MODULES = (
    *(transform, ingest, extract, load, elt, maintenance, deletion, erasure),
    *(webhooks, extracting, loading, triggers, chain),
    *(quality, source_gaps, delivery, restatements),
    *(training, community, places, recordings, sketches),
    *(athletes, anomalies, duration, forecast, sport),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:3]
    == ["spark", "source_dir", "warehouse_dir"]
}
