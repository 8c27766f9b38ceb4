"""Time-based train/test split and model metrics reporting."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Models are trained on activities that start before this cutoff and evaluated on the rest.
TEST_PERIOD_START = "2024-01-01T00:00:00Z"


def in_training_period(start: str) -> Column:
    return F.col(start) < F.lit(TEST_PERIOD_START).cast("timestamp")


def report_metrics(warehouse: Warehouse, model_name: str, metrics: DataFrame) -> None:
    """Overwrite the ``<model_name>_metrics`` table with the single row in ``metrics``, and log it."""
    saved_metrics = warehouse.table(f"{model_name}_metrics").replace(metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("Test metrics of %s: %s", model_name, saved_metrics.first().asDict())
