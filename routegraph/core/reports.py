"""Metrics that a query reports alongside its result, such as a model score or the number of excluded rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from routegraph.core.reshaping import create_literal_table

log = logging.getLogger(__name__)


def report(spark: SparkSession, name: str, **metrics: float | None) -> DataFrame:
    """Log metrics and register them as the ``metric, value`` temp view ``<name>_report``, replacing any previous one."""
    rows = [
        (metric, None if value is None else float(value))
        for metric, value in metrics.items()
    ]
    metrics_df = create_literal_table(spark, rows, "metric string, value double")
    metrics_df.createOrReplaceTempView(f"{name}_report")
    log.info("%s: %s", name, metrics)
    return metrics_df
