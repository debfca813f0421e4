"""Back-off models: predict each row from its most specific context seen in the training data.

A *context* is a combination of feature values, such as an airline and an airport pair. Training is
one aggregation and prediction is one join, so the model is a table that scales with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    first,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from routegraph.core.reports import report
from routegraph.core.scratch import materialize, stage
from routegraph.functions.aggregates import most_frequent

Contexts = Sequence[Sequence[str]]


@dataclass(frozen=True)
class Predictions:
    """Predicted rows and the model's ``score`` on ``n_tested`` held-out rows (None if there were none)."""

    rows: DataFrame
    score: float | None
    n_tested: int


def is_training_row() -> Column:
    """Return true for rows that have a ``label`` and are not ``held_out``."""
    return isnotnull("label") & ~col("held_out")


def median_label(examples: DataFrame) -> DataFrame:
    """Compute the approximate median ``label`` per context, which is robust to outliers."""
    return examples.groupBy("context").agg(
        percentile_approx("label", 0.5, 1000).alias("prediction")
    )


def leading_label(examples: DataFrame) -> DataFrame:
    """Return the most frequent ``label`` per context, with its share as ``confidence``, smoothed for small samples."""
    return (
        examples.groupBy("context", "label")
        .count()
        .groupBy("context")
        .agg(
            most_frequent("label", "count").alias("prediction"),
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        )
    )


def predict_with_backoff(
    df: DataFrame,
    key_cols: Sequence[str],
    contexts: Contexts,
    fit: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Predict the ``label`` of unlabelled and ``held_out`` rows, training on all others.

    ``contexts`` lists feature sets from most to least specific; an empty set matches every row.
    That global fallback is applied as a scalar subquery, since joining on it would shuffle all rows to one partition.
    """
    df = materialize(df)
    model = materialize(
        fit(
            df.filter(is_training_row())
            .select("label", _explode_contexts(contexts))
            .dropna()
        )
    )
    prediction = struct(*[name for name in model.columns if name != "context"])
    target_df = df.filter(~is_training_row())
    is_global = col("context").isin(
        *[
            xxhash64(lit(level))
            for level, features in enumerate(contexts)
            if not features
        ]
    )
    matches = (
        target_df.select(*key_cols, _explode_contexts(contexts))
        .filter(isnotnull("context") & ~is_global)
        .join(model, "context")
    )
    best_matches = matches.groupBy(*key_cols).agg(
        min_by(prediction, "level").alias("answer")
    )
    fallback = model.filter(is_global).agg(first(prediction)).scalar()
    result_df = target_df.join(best_matches, list(key_cols), "left").withColumn(
        "answer", coalesce("answer", fallback)
    )
    return result_df.select(*df.columns, "answer.*")


def accuracy() -> Column:
    """Compute the fraction of labelled held-out rows predicted correctly."""
    return avg(
        when(_is_test_row(), col("prediction").eqNullSafe(col("label")).cast("int"))
    )


def median_relative_error() -> Column:
    """Compute the median of ``abs(prediction - label) / label`` over labelled held-out rows."""
    return percentile_approx(
        when(_is_test_row(), F.abs(col("prediction") - col("label")) / col("label")),
        0.5,
    )


def evaluate(
    predictions: DataFrame, name: str, metric: Column, columns: Sequence[Column | str]
) -> Predictions:
    """Materialize the predictions, report their held-out score in ``<name>_report``, and select ``columns``."""
    staged = stage(predictions, score=metric, n_tested=count_if(_is_test_row()))
    report(predictions.sparkSession, name, **staged.metrics)
    return Predictions(staged.rows.select(*columns), **staged.metrics)


def _is_test_row() -> Column:
    return col("held_out") & isnotnull("label")


def _explode_contexts(contexts: Contexts) -> Column:
    """Explode to one row per context, with its ``level`` and feature hash (null if any feature is null)."""
    hashes = [
        when(
            reduce(and_, map(isnotnull, features), lit(True)),
            xxhash64(lit(level), *features),
        )
        for level, features in enumerate(contexts)
    ]
    return posexplode(array(*hashes)).alias("level", "context")
