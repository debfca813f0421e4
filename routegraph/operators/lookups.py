"""Find nodes by their properties. All predicates are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def filter_by_values(
    nodes: DataFrame, allowed_values: Mapping[str, Sequence[Any]]
) -> DataFrame:
    """Return nodes where every listed property has an allowed value. Each property is filtered independently."""
    for column, values in allowed_values.items():
        nodes = nodes.filter(col(column).isin(list(values)))
    return nodes


def search_by_substring(
    nodes: DataFrame,
    column: str,
    substrings: Sequence[str],
    allowed_values: Mapping[str, Sequence[Any]] | None = None,
) -> DataFrame:
    """Return nodes matching ``allowed_values`` whose ``column`` contains any of the literal, case-sensitive substrings."""
    contains_any = reduce(
        or_, [col(column).contains(substring) for substring in substrings], lit(False)
    )
    return filter_by_values(nodes.filter(contains_any), allowed_values or {})


def match_nodes(nodes: DataFrame, /, **properties: Any) -> DataFrame:
    """Return nodes that exactly match the given property values."""
    return filter_by_values(
        nodes, {column: [value] for column, value in properties.items()}
    )
