"""Resolve airport name variants to a canonical name so that typos do not create duplicate nodes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    overlay,
    pandas_udf,
    sequence,
    unhex,
)

from routegraph.algorithms.components import component_labels
from routegraph.core.ordering import number_rows
from routegraph.core.scratch import materialize
from routegraph.core.skew import join_aggregate, repartition_by_key
from routegraph.functions.aggregates import most_frequent
from routegraph.operators.cleaning import AIRPORT_ROLES, LOCATION_COLUMNS, stack_roles


def merge_name_variants(records: DataFrame) -> DataFrame:
    """Return ``name, n_mentions, merged_name, airport_id`` for every airport name in whitespace-trimmed records.

    Two names are linked if they appear with the same city and country and are within edit distance 1 after NFC
    normalization and lowercasing. Each connected component takes its most frequent name, with ties going to the name
    that sorts first. IDs are assigned from 1 in ``merged_name`` order. Null and empty values are ignored.
    """
    variants = materialize(
        stack_roles(records)
        .where(col("name") != "")
        .select("name", *LOCATION_COLUMNS, "n_rows")
    )
    name_counts = variants.groupBy("name").agg(F.sum("n_rows").alias("n_mentions"))
    # Generated IDs are only stable once materialized.
    names = materialize(
        name_counts.withColumns(
            {"node": monotonically_increasing_id(), "text": _normalize_name("name")}
        )
    )
    with_location = variants.where((col("city") != "") & (col("country") != ""))
    shared_locations = (
        with_location.groupBy(*LOCATION_COLUMNS).count().where(col("count") > 1)
    )
    labels = component_labels(
        _build_typo_edges(
            join_aggregate(with_location, shared_locations, LOCATION_COLUMNS).join(
                names, "name"
            )
        )
    )

    members = materialize(
        names.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    components = members.groupBy("label").agg(
        most_frequent("name", "n_mentions").alias("merged_name")
    )
    airports = number_rows(components, ["merged_name"], "airport_id")
    return members.join(airports, "label").select(
        "name", "n_mentions", "merged_name", "airport_id"
    )


def rename_airports(records: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Replace both airport names in each record with their ``merged_name``. Only changed names are joined."""
    changes = name_mapping.where(col("name") != col("merged_name")).select(
        "name", "merged_name"
    )
    renamed = records
    for column in (role.columns["name"] for role in AIRPORT_ROLES):
        joined = renamed.join(changes.toDF(column, "_merged"), column, "left")
        renamed = joined.withColumn(column, coalesce("_merged", column)).select(
            *records.columns
        )
    return renamed


def _normalize_name(name: str) -> Column:
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return lower(pandas_udf(normalize_nfc, "string")(name))


def _build_typo_edges(variants: DataFrame) -> DataFrame:
    """Build ``src, dst`` edges that connect names within edit distance 1, without enumerating all pairs.

    Each blocking key is a location and a name with one wildcard position that matches zero or one character. Names
    that share a key are all within edit distance 1 of each other, so linking each to the smallest node ID gives
    the same connected components as linking every pair.
    """
    edits = repartition_by_key(variants, "node", *LOCATION_COLUMNS).select(
        "*",
        explode(sequence(lit(1), length("text") + 1)).alias("gap"),
        explode(lit([0, 1])).alias("width"),
    )
    remainder_hash = unhex(md5(overlay("text", lit(""), "gap", "width")))
    signatures = materialize(
        edits.select("node", *LOCATION_COLUMNS, "gap", remainder_hash.alias("rest"))
    )
    block_keys = [*LOCATION_COLUMNS, "gap", "rest"]
    node_bounds = signatures.groupBy(*block_keys).agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    edges = join_aggregate(
        signatures, node_bounds.where(col("first") < col("last")), block_keys
    ).where(col("node") > col("first"))
    return edges.select("node", "first").distinct().toDF("src", "dst")
