"""Column expressions and query plan helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    crc32,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

T = TypeVar("T")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ID_BYTES = 8


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. Null ids belong to no fold."""
    return (crc32(col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct into columns, replacing existing columns of the same name.

    Filters are not pushed down through a generator, so a downstream filter cannot evaluate the struct twice.
    """
    fields = inline(array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def add_non_inlined_column(df: DataFrame, expr: Column) -> tuple[DataFrame, Column]:
    """Add a uniquely named temporary column that the optimiser cannot inline into a lambda or filter."""
    name = f"_{uuid.uuid4().hex}"
    return df.withColumn(name, explode(array(expr))), col(name)


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows that satisfy ``condition`` on the columns ``annotate`` derives from their text."""
    return (
        annotate(docs.select("text", F.struct("*").alias("original")))
        .filter(condition)
        .select("original.*")
    )


def apply_arrow_udf(
    batch_fn: Callable[[Iterator], Iterator[pa.Array]],
    return_type: str,
    *inputs: Column | str,
) -> Column:
    """Apply ``batch_fn`` to the input columns as an Arrow UDF that maps input batches to result batches."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batch_fn(batches)

    return arrow_udf(apply, return_type)(*inputs)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *arguments: object
) -> Callable[[], T]:
    """Broadcast bounded-size ``arguments`` and return a getter that builds an object from them once per worker.

    Python workers retain broadcasts between tasks, so the object and anything it caches are reused.
    """
    return _make_cached_getter(
        spark.sparkContext.broadcast({"arguments": arguments}), build
    )


@contextmanager
def lent_to_workers(
    spark: SparkSession, build: Callable[..., T], *arguments: object
) -> Iterator[Callable[[], T]]:
    """Like :func:`cache_per_worker`, but destroy the broadcast on exit. Results must be written inside the block."""
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})
    try:
        yield _make_cached_getter(broadcast, build)
    finally:
        broadcast.destroy()


def iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield ids and texts of distinct ``item_id, text`` rows with non-null text, in blocks of about ``block_bytes``."""
    items = items.select(col("item_id").cast("bigint"), "text").filter(
        col("text").isNotNull()
    )
    n_bytes = items.agg(F.sum(octet_length("text") + _ID_BYTES)).first()[0] or 0
    n_blocks = -(-n_bytes // block_bytes)
    for block_id in range(n_blocks):
        block = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        if len(block):
            yield block["item_id"].combine_chunks(), block["text"].combine_chunks()


def _make_cached_getter(
    broadcast: Broadcast, build: Callable[..., T]
) -> Callable[[], T]:
    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build
