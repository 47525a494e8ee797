"""Spark SQL expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it.

    Spark would otherwise recompute an expression referenced in a lambda for every array element,
    which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def one_based_range(count: Column) -> Column:
    """Return the array 1, 2, ..., `count`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def chunk_array(items: Column) -> Column:
    """Split an array into chunks of at most `_BLOCK_SIZE` elements.

    An aggregation that builds an array copies it at every step. Aggregating within each chunk and
    then across chunks keeps that cheap for long inputs.
    """

    def split_into_chunks(array: Column) -> Column:
        chunk_numbers = one_based_range(F.ceil(F.size(array) / _BLOCK_SIZE).cast("int"))
        return F.transform(
            chunk_numbers,
            lambda n: F.slice(array, (n - 1) * _BLOCK_SIZE + 1, _BLOCK_SIZE),
        )

    return let(items, split_into_chunks)


def start_offsets(lengths: Column) -> Column:
    """Return zero-based start offsets, computed as the exclusive prefix sum of `lengths`."""

    def prefix_sum(numbers: Column, start: Column) -> Column:
        sums = F.aggregate(
            numbers,
            F.array(start).cast("array<bigint>"),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, F.size(numbers))

    def compute_offsets(chunks: Column) -> Column:
        return F.flatten(
            F.zip_with(
                chunks, prefix_sum(F.transform(chunks, total), F.lit(0)), prefix_sum
            )
        )

    return let(chunk_array(lengths), compute_offsets)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so downstream filters read it instead of recomputing it."""
    return F.explode(F.array(value))


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash of `text` for use as a join key. Null is treated as empty."""
    return F.unhex(F.left(F.sha2(F.coalesce(text, F.lit("")), 256), F.lit(32)))


def document_key(doc_id: Column, digest: Column) -> Column:
    """Return a non-null key shared only by rows with the same id and text."""
    return text_digest(F.concat_ws(":", F.hex(digest), doc_id.cast("string")))
