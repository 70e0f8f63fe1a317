"""Array column expressions that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def running_offsets(lengths: Column) -> Column:
    """Return the exclusive prefix sums of a non-empty array of lengths.

    Appending to an array copies it, so the sums are computed in blocks to limit copying.
    """

    def split_into_blocks(values: Column) -> Column:
        return transform(
            sequence(lit(1), size(values), lit(_BLOCK)),
            lambda i: F.slice(values, i, _BLOCK),
        )

    def compute_offsets(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        block_sums = transform(
            blocks,
            lambda block: aggregate(block, zero, lambda acc, length: acc + length),
        )
        return flatten(
            zip_with(
                blocks, _exclusive_prefix_sums(block_sums, zero), _exclusive_prefix_sums
            )
        )

    return bind(bind(lengths, split_into_blocks), compute_offsets)


def _exclusive_prefix_sums(values: Column, first: Column) -> Column:
    return aggregate(
        values,
        array(first),
        lambda sums, value: concat(sums, array(element_at(sums, -1) + value)),
        lambda sums: F.slice(sums, 1, size(sums) - 1),
    )
