"""Helpers for array expressions that run entirely in the JVM."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan (by default, running totals) of an integer array, with initial value 0.

    Appending to an array copies it, so long arrays are scanned block by block.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, start: Column) -> Column:
        initial = F.array(start).cast("array<long>")
        return F.aggregate(
            items,
            initial,
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(SCAN_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        running_totals = scan(
            F.transform(
                blocks,
                lambda block: F.aggregate(block, zero, lambda a, b: combine(a, b)),
            ),
            zero,
        )
        block_offsets = F.slice(running_totals, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                block_offsets,
                lambda block, start: F.slice(scan(block, start), 2, SCAN_BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)
