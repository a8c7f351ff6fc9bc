"""Array column helpers implemented with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every element inside a higher-order function.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element and return the sum as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + func(value))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array, with 0 as the initial value.

    Appending to an array copies it, so elements are processed in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        initial_values = F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks))
        block_scans = F.zip_with(
            blocks,
            initial_values,
            lambda block, initial: F.slice(scan(block, initial), 2, _BLOCK_SIZE),
        )
        return F.flatten(block_scans)

    return let(let(values, split_into_blocks), scan_blocks)
