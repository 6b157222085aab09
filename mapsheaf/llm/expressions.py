"""Array expressions that run in the JVM and scale to arrays of any length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from mapsheaf.functions.building import let

_BLOCK_SIZE = 256


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def cumulative_sum(numbers: Column) -> Column:
    """Return the cumulative sum of an array. It is computed in blocks because each append copies the array."""

    def prefix_sums(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def accumulate_blocks(blocks: Column) -> Column:
        return let(
            prefix_sums(transform(blocks, total), lit(0).cast("bigint")),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(
                    prefix_sums(block, offsets[i]), 2, _BLOCK_SIZE
                ),
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), accumulate_blocks))


def merged_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open spans (start, end) and return them in sorted order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, the union has a gap wherever an end is less than the next start.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_starts = sort_array(spans["start"])
    sorted_ends = sort_array(spans["end"])
    return let(
        sorted_starts,
        lambda starts: let(sorted_ends, lambda ends: merge_sorted(starts, ends)),
    )
