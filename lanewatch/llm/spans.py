"""Column expressions over arrays of spans. A span is a struct of `start` (inclusive) and `end` (exclusive)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a stride-doubling (Hillis-Steele) scan.

    This is O(n log n), whereas appending to an accumulator array would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(levels, values, scan_step)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the maximal spans of `[0, length)` not covered by `spans`, whose starts and ends must be non-decreasing."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length.cast("int"))
    return F.filter(
        F.zip_with(starts, ends, span), lambda gap: gap["start"] < gap["end"]
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
