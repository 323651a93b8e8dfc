"""Column expressions over arrays."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal, passed to Spark as one string to support large arrays."""
    return F.regexp_extract_all(F.lit(str(list(values))), F.lit(r"-?\d+"), 0).cast(
        "array<long>"
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two arrays, which must not contain nulls."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the elements in any ``[start, end)`` span. Starts and ends must both be ascending."""

    def slice_gaps(array: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.size(array)),
            lambda start, end: F.slice(
                array, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )

    return F.flatten(let(items, slice_gaps))


def covered_length(spans: Column) -> Column:
    """Count the elements :func:`remove_spans` would remove, or return 0 if ``spans`` is null."""

    def non_overlapping_length(span: Column, index: Column) -> Column:
        return span["end"] - F.greatest(span["start"], F.get(spans, index - 1)["end"])

    return F.coalesce(array_sum(F.transform(spans, non_overlapping_length)), F.lit(0))


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
