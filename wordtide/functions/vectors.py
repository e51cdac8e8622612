"""Feature vectors, held as ``array<double>`` columns."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sending it to the JVM in one call. ``lit`` makes one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def dense_vector(entries: Column, length: int) -> Column:
    """Expand sparse ``(pos, n)`` entries with unique, 0-based indices into a zero-filled vector."""

    def densify(sorted_entries: Column) -> Column:
        def zero_fill(prev_index: Column, gap_end: Column) -> Column:
            gap_start = F.nvl(F.get(sorted_entries, prev_index).pos + 1, F.lit(0))
            return F.array_repeat(F.lit(0.0), gap_end - gap_start)

        segments = F.transform(
            sorted_entries,
            lambda e, i: F.array_append(zero_fill(i - 1, e.pos), e.n * 1.0),
        )
        return F.concat(
            F.flatten(segments), zero_fill(F.size(sorted_entries) - 1, F.lit(length))
        )

    # Bind the sorted array to a lambda variable so Spark does not re-sort it for each entry.
    return F.transform(F.array(F.sort_array(entries)), densify)[0]


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors of equal length."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
