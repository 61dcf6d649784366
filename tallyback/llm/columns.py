"""Column expressions shared by the corpus operators."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``text``."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the cumulative sums (or maxima, depending on ``combine``) of an array of non-negative numbers.

    The stride doubles at each step. Appending results one at a time would copy the array for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(x, element_or_zero(acc, i - stride)))

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return bind_once(numbers, scan)


def element_or_zero(numbers: Column, index: Column) -> Column:
    """Return the element at the zero-based ``index``, or 0 if it is out of bounds."""
    return coalesce(get(numbers, index), lit(0))


def between(values: Column, start: Column, end: Column) -> Column:
    """Return the elements in ``[start, end)``. Avoids ``slice``, which copies the whole array inside a lambda."""
    elements = transform(sequence(start, end - 1), lambda i: get(values, i))
    return when(start < end, elements).otherwise(array())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to ``name`` until it is unused in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
