"""Helpers for running kernels as column functions and naming temporary columns without collisions."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    floor,
    least,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)

from starloom.llm.kernels.text import chunk_texts

Kernel = Callable[[list[str]], pa.Array]
StatefulKernel = Callable[[Iterable[list[str]]], Iterator[pa.Array]]


def apply_text_kernel(kernel: Kernel, result_type: str, text: Column | str) -> Column:
    """Apply a kernel to small chunks of complete texts, treating null as an empty string."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts) for texts in chunk_texts(batch)])

    return arrow_udf(process_batch, result_type)(as_column(text).cast("string"))


def apply_stateful_text_kernel(
    kernel: StatefulKernel, result_type: str, text: Column | str
) -> Column:
    """Like :func:`apply_text_kernel`, but the kernel is called once per task with an iterator of chunks."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from kernel(texts for batch in batches for texts in chunk_texts(batch))

    return arrow_udf(process_batches, result_type)(as_column(text).cast("string"))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inside a lambda it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan (e.g. running sum or max) of non-negative integers, doubling the stride each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = least(F.pow(2, step).cast("int"), size(acc))
        shifted = concat(
            array_repeat(lit(0), stride), F.slice(acc, 1, size(acc) - stride)
        )
        return zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return bind_once(values.cast("array<int>"), scan)
