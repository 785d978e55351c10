"""How this library hands Arrow batches to Python."""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from driftlens.session import ship_package

ColumnFunction = Callable[..., Column]

MAX_SLICE_ROWS = 128
MAX_SLICE_BYTES = 8 << 20


def arrow_batch_udf(returns: str | pa.DataType) -> Callable[[Callable], ColumnFunction]:
    """Make a column function of a function from Arrow arrays to an Arrow array.

    A UDF stays bound to the session, and the shipped files, of its first use. So each call makes a
    new one, once this package has been shipped.
    """
    spark_type = returns if isinstance(returns, str) else from_arrow_type(returns)

    def decorate(function: Callable) -> ColumnFunction:
        @wraps(function)
        def over_columns(*columns: Column | str) -> Column:
            ship_package(SparkSession.active())
            return arrow_udf(function, spark_type)(*columns)

        return over_columns

    return decorate


def arrow_slice_udf(returns: str | pa.DataType) -> Callable[[Callable], ColumnFunction]:
    """Like ``per_batch``, for a function of one column that needs much memory for each row.

    Spark sizes a batch by what goes in, and a small picture can become a hundred times as large.
    So the function gets a few rows at a time, and each result leaves before the next is made.
    """

    def decorate(function: Callable) -> ColumnFunction:
        def by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), MAX_SLICE_ROWS):
                    yield from map(
                        function, _split_by_bytes(batch.slice(start, MAX_SLICE_ROWS))
                    )

        # Query plans then show the function's name.
        by_slice.__name__ = function.__name__
        return wraps(function)(arrow_batch_udf(returns)(by_slice))

    return decorate


def _split_by_bytes(values: pa.Array) -> list[pa.Array]:
    """The values in stretches of at most ``SLICE_BYTES``, or of a single row that is larger."""
    if len(values) == 1 or values.nbytes <= MAX_SLICE_BYTES:
        return [values]
    middle = len(values) // 2
    return _split_by_bytes(values[:middle]) + _split_by_bytes(values[middle:])
