"""Decorators that turn a small NumPy step into a function of a picture column.

Each step takes exactly one column, so Spark chains nested steps such as
``vector(resize(edge_strength(picture())))`` inside one Python worker, a few rows at a time, and the
intermediate pictures never travel back to the JVM. Steps that branch share a worker through
``in_one_pass``. A null picture gives a null result.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from driftlens.functions.udfs import ColumnFunction, arrow_slice_udf

# The kinds of picture that a step can return. A mask holds zeros and ones.
GRAYSCALE_SCHEMA = "struct<height:int, width:int, pixels:array<int>>"
MASK_SCHEMA = "struct<height:int, width:int, pixels:array<tinyint>>"
FLOAT_IMAGE_SCHEMA = "struct<height:int, width:int, pixels:array<double>>"

_IMAGE_FIELDS = ["height", "width", "pixels"]
_VECTOR_TYPE = pa.list_(pa.float32())


@dataclass(frozen=True, eq=False)
class Step:
    """Stands in for a column inside ``in_one_pass``: a function of earlier steps' results."""

    run: Callable[..., pa.Array] | None = None
    kind: pa.DataType | None = None
    inputs: tuple["Step", ...] = ()

    def lineage(self) -> list["Step"]:
        """This step after all those that it needs, each once."""
        return [
            *dict.fromkeys(step for one in self.inputs for step in one.lineage()),
            self,
        ]


def image_udf(returns: str) -> Callable[[Callable], ColumnFunction]:
    """Make a column function of a step that takes one picture as a 2-D array.

    The step returns a 2-D array for a picture, an array for an array, a tuple for a struct, and a
    tuple of equally long arrays for an array of structs.
    """

    def apply(step: Callable, pictures: list[np.ndarray]) -> list:
        return [step(one) for one in pictures]

    return partial(_column_function, returns, apply)


def image_stack_udf(
    returns: str, pixels: int = 1 << 16
) -> Callable[[Callable], ColumnFunction]:
    """Like ``per_picture``, for a step that takes equally sized pictures as one 3-D array.

    A stack holds about ``pixels`` pixels, and the step returns one result per picture.
    """

    def apply(step: Callable, pictures: list[np.ndarray]) -> list:
        places_by_shape = defaultdict(list)
        for place, one in enumerate(pictures):
            places_by_shape[one.shape].append(place)
        results = {}
        for (height, width), places in places_by_shape.items():
            depth = max(1, pixels // (height * width))
            for start in range(0, len(places), depth):
                chosen = places[start : start + depth]
                results.update(
                    zip(chosen, step(np.stack([pictures[i] for i in chosen])))
                )
        return [results[place] for place in range(len(pictures))]

    return partial(_column_function, returns, apply)


def fuse_steps(pictures: Column, build: Callable[[Step], Step]) -> Column:
    """Run all the steps that ``build`` applies to the pictures in one Python worker.

    Spark would start a worker for each branch, and repeat the steps that branches have in common.
    """
    steps = build(Step()).lineage()
    calls = [
        (step.run, [steps.index(one) for one in step.inputs]) for step in steps[1:]
    ]

    def run(batch: pa.Array) -> pa.Array:
        results = [batch]
        for function, places in calls:
            results.append(function(*[results[place] for place in places]))
        return results[-1]

    # Query plans then show every step that runs, with the numbers of the results that it reads.
    run.__name__ = " ".join(
        f"{one.__name__}({','.join(map(str, at))})" for one, at in calls
    )
    return arrow_slice_udf(steps[-1].kind)(run)(pictures)


def combine_as_struct(steps: dict[str, Step]) -> Step:
    """The results of several steps as the named fields of a struct."""
    kind = pa.struct({name: step.kind for name, step in steps.items()})

    def struct(*fields: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(fields, fields=list(kind))

    return Step(struct, kind, tuple(steps.values()))


def concat_as_vector(*steps: Step) -> Step:
    """The numbers and fixed-length arrays from several steps, end to end as a feature vector."""

    def concat(*parts: pa.Array) -> pa.Array:
        present = parts[0].is_valid().to_numpy(zero_copy_only=False)
        if not present.any():
            return pa.nulls(len(present), _VECTOR_TYPE)
        flat = [
            one.flatten() if pa.types.is_list(one.type) else one.drop_null()
            for one in parts
        ]
        rows = np.hstack(
            [one.to_numpy().reshape(present.sum(), -1) for one in flat], dtype="f4"
        )
        return scatter_with_nulls(_to_list_array(rows, _VECTOR_TYPE), present)

    return Step(concat, _VECTOR_TYPE, steps)


def to_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    """One Arrow array from per-row NumPy results; see ``per_picture`` for their forms."""
    present = np.array([value is not None for value in values], bool)
    if not present.any():
        return pa.nulls(len(values), kind)
    if not present.all():
        filled = to_arrow([value for value in values if value is not None], kind)
        return scatter_with_nulls(filled, present)
    if pa.types.is_struct(kind):
        return _to_struct_array(values, kind)
    if pa.types.is_list(kind):
        return _to_list_array(values, kind)
    return pa.array(np.array(values, kind.to_pandas_dtype()))


def scatter_with_nulls(values: pa.Array, present: np.ndarray) -> pa.Array:
    """Place the values, in order, where ``present`` is true, and nulls elsewhere."""
    return values.take(pa.array(np.cumsum(present) - 1, mask=~present))


def _column_function(returns: str, apply: Callable, step: Callable) -> ColumnFunction:
    @wraps(step)
    def over_column(column: Column | Step, *args, **options) -> Column | Step:
        arrow_type = to_arrow_type(DataType.fromDDL(returns))

        def run(batch: pa.Array) -> pa.Array:
            pictures = _from_arrow(batch.drop_null() if batch.null_count else batch)
            results = iter(apply(lambda given: step(given, *args, **options), pictures))
            present = batch.is_valid().to_pylist()
            return to_arrow(
                [next(results) if there else None for there in present], arrow_type
            )

        # Query plans then show the step's name.
        run.__name__ = step.__name__
        if isinstance(column, Step):
            return Step(run, arrow_type, (column,))
        return arrow_slice_udf(arrow_type)(run)(column)

    return over_column


def _from_arrow(batch: pa.StructArray) -> list[np.ndarray]:
    """Read-only 2-D views of the pictures in a batch."""
    heights, widths, pixels = (batch.field(name) for name in _IMAGE_FIELDS)
    values = pixels.flatten().to_numpy()
    ends = np.cumsum(pixels.value_lengths().to_numpy()).tolist()
    shapes = zip(heights.to_numpy().tolist(), widths.to_numpy().tolist())
    return [
        values[start:end].reshape(shape)
        for start, end, shape in zip([0, *ends], ends, shapes)
    ]


def _to_struct_array(values: Sequence, kind: pa.StructType) -> pa.Array:
    if kind.names == _IMAGE_FIELDS:
        values = [(*value.shape, value) for value in values]
    columns = [
        to_arrow(column, field.type) for column, field in zip(zip(*values), kind)
    ]
    return pa.StructArray.from_arrays(columns, fields=list(kind))


def _to_list_array(values: Sequence, kind: pa.ListType) -> pa.Array:
    item = kind.value_type
    if pa.types.is_struct(item):
        lengths = [len(value[0]) for value in values]
        columns = [
            _concat_to_arrow(column, field.type)
            for column, field in zip(zip(*values), item)
        ]
        items = pa.StructArray.from_arrays(columns, fields=list(item))
    else:
        lengths = [np.size(value) for value in values]
        items = _concat_to_arrow(values, item)
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]), items, kind)


def _concat_to_arrow(arrays: Sequence[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array(
        np.concatenate(arrays, None, dtype=kind.to_pandas_dtype(), casting="unsafe")
    )


@image_udf("array<float>")
def vector(pixels: np.ndarray, divisor: float = 1) -> np.ndarray:
    """The usual last step: the pixels as a row-major feature vector of 32-bit floats."""
    return pixels if divisor == 1 else pixels / divisor
