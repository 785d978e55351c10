"""Result types and helpers for removing spans from texts."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, size

from driftlens.llm.documents import apply_preserving_schema

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(SPAN_TYPE)})


def remove_spans(text: str, spans: Sequence[tuple[int, int]]) -> dict:
    """Remove ``spans`` from ``text`` and return a ``REMOVAL_RESULT_TYPE`` value.

    Spans must be sorted, zero-based, end-exclusive code point ranges.
    """
    kept_spans = zip(
        [0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)]
    )
    return {
        "text": "".join(text[start:end] for start, end in kept_spans),
        "removed": spans,
    }


def apply_removals(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``remove_fn``, preserving the input schema and recomputing ``n_chars`` if present.

    Documents that the removals leave empty or whitespace-only are dropped.
    """
    should_keep = (size("removed") == 0) | col("text").rlike(r"(?U)\S")
    cleaned_df = apply_preserving_schema(
        docs, lambda df: remove_fn(df).filter(should_keep)
    )
    if "n_chars" in docs.columns:
        return cleaned_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df
