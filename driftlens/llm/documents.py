"""Document keys, and helpers for joining operator results back to a document table.

A document table has an integer ``doc_id`` and a string ``text``. Throughout this package:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- A document is identified by its id and text. Rows that match on both are the same document and
  get the same result. Documents are ordered by id, nulls last, and then by a hash of the text.
- Other columns pass through unchanged, unless a result column of the same name overwrites them.
- An empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

from driftlens import storage
from driftlens.sources.tables import spread

DOC_KEY = ("rank", "text_hash")
MAX_RANK = 2**63 - 1


def read_text_table(
    spark: SparkSession, base_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table, repartitioning it across the cores if it is too small to split."""
    path = storage.table_path(base_dir, name)
    return spread(spark.read.parquet(path), path)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def is_held_out() -> Column:
    """Flag the deterministic third of ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def select_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the two ``DOC_KEY`` columns, which identify and order documents, then ``columns``."""
    return docs.select(
        *(expr.alias(name) for name, expr in _key_columns().items()), *columns
    )


def rank_to_doc_id(rank: Column) -> Column:
    """Convert a rank back to its ``doc_id``, mapping ``MAX_RANK`` to null."""
    return nullif(rank, lit(MAX_RANK))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. It is evaluated once, even if a filter follows."""
    temp_col = _unused_column_name(docs, "fields")
    df = docs.withColumn(temp_col, explode(array(struct_col)))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    transform: Callable[[Column], Column] = lambda x: x,
) -> DataFrame:
    """Left join ``annotations`` and add the fields of the struct that ``transform`` returns.

    ``transform`` receives the matching annotation row as a struct, or null if there is no match.
    ``annotations`` must have at most one row per ``DOC_KEY``. The texts are never sorted, and are
    shuffled only if they are used downstream.
    """
    key = _temp_key_columns(docs)
    temp_col = _unused_column_name(docs, "fact")
    packed = annotations.select(
        *DOC_KEY, struct(*annotations.drop(*DOC_KEY).columns)
    ).toDF(*key, temp_col)
    joined = docs.withColumns(key).join(packed.hint("shuffle_hash"), list(key), "left")
    return with_struct_fields(joined, transform(col(temp_col))).drop(*key, temp_col)


def select_unique_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row for each document listed in ``keys``, shuffling the texts only once."""
    key = _temp_key_columns(docs)
    deduplicated = docs.withColumns(key).dropDuplicates(list(key))
    selected_keys = keys.select(*DOC_KEY).toDF(*key).hint("shuffle_hash")
    return deduplicated.join(selected_keys, list(key), "left_semi").drop(*key)


def apply_preserving_schema(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a step that filters rows or modifies ``text``, and drop any columns it adds.

    Columns other than ``doc_id`` and ``text`` are temporarily renamed so that the step cannot
    overwrite them.
    """
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return step(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def _temp_key_columns(docs: DataFrame) -> dict[str, Column]:
    return {
        _unused_column_name(docs, name): expr for name, expr in _key_columns().items()
    }


def _unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _key_columns() -> dict[str, Column]:
    rank = coalesce(col("doc_id").cast("long"), lit(MAX_RANK))
    return dict(zip(DOC_KEY, (rank, xxhash64(coalesce("text", lit(""))))))
