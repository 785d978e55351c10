"""Exact text deduplication that does not rely on hash equality, using only DataFrame functions.

The algorithm is block naming (Karp, Miller and Rosenberg, 1972). Sorting assigns equal blocks of
text the same integer id, stored in the ``name`` column. Pairs of adjacent ids are then assigned ids
in the same way, halving each document until a single id remains. Hashes only determine the bucket
in which a value is sorted.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    rank,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from driftlens import storage
from driftlens.llm import groups
from driftlens.llm.documents import (
    DOC_KEY,
    rank_to_doc_id,
    select_with_key,
    select_unique_documents,
    join_annotations,
)

BLOCK_BYTES = 4096

# An id packs the level, the value's hash bucket (the "shelf" column) and its rank in that bucket.
_SHELF_BITS, _RANK_BITS = 26, 31
_NO_CONTENT_ID = -1


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the largest id among identical texts.

    Texts of any length are compared byte for byte, and null text equals empty text. Repeated rows
    all count towards ``group_size`` and get the same result. A null id is kept only if no non-null
    id has the same text.
    """
    return join_annotations(docs, _resolve_duplicates(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return exactly one row per distinct text, from those that ``mark_exact_duplicates`` keeps."""
    return select_unique_documents(
        docs, _resolve_duplicates(docs, block_bytes).filter("kept")
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's key, row count (``rows``) and an id unique to its text (``name``)."""
    blocks = _split_into_blocks(docs, block_bytes).withColumn("hash", xxhash64("value"))
    salt_counts = groups.assign_salt_counts(groups.find_duplicate_keys(blocks, "hash"))
    levels = [
        _assign_value_ids(
            groups.join_salt_counts(blocks, salt_counts, "hash").drop("hash"), level=0
        )
    ]
    max_blocks = levels[0].agg(F.max("length")).first()[0] or 1
    for level in range(1, math.ceil(math.log2(max_blocks)) + 1):
        levels.append(
            _assign_value_ids(
                _pair_adjacent_ids(levels[-1].filter(col("length") > 1)), level
            )
        )
    root_ids = reduce(DataFrame.unionByName, levels).filter(col("length") == 1)
    return root_ids.groupBy(*DOC_KEY).agg(
        F.min("name").alias("name"), F.sum("rows").alias("rows")
    )


def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = storage.checkpoint(assign_content_ids(docs, block_bytes))
    doc_id = rank_to_doc_id(col("rank"))
    duplicates = groups.find_duplicate_keys(
        content_ids, "name", largest=F.max(doc_id), total=F.sum("rows")
    )
    keep_id = coalesce("largest", doc_id)
    return groups.skew_join_groups(
        content_ids, duplicates, "name", DOC_KEY, "left"
    ).select(
        *DOC_KEY,
        keep_id.alias("keep_id"),
        coalesce("total", "rows").alias("group_size"),
        keep_id.eqNullSafe(doc_id).alias("kept"),
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``length`` blocks (at least one), with ``position`` and ``value``."""
    contents = select_with_key(
        docs, coalesce("text", lit("")).cast("binary").alias("content")
    )
    starts = sequence(lit(1), greatest(length("content"), lit(1)), lit(block_bytes))
    blocks = transform(starts, lambda start: substring("content", start, block_bytes))
    counted = contents.withColumns(
        {"length": size(starts), "rows": lit(1).cast("long")}
    )
    return counted.select(
        *DOC_KEY, "rows", "length", posexplode(blocks).alias("position", "value")
    )


def _assign_value_ids(symbols: DataFrame, level: int) -> DataFrame:
    """Replace each ``value`` with a unique id (``name``) and checkpoint the result.

    A frequent value is salted across ``parts`` buckets and gets a different id in each. One
    representative row per bucket retains the value, so those ids can be remapped to the smallest.
    """
    salt = pmod(xxhash64(*DOC_KEY, "position", spark_partition_id()), "parts")
    num_buckets = lit(1 << _SHELF_BITS)
    bucketed = symbols.withColumn("shelf", pmod(xxhash64("value", salt), num_buckets))
    window = Window.partitionBy("shelf").orderBy("value")
    id_prefix = col("shelf") + (level << _SHELF_BITS)
    value_id = shiftleft(id_prefix, _RANK_BITS) + rank().over(window)
    keep_value = (col("parts") > 1) & (rank().over(window) == row_number().over(window))
    with_ids = bucketed.withColumns(
        {"name": value_id, "value": when(keep_value, col("value"))}
    )
    with_ids = storage.checkpoint(with_ids.drop("shelf"))

    representatives = with_ids.filter(col("value").isNotNull())
    if representatives.count() == 0:
        return with_ids.drop("value")
    ids_by_value = representatives.groupBy("value").agg(
        sort_array(collect_list("name")).alias("names")
    )
    id_mapping = ids_by_value.select(col("names")[0].alias("smallest"), "names")
    id_mapping = id_mapping.select("smallest", explode("names").alias("name"))
    remapped = with_ids.drop("value").join(id_mapping, "name", "left")
    remapped = remapped.withColumn("name", coalesce("smallest", "name"))
    return storage.checkpoint(remapped.drop("smallest"))


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Combine pairs of adjacent ids into the values of the next level.

    A pair occurs no more often than its less frequent id, so it takes the smaller salt count.
    """
    is_left = col("position") % 2 == 0
    left = F.max(when(is_left, col("name")))
    right = F.max(when(~is_left, col("name")).otherwise(_NO_CONTENT_ID))
    return value_ids.groupBy(*DOC_KEY, shiftright("position", 1).alias("position")).agg(
        F.sum(when(is_left, col("rows"))).alias("rows"),
        shiftright(F.max("length") + 1, 1).alias("length"),
        struct(left.alias("left"), right.alias("right")).alias("value"),
        F.min("parts").alias("parts"),
    )
