"""Cluster near-duplicate documents with MinHash LSH, Jaccard checks and connected components."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)

from driftlens import storage
from driftlens.llm import groups
from driftlens.llm.batches import apply_text_udf
from driftlens.llm.documents import (
    DOC_KEY,
    rank_to_doc_id,
    select_with_key,
    select_unique_documents,
    sanitize_text,
    join_annotations,
)
from driftlens.llm.near_links import (
    MAX_BLOCK_WEIGHT,
    SimilarityConfig,
    find_similar_components,
)
from driftlens.llm.superminhash import (
    lsh_band_keys,
    hashed_shingles,
    compute_signatures,
)

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = MAX_BLOCK_WEIGHT,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    for a shingle counts as one shingle. A null or blank text has no shingles and matches nothing.
    Texts are compared in full, regardless of length. ``kept`` is true for the first document of
    each component, including any repeated rows of it. ``block_weight`` limits how many shingles a
    task compares at once and does not affect the result.
    """
    return join_annotations(docs, _resolve_duplicates(docs, similarity, block_weight))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = MAX_BLOCK_WEIGHT,
) -> DataFrame:
    """Return exactly one row per component, from those that ``mark_near_duplicates`` keeps."""
    return select_unique_documents(
        docs, _resolve_duplicates(docs, similarity, block_weight).filter("kept")
    )


def _resolve_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return one checkpointed row per document. Identical shingle sets share one graph node."""
    with storage.scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:

        def materialize(df: DataFrame, name: str) -> DataFrame:
            return storage.materialize(df, storage.table_path(scratch_dir, name))

        sketch = apply_text_udf(
            partial(_compute_sketches, similarity=similarity), _SKETCH_TYPE, "text"
        )
        sketches = materialize(select_with_key(docs, inline(array(sketch))), "sketches")
        nodes = materialize(_distinct_shingle_sets(sketches), "nodes")
        members = materialize(_shared_bucket_members(nodes), "members")
        texts = materialize(
            _texts(docs, nodes.join(members, "node", "left_semi")), "texts"
        )
        components = find_similar_components(members, texts, similarity, block_weight)
        return storage.checkpoint(_propagate_to_documents(sketches, nodes, components))


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingle_sets = hashed_shingles(texts, similarity.shingle_words)
    band_keys = lsh_band_keys(
        compute_signatures(shingle_sets, similarity.bands * similarity.band_slots),
        similarity.bands,
    )
    fields = [
        pa.array([len(shingles) for shingles in shingle_sets]),
        pa.array([xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]),
        pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * similarity.bands, band_keys.ravel()
        ),
    ]
    return pa.StructArray.from_arrays(fields, _SKETCH_TYPE.names)


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its row count and ``first`` document key."""
    shingle_sets = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        count("*").alias("size"), F.min(struct(*DOC_KEY)).alias("first")
    )
    return shingle_sets.withColumn("node", monotonically_increasing_id())


def _shared_bucket_members(nodes: DataFrame) -> DataFrame:
    non_empty_nodes = nodes.filter(col("n_shingles") > 0)
    members = non_empty_nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = groups.find_duplicate_keys(members, "bucket", leader=F.min("node"))
    return groups.skew_join_groups(members, shared_buckets, "bucket", ["node"])


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node, buckets, text``, using the text of each node's first document."""
    first_docs = nodes.select("first.*", "node", "buckets").hint("shuffle_hash")
    texts = (
        select_with_key(docs, col("text"))
        .dropDuplicates(list(DOC_KEY))
        .join(first_docs, list(DOC_KEY))
    )
    return texts.select("node", "buckets", sanitize_text().alias("text"))


def _propagate_to_documents(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each component's first document key to its shingle sets and their documents."""
    linked_nodes = storage.checkpoint(
        nodes.select("node", "first").join(components, "node")
    )
    canonical_keys = groups.find_duplicate_keys(
        linked_nodes, "component", head=F.min("first")
    )
    linked_nodes = groups.skew_join_groups(
        linked_nodes, canonical_keys, "component", ["node"]
    ).select("node", "head")
    duplicate_sets = nodes.join(linked_nodes, "node", "left").filter(
        col("head").isNotNull() | (col("size") > 1)
    )
    canonical_key = when(col("n_shingles") > 0, coalesce("head", "first"))
    duplicate_sets = storage.checkpoint(
        duplicate_sets.select("digest", "size", canonical_key.alias("head"))
    )

    documents = sketches.select(*DOC_KEY, "digest", "n_shingles").distinct()
    canonical_key = coalesce("head", struct(*DOC_KEY))
    return groups.skew_join_groups(
        documents, duplicate_sets, "digest", DOC_KEY, "left"
    ).select(
        *DOC_KEY,
        "n_shingles",
        rank_to_doc_id(canonical_key["rank"]).alias("component_id"),
        (canonical_key == struct(*DOC_KEY)).alias("kept"),
    )
