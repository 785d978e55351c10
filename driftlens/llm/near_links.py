"""Verify similarity between texts that share an LSH bucket, without materialising all pairs.

Texts are compared in blocks of bounded size, using union-find to skip pairs that are already
connected. The first pass co-locates texts with common buckets in the same block. The second pass
handles the remaining candidates. The resulting components are the same as those from comparing
all pairs within each bucket.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from driftlens import storage
from driftlens.llm import groups
from driftlens.llm.batches import apply_text_udf
from driftlens.llm.superminhash import hashed_shingles, shingle_ids
from driftlens.operators.components import connected_components

MAX_BLOCK_WEIGHT = 500_000
# Overhead added to each text's shingle count, so a block's weight limits both its words and texts.
_TEXT_WEIGHT = 400
_HOME_BLOCKS_PER_ROW = 65_536


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    With the defaults, LSH misses a pair exactly at the threshold about five times in a million.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_slots: int = 4


def find_similar_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return ``node, component`` for the nodes that have at least one verified edge.

    ``members`` has one row per node and shared ``bucket``, with the node's ``n_shingles`` and the
    bucket's ``size``, ``parts`` and ``leader`` (smallest node). ``texts`` has each node's ``text``
    and ``buckets``. Both are read several times, so pass materialised tables.
    """
    assignments = storage.checkpoint(_assign_home_blocks(members, block_weight))
    block_members = assignments.select(
        "node", "weight", explode("blocks").alias("block")
    )
    initial_columns = {"component": col("node"), "hosts": lit(True), "asks": lit(True)}
    edges = _verify_candidates(
        block_members.withColumns(initial_columns), texts, similarity, block_weight
    )
    components = connected_components(edges, ["bundle"])

    nodes = assignments.drop("blocks").join(components, "node", "left")
    nodes = nodes.withColumn("component", coalesce("component", "node"))
    unresolved = storage.checkpoint(_unresolved_bucket_members(members, nodes))
    if unresolved.count() == 0:
        return components
    candidates = storage.checkpoint(_prune_candidates(unresolved, texts, similarity))
    second_pass_members = storage.checkpoint(
        _assign_comparison_blocks(candidates, block_weight)
    )
    second_pass_edges = _verify_candidates(
        second_pass_members, texts, similarity, block_weight
    )
    if second_pass_edges.count() == 0:
        return components
    return connected_components(edges.union(second_pass_edges), ["bundle"])


def _assign_home_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Return ``node, weight, blocks, home``, where ``home`` is the node's primary block.

    Nodes are grouped by their smallest bucket leader (``family``). A group that exceeds
    ``block_weight`` is hash-partitioned across several blocks. Each node is hashed twice so that
    the blocks overlap, and the node with the most bucket collisions is replicated to all of them.
    """
    nodes = members.groupBy("node").agg(
        F.min("leader").alias("family"),
        least(F.max("n_shingles") + _TEXT_WEIGHT, lit(block_weight // 4)).alias(
            "weight"
        ),
        F.sum("size").alias("mates"),
    )
    nodes = storage.checkpoint(nodes)
    hub_node = F.max(struct("mates", "node"))["node"]
    family_stats = groups.find_duplicate_keys(
        nodes, "family", total=F.sum("weight"), typical=hub_node
    )
    is_oversized = col("total") > block_weight
    nodes = groups.skew_join_groups(
        nodes, family_stats.filter(is_oversized), "family", ["node"], "left"
    )

    num_blocks = when(is_oversized, ceil(2 * col("total") / block_weight)).otherwise(1)
    hashed_salts = [pmod(xxhash64("node", lit(seed)), num_blocks) for seed in range(2)]
    salts = when(col("node") == col("typical"), sequence(lit(0), num_blocks - 1))
    salts = salts.otherwise(array_distinct(array(hashed_salts)))
    blocks = transform(salts, lambda salt: xxhash64("family", salt))
    home_block = xxhash64("family", hashed_salts[0])
    return nodes.select(
        "node", "weight", blocks.alias("blocks"), home_block.alias("home")
    )


def _unresolved_bucket_members(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple home blocks and multiple components.

    The ``largest`` column holds the bucket's largest component.
    """
    members = storage.checkpoint(members.drop("leader").join(nodes, "node"))
    component_stats = members.groupBy("bucket", "parts", "component").agg(
        count("*").alias("count"),
        F.min("home").alias("low"),
        F.max("home").alias("high"),
    )
    buckets = component_stats.groupBy("bucket", "parts").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ((count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
    )
    return groups.salted_join(members, buckets.filter("is_open"), "bucket", ["node"])


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot reach the Jaccard threshold, and add ``private`` and ``slack``.

    ``private`` counts the shingles found in no other candidate text, which enlarge every union but
    no intersection. ``slack`` is the most private shingles that a matching text can have. The bound
    is exact, and prunes in linear time the many texts that share a template but also have unique
    content.
    """

    def hash_shingles(text_batch: pa.Array) -> pa.Array:
        shingle_sets = hashed_shingles(text_batch, similarity.shingle_words)
        return pa.array([hashes.view(np.int64) for hashes in shingle_sets])

    shingle = explode(
        apply_text_udf(hash_shingles, pa.list_(pa.int64()), "text")
    ).alias("shingle")
    shingles = texts.join(members, "node", "left_semi").select("node", shingle)
    sole_owner = when(F.min("node") == F.max("node"), F.min("node")).alias("node")
    shingle_owners = shingles.groupBy("shingle").agg(sole_owner)
    private_counts = shingle_owners.groupBy("node").agg(count("*").alias("private"))
    max_intersection = col("n_shingles") - col("private")
    slack = floor(100 * max_intersection / similarity.percent) - col("n_shingles")
    members_with_counts = members.join(private_counts, "node", "left").fillna(
        0, "private"
    )
    return members_with_counts.withColumn("slack", slack).filter(col("slack") >= 0)


def _assign_comparison_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign second-pass blocks for same-bucket pairs that are not yet compared or connected.

    In each such pair, at least one node is outside the bucket's largest component. Those nodes are
    sent as probes (``asks``) to the bucket's other home blocks, where their ``slack`` allows a
    match. A home block with too many probes is salted, and its own nodes (``hosts``) are
    replicated for every salt.
    """
    home_blocks = members.groupBy("bucket", "size", "parts", "home").agg(
        F.min("private").alias("least")
    )
    shard = pmod("home", ceil(col("size") / _HOME_BLOCKS_PER_ROW)).alias("portion")
    home_blocks = home_blocks.groupBy("bucket", "parts", shard).agg(
        F.min("least").alias("least"),
        collect_list(struct("home", "least")).alias("homes"),
    )
    probe_members = members.filter(col("component") != col("largest"))
    probe_targets = groups.salted_join(
        probe_members, home_blocks, "bucket", ["node"]
    ).filter("least <= slack")
    eligible_blocks = F.filter("homes", lambda home: home["least"] <= col("slack"))[
        "home"
    ]
    probe_targets = probe_targets.groupBy(
        "node", "weight", "component", "home", "portion"
    ).agg(
        array_except(flatten(collect_list(eligible_blocks)), array("home")).alias(
            "homes"
        )
    )
    probe_rows = probe_targets.select(
        "node", "weight", "component", explode("homes").alias("home")
    )
    probe_rows = storage.checkpoint(probe_rows.distinct())

    num_salts = ceil(F.sum("weight") / block_weight).alias("sittings")
    probe_stats = storage.checkpoint(
        probe_rows.groupBy("home").agg(count("*").alias("size"), num_salts)
    )
    probe_rows = groups.skew_join_groups(
        probe_rows, probe_stats, "home", ["node"]
    ).withColumns({"sitting": pmod(xxhash64("node"), "sittings"), "hosts": lit(False)})
    build_rows = (
        members.select("node", "weight", "component", "home")
        .distinct()
        .join(probe_stats, "home")
    )
    build_rows = build_rows.withColumns(
        {"sitting": explode(sequence(lit(0), col("sittings") - 1)), "hosts": lit(True)}
    )
    block = xxhash64("home", "sitting").alias("block")
    is_probe = (~col("hosts")).alias("asks")
    columns = ("node", "weight", "component", "hosts", is_probe, block)
    return build_rows.select(*columns).union(probe_rows.select(*columns))


def _verify_candidates(
    block_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return checkpointed edges ``first, second`` and the ``bundle`` of blocks each came from."""
    total_weight = block_members.agg(F.sum("weight")).first()[0] or 1
    bundle = pmod("block", lit(math.ceil(8 * total_weight / block_weight)))

    def verify_bundle(table: pa.Table) -> pa.Table:
        first, second = (
            np.array(find_spanning_edges(table, similarity), np.int64).reshape(-1, 2).T
        )
        bundle_ids = pa.repeat(table["bundle"][0], len(first))
        return pa.table({"first": first, "second": second, "bundle": bundle_ids})

    bundled_texts = (
        block_members.withColumn("bundle", bundle)
        .hint("shuffle_hash")
        .join(texts, "node")
    )
    edges = bundled_texts.groupBy("bundle").applyInArrow(
        verify_bundle, "first long, second long, bundle long"
    )
    return storage.checkpoint(edges)


def find_spanning_edges(
    table: pa.Table, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Find the similarity edges that merge components within each block.

    Each probe row (``asks``) is compared with the earlier build-side rows (``hosts``) of its block
    that share a bucket, using the full shingle sets. Pairs already in one component are skipped.
    """
    table = table.sort_by(
        [("block", "ascending"), ("hosts", "descending"), ("node", "ascending")]
    )
    shingle_sets = shingle_ids(table["text"].combine_chunks(), similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    buckets = (
        table["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shingle_sets), -1)
    )
    blocks, nodes, is_build, is_probe = (
        table[name].to_numpy() for name in ("block", "node", "hosts", "asks")
    )
    roots = table["component"].to_numpy().copy()
    probe_mask = np.zeros(sizes.sum(), bool)
    edges = []

    for start, end in pairwise(
        [0, *np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, len(blocks)]
    ):
        build_end = start + is_build[start:end].sum()
        for probe in start + np.flatnonzero(is_probe[start:end]):
            candidates = start + np.flatnonzero(
                roots[start : min(probe, build_end)] != roots[probe]
            )
            max_intersection = np.minimum(sizes[candidates], sizes[probe])
            candidates = candidates[
                _meets_jaccard_threshold(
                    max_intersection, sizes[candidates] + sizes[probe], similarity
                )
            ]
            probe_mask[shingle_sets[probe]] = True
            for candidate in candidates[
                (buckets[candidates] == buckets[probe]).any(axis=1)
            ].tolist():
                if roots[candidate] != roots[probe]:
                    intersection = np.count_nonzero(
                        probe_mask.take(shingle_sets[candidate])
                    )
                    if _meets_jaccard_threshold(
                        intersection,
                        len(shingle_sets[probe]) + len(shingle_sets[candidate]),
                        similarity,
                    ):
                        edges.append((nodes[probe], nodes[candidate]))
                        roots[roots == roots[probe]] = roots[candidate]
            probe_mask[shingle_sets[probe]] = False
    return edges


def _meets_jaccard_threshold(
    intersection: np.ndarray | int,
    total_size: np.ndarray | int,
    similarity: SimilarityConfig,
):
    return 100 * intersection >= similarity.percent * (total_size - intersection)
