"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from driftlens import storage
from driftlens.functions.regions import label_components
from driftlens.operators.lookup import lookup_join

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame,
    partition_cols: Sequence[str],
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``node, component`` for every node in the edge list ``first, second``.

    ``partition_cols`` must partition the edges into groups of bounded size. Components are first
    computed locally within each group. Nodes shared by several groups then link those local
    components into a much smaller graph, which is contracted with joins until it has at most
    ``edges_per_task`` edges.
    """
    local_labels = storage.checkpoint(_find_local_components(edges, partition_cols))
    min_labels = local_labels.groupBy("member").agg(F.min("leader").alias("component"))
    links = local_labels.join(min_labels, "member").select(
        col("leader").alias("first"), col("component").alias("second")
    )
    links = storage.checkpoint(_deduplicate_edges(links))
    nodes = min_labels.withColumnRenamed("member", "node")
    if links.isEmpty():
        return nodes
    return _relabel_nodes(
        nodes, "component", _contract_graph(links, edges_per_task), salt_by="node"
    )


def _find_local_components(edges: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Map each node (``member``) to its component representative (``leader``) within each group."""

    def label_group(group: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            group["first"].chunks + group["second"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        labels = label_components(
            len(nodes), *np.split(endpoints.indices.to_numpy(), 2)
        )
        return pa.table({"member": nodes, "leader": nodes.take(labels)})

    id_type = edges.schema["first"].dataType.simpleString()
    return edges.groupBy(*groups).applyInArrow(
        label_group, f"member {id_type}, leader {id_type}"
    )


def _contract_graph(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Return ``member, leader`` for all nodes by contracting a graph that has no self-loops."""
    with storage.scratch_folder(edges.sparkSession, "components") as scratch:
        # Write tables instead of checkpointing: Spark keeps size estimates across a checkpoint, and
        # after many joins they grow so large that multiplying them takes longer than the joins.
        def materialize_step(df: DataFrame, name: str) -> DataFrame:
            return storage.materialize(
                df, storage.table_path(scratch, f"{name}-{len(mappings)}")
            )

        mappings = []
        while edges.count() > edges_per_task:
            mappings.append(
                materialize_step(
                    _min_hash_neighbours(edges, seed=len(mappings)), "moves"
                )
            )
            edges = _relabel_nodes(edges, "first", mappings[-1], salt_by="second")
            edges = _relabel_nodes(edges, "second", mappings[-1], salt_by="first")
            edges = materialize_step(_deduplicate_edges(edges), "edges")
        merged = _find_local_components(edges, groups=())
        while mappings:
            next_mapping = materialize_step(merged, "merged")
            merged = _relabel_nodes(
                mappings.pop(), "leader", next_mapping, salt_by="member"
            )
        return storage.checkpoint(merged)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    This is one round of randomised contraction (Bögeholz, Brand and Todor, 2020), which collapses
    even a long chain in a logarithmic number of rounds.
    """
    endpoints = [col("first"), col("second")]
    hashed = [
        struct(xxhash64(lit(seed), node), node.alias("node")) for node in endpoints
    ]
    candidates = edges.select(
        explode(array(endpoints)).alias("member"), least(*hashed).alias("offer")
    )
    return candidates.groupBy("member").agg(F.min("offer")["node"].alias("leader"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges."""
    low = least("first", "second")
    high = greatest("first", "second")
    return (
        edges.filter(low != high)
        .select(low.alias("first"), high.alias("second"))
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, salt_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    targets = mapping.select(col("member").alias(column), col("leader").alias("target"))
    joined = lookup_join(df, targets, column, [salt_by], "left")
    return joined.withColumn(column, coalesce("target", column)).select(*df.columns)
