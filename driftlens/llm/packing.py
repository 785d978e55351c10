"""Pack tokenised documents into training sequences with little padding.

Uses sum-of-squares bin packing (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from driftlens import storage
from driftlens.llm.bpe import ID_BYTES, BytePairCodec, encode_to_bytes
from driftlens.session import ship_package

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
PIECES_PER_GROUP = 16_384


def chunk_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each row, append ``eos_token_id`` and split into pieces of at most ``capacity``.

    Returns only ``doc_id, piece, start, length, ids``. A document is split only if it is longer
    than ``capacity``, and only its first piece can be short. ``ids`` holds little-endian unsigned
    32-bit integers. A null or empty text yields one single-token piece. Every row is processed,
    including duplicates and rows without an id.
    """
    eos_bytes = lit(eos_token_id.to_bytes(ID_BYTES, "little"))
    tokenised = docs.select(
        "doc_id", concat(encode_to_bytes("text", codec), eos_bytes).alias("ids")
    )
    num_tokens = (F.length("ids") / ID_BYTES).cast("long")

    def build_piece(end: Column, index: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        ids = substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES)
        fields = {"piece": index, "start": start, "length": end - start, "ids": ids}
        return struct(*(value.alias(name) for name, value in fields.items()))

    end_offsets = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    return tokenised.select("doc_id", inline(transform(end_offsets, build_piece)))


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    A full-length piece is already a sequence and is not shuffled. The rest are hash-partitioned
    into groups of about ``pieces_per_group``, each a representative sample of the lengths and
    packed independently. Pieces of equal length are placed in id order. The job fails if a length
    is null or outside 1 to ``capacity``. All other columns are preserved.
    """
    ship_package(pieces.sparkSession)
    length_error = raise_error(
        lit(f"the length of a piece must be from 1 to {capacity}")
    )
    length = when(col("length").between(1, capacity), col("length")).otherwise(
        length_error
    )
    # Start each piece in its own even-numbered sequence. Checkpointing keeps the ids stable.
    initial_placement = {
        "sequence_id": 2 * monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    pieces = storage.checkpoint(
        pieces.withColumns({"length": length} | initial_placement)
    )
    short_pieces = pieces.filter(col("length") < capacity)
    num_groups = max(1, math.ceil(short_pieces.count() / pieces_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        bins, offsets = assign_bins(table["length"].to_pylist(), capacity)
        placement = {
            "sequence_id": 2 * (bins * num_groups + key[0].as_py()) + 1,
            "offset": offsets,
        }
        return pa.table(
            {name: placement.get(name, table[name]) for name in table.column_names}
        )

    nullable_schema = ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in pieces.dtypes
    )
    # Until a piece is packed, sequence_id holds its group id. Each group runs in its own task.
    grouped = short_pieces.withColumn(
        "sequence_id", pmod(F.hash("sequence_id"), lit(num_groups))
    )
    grouped = grouped.repartitionById(num_groups, "sequence_id").groupBy("sequence_id")
    return pieces.filter(col("length") == capacity).union(
        grouped.applyInArrow(pack_group, nullable_schema)
    )


def assign_bins(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin and offset of each item, packing ``lengths`` in the given order.

    Let N(g) be the number of open bins with a gap of g. Each item is placed to minimise the sum of
    all N(g)^2, with ties going to the smallest gap. A new bin is opened only if no gap fits.
    """
    bins_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a bin is removed from, or added to, each gap size.
    removal_cost = np.full(capacity + 1, np.inf)
    insertion_cost = np.ones(capacity + 1)
    insertion_cost[0] = 0
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        gap = length + int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        if bins_by_gap[gap]:
            bin_id = bins_by_gap[gap].pop()
        else:
            bin_id = num_bins
            gap = capacity
            num_bins = num_bins + 1
        bins_by_gap[gap - length].append(bin_id)
        for changed_gap in {gap, gap - length} - {0}:
            count = len(bins_by_gap[changed_gap])
            removal_cost[changed_gap], insertion_cost[changed_gap] = (
                1 - 2 * count if count else np.inf
            ), 2 * count + 1
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one ``sequence_id, ids, offsets`` row per sequence."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.withColumns({"ids": ids, "offsets": col("pieces.offset")}).drop(
        "pieces"
    )
