"""Skew-tolerant join against a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from driftlens import storage

BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, whose rows should hold only a few scalars each.

    The lookup table is counted first, so it should be materialized. With at most ``broadcast_rows``
    rows it is broadcast and ``df`` is not shuffled. Otherwise both sides are shuffled: skewed keys
    are salted by the ``salt_by`` columns, and their lookup rows are replicated once per salt.
    """
    if lookup_df.count() <= broadcast_rows:
        return df.join(broadcast(lookup_df), key, how)

    skewed_keys = broadcast(_find_skewed_keys(df, key, broadcast_rows))
    num_salts = coalesce("salts", lit(1))
    salted = df.join(skewed_keys, key, "left").withColumn(
        "salt", pmod(F.hash(*salt_by), num_salts)
    )
    replicated = lookup_df.join(skewed_keys, key, "left")
    replicated = replicated.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def _find_skewed_keys(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Return the keys that overflow one of ``num_buckets`` equal-sized buckets of rows.

    ``salts`` is the number of buckets a key needs. There are always fewer such keys than buckets,
    so the result is safe to broadcast.
    """
    counts = storage.checkpoint(df.groupBy(key).count())
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    num_salts = ceil(col("count") / max(total_rows / num_buckets, 1))
    return counts.select(key, num_salts.alias("salts")).filter(col("salts") > 1)
