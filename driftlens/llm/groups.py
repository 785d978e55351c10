"""Join group aggregates back to their rows, using salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from driftlens import storage

MAX_SALTED_KEYS = 200_000
MIN_ROWS_PER_SALT = 256


def find_duplicate_keys(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Checkpoint and return the duplicate keys, with their ``size`` and the named aggregates."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = df.groupBy(key).agg(count("*").alias("size"), *agg_exprs)
    return storage.checkpoint(groups.filter(col("size") > 1))


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to checkpointed groups, salting by their ``size``. Also adds ``parts``."""
    groups = assign_salt_counts(groups)
    return salted_join(join_salt_counts(df, groups, key), groups, key, salt_by, how)


def assign_salt_counts(groups: DataFrame) -> DataFrame:
    """Add ``parts``, the number of salt values for each group, based on its ``size``.

    The target row count per salt is at least ``1 / MAX_SALTED_KEYS`` of all rows, so fewer than
    ``MAX_SALTED_KEYS`` groups are salted.
    """
    total_rows = groups.agg(F.sum("size")).first()[0] or 0
    rows_per_salt = max(MIN_ROWS_PER_SALT, total_rows / MAX_SALTED_KEYS)
    return groups.withColumn("parts", ceil(col("size") / rows_per_salt))


def join_salt_counts(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add each key's ``parts`` from ``assign_salt_counts``, broadcasting to avoid a shuffle."""
    skewed_keys = broadcast(groups.filter(col("parts") > 1).select(key, "parts"))
    return df.join(skewed_keys, key, "left").fillna(1, "parts")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``key`` by salting ``left`` and replicating ``right`` once per salt value.

    Both sides must have the same ``parts`` for each key.
    """
    salted = left.withColumn("salt", pmod(xxhash64(*salt_by), "parts"))
    replicas = right.withColumn("salt", explode(sequence(lit(0), col("parts") - 1)))
    return salted.join(
        replicas.drop("parts").hint("shuffle_hash"), [key, "salt"], how
    ).drop("salt")
