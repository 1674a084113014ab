"""Skew-aware joins for cases where the smaller side grows with the data and one key can hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, pmod, xxhash64

from airshed.storage.scratch import materialise

# A stream's keys cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SALTS = 32
# Lower bound on the target number of rows per salt bucket.
MIN_ROWS_PER_SALT = 500


def hash_salt(*columns: str, salts: Column | int = STREAM_SALTS) -> Column:
    """Return a row's salt bucket. Hashing is deterministic, so a retried task assigns rows to the same buckets."""
    return pmod(xxhash64(*columns), lit(salts))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a stored lookup table. Supports inner joins and all left join types.

    The lookup is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise rows are counted
    per key, and only hot keys that exceed the target rows per task are salted: their lookup rows are replicated
    once per salt bucket, and their ``df`` rows are assigned to buckets by hashing the ``spread_by`` columns.
    """
    if _fits_in_broadcast(lookup):
        return _join(df, broadcast(lookup), keys, how, nulls_match)
    if df.isStreaming:
        df, lookup = (
            side.withColumn("salts", lit(STREAM_SALTS)) for side in (df, lookup)
        )
    elif (hot_keys := _find_hot_keys(df, keys)) is not None:
        df, lookup = (
            join_null_safe(side, broadcast(hot_keys), keys, "left").fillna({"salts": 1})
            for side in (df, lookup)
        )
    else:
        return _join(df, lookup, keys, how, nulls_match)
    df = df.withColumn("salt", hash_salt(*spread_by, salts=col("salts"))).drop("salts")
    lookup = lookup.withColumn("salt", expr("explode(sequence(0L, salts - 1))")).drop(
        "salts"
    )
    return _join(df, lookup, [*keys, "salt"], how, nulls_match).drop("salt")


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-group values using null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"group_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    return (
        join_null_safe(df, lookup, keys, how)
        if nulls_match
        else df.join(lookup, list(keys), how)
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys above the target rows per task with their ``salts``, or None. There are fewer hot keys than tasks."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("key_rows"))
    total_rows, max_key_rows = key_counts.agg(
        F.sum("key_rows"), F.max("key_rows")
    ).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = max(MIN_ROWS_PER_SALT, (total_rows or 0) / num_partitions)
    if (max_key_rows or 0) <= rows_per_task:
        return None
    hot_keys = key_counts.filter(col("key_rows") > rows_per_task)
    return materialise(
        hot_keys.select(*keys, ceil(col("key_rows") / rows_per_task).alias("salts"))
    )


def _fits_in_broadcast(df: DataFrame) -> bool:
    """Check the plan's size estimate (file size for a stored table) against the broadcast threshold. Runs no job."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
