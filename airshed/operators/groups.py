"""Per-group operations that are robust to data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, log1p, signum, try_divide

from airshed.operators.joins import join_lookup
from airshed.storage.scratch import materialise

# Groups with more rows than this are never processed by a single task.
MAX_ROWS_PER_TASK = 250_000

# A task can sort or aggregate this many shuffled rows in a few hundred MB of memory.
SHUFFLED_ROWS_PER_TASK = 1_000_000

# Medians use log-scale buckets about 3% wide; an oversized bucket is split into equal-width sub-buckets.
_BUCKETS_PER_LOG_UNIT = 32
_BUCKETS_PER_SPLIT = 1024


def get_partition_count(row_count: int) -> int:
    """Return the number of partitions needed to sort or aggregate ``row_count`` rows in bounded memory."""
    return math.ceil(row_count / SHUFFLED_ROWS_PER_TASK)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows so that a join, aggregation or window on ``keys`` needs no further shuffle.

    Spark coalesces small shuffle partitions but never adds more, so partition size grows with the data. The input
    is returned unchanged if ``spark.sql.shuffle.partitions`` is already high enough.
    """
    num_partitions = get_partition_count(row_count)
    if num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return rows
    return rows.repartition(num_partitions, *keys)


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str = "ranking",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Spark limits each group to ``count`` rows per partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(col(rank) <= count)


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, also encodes which ones are null."""
    return expr(
        "xxhash64({})".format(", ".join(f"{name}, {name} IS NULL" for name in columns))
    )


def split_oversized_groups(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    max_rows: int = MAX_ROWS_PER_TASK,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups within ``max_rows`` and the rows of oversized groups (None if there are none)."""
    oversized_keys = materialise(
        rows.groupBy(*keys).count().filter(col("count") > max_rows).drop("count")
    )
    if oversized_keys.isEmpty():
        return rows, None
    return (
        join_lookup(
            rows, oversized_keys, keys, spread_by, "left_anti", nulls_match=True
        ),
        join_lookup(
            rows, oversized_keys, keys, spread_by, "left_semi", nulls_match=True
        ),
    )


def compute_exact_median(
    value_counts: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    max_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute each group's exact median from rows holding a ``value`` and its frequency in ``copies``.

    Spark's ``median`` holds all of a group's values in one task's memory. This instead counts values in narrow
    buckets and keeps the one or two that contain the median. These are subdivided while any exceeds
    ``max_rows`` rows, and only then sorted. ``value_counts`` is scanned once per pass.
    """
    value_col = col(value)
    candidates = value_counts.selectExpr(
        *keys, value, "copies", "0L AS below", "bigint(NULL) AS total"
    )
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    needs_split = True
    while needs_split:
        bucketed = candidates.select(
            *keys, value, "copies", "below", "total", bucket.alias("band")
        )
        median_buckets = materialise(_find_median_buckets(bucketed, keys, value))
        candidates = join_lookup(
            bucketed.drop("total"),
            median_buckets,
            [*keys, "below", "band"],
            spread_by=[value],
            nulls_match=True,
        )
        candidates = candidates.withColumn("below", col("below_band"))
        needs_split = not median_buckets.filter(
            (col("rows") > max_rows) & expr("low < high")
        ).isEmpty()
        bucket = floor(
            try_divide(value_col - col("low"), expr("high - low")) * _BUCKETS_PER_SPLIT
        )
    middle_values = _find_median_buckets(
        candidates.withColumn("band", value_col), keys, value
    )
    return middle_values.groupBy(*keys).agg(
        (F.min("low") / 2 + F.max("high") / 2).alias(name)
    )


def _find_median_buckets(
    bucketed: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the buckets containing each group's median. ``below`` is the cumulative count below the range being split."""
    cumulative_window = Window.partitionBy(*keys, "below").orderBy("band")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*keys, "below", "total", "band")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("rows"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn(
            "below_band",
            expr("below - copies") + F.sum("copies").over(cumulative_window),
        )
        .withColumn("total", coalesce("total", F.sum("copies").over(unbounded_window)))
        .filter("2 * below_band <= total AND total <= 2 * (below_band + copies)")
        .drop("copies")
    )
