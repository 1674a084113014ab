"""Streaming sinks with exactly-once writes: an interruption at any point neither loses nor duplicates rows.

Each checkpoint is stored inside its table's folder, so the checkpoint and data are copied or dropped together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airshed.operators.joins import join_null_safe
from airshed.sources.files import file_reader
from airshed.storage.scratch import cached
from airshed.storage.tables import Batch, VersionedTable, create_empty_df

# Reduces any number of partial aggregates to one row per key, regardless of input order.
CombineFn = Callable[[DataFrame], DataFrame]

_PROGRESS_POLL_SECONDS = 5


class AppendTable:
    """An append-only table written by one stream through Spark's Parquet sink and usable as a streaming source."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema

    def write(
        self, stream_df: DataFrame, partition_by: str | None = None
    ) -> Counter[str]:
        """Append all available rows from the stream and return the totals of its observed metrics.

        The ``partition_by`` column is used only for the directory layout, and ``read`` does not return it.
        """
        self._schema = StructType(
            [field for field in stream_df.schema if field.name != partition_by]
        )
        query = stream_df.writeStream.trigger(availableNow=True).start(
            self.path,
            "parquet",
            partitionBy=partition_by,
            checkpointLocation=f"{self.path}/_checkpoint",
        )
        # Spark retains progress only for recent batches, so poll while a long backlog is being processed.
        metrics_by_batch, finished = {}, False
        while not finished:
            finished = query.awaitTermination(_PROGRESS_POLL_SECONDS)
            metrics_by_batch.update(
                {
                    progress.batchId: progress.observedMetrics
                    for progress in query.recentProgress
                }
            )
        totals: Counter[str] = Counter()
        for metrics in metrics_by_batch.values():
            for row in metrics.values():
                totals.update(row.asDict())
        return totals

    def schema(self) -> StructType:
        """Return the table's schema, inferring it from the files if it is not already known."""
        return (
            self._schema
            or file_reader(self.spark, streaming=False).parquet(self.path).schema
        )

    def read(self, streaming: bool = False) -> DataFrame:
        """Read the committed rows as a batch or streaming DataFrame."""
        return (
            file_reader(self.spark, streaming).schema(self.schema()).parquet(self.path)
        )


def append_stream(stream_df: DataFrame, path: str) -> DataFrame:
    """Append a stream to the table at ``path`` and return the full table."""
    table = AppendTable(stream_df.sparkSession, path)
    table.write(stream_df)
    return table.read()


def stream_appended_rows(table: VersionedTable) -> DataFrame:
    """Read an unpartitioned, append-only table as a stream."""
    return (
        file_reader(table.spark, streaming=True)
        .schema(table.schema())
        .parquet(table.path)
    )


def update_from_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    update: Callable[[DataFrame, Batch], None],
) -> None:
    """Call ``update`` for each micro-batch that has not yet been applied to the table.

    ``update`` must write ``table`` last and pass the batch to every write. A batch that is replayed after a
    failure then retries only the writes that had not completed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch("stream", batch_id)
        if not table.has_applied(batch):
            update(batch_df, batch)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=f"{table.path}/_checkpoint").awaitTermination()
    if not table.exists():
        update(create_empty_df(table.spark, stream_df.schema), Batch("no input yet"))


def await_fresh_trigger(query: StreamingQuery) -> None:
    """Wait until the query completes a micro-batch that started after this call. The query must never go idle."""

    def count_completed_batches() -> int:
        return progress.batchId + 1 if (progress := query.lastProgress) else 0

    # The in-flight batch may have read its input before this call.
    target_count = count_completed_batches() + 2
    while count_completed_batches() < target_count:
        if query.awaitTermination(0.05):
            raise RuntimeError("the query was stopped")


def merge_changes(
    table: VersionedTable, changes_df: DataFrame, combine: CombineFn, batch: Batch
) -> None:
    """Merge partial aggregates into a table, rewriting only the affected partitions. ``changes_df`` is read twice."""
    affected_partitions = None
    if table.exists():
        affected_partitions = (
            table.partitions_of(changes_df) if table.partition_by else None
        )
        changes_df = table.read(affected_partitions).unionByName(changes_df)
    table.replace(combine(changes_df), batch, affected_partitions)


def merge_batch(
    table: VersionedTable, aggregates_df: DataFrame, combine: CombineFn, batch: Batch
) -> None:
    """Like ``merge_changes``, but pre-aggregate and cache an expensive input so that it is computed only once."""
    if not table.exists():
        table.replace(combine(aggregates_df), batch)
        return
    with cached(combine(aggregates_df)) as changes_df:
        merge_changes(table, changes_df, combine, batch)


def replace_groups(
    table: VersionedTable,
    group_keys_df: DataFrame,
    replacement_df: DataFrame,
    batch: Batch,
) -> None:
    """Replace all rows of the given groups in a partitioned table, rewriting only the partitions that change."""
    if not table.exists():
        table.replace(replacement_df, batch)
        return
    with cached(replacement_df):
        stored_df = join_null_safe(
            table.read(), group_keys_df, group_keys_df.columns, "left_semi"
        )
        affected_partitions = table.partitions_of(
            stored_df.subtract(replacement_df).union(replacement_df.subtract(stored_df))
        )
        other_groups_df = join_null_safe(
            table.read(affected_partitions),
            group_keys_df,
            group_keys_df.columns,
            "left_anti",
        )
        table.replace(
            other_groups_df.unionByName(
                replacement_df.filter(table.in_partitions(affected_partitions))
            ),
            batch,
            affected_partitions,
        )


def merge_stream(
    aggregates_df: DataFrame,
    path: str,
    combine: CombineFn,
    partition_by: str | None = None,
) -> DataFrame:
    """Incrementally maintain the table at ``path`` as ``combine`` of all rows streamed so far, and return it."""
    table = VersionedTable(aggregates_df.sparkSession, path, partition_by)
    update_from_stream(
        aggregates_df,
        table,
        lambda batch_df, batch: merge_batch(table, batch_df, combine, batch),
    )
    return table.read()


def filter_new_rows(
    df: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not yet in the partitioned table. ``df`` is read twice."""
    if not table.exists():
        return df
    return join_null_safe(
        df, table.read(table.partitions_of(df)).select(*keys), keys, "left_anti"
    )
