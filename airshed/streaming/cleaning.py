"""Bronze-to-silver jobs that produce typed readings, data quality rule counts and quarantined records."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airshed.functions.levels import MONTH_COLUMN, observation_month
from airshed.operators.audits import ingest_date
from airshed.operators.quality import (
    LIVE_RULES,
    Rule,
    filter_accepted,
    observe_rule_failures,
    filter_rejected,
    rule_counts,
)
from airshed.operators.readings import (
    archive_readings,
    flatten_live_records,
    add_processing_time,
    find_unregistered_rows,
)
from airshed.schemas import LINEAGE_COLUMNS, POSITION_COLUMNS, RECORD_FIELDS
from airshed.storage.tables import Batch, VersionedTable
from airshed.streaming.sinks import (
    AppendTable,
    append_stream,
    merge_batch,
    update_from_stream,
)

log = logging.getLogger(__name__)


def clean_live(
    documents: DataFrame, silver: AppendTable, rules: Sequence[Rule] = LIVE_RULES
) -> Counter[str]:
    """Append readings from new documents to silver. Return the run's ``records`` count and failures per rule."""
    readings = add_processing_time(
        filter_accepted(
            observe_rule_failures(flatten_live_records(documents), rules), rules
        )
    )
    counts = silver.write(readings.select("*", observation_month()), MONTH_COLUMN)
    for rule in rules:
        log.info(
            "%s (%s): %d of %d records failed",
            rule.name,
            rule.action,
            counts[rule.name],
            counts["records"],
        )
    return counts


def clean_archive(
    archive_df: DataFrame, registry: DataFrame, silver: AppendTable
) -> None:
    """Append readings from new archive rows to silver.

    Each row is joined to the current registry only once, so load the registry first. Use ``HoldingArea``
    instead if registry entries can arrive after their rows.
    """
    silver.write(
        add_processing_time(
            archive_readings(archive_df, registry, by_month=True)
        ).select("*", observation_month()),
        MONTH_COLUMN,
    )


def quarantine_rejected_records(documents: DataFrame, path: str) -> DataFrame:
    """Append each record rejected by the drop rules, with all its raw fields and its position in the document."""
    return append_stream(
        filter_rejected(
            flatten_live_records(
                documents, [*LINEAGE_COLUMNS, "record_number", *RECORD_FIELDS]
            )
        ),
        path,
    )


def update_daily_rule_counts(documents: DataFrame, path: str) -> DataFrame:
    """Update the counts of passed and failed records per rule and ingestion date."""
    table = VersionedTable(documents.sparkSession, path)
    records = flatten_live_records(
        documents, ["bronze_ingested_at", "station", "pollutant_id", *POSITION_COLUMNS]
    )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("ingest_date", "rule_name", "action").agg(
            F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_batch(table, rule_counts(batch_df, ["ingest_date"]), merge_counts, batch)

    update_from_stream(records.select("*", ingest_date()), table, process_batch)
    return table.read()


def log_rule_counts(documents: DataFrame, table: VersionedTable) -> None:
    """Append per-rule pass and fail counts for the records in new documents, tagged with the run's start time."""
    records = flatten_live_records(
        documents, ["station", "pollutant_id", *POSITION_COLUMNS]
    )
    records = add_processing_time(records, "run_started_at", datetime.now(UTC))
    update_from_stream(
        records,
        table,
        lambda batch_df, batch: table.append(
            rule_counts(batch_df, ["run_started_at"]), batch
        ),
    )


class HoldingArea:
    """Cleans archive rows, holding rows from unregistered files until their registry entry arrives."""

    def __init__(self, silver: VersionedTable, path: str) -> None:
        self.silver = silver
        self.held = VersionedTable(silver.spark, f"{path}/rows")
        self._replay_registry = VersionedTable(silver.spark, f"{path}/registry")

    def admit(self, stream: DataFrame, registry: DataFrame) -> None:
        """Append readings from new registered rows to silver and route unregistered rows to the holding table."""

        def route_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.silver.append(
                self._readings(batch_df, registry, recovered=False), batch
            )
            self.held.append(find_unregistered_rows(batch_df, registry), batch)

        update_from_stream(stream, self.held, route_batch)

    def replay(self, registry: DataFrame) -> None:
        """Reprocess held rows, moving those that now match the registry to silver and retaining the rest."""
        batch = self.held.next_batch("replay")
        # Snapshot the registry so that a resumed replay removes exactly the held rows it recovered.
        self._replay_registry.replace(registry, batch)
        held_df = self.held.read()
        registry = self._replay_registry.read()
        self.silver.append(self._readings(held_df, registry, recovered=True), batch)
        self.held.replace(find_unregistered_rows(held_df, registry), batch)

    @staticmethod
    def _readings(
        archive_df: DataFrame, registry: DataFrame, recovered: bool
    ) -> DataFrame:
        readings = archive_readings(
            archive_df, registry, carry=["file_name", "listed_at"]
        )
        return add_processing_time(readings).withColumn("recovered", lit(recovered))
