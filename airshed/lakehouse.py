"""Medallion pipeline: ten core bronze, silver and gold tables under one storage root.

::

    landing folder -> live_documents -> live_readings -+-> critical_alerts_stream
                                                       +-> daily_city_summary
                                                       +-> state_ranking
    archive folder -> archive_lines --+                +-> unified_telemetry -> daily_station_heatmap
                   -> registry_lines -+-> archive_readings --^

``update`` also builds the station geography, backfilled heatmap, dashboard totals and quality rule counts.
Fact rows are aggregated once per station and day, and the heatmaps and dashboards reuse those totals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, isnull, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.levels import (
    MONTH_COLUMN,
    finite_or_null,
    merge_exact_sums,
    observation_date,
    observation_month,
)
from airshed.functions.text import quoted
from airshed.operators import geography, summaries
from airshed.operators.dashboards import DASHBOARDS, dashboard_totals
from airshed.operators.readings import (
    parse_archive_lines,
    parse_registry_lines,
    union_readings,
)
from airshed.operators.totals import to_totals, merged
from airshed.schemas import (
    ARCHIVE_HEADERS,
    POSITION_COLUMNS,
    REGISTRY_HEADERS,
    SERIES_KEYS,
)
from airshed.session import configure, limit_task_input, run_concurrently
from airshed.sources.documents import select_fields
from airshed.storage.catalog import register_partitions, register_schema, register_table
from airshed.storage.folders import Folder
from airshed.storage.scratch import materialise, create_scratch_folder
from airshed.storage.tables import Batch, VersionedTable
from airshed.streaming.cleaning import clean_archive, clean_live, log_rule_counts
from airshed.streaming.ingest import ingest_archive, ingest_documents, ingest_registry
from airshed.streaming.sinks import (
    AppendTable,
    stream_appended_rows,
    update_from_stream,
)


class TableInfo(NamedTuple):
    """Table metadata: layer, catalog comment, pollutant level column, and whether Spark's file sink writes it."""

    layer: str
    comment: str
    level_column: str | None = None
    streamed: bool = False


TABLES = {
    "live_documents": TableInfo(
        "bronze", "Feed documents as landed, with every field and their lineage"
    ),
    "archive_lines": TableInfo(
        "bronze", "Lines of the stations' archive files, under their own headers"
    ),
    "registry_lines": TableInfo(
        "bronze", "Lines of the station registry, repeats included"
    ),
    "live_readings": TableInfo(
        "silver",
        "Typed live readings that pass the quality rules",
        "pollutant_avg",
        True,
    ),
    "archive_readings": TableInfo(
        "silver", "Archive readings by station and pollutant", "pollutant_avg", True
    ),
    "critical_alerts_stream": TableInfo(
        "gold", "Live readings above the hazard threshold", "pollutant_avg", True
    ),
    "daily_city_summary": TableInfo(
        "gold", "Daily live mean, peak and reading count per city", "city_daily_avg"
    ),
    "state_ranking": TableInfo(
        "gold", "States ranked by their mean live level", "state_overall_avg"
    ),
    "unified_telemetry": TableInfo(
        "gold", "Live and archive readings in one fact table", "pollutant_avg"
    ),
    "daily_station_heatmap": TableInfo(
        "gold", "Daily mean and peak per station, position and pollutant", "daily_avg"
    ),
}

# Derived tables that ``update`` builds in addition to the core tables.
ADDITIONAL_TABLES = {
    "geography": TableInfo("gold", "Each station's latest complete coordinates"),
    "backfilled_heatmap": TableInfo(
        "gold", "Daily mean and peak per map pin, the archive included"
    ),
    "dashboard_totals": TableInfo(
        "gold", "Totals per state, pollutant and month, behind the dashboards"
    ),
    "rule_counts": TableInfo(
        "gold", "Live records that passed and failed each quality rule, by run"
    ),
}

_MONTH_PARTITIONED_TABLES = (
    "unified_telemetry",
    "daily_station_heatmap",
    "backfilled_heatmap",
)


class Lakehouse:
    """Builds and updates the lakehouse tables. Every step is safe to interrupt and rerun.

    Silver and gold depend only on bronze. To rebuild them, for example after changing a quality rule, open a
    lakehouse at a new ``root`` with the old root as ``bronze_root`` and call ``refine``.
    """

    def __init__(
        self, spark: SparkSession, root: str, bronze_root: str | None = None
    ) -> None:
        self.spark = limit_task_input(configure(spark))
        roots = {"bronze": bronze_root or root, "silver": root, "gold": root}
        self.locations = {
            layer: str(Folder(spark, f"{folder}/{layer}"))
            for layer, folder in roots.items()
        }
        self.tables = {
            name: self._open(name, info)
            for name, info in (TABLES | ADDITIONAL_TABLES).items()
        }
        self._totals = VersionedTable(
            spark, f"{self.locations['silver']}/station_day_totals"
        )
        self._totals_lock = Lock()

    def run(
        self,
        landing_folder: str,
        archive_folder: str,
        schema_prefix: str = "airshed",
        subdir: str = "",
    ) -> Counter[str]:
        """Ingest new files, update and publish the core tables, and return the quality rule counts."""
        self.ingest(landing_folder, archive_folder, subdir)
        rule_counts = self.refine()
        self.publish(schema_prefix)
        return rule_counts

    def update(
        self,
        landing_folder: str,
        archive_folder: str,
        schema_prefix: str = "airshed",
        subdir: str = "",
    ) -> None:
        """Call ``run``, then refresh and publish the ``ADDITIONAL_TABLES``."""
        self.run(landing_folder, archive_folder, schema_prefix, subdir)
        self.refine_further()
        self.publish(schema_prefix, ADDITIONAL_TABLES)

    def follow(
        self, landing_folder: str, every_seconds: float | None = None, subdir: str = ""
    ) -> StreamingQuery:
        """Stream new documents through bronze and silver to alerts, either once or at an interval until stopped.

        Each trigger restarts the three streams from their checkpoints, so they pick up columns added to bronze.
        """
        last_alerted_version = None

        def process_new_documents(*_: object) -> None:
            nonlocal last_alerted_version
            bronze = ingest_documents(
                self.spark,
                landing_folder,
                self.tables["live_documents"].path,
                within=subdir,
            )
            if bronze.version() != last_alerted_version:
                self._clean_and_alert()
                last_alerted_version = bronze.version()

        rate_stream = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        trigger = (
            {"once": True}
            if every_seconds is None
            else {"processingTime": f"{every_seconds} seconds"}
        )
        writer = rate_stream.writeStream.foreachBatch(process_new_documents).trigger(
            **trigger
        )
        return writer.start(checkpointLocation=create_scratch_folder(self.spark))

    def ingest(
        self, landing_folder: str, archive_folder: str, subdir: str = ""
    ) -> None:
        """Append unprocessed files to bronze. ``subdir`` limits the landing folder scan to one subdirectory."""

        def ingest_registry_and_archive() -> None:
            ingest_registry(
                self.spark, archive_folder, self.tables["registry_lines"].path
            )
            ingest_archive(
                self.spark, archive_folder, self.tables["archive_lines"].path
            )

        run_concurrently(
            self.spark,
            lambda: ingest_documents(
                self.spark,
                landing_folder,
                self.tables["live_documents"].path,
                within=subdir,
            ),
            ingest_registry_and_archive,
        )

    def import_bronze(
        self, documents: DataFrame, archive_rows: DataFrame, registry: DataFrame
    ) -> None:
        """Bootstrap bronze from externally ingested rows. Call before ``ingest``; repeated calls are no-ops."""
        null_raw_text = lit(None).cast("string").alias("raw_text")
        string_columns = [col(name).cast("string") for name in REGISTRY_HEADERS]
        imports = {
            "live_documents": documents.select(
                "*", lit(False).alias("corrupt"), null_raw_text
            ),
            "archive_lines": archive_rows.withColumnsRenamed(ARCHIVE_HEADERS),
            "registry_lines": registry.select(
                *string_columns, col("listed_at").alias("bronze_ingested_at")
            ),
        }
        batch = Batch("import")
        if any(
            self.tables[name].exists() and not self.tables[name].has_applied(batch)
            for name in imports
        ):
            raise ValueError("bronze already holds ingested files")
        run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].append, df, batch)
                for name, df in imports.items()
            ),
        )

    def refine(self) -> Counter[str]:
        """Clean and alert on new bronze rows, refresh the reports, and return the quality rule counts.

        Each report records its source version and is rewritten only when that version changes. Silver is
        append-only, so the fact table stays in sync by appending new rows, and the heatmap by recomputing
        the affected month partitions.
        """
        live = self.tables["live_readings"]
        archive = self.tables["archive_readings"]
        facts = self.tables["unified_telemetry"]
        live_batch = Batch("bronze", self.tables["live_documents"].version())
        rule_counts, _ = run_concurrently(
            self.spark,
            self._clean_and_alert,
            lambda: clean_archive(
                self.archive_rows(streaming=True), self.registry(), archive
            ),
        )

        def update_facts_and_heatmap() -> None:
            readings = union_readings(
                live.read(streaming=True), archive.read(streaming=True)
            )
            update_from_stream(
                readings.select("*", observation_month()), facts, facts.append
            )
            self._refresh_months("daily_station_heatmap", _build_station_heatmap)

        run_concurrently(
            self.spark,
            lambda: self.tables["daily_city_summary"].replace(
                summaries.daily_city_summary(live.read()), live_batch
            ),
            lambda: self.tables["state_ranking"].replace(
                summaries.state_ranking(live.read()), live_batch
            ),
            update_facts_and_heatmap,
        )
        return rule_counts

    def refine_further(self) -> None:
        """Refresh the ``ADDITIONAL_TABLES`` to reflect the last ``refine``."""
        count_rules = partial(
            log_rule_counts, self.documents(streaming=True), self.tables["rule_counts"]
        )
        run_concurrently(
            self.spark, self.refresh_maps, self.refresh_dashboards, count_rules
        )

    def refresh_maps(self) -> None:
        """Refresh the geography and backfilled heatmap. A new or changed position triggers a full refresh."""
        geo_table = self.tables["geography"]
        batch = self._facts_state()
        if geo_table.has_applied(batch):
            return
        positions = materialise(
            geography.get_latest_positions(self.read("live_readings"))
        )
        # A run interrupted between the two writes leaves the heatmap out of sync with the stored positions.
        heatmap_table = self.tables["backfilled_heatmap"]
        in_sync = geo_table.exists() and geo_table.next_batch(
            "facts"
        ) == heatmap_table.next_batch("facts")
        unchanged = (
            in_sync
            and positions.drop("observed_at")
            .subtract(geo_table.read().drop("observed_at"))
            .isEmpty()
        )
        self._refresh_months(
            "backfilled_heatmap",
            partial(_build_geocoded_heatmap, positions=positions),
            unchanged,
        )
        geo_table.replace(positions, batch)

    def refresh_dashboards(self) -> None:
        """Refresh the small aggregate table behind ``dashboard``, recomputing only the months that changed."""
        table = self.tables["dashboard_totals"]
        facts = self.tables["unified_telemetry"]
        months = self._months_to_catch_up(table)
        totals = dashboard_totals(self._day_totals(months))
        if months is not None:
            totals = (
                table.read().filter(~facts.in_partitions(months)).unionByName(totals)
            )
        table.replace(totals, self._facts_state())

    def dashboard(self, name: str) -> DataFrame:
        """Compute one of the ``DASHBOARDS`` from pre-aggregated totals, without scanning the readings."""
        return DASHBOARDS[name](self.read("dashboard_totals"))

    def superseded(self) -> list[str]:
        """List the folders of superseded gold versions, which are safe to delete once no query is reading them."""
        tables = [*self.tables.values(), self._totals]
        return [
            folder
            for table in tables
            if isinstance(table, VersionedTable)
            for folder in table.superseded()
        ]

    def publish(
        self, schema_prefix: str = "airshed", table_names: Iterable[str] = TABLES
    ) -> None:
        """Register tables in the catalog, with one schema per layer, such as ``airshed_gold``."""
        for layer, location in self.locations.items():
            register_schema(
                self.spark,
                f"{schema_prefix}_{layer}",
                location,
                f"Air-quality telemetry, {layer} layer",
            )
        for name in table_names:
            table = self.tables[name]
            info = (TABLES | ADDITIONAL_TABLES)[name]
            full_refresh = info.layer == "gold" and not (
                info.streamed or name in (*_MONTH_PARTITIONED_TABLES, "rule_counts")
            )
            location = table.latest_folder() if full_refresh else table.path
            full_name = f"{quoted(f'{schema_prefix}_{info.layer}')}.{name}"
            partition_columns = (
                ("version", MONTH_COLUMN) if name in _MONTH_PARTITIONED_TABLES else ()
            )
            register_table(
                self.spark,
                full_name,
                table.schema(),
                location,
                info.layer,
                info.comment,
                partition_columns,
            )
            if partition_columns:
                register_partitions(self.spark, full_name, table.folders())

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the named table."""
        return self.tables[name].read()

    def documents(self, streaming: bool = False) -> DataFrame:
        """Read bronze live documents as a batch or stream, selecting the fields used downstream."""
        return select_fields(self._bronze("live_documents", streaming))

    def archive_rows(self, streaming: bool = False) -> DataFrame:
        """Read bronze archive lines as a batch or stream, parsed into wide-format rows."""
        return parse_archive_lines(self._bronze("archive_lines", streaming))

    def registry(self, streaming: bool = False) -> DataFrame:
        """Read bronze registry entries as a batch or stream."""
        return parse_registry_lines(self._bronze("registry_lines", streaming))

    def contents(self) -> DataFrame:
        """Return a snapshot of control totals for each core table: layer, row count and sum of finite levels."""
        return reduce(DataFrame.unionByName, map(self._control_totals, TABLES))

    def _open(self, name: str, info: TableInfo) -> AppendTable | VersionedTable:
        path = f"{self.locations[info.layer]}/{name}"
        if info.streamed:
            return AppendTable(self.spark, path)
        return VersionedTable(
            self.spark,
            path,
            MONTH_COLUMN if name in _MONTH_PARTITIONED_TABLES else None,
        )

    def _clean_and_alert(self) -> Counter[str]:
        live = self.tables["live_readings"]
        rule_counts = clean_live(self.documents(streaming=True), live)
        lineage = ["source_file", current_timestamp().alias("alerted_at")]
        self.tables["critical_alerts_stream"].write(
            summaries.build_critical_alerts(live.read(streaming=True), carry=lineage)
        )
        return rule_counts

    def _facts_state(self) -> Batch:
        return Batch("facts", self.tables["unified_telemetry"].version())

    def _months_to_catch_up(self, table: VersionedTable) -> set[str] | None:
        """Return the month partitions with new fact rows since ``table`` was written, or None if it does not exist."""
        return (
            self.tables["unified_telemetry"].partitions(
                table.next_batch("facts").number
            )
            if table.exists()
            else None
        )

    def _refresh_months(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        incremental: bool = True,
    ) -> None:
        table = self.tables[name]
        months = self._months_to_catch_up(table) if incremental else None
        table.replace(transform(self._day_totals(months)), self._facts_state(), months)

    def _day_totals(self, months: set[str] | None) -> DataFrame:
        """Aggregate any new facts, then return totals per series, position and day for ``months`` (all if None)."""
        facts = self.tables["unified_telemetry"]
        with self._totals_lock:
            if not self._totals.has_applied(batch := self._facts_state()):
                new_rows = to_totals(
                    facts.read(since_version=self._totals.next_batch("facts").number),
                    observation_date(),
                )
                keys = [MONTH_COLUMN, *SERIES_KEYS, *POSITION_COLUMNS, "date"]
                totals = new_rows.groupBy(*keys).agg(
                    *merge_exact_sums(), *merged("level_sum", "peak", "finite_peak")
                )
                self._totals.append(totals.sortWithinPartitions(*keys), batch)
        if months is None:
            return self._totals.read()
        # Files are sorted by month, so Parquet predicate pushdown on this lower bound skips earlier months.
        is_recent = isnull(MONTH_COLUMN) | (
            col(MONTH_COLUMN) >= lit(min(months, default="")).try_cast("date")
        )
        return self._totals.read().filter(is_recent & facts.in_partitions(months))

    def _bronze(self, name: str, streaming: bool) -> DataFrame:
        return stream_appended_rows(self.tables[name]) if streaming else self.read(name)

    def _control_totals(self, name: str) -> DataFrame:
        info = TABLES[name]
        level = (
            finite_or_null(info.level_column)
            if info.level_column
            else lit(None).cast("double")
        )
        return self.read(name).agg(
            lit(name).alias("table_name"),
            lit(info.layer).alias("layer"),
            count("*").alias("row_count"),
            F.sum(level).alias("level_sum"),
        )


def _build_station_heatmap(day_totals: DataFrame) -> DataFrame:
    """Build the heatmap, range-partitioning by date so one shuffle serves both the aggregation and monthly write."""
    heatmap = summaries.daily_station_heatmap(
        day_totals.repartitionByRange("date", *SERIES_KEYS)
    )
    return heatmap.withColumn(MONTH_COLUMN, trunc("date", "month"))


def _build_geocoded_heatmap(day_totals: DataFrame, positions: DataFrame) -> DataFrame:
    heatmap = geography.backfilled_heatmap(day_totals, positions, by_day=True)
    return heatmap.withColumn(MONTH_COLUMN, trunc("date", "month")).hint(
        "rebalance", MONTH_COLUMN
    )
