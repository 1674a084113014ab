"""Input tables and output storage for a job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from airshed.lakehouse import Lakehouse
from airshed.operators import readings, wide
from airshed.operators.totals import compute_archive_totals, to_totals
from airshed.schemas import ARCHIVE_POLLUTANTS, LEVEL_COLUMNS, Pollutant
from airshed.session import configure, limit_task_input
from airshed.sources.tables import read_table
from airshed.storage.files import write_files
from airshed.storage.folders import Folder
from airshed.storage.scratch import create_scratch_folder

_BRONZE_READERS = {
    "live_envelopes": Lakehouse.documents,
    "archive_rows": Lakehouse.archive_rows,
    "station_registry": Lakehouse.registry,
}


class Dataset:
    """A job's input folder and the ``store`` folder that holds its outputs.

    The input is either a folder of telemetry tables or a ``Lakehouse`` root. For a lakehouse, the three
    ingested tables are read from its bronze layer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: str | None = None
    ) -> None:
        self.spark = limit_task_input(configure(spark))
        self.folder = folder
        self._store = store
        self._lakehouse = (
            Lakehouse(spark, folder) if Folder(spark, folder).exists("bronze") else None
        )

    def path(self, name: str) -> str:
        """Return the path of the named table or folder in the store."""
        self._store = self._store or create_scratch_folder(self.spark)
        return f"{self._store}/{name}"

    def new_path(self, name: str) -> str:
        """Return a timestamped path under ``path(name)``, so that an export does not overwrite earlier ones."""
        return f"{self.path(name)}/{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"

    def table(self, name: str, streaming: bool = False) -> DataFrame:
        """Read an input table as a batch or streaming DataFrame."""
        if self._lakehouse and name in _BRONZE_READERS:
            return _BRONZE_READERS[name](self._lakehouse, streaming)
        return read_table(self.spark, self.folder, name, streaming)

    def documents(self, streaming: bool = False) -> DataFrame:
        """Read the ingested live documents."""
        return self.table("live_envelopes", streaming)

    def archive_rows(self, streaming: bool = False) -> DataFrame:
        """Read the ingested wide-format archive rows."""
        return self.table("archive_rows", streaming)

    def registry(self, streaming: bool = False) -> DataFrame:
        """Read the ingested station registry entries."""
        return self.table("station_registry", streaming)

    def unpack(self, table_name: str, only: Column | None = None) -> str:
        """Extract a table of raw files to a folder in the store and return its path."""
        files = self.table(table_name)
        write_files(
            files if only is None else files.filter(only), self.path(table_name)
        )
        return self.path(table_name)

    def live_readings(
        self, columns: Sequence[str] = LEVEL_COLUMNS, streaming: bool = False
    ) -> DataFrame:
        """Return the given columns of the live readings, scanning only the raw fields they require."""
        return readings.live_readings(self.documents(streaming), columns)

    def archive_readings(
        self, short_labels: bool = False, by_month: bool = False
    ) -> DataFrame:
        """Return archive readings, labelling pollutants by CSV header or, with ``short_labels``, as in the live feed."""
        return readings.archive_readings(
            self.archive_rows(), self.registry(), short_labels, by_month=by_month
        )

    def all_readings(self, columns: Sequence[str] = LEVEL_COLUMNS) -> DataFrame:
        """Union the live and archive readings, keeping each source's pollutant labels."""
        return readings.union_readings(
            self.live_readings(columns), self.archive_readings()
        )

    def usable_readings(self) -> DataFrame:
        """Union the usable live and archive readings, using the live feed's pollutant labels."""
        return readings.filter_usable(
            readings.union_readings(
                self.live_readings(), self.archive_readings(short_labels=True)
            )
        )

    def all_side_by_side(self) -> DataFrame:
        """Return ``all_readings`` with a non-null level in wide format."""
        archive = wide.archive_to_wide(
            self.archive_rows(), self.registry(), usable_only=False
        )
        return wide.readings_to_wide(
            self.live_readings(), short_labels=False
        ).unionByName(archive)

    def usable_side_by_side(self) -> DataFrame:
        """Return ``usable_readings`` in wide format."""
        archive = wide.archive_to_wide(self.archive_rows(), self.registry())
        return wide.readings_to_wide(
            readings.filter_usable(self.live_readings())
        ).unionByName(archive)

    def all_totals(
        self, *periods: Column, columns: Sequence[str] = LEVEL_COLUMNS
    ) -> DataFrame:
        """Return per-period totals of ``all_readings``. ``columns`` selects the live columns to read."""
        archive = compute_archive_totals(self.archive_rows(), self.registry(), *periods)
        return readings.union_readings(
            to_totals(self.live_readings(columns), *periods), archive
        )

    def usable_totals(self, *periods: Column) -> DataFrame:
        """Return per-period totals of ``usable_readings``."""
        live = to_totals(readings.filter_usable(self.live_readings()), *periods)
        return readings.union_readings(
            live, self.usable_archive_totals(*periods, short_labels=True)
        )

    def usable_archive_totals(
        self,
        *periods: Column,
        short_labels: bool = False,
        pollutants: Sequence[Pollutant] = ARCHIVE_POLLUTANTS,
    ) -> DataFrame:
        """Return per-period totals of the usable archive readings."""
        rows = self.archive_rows()
        registry = self.registry()
        return compute_archive_totals(
            rows,
            registry,
            *periods,
            usable_only=True,
            short_labels=short_labels,
            pollutants=pollutants,
        )
