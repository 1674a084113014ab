"""Archive tables that are rebuilt when the registry is corrected, with a diff of the affected daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from airshed.functions.levels import (
    MONTH_COLUMN,
    exact_mean,
    exact_sum,
    observation_date,
    observation_month,
    round_level,
)
from airshed.operators.readings import archive_readings
from airshed.schemas import CITY_KEYS, SERIES_KEYS
from airshed.storage.scratch import materialise
from airshed.storage.tables import VersionedTable

_METRIC_COLUMNS = {"count": "reading_count", "avg": "daily_avg", "max": "daily_max"}


class RestatedArchive:
    """The archive's ``readings``, its ``daily`` metrics, and the ``changes`` to those metrics in the latest build."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.readings = VersionedTable(spark, f"{folder}/readings", MONTH_COLUMN)
        self.daily = VersionedTable(spark, f"{folder}/daily")
        self.changes = VersionedTable(spark, f"{folder}/changes")
        self._registry = VersionedTable(spark, f"{folder}/registry")

    def restate(self, archive_df: DataFrame, registry_df: DataFrame) -> None:
        """Rebuild the tables from the archive rows, unless they already reflect this registry.

        An interrupted build is completed first, using the registry snapshot it started with.
        """
        if self._registry.version() > self.daily.version():
            self._build(archive_df)
        entries_df = registry_df.select("file_name", *CITY_KEYS, "station_location")
        if self._registry.exists():
            stored_df = self._registry.read()
            if (
                entries_df.exceptAll(stored_df)
                .union(stored_df.exceptAll(entries_df))
                .isEmpty()
            ):
                return
        self._registry.replace(entries_df)
        self._build(archive_df)

    def _build(self, archive_df: DataFrame) -> None:
        batch = self.daily.next_batch("build")
        readings_df = archive_readings(archive_df, self._registry.read(), by_month=True)
        self.readings.replace(readings_df.select("*", observation_month()), batch)
        daily_df = materialise(_compute_daily_metrics(self.readings.read()))
        changes_df = (
            _diff_daily_metrics(self.daily.read(), daily_df)
            if self.daily.exists()
            else _diff_daily_metrics(daily_df, daily_df).limit(0)
        )
        self.changes.replace(changes_df, batch)
        self.daily.replace(daily_df, batch)


def _compute_daily_metrics(readings_df: DataFrame) -> DataFrame:
    daily_df = readings_df.groupBy(*SERIES_KEYS, observation_date()).agg(
        *exact_sum(),
        count("*").alias("reading_count"),
        round_level(F.max("pollutant_avg")).alias("daily_max"),
    )
    return daily_df.select(
        *SERIES_KEYS,
        "date",
        "reading_count",
        round_level(exact_mean()).alias("daily_avg"),
        "daily_max",
    )


def _diff_daily_metrics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    metrics = struct(*_METRIC_COLUMNS.values())
    before_df, after_df = (
        df.select(*SERIES_KEYS, "date", metrics.alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    )
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS, "date")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("NOT old <=> new")
        .selectExpr(
            *SERIES_KEYS,
            "date",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *(
                f"{version}.{column} AS {version}_{name}"
                for version in ("old", "new")
                for name, column in _METRIC_COLUMNS.items()
            ),
        )
    )
