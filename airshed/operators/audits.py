"""Pipeline audits for parse failures and unmatched, dropped or late-arriving records."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from airshed.functions.levels import observation_date
from airshed.functions.parsing import to_archive_time, to_feed_time, to_number
from airshed.functions.text import file_stem
from airshed.operators.groups import compute_exact_median
from airshed.operators.joins import join_null_safe
from airshed.operators.quality import is_rejected
from airshed.operators.readings import flatten_live_records
from airshed.schemas import (
    ARCHIVE_POLLUTANTS,
    CITY_KEYS,
    HAZARD_THRESHOLD,
    OBSERVATION_KEYS,
    POSITION_COLUMNS,
)
from airshed.storage.scratch import materialise

_PARSE_STATUSES = ("null", "readable", "unreadable")
_LIVE_PARSERS = {
    **dict.fromkeys(
        [*POSITION_COLUMNS, "min_value", "max_value", "avg_value"], to_number
    ),
    "last_update": to_feed_time,
}
_ARCHIVE_PARSERS = {
    **{pollutant.column: to_number for pollutant in ARCHIVE_POLLUTANTS},
    "from_date": to_archive_time,
}


def ingest_date() -> Column:
    """Return the date on which a row's document was ingested into the bronze layer."""
    return to_date("bronze_ingested_at").alias("ingest_date")


def count_parse_failures(documents: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Count null, parseable and unparseable values per raw field, and report the most frequent unparseable value."""
    records = documents.select(
        inline(
            arrays_zip(*(col("records")[name].alias(name) for name in _LIVE_PARSERS))
        )
    )
    status_counts = _count_parse_statuses(records, "live", _LIVE_PARSERS).unionByName(
        _count_parse_statuses(archive_rows, "archive", _ARCHIVE_PARSERS)
    )
    return status_counts.groupBy("origin", "field").agg(
        *(
            expr(f"sum(if(verdict = '{status}', count, 0)) AS {status}_count")
            for status in _PARSE_STATUSES
        ),
        expr(
            "min_by(text, struct(-count, text)) FILTER (WHERE text IS NOT NULL) AS top_unreadable"
        ),
    )


def _count_parse_statuses(
    df: DataFrame, origin: str, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    parse_results = [
        struct(
            lit(name).alias("field"),
            col(name).alias("text"),
            parse(name).isNotNull().alias("readable"),
        )
        for name, parse in parsers.items()
    ]
    counts = (
        df.select(inline(array(*parse_results)))
        .groupBy(
            "field",
            expr(
                "CASE WHEN text IS NULL THEN 'null' WHEN readable THEN 'readable' ELSE 'unreadable' END AS verdict"
            ),
            expr("if(readable, NULL, text) AS text"),
        )
        .count()
    )
    all_fields = df.sparkSession.range(1).select(
        explode(lit(list(parsers))).alias("field")
    )
    return counts.unionByName(all_fields, allowMissingColumns=True).withColumn(
        "origin", lit(origin)
    )


def audit_registry(archive_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per file stem in either table, with a ``status`` describing how it would join.

    The join drops archive rows with an ``unregistered`` stem and duplicates those with a ``conflicting`` or
    ``repeated`` stem. An ``unused`` registry entry has no archive rows.
    """
    archive_counts = archive_rows.groupBy(file_stem("file_name").alias("stem")).agg(
        count("*").alias("archive_row_count")
    )
    registry_counts = (
        registry.filter("file_name IS NOT NULL")
        .groupBy(col("file_name").alias("stem"))
        .agg(
            count("*").alias("registry_row_count"),
            count_distinct(struct(*CITY_KEYS, "station_location")).alias(
                "station_count"
            ),
        )
    )
    status = (
        when(col("registry_row_count") == 0, "unregistered")
        .when(col("archive_row_count") == 0, "unused")
        .when(col("station_count") > 1, "conflicting")
        .when(col("registry_row_count") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        archive_counts.join(registry_counts, "stem", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def reconcile_layers(
    documents: DataFrame, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Reconcile input document and record counts with output reading and alert counts per ingestion date.

    ``record_count`` comes from the array lengths and the downstream counts from the flattened rows, so
    comparing it with ``dropped_count`` plus ``silver_count`` is an independent check.
    """
    num_records = coalesce(array_size("records.station"), lit(0))
    input_counts = documents.groupBy(ingest_date()).agg(
        count("*").alias("document_count"),
        count_if(num_records == 0).alias("empty_documents"),
        count_if(col("count") != num_records).alias("miscounted_documents"),
        F.sum(num_records).alias("record_count"),
    )
    is_valid = ~is_rejected()
    output_counts = (
        flatten_live_records(
            documents,
            [
                "bronze_ingested_at",
                "station",
                "pollutant_id",
                "observation_time",
                "pollutant_avg",
            ],
        )
        .groupBy(ingest_date())
        .agg(
            count_if(~is_valid).alias("dropped_count"),
            count_if(is_valid).alias("silver_count"),
            count_if(is_valid & col("observation_time").isNull()).alias(
                "undated_count"
            ),
            count_if(is_valid & (col("pollutant_avg") > threshold)).alias(
                "alert_count"
            ),
        )
    )
    return input_counts.join(output_counts, "ingest_date", "left").fillna(0)


def compute_ingest_lag(
    readings: DataFrame, late_after_minutes: float = 180
) -> DataFrame:
    """Summarise the lag from observation to first bronze ingestion per state and day. Early arrivals have negative lag."""
    group_keys = ["state", "date"]
    lag_counts = materialise(
        readings.filter("observation_time IS NOT NULL")
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            expr(
                "(unix_micros(min(bronze_ingested_at)) - unix_micros(observation_time)) / 6e7 AS minutes"
            )
        )
        .groupBy("state", observation_date(), "minutes")
        .agg(count("*").alias("copies"))
    )
    totals = lag_counts.groupBy(*group_keys).agg(
        F.sum("copies").alias("observation_count"),
        F.max("minutes").alias("max_lag_minutes"),
        F.sum(
            when(col("minutes") > late_after_minutes, col("copies")).otherwise(0)
        ).alias("late_count"),
        F.sum(when(col("minutes") < 0, col("copies")).otherwise(0)).alias(
            "early_count"
        ),
    )
    return join_null_safe(
        totals,
        compute_exact_median(lag_counts, group_keys, "minutes", "median_lag_minutes"),
        group_keys,
    ).select(
        *group_keys,
        "observation_count",
        "median_lag_minutes",
        "max_lag_minutes",
        "late_count",
        "early_count",
    )


def summarise_revisions(
    readings: DataFrame, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Summarise observations whose first and last ingested levels differ, per state, pollutant and day.

    ``false_alerts`` counts revisions from above the threshold to at or below it, and ``late_alerts`` the reverse.
    If a load has several levels for one observation, the highest is used because it is the one that triggers alerts.
    """
    observations = (
        readings.groupBy(*OBSERVATION_KEYS)
        .agg(
            min_by(
                "pollutant_avg", struct("bronze_ingested_at", -col("pollutant_avg"))
            ).alias("first"),
            max_by(
                "pollutant_avg", struct("bronze_ingested_at", "pollutant_avg")
            ).alias("last"),
        )
        .withColumn("change", expr("nullif(abs(last - first), 0)"))
    )
    first_is_alert = col("first") > threshold
    last_is_alert = col("last") > threshold
    return observations.groupBy("state", "pollutant_id", observation_date()).agg(
        count("*").alias("observation_count"),
        count("change").alias("revised_count"),
        avg("change").alias("avg_change"),
        count_if(first_is_alert & ~last_is_alert).alias("false_alerts"),
        count_if(last_is_alert & ~first_is_alert).alias("late_alerts"),
    )
