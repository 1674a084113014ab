"""Classify live feed responses and build landing paths for the valid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    format_string,
    lit,
    to_date,
    try_to_timestamp,
    try_variant_get,
    when,
)

from airshed.functions.documents import parse_document, record_count, unescape_unicode
from airshed.functions.text import parent_dir

# Formats of a poll's partition directory and file name timestamp, both derived from the UTC request time.
LANDING_FOLDER_FORMAT = "'year='yyyy'/month='MM'/day='dd"
FILE_LABEL_FORMAT = "yyyyMMdd_HHmmss"


def classify_polls(polls: DataFrame) -> DataFrame:
    """Add each poll's ``outcome``, and the ``title`` and ``record_count`` of its payload.

    The outcome is the first match among ``no_response``, ``http_error``, ``unreadable``, ``empty`` and
    ``landed``. A response with an HTTP error status is rejected even if its body is valid.
    """
    document = col("document")
    outcome = (
        when(col("http_status").isNull(), "no_response")
        .when(col("http_status").between(400, 599), "http_error")
        .when(document.isNull(), "unreadable")
        .when(col("record_count") > 0, "landed")
        .otherwise("empty")
    )
    # Exploding a one-element array blocks predicate pushdown, so a filter on the outcome does not reparse the body.
    return (
        polls.withColumn("document", explode(array(parse_document("body"))))
        .withColumn("title", try_variant_get(document, "$.title", "string"))
        .withColumn("record_count", record_count(document))
        .withColumn("outcome", outcome)
        .drop("document")
    )


def landing_files(polls: DataFrame) -> DataFrame:
    """Return the successful polls with the ``file_path`` and ``file_text`` to write to the landing zone.

    The file name includes the poll ID, so polls in the same second do not collide and a rerun uses the same path.
    """
    return (
        classify_polls(polls)
        .filter("outcome = 'landed'")
        .select(
            "poll_id",
            date_format("fetched_at", LANDING_FOLDER_FORMAT).alias("folder"),
            date_format("fetched_at", FILE_LABEL_FORMAT).alias("file_label"),
            "title",
            "record_count",
            unescape_unicode("body").alias("file_text"),
        )
        .withColumn(
            "file_path",
            format_string("%s/telemetry_%s_%d.json", "folder", "file_label", "poll_id"),
        )
    )


def landing_date(path_column: str = "source_file") -> Column:
    """Parse the landing date from a file's partition directory."""
    return to_date(
        try_to_timestamp(parent_dir(path_column), lit(LANDING_FOLDER_FORMAT))
    )


def summarise_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Aggregate the request count, landed record count and latest request time per day and outcome."""
    return (
        classify_polls(polls)
        .groupBy(to_date("fetched_at").alias("poll_date"), "outcome")
        .agg(
            count("*").alias("poll_count"),
            expr("sum(if(outcome = 'landed', record_count, 0)) AS record_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
