"""Tests comparing column expressions with Python's parsers and exact arithmetic. Edge-case inputs are synthetic."""

import csv
import io
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column
from pyspark.sql.functions import col

from airshed.functions.documents import parse_document
from airshed.functions.levels import exact_mean, exact_sum, round_level
from airshed.functions.parsing import to_archive_time, to_feed_time, to_number
from airshed.functions.text import ascii_upper, file_stem
from airshed.sources.csv_lines import split_cells
from tests.awkward_data import (
    MALFORMED_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_TIMESTAMPS,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

# Each Hypothesis example runs a Spark job, so use few examples and batch many values into each.
batch_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN")


def evaluate(spark, expression: Column, texts: list[str | None]) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row["value"] for row in collect_rows(df.select(expression.alias("value")))]


def parse_timestamp_strict(text: str | None, fmt: str) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return timestamp if timestamp.strftime(fmt) == text else None


@batch_settings
@example(
    texts=[*EDGE_CASE_NUMBERS, "0X1P3", "00x1p3", "0e1", "12d ", "12\x01", "\x0112"]
)
@given(
    texts=st.lists(
        st.text("0123456789+-.eEdfx, \t", max_size=6), min_size=150, max_size=200
    )
)
def test_to_number_accepts_only_decimal_notation(spark, texts):
    expected = [
        float(text) if NUMBER_PATTERN.fullmatch((text or "").strip()) else None
        for text in texts
    ]
    assert_same_rows(
        enumerate(evaluate(spark, to_number("text"), texts)), enumerate(expected)
    )


def test_strict_to_number_reports_unparseable_value(spark):
    assert evaluate(spark, to_number("text", strict=True), ["1.5", None]) == [1.5, None]
    with pytest.raises(SparkRuntimeException, match="text is not a number: NA"):
        evaluate(spark, to_number("text", strict=True), ["NA"])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_requires_exact_format_and_valid_datetime(
    spark, set_conf, ansi
):
    set_conf("spark.sql.ansi.enabled", ansi)
    rng, texts = random.Random(0), list(EDGE_CASE_TIMESTAMPS)
    for _ in range(1000):
        date_parts = [
            f"{rng.randint(1900, 2100)}",
            f"{rng.randint(0, 13):02}",
            f"{rng.randint(0, 32):02}",
        ]
        time_of_day = ":".join(f"{rng.randint(0, limit):02}" for limit in (24, 60, 60))
        text, position = (
            f"{'-'.join(rng.choice([date_parts, date_parts[::-1]]))} {time_of_day}",
            rng.randrange(20),
        )
        texts += [
            text,
            text[:position] + rng.choice(["", *"T -:+Z\n٣"]) + text[position + 1 :],
        ]
    expected_archive = [
        parse_timestamp_strict(text, "%Y-%m-%d %H:%M:%S") for text in texts
    ]
    expected_feed = [
        timestamp or parse_timestamp_strict(text, "%d-%m-%Y %H:%M:%S")
        for text, timestamp in zip(texts, expected_archive)
    ]
    assert evaluate(spark, to_archive_time("text"), texts) == expected_archive
    assert evaluate(spark, to_feed_time("text"), texts) == expected_feed


def test_mean_rounding_matches_decimal_half_up(spark):
    rng = random.Random(0)
    groups = [
        [
            Decimal(rng.randint(-bound, bound)) / 100
            for _ in range(rng.choice([2, 4, 6]))
        ]
        for bound in (1000, 10**5, 10**9)
        for _ in range(500)
    ]
    rows = [
        {"group": index, "pollutant_avg": float(level)}
        for index, levels in enumerate(groups)
        for level in levels
    ]
    sums_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .repartition(5)
        .groupBy("group")
        .agg(*exact_sum())
    )
    expected = [
        float((sum(levels) / len(levels)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for levels in groups
    ]
    assert collect_sorted_tuples(
        sums_df.select("group", round_level(exact_mean()))
    ) == list(enumerate(expected))


def test_parse_document_requires_single_json_object(spark):
    is_parsed = evaluate(
        spark,
        parse_document("text").isNotNull(),
        [*EDGE_CASE_DOCUMENTS, *MALFORMED_DOCUMENTS],
    )
    assert is_parsed == [True] * len(EDGE_CASE_DOCUMENTS) + [False] * len(
        MALFORMED_DOCUMENTS
    )


@batch_settings
@given(
    rows=st.lists(
        st.lists(st.text('a ,"é\\', max_size=4), min_size=1, max_size=4),
        min_size=50,
        max_size=80,
    )
)
def test_split_cells_round_trips_csv(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(spark, split_cells(col("text")), buffer.getvalue().splitlines())
        == rows
    )


def test_file_stem_removes_all_lowercase_csv_extensions(spark):
    assert evaluate(
        spark, file_stem("text"), ["a.csv.csv", "a.csvx", "B.CSV", "acsv"]
    ) == ["a", "ax", "B.CSV", "acsv"]


def test_ascii_upper_preserves_non_ascii_characters(spark):
    assert evaluate(spark, ascii_upper(col("text")), ["pm2.5", "ñoß"]) == [
        "PM2.5",
        "ñOß",
    ]


def test_exact_mean_returns_nearest_double_for_any_decimal_scale(spark):
    rng = random.Random(0)
    groups = [
        [1.0049999999],
        [80.0000000004],
        [1.00500000001, 1.00499999999],
        [1234567.0000000002, -1234567.0],
    ]
    for _ in range(300):
        groups.append(
            [
                round(rng.uniform(1, 10 ** rng.randint(1, 7)), rng.randint(0, 16))
                for _ in range(4)
            ]
        )
    df = spark.createDataFrame(
        [(n, x) for n, levels in enumerate(groups) for x in levels],
        "n int, pollutant_avg double",
    )
    means = (
        df.groupBy("n").agg(*exact_sum()).orderBy("n").select(exact_mean()).collect()
    )
    assert [mean for (mean,) in means] == [
        float(sum(map(Decimal, map(repr, levels))) / len(levels)) for levels in groups
    ]
