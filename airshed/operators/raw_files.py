"""Profile raw files before any schema is applied. Inputs have ``file_path`` and ``file_text`` columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from airshed.functions.documents import parse_document
from airshed.functions.levels import is_finite
from airshed.functions.parsing import to_archive_time, to_number
from airshed.functions.text import file_stem
from airshed.schemas import ARCHIVE_HEADERS
from airshed.sources.csv_lines import cell_at, explode_data_lines, add_file_headers
from airshed.storage.scratch import materialise

_FILE_KEYS = ("file_path", "modified_at")
_MEASURE_HEADER = r"(?s)\A(.*) \((.*)\)\z"
_LEVELS_PER_PASS = 2


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return the inferred type, document count and first-seen time of every JSON path that holds a value.

    Documents are flattened a few levels per pass, and only values that are still nested go on to the next pass.
    """
    nested = files.select(
        *_FILE_KEYS, lit("").alias("path"), parse_document("file_text").alias("value")
    )
    leaf_dfs = []
    while not leaf_dfs or not nested.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nested = _flatten_one_level(nested)
        field_types = materialise(_aggregate_types_per_file(nested))
        leaf_dfs.append(field_types.filter("kind != 'nested'"))
        nested = field_types.select(
            *_FILE_KEYS, "path", explode("unopened").alias("value")
        )

    field_types = array_sort(collect_set("kind"))
    is_mixed_numeric = field_types == lit(["bigint", "double"])
    inferred_type = (
        when(size(field_types) == 1, field_types[0])
        .when(is_mixed_numeric, "double")
        .otherwise("string")
    )
    return (
        reduce(DataFrame.unionByName, leaf_dfs)
        .groupBy(substr("path", lit(2)).alias("field_path"))
        .agg(
            inferred_type.alias("inferred_type"),
            count_distinct("file_path").alias("document_count"),
            F.min("modified_at").alias("first_seen_at"),
        )
    )


def _flatten_one_level(nodes: DataFrame) -> DataFrame:
    """Explode objects into their members, then arrays into their elements. Other values pass through."""
    return (
        nodes.selectExpr(
            "*",
            "explode_outer(try_cast(value AS map<string, variant>)) AS (name, member)",
        )
        .selectExpr(
            *_FILE_KEYS,
            "concat_ws('.', path, name) AS path",
            "nvl2(name, member, value) AS value",
        )
        .selectExpr(
            "*",
            "posexplode_outer(try_cast(value AS array<variant>)) AS (index, element)",
        )
        .selectExpr(
            *_FILE_KEYS,
            "nvl2(index, path || '[]', path) AS path",
            "nvl2(index, element, value) AS value",
        )
    )


def _aggregate_types_per_file(nodes: DataFrame) -> DataFrame:
    variant_schema = col("shape")
    field_type = (
        when(
            variant_schema.isin("STRING", "BIGINT", "DOUBLE", "BOOLEAN"),
            lower(variant_schema),
        )
        .when(variant_schema.startswith("DECIMAL"), "double")
        .when(~to_json("value").isin("null", "{}", "[]"), "nested")
    )
    return (
        nodes.withColumn("shape", schema_of_variant("value"))
        .withColumn("kind", field_type)
        .groupBy(*_FILE_KEYS, "path", "kind")
        .agg(expr("collect_list(value) FILTER (WHERE kind = 'nested') AS unopened"))
    )


def profile_csv_columns(files: DataFrame) -> DataFrame:
    """Return every CSV column with its inferred type and its counts of non-empty, numeric and timestamp cells."""
    files_with_headers = add_file_headers(files)
    file_counts = (
        files_with_headers.select(
            explode(array_distinct("header")).alias("column_name")
        )
        .filter("column_name != ''")
        .groupBy("column_name")
        .agg(count("*").alias("file_count"))
    )
    cell_counts = (
        explode_data_lines(files_with_headers)
        .select(inline(arrays_zip("header", "cells")).alias("column_name", "cell"))
        .filter("cell != ''")
        .groupBy("column_name")
        .agg(
            count("*").alias("filled_cells"),
            count(to_number("cell")).alias("number_cells"),
            count(to_archive_time("cell")).alias("time_cells"),
        )
    )
    non_empty_count = col("filled_cells")
    inferred_type = when(col("number_cells") == non_empty_count, "double").when(
        col("time_cells") == non_empty_count, "timestamp"
    )
    profile = file_counts.join(cell_counts, "column_name", "left")
    return profile.withColumn(
        "inferred_type", inferred_type.otherwise("string")
    ).fillna(0)


def extract_measures(files: DataFrame) -> DataFrame:
    """Unpivot every ``NAME (UNIT)`` column, including weather measures, into one row per finite value."""
    measures = transform(
        "header",
        lambda name: when(
            name.rlike(_MEASURE_HEADER),
            struct(
                regexp_extract(name, _MEASURE_HEADER, 1).alias("measure"),
                regexp_extract(name, _MEASURE_HEADER, 2).alias("unit"),
            ),
        ),
    )
    file_layouts = add_file_headers(files).select(
        "file_path",
        "file_text",
        file_stem("file_path").alias("stem"),
        measures.alias("measures"),
        array_position("header", ARCHIVE_HEADERS["from_date"]).alias("time_position"),
    )
    return (
        explode_data_lines(file_layouts)
        .withColumn("from_date", cell_at(col("time_position")))
        .withColumn("observation_time", to_archive_time("from_date"))
        .select(
            "stem",
            "observation_time",
            inline(arrays_zip("measures", "cells")).alias("named", "cell"),
        )
        .filter("named IS NOT NULL")
        .select(
            "stem",
            "observation_time",
            "named.measure",
            "named.unit",
            to_number("cell").alias("value"),
        )
        .filter(is_finite("value"))
    )
