"""JSON document parsing with schema inference and additive schema evolution.

A column keeps the type it was first stored with. A document that does not match the schema retains its
full text in ``raw_text``, which ``select_fields`` falls back to, so no values are lost.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from airshed.functions.documents import parse_document
from airshed.functions.text import quoted
from airshed.schemas import DOCUMENT_SCHEMA
from airshed.sources.csv_lines import is_blank

# Ingestion metadata columns, as opposed to fields parsed from the document.
METADATA_COLUMNS = (
    "source_file",
    "bronze_ingested_at",
    "run_number",
    "corrupt",
    "raw_text",
)

# A nested object with more distinct keys than this is assumed to have dynamic keys, such as IDs. They are not added
# to the schema; documents that contain them retain their ``raw_text`` instead.
MAX_OBJECT_KEYS = 1000


def infer_file_schemas(files: DataFrame) -> DataFrame:
    """Drop blank files and add each file's inferred schema as ``shape``, which is null for corrupt files."""
    return files.filter(~is_blank("file_text")).withColumn(
        "shape", schema_of_variant(parse_document("file_text"))
    )


def parse_documents(
    files: DataFrame, stored_schema: StructType | None = None
) -> DataFrame:
    """Parse each file from ``infer_file_schemas`` into its fields, ``source_file``, ``corrupt`` and ``raw_text``.

    The fields are those of ``stored_schema`` plus any new ones in these files. There are few distinct schemas,
    and each is checked once, so a mismatched document does not affect the others. ``files`` is read twice.
    """
    schema_counts = files.dropna(subset="shape").groupBy("shape").count().toArrow()
    ddls_by_frequency = schema_counts.sort_by(
        [("count", "descending"), ("shape", "ascending")]
    )["shape"].to_pylist()
    schemas = {ddl: _parse_variant_schema(ddl) for ddl in ddls_by_frequency}
    inferred_schema = _drop_metadata_fields(
        reduce(_merge_types, schemas.values(), StructType())
    )
    fields = (
        widen_schema(
            _drop_metadata_fields(stored_schema or StructType()), inferred_schema
        )
        or StructType()
    )

    text = col("file_text")
    is_corrupt = isnull("shape")
    is_mismatch = col("shape").isin(
        [
            ddl
            for ddl, schema in schemas.items()
            if not contains_all_fields(fields, schema)
        ]
    )
    parser_schema = StructType([*fields, StructField("raw_text", StringType())])
    parsed = from_json(text, parser_schema, {"columnNameOfCorruptRecord": "raw_text"})
    return files.withColumn("parsed", when(~is_corrupt, parsed)).select(
        *(col("parsed")[name].alias(name) for name in fields.names),
        col("file_path").alias("source_file"),
        is_corrupt.alias("corrupt"),
        when(is_corrupt | is_mismatch, text)
        .otherwise(col("parsed.raw_text"))
        .alias("raw_text"),
    )


def _parse_variant_schema(ddl: str) -> StructType:
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", ddl)
    )


def _merge_types(first: DataType, second: DataType) -> DataType:
    """Merge two inferred types. On conflict, prefer the first nested type; widen primitives to double or string."""
    if first == second or isinstance(second, NullType):
        return first
    if isinstance(first, StructType) and isinstance(second, StructType):
        types = {field.name: field.dataType for field in first}
        types |= {
            field.name: _merge_types(types.get(field.name, NullType()), field.dataType)
            for field in second
        }
        return StructType([StructField(*field) for field in types.items()])
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(_merge_types(first.elementType, second.elementType))
    if _is_nested(first):
        return first
    if _is_nested(second) or isinstance(first, NullType):
        return second
    return (
        DoubleType()
        if isinstance(first, NumericType) and isinstance(second, NumericType)
        else StringType()
    )


def _drop_metadata_fields(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if field.name.lower() not in METADATA_COLUMNS]
    )


def widen_schema(stored: DataType | None, inferred: DataType) -> DataType | None:
    """Recursively add the fields of ``inferred`` to ``stored``. None means that no type is known yet.

    A field that has only been null or empty is omitted until it has a value. Spark resolves names
    case-insensitively, so only the first of any names that differ by case becomes a column.
    """
    if isinstance(inferred, StructType) and isinstance(stored, StructType | None):
        fields = {field.name.lower(): field for field in stored or ()}
        for field in inferred:
            existing_field = fields.get(field.name.lower())
            if not field.name or (existing_field and existing_field.name != field.name):
                continue
            widened_type = widen_schema(
                existing_field.dataType if existing_field else None, field.dataType
            )
            if widened_type is not None and not _is_map_like(widened_type):
                fields[field.name.lower()] = StructField(field.name, widened_type)
        return StructType(list(fields.values())) if fields else None
    if isinstance(inferred, ArrayType) and isinstance(stored, ArrayType | None):
        element_type = widen_schema(
            stored.elementType if stored else None, inferred.elementType
        )
        return None if element_type is None else ArrayType(element_type)
    if stored is not None or isinstance(inferred, NullType):
        return stored
    # Mixed-type array elements are inferred as variant; a string can represent any of their values.
    return {VariantType: StringType(), DecimalType: DoubleType()}.get(
        type(inferred), inferred
    )


def _is_map_like(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_map_like(data_type.elementType)
    return isinstance(data_type, StructType) and len(data_type) > MAX_OBJECT_KEYS


def contains_all_fields(stored: DataType | None, inferred: DataType) -> bool:
    """Check whether ``stored`` covers every field of ``inferred``. The parser detects primitive type mismatches."""
    if isinstance(inferred, NullType):
        return True
    if isinstance(stored, StructType) and isinstance(inferred, StructType):
        return all(
            contains_all_fields(_field_type(stored, field.name), field.dataType)
            for field in inferred
        )
    if isinstance(stored, ArrayType) and isinstance(inferred, ArrayType):
        return contains_all_fields(stored.elementType, inferred.elementType)
    return stored is not None and not (
        _is_nested(stored) or _is_nested(inferred) or isinstance(inferred, VariantType)
    )


def select_fields(
    documents: DataFrame, target_schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Select the metadata columns and exactly the fields of ``target_schema``, regardless of the inferred schema.

    Fields that are missing or cannot be cast to the target type are null.
    """
    columns = [col(name) for name in METADATA_COLUMNS if name in documents.columns]
    for field in target_schema:
        stored = _cast_to_type(
            col(quoted(field.name)),
            _field_type(documents.schema, field.name),
            field.dataType,
        )
        rescued = _extract_json_field(
            col("raw_text"), f"$['{field.name}']", field.dataType
        )
        columns.append(
            when(col("raw_text").isNull(), stored)
            .when(~col("corrupt"), rescued)
            .alias(field.name)
        )
    return documents.select(columns)


def _cast_to_type(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = [
            _cast_to_type(
                value[field.name], _field_type(source_type, field.name), field.dataType
            ).alias(field.name)
            for field in target_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda x: _cast_to_type(
                x, source_type.elementType, target_type.elementType
            ),
        )
    if source_type is None or _is_nested(target_type):
        return lit(None).cast(target_type)
    return (to_json(value) if _is_nested(source_type) else value).try_cast(target_type)


def _extract_json_field(
    json_text: Column, json_path: str, target_type: DataType
) -> Column:
    return try_variant_get(try_parse_json(json_text), json_path, "variant").try_cast(
        target_type
    )


def _field_type(schema: StructType, name: str) -> DataType | None:
    return schema[name].dataType if name in schema.names else None


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, StructType | ArrayType)
