"""Parsing for CSV files whose headers vary between files.

Spark's CSV source applies one schema by position, which silently swaps the values of reordered columns.
This module splits lines into arrays of cells so that columns can be resolved from each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
)

_CSV_CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_BYTE_ORDER_MARK = "\ufeff"
_LINES_PER_BLOCK = 2000


def split_cells(line: Column) -> Column:
    """Split a CSV line into untrimmed cells. Quoted cells may contain commas and doubled quotes."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_CSV_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def cell_at(position: Column) -> Column:
    """Return the value at a 1-based position in ``cells``, or null if empty, out of bounds or the position is 0."""
    return nullif(get("cells", position.cast("int") - 1), lit(""))


def is_blank(column_name: str) -> Column:
    """Check whether a string column is empty or contains only whitespace."""
    return ~col(column_name).rlike(r"\S")


def add_file_headers(files: DataFrame) -> DataFrame:
    """Add a ``header`` column containing the cells of the first line of ``file_text``."""
    first_line = regexp_extract("file_text", rf"\A{_BYTE_ORDER_MARK}?([^\r\n]*)", 1)
    return files.withColumn("header", split_cells(first_line))


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row of ``cells`` per non-blank line after the header, keeping other columns.

    Lines are repartitioned in blocks so that multiple tasks can parse a very large file in parallel.
    """
    block_starts = sequence(
        lit(2), greatest(size("lines"), lit(2)), lit(_LINES_PER_BLOCK)
    )
    blocks = transform(
        block_starts, lambda start: F.slice("lines", start, _LINES_PER_BLOCK)
    )
    return (
        files.withColumn(
            "lines", split(replace("file_text", lit("\r"), lit("\n")), "\n")
        )
        .select("*", posexplode_outer(blocks).alias("block_number", "block"))
        .drop("file_text", "lines")
        .repartition("file_path", "block_number")
        .withColumn("line", explode("block"))
        .filter(~is_blank("line"))
        .withColumn("cells", split_cells(col("line")))
        .drop("block_number", "block", "line")
    )
