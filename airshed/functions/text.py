"""String helpers for identifiers, file paths and case conversion."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
    translate,
    upper,
    when,
)


def quoted(name: str) -> str:
    """Quote an identifier, so that a header such as ``PM2.5 (ug/m3)`` is read as one name."""
    return "`" + name.replace("`", "``") + "`"


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return when(_is_ascii(text), upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return when(_is_ascii(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _is_ascii(text: Column) -> Column:
    return length(text) == octet_length(text)


def file_stem(file_name: str) -> Column:
    """Derive an archive file's registry key by removing every lowercase ``.csv`` from its name."""
    return replace(file_name, lit(".csv"))


def parent_dir(path: str) -> Column:
    """Return the parent directory of a relative path, or an empty string for a top-level file."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def is_at_depth(path: str, depth: int, suffix: str = "") -> Column:
    """Check that a relative path is exactly ``depth`` directories deep and ends with ``suffix``."""
    return (regexp_count(path, lit("/")) == depth) & col(path).endswith(suffix)
