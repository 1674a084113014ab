"""Small test corpora and helpers. All texts, pages and addresses in this folder are synthetic."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Column names that the operators use internally or add to their output, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "before bucket carried columns component content count document fingerprint host id ids item kept label lines "
    "node offset part range rank record row rule salt salts score sequence_id shard slot start words odd.name"
).split()

_SYLLABLES = "an ba de el fo gu hi jo ka le mi no pe ra sa tu ve wo".split()


def prose(seed: int, n_words: int) -> str:
    """Generate random text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0] for word in words
    )
    return text.rstrip(" ,.\n").capitalize() + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "two words",
    "ÉCOLE  école    ΣΟΦΟΣ İz é 漢字 🙂 \x00 x\x85 y\n\n\nIt's 12,345.60... <|endoftext|> end \n",
    "la la la la la la la la la la la la",
    "same line here.\nsame line here.\n\n\nother\r\nother\r\n#$% a|b <c> &*",
    "x" * 5000,
    prose(0, 30_000),
]


def get_sample_dir() -> str:
    """Return the path to a realistic sample corpus of a thousand documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{get_sample_dir()}/{table_name}.parquet").to_pylist()
    ]


def get_documents_with_edge_cases() -> list[tuple[int, str | None]]:
    """Return the sample documents plus the edge-case texts, which have negative ids."""
    return [
        *((-1 - index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
        *(row[:2] for row in read_sample_rows("documents")),
    ]


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all four tables. Short rows are padded with nulls, and omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(list(columns.items()))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return spark.createDataFrame([tuple(row) for row in rows], schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMN_NAMES`` as constant columns, to test for name collisions."""
    return df.select(
        "*",
        *(
            lit("theirs").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def packed_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(packed_ids(ids))
