"""Positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document: each row is a segment holding the terms and postings for a few megabytes
of text. Building and searching therefore need no shuffle, and even the most frequent word's posting list is
spread across all segments. Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with
A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from airshed.llm.arrays import (
    BLOCK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    expand_ranges,
    flatten_binary_array,
    slice_by_size,
    iter_text_blocks,
)
from airshed.llm.corpus import doc_id, utf8_or_empty
from airshed.storage.scratch import materialise

# Queries are sent to the executors in blocks of about this many bytes. Each block scans the index once.
QUERY_BLOCK_BYTES = 8 << 20

# Positions are word offsets within the segment, grouped by term. The last three columns are int32 arrays.
_SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, term_sizes binary, frequencies binary, positions binary"
_MATCH_SCHEMA = (
    "segment long, ordinal long, doc_id long, item_id string, start long, end long"
)
# Segments are large, so Parquet must check after every row whether a page or row group is full.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
# Maps word bytes to lowercase and delimiter bytes to 0.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)
_WINDOWS_PER_BATCH = 1 << 16
_CANDIDATES_PER_BATCH = 1 << 20


class PhraseIndex:
    """An index persisted in a directory that can be searched repeatedly without rereading the corpus."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(
            path
        )

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = BLOCK_BYTES
    ) -> PhraseIndex:
        """Index all words in ``documents`` and write the index to a new directory."""
        segments = documents.select(doc_id(), utf8_or_empty()).mapInArrow(
            partial(_build_segments, segment_bytes), _SEGMENT_SCHEMA
        )
        segments.withColumn("segment", monotonically_increasing_id()).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each indexed row, keyed by ``segment`` and ``ordinal``."""
        exploded = self._segments.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, n_words)) AS (ordinal, row)"
        )
        return exploded.selectExpr(
            "segment",
            "bigint(ordinal) AS ordinal",
            "row.doc_ids AS doc_id",
            "row.n_words",
        )

    def search(
        self,
        items: DataFrame,
        window_words: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of any ``window_words`` consecutive words of each query item (``item_id``, ``text``).

        A shorter item is treated as one window, and an item with no words matches nothing. Words must appear
        in order, with at most ``slop`` intervening words in total. Each match has the document's ``segment``,
        ``ordinal`` and ``doc_id``, the ``item_id`` as a string, and word offsets ``start`` (inclusive) and
        ``end`` (exclusive) within the document. Overlapping or adjacent matches of the same item are merged.

        Each block's matches are materialised before the next block is collected, so only one is held in memory.
        """
        items = items.select(col("item_id").cast("string"), utf8_or_empty())
        total_bytes = (
            items.agg(F.sum(length("text") + length(utf8_or_empty("item_id")))).first()[
                0
            ]
            or 1
        )
        n_blocks = math.ceil(total_bytes / block_bytes)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        blocks = (
            items.filter(block_id == i).distinct().toArrow() for i in range(n_blocks)
        )
        search_fns = (
            partial(_search_segments, queries, window_words, slop) for queries in blocks
        )
        return reduce(
            DataFrame.union,
            (
                materialise(self._segments.mapInArrow(search_fn, _MATCH_SCHEMA))
                for search_fn in search_fns
            ),
        )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenise texts into a flat, dictionary-encoded word array and return it with each text's word offsets."""
    data, text_bounds = flatten_binary_array(texts)
    folded = _CASE_FOLD_TABLE[data]
    in_word = folded != 0
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[text_bounds] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = folded[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_word_start), text_bounds
    )


def _build_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, segment_bytes):
        words, document_bounds = _split_words(block["text"])
        term_ids = words.indices.to_numpy().astype(np.int64)
        terms, term_bounds = flatten_binary_array(words.dictionary)
        arrays = {
            "terms": terms,
            "term_sizes": np.diff(term_bounds).astype("<i4"),
            "frequencies": np.bincount(term_ids).astype("<i4"),
            "positions": np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
                "<i4"
            ),
        }
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "n_words": pa.ListArray.from_arrays(
                    [0, len(block)], np.diff(document_bounds)
                ),
                **{
                    name: to_binary_array(array, np.array([0, len(array)]))
                    for name, array in arrays.items()
                },
            }
        )


class _Segment:
    """One index row, decoded for searching."""

    def __init__(self, row: pa.StructScalar) -> None:
        term_sizes, self.frequencies, self._positions = (
            np.frombuffer(row[name].as_buffer(), "<i4")
            for name in ("term_sizes", "frequencies", "positions")
        )
        self.terms = to_binary_array(
            np.frombuffer(row["terms"].as_buffer(), np.uint8),
            sizes_to_offsets(term_sizes),
        )
        self.document_bounds = sizes_to_offsets(row["n_words"].values.to_numpy())
        self._list_bounds = sizes_to_offsets(self.frequencies)
        # With the term id in the high bits, all posting lists form one sorted array that supports binary search.
        keys = (
            np.repeat(np.arange(len(term_sizes)) << 32, self.frequencies)
            | self._positions
        )
        self._postings = np.append(keys, np.iinfo(np.int64).max)

    def ordinals(self, positions: np.ndarray) -> np.ndarray:
        """Return the ordinal of the document containing each position."""
        return np.searchsorted(self.document_bounds, positions, side="right") - 1

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase row, start and end of every match of equal-length term id phrases, in bounded batches."""
        frequency_order = np.argsort(self.frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in slice_by_size(
            self.frequencies[rarest_terms], _CANDIDATES_PER_BATCH
        ):
            rows, postings = expand_ranges(
                self._list_bounds[rarest_terms[batch]],
                self.frequencies[rarest_terms[batch]],
            )
            rows += batch.start
            starts = self._positions[postings] - frequency_order[rows, 0]
            for shift in range(slop + 1):
                in_bounds = starts >= shift
                yield self._intersect(
                    phrases,
                    frequency_order,
                    rows[in_bounds],
                    starts[in_bounds] - shift,
                    slop,
                )

    def _intersect(
        self,
        phrases: np.ndarray,
        frequency_order: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter candidate starts against the remaining posting lists, rarest first, then verify word order."""
        for offsets in frequency_order.T[1:]:
            expected = starts + offsets[rows]
            found = (
                self._next(phrases[rows, offsets[rows]], expected) <= expected + slop
            )
            rows, starts = rows[found], starts[found]
        ends = starts
        for offset, terms in enumerate(phrases.T):
            positions = self._next(terms[rows], ends)
            found = positions <= starts + (offset + slop if offset else 0)
            rows = rows[found]
            starts = starts[found]
            ends = positions[found] + 1
        in_document = ends <= self.document_bounds[self.ordinals(starts) + 1]
        return rows[in_document], starts[in_document], ends[in_document]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past the end if there is none."""
        return self._postings[
            np.searchsorted(self._postings, (terms << 32) + positions)
        ] - (terms << 32)


def _search_segments(
    items: pa.Table, window_words: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    words, item_bounds = _split_words(items["text"].combine_chunks())
    word_counts = np.diff(item_bounds)
    item_widths = np.minimum(word_counts, window_words)
    window_items, window_starts = expand_ranges(
        item_bounds[:-1], np.where(word_counts, word_counts - item_widths + 1, 0)
    )
    widths = item_widths[window_items]

    for row in (row for batch in batches for row in batch.to_struct_array()):
        segment = _Segment(row)
        term_ids = pc.index_in(words.dictionary, segment.terms).fill_null(-1)
        terms = term_ids.take(words.indices).to_numpy().astype(np.int64)
        cumulative_missing = sizes_to_offsets(terms < 0)
        has_all_terms = (
            cumulative_missing[window_starts + widths]
            == cumulative_missing[window_starts]
        )
        spans = np.empty((3, 0), np.int64)
        for width in np.unique(widths[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (widths == width))
            for windows in np.split(
                candidates,
                range(_WINDOWS_PER_BATCH, len(candidates), _WINDOWS_PER_BATCH),
            ):
                for rows, starts, ends in segment.occurrences(
                    terms[window_starts[windows, None] + np.arange(width)], slop
                ):
                    spans = _merge_spans(
                        segment,
                        np.hstack([spans, [window_items[windows[rows]], starts, ends]]),
                    )
        item_indices, starts, ends = spans
        ordinals = segment.ordinals(starts)
        yield pa.record_batch(
            {
                "segment": np.full(len(item_indices), row["segment"].as_py()),
                "ordinal": ordinals,
                "doc_id": row["doc_ids"].values.take(ordinals),
                "item_id": items["item_id"].take(item_indices).combine_chunks(),
                "start": starts - segment.document_bounds[ordinals],
                "end": ends - segment.document_bounds[ordinals],
            }
        )


def _merge_spans(segment: _Segment, spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (item, start, end) spans for the same item and document."""
    items, starts, ends = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_end = np.maximum.accumulate(items << 32 | ends)
    is_group_start = np.ones(len(items), bool)
    is_group_start[1:] = ((items << 32 | starts)[1:] > running_max_end[:-1]) | (
        np.diff(segment.ordinals(starts)) != 0
    )
    group_starts = np.flatnonzero(is_group_start)
    return np.array(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )
