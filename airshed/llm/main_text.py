"""Extract the main text of web pages by removing boilerplate repeated across each host.

Each page is tokenised as the tag of each block followed by its words. A host's token streams are concatenated, a
suffix array finds long token runs shared by several pages, and the blocks they cover are treated as boilerplate.
Markup provides a second signal. Non-content blocks, such as reader comments, are removed even if unique. Article
prose is removed only if it appears on more than half of the host's prose pages, because articles quote and copy
each other. To be removed from an otherwise original paragraph, it must appear on nearly all of those pages.

Large hosts are split into chunks, each with its own suffix array. Counts are aggregated across chunks for runs that
cannot be resolved locally. Each chunk reports only its frequent prose runs and is rescanned for any others that
could appear on most of the host's pages, so the result matches that of a single suffix array over the whole host.
Only the offsets of repeats are stored. Pages are parsed again to remove them, which avoids materialising all text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count_distinct,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    xxhash64,
)

from airshed.llm.arrays import sizes_to_offsets, expand_ranges, run_start_mask
from airshed.llm.corpus import utf8_or_empty
from airshed.llm.html_blocks import Block, extract_blocks
from airshed.llm.suffix_array import count_shared_runs
from airshed.llm.url_filter import url_host
from airshed.operators.joins import join_lookup
from airshed.storage.scratch import materialise

# One row per page: its chunk and that chunk's prose page count, the start offsets of its boilerplate runs
# (``notices`` apply only to mostly covered blocks), the runs that need host-level counts to resolve, and the
# chunk-level page count for each run that first occurs on this page.
_SEARCH_RESULT_SCHEMA = (
    "host string, chunk long, prose_pages long, page long, repeats array<long>, notices array<long>, "
    "undecided array<struct<run: long, start: long>>, tallies array<struct<run: long, pages: long, in_prose: boolean>>"
)
_CHUNK_KEYS = ["host", "chunk"]
# On the first pass, a chunk reports prose runs found on more than 1/N of its prose pages. Any N >= 2 gives the same
# result; with 3, few chunks need to be rescanned.
_REPORT_THRESHOLD_DIVISOR = 3
# Per-row overhead added to the HTML size, so that empty pages also count towards the chunk size.
_ROW_BYTES = 200


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection."""

    # Minimum run length in tokens, and minimum number of a host's pages that must contain the run.
    min_tokens: int = 6
    min_pages: int = 3
    # Prose must appear on more than half of the host's prose pages, and on at least this many.
    min_prose_pages: int = 5
    # In a mostly original block, a repeat is kept as a quotation unless it is on this percentage of prose pages.
    min_template_percent: int = 95
    # Spans of at least this many words, all unique or all repeated, are classified separately from their block.
    min_stretch_words: int = 20
    # A page that is entirely boilerplate is treated as a duplicate if a section has at least this many words.
    min_copy_words: int = 30


def extract_main_text(
    pages: DataFrame,
    repetition: BoilerplateConfig = BoilerplateConfig(),
    chunk_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``n_repeated_words`` (words removed as repeats).

    Mostly repeated blocks are removed, except for any long unique spans. Long repeated spans are trimmed from the
    start or end of any block. The remaining text is joined with single spaces in page order. Null or empty ``html``
    yields empty text. Pages without a host are grouped as one host, and rows with the same ID and URL as one page.
    """
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        url_host(col("url")).alias("host"),
        xxhash64("page_id", "url").alias("identity"),
        xxhash64("page_id", "url", "html").alias("page"),
        utf8_or_empty("html"),
    )
    host_sizes = keyed_pages.groupBy("host").agg(
        ceil(F.sum(F.length("html") + _ROW_BYTES) / chunk_bytes).alias("n_chunks"),
        count_distinct("identity").alias("host_pages"),
    )
    large_hosts = materialise(host_sizes.filter("n_chunks > 1"))
    parsed_pages = _with_parsed_blocks(keyed_pages)
    chunks = _group_by_chunk(_assign_chunks(parsed_pages, large_hosts))
    search_results = chunks.applyInArrow(
        lambda table: _search_chunk(repetition, table), _SEARCH_RESULT_SCHEMA
    )
    search_results = materialise(search_results, compression="zstd")
    candidate_runs, unreported_runs = _find_candidate_runs(search_results, repetition)
    if not unreported_runs.isEmpty():
        search_results = search_results.union(
            _count_unreported_runs(
                _assign_chunks(keyed_pages, large_hosts), unreported_runs, repetition
            )
        )
    repeats = _find_host_repeats(search_results, candidate_runs, repetition)
    annotated_pages = join_lookup(
        parsed_pages.select("page_id", "url", "page", "blocks"),
        repeats,
        ["page"],
        ["page_id"],
        "left",
    )
    return annotated_pages.mapInArrow(
        partial(_assemble_main_text, repetition),
        "page_id long, url string, text string, n_repeated_words long",
    )


def _with_parsed_blocks(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "blocks", arrow_udf(_parse_and_compress, "binary")("html")
    ).drop("html")


def _assign_chunks(pages: DataFrame, large_hosts: DataFrame) -> DataFrame:
    """Add the ``chunk`` and ``host_pages`` columns, which are null for hosts that are not split."""
    joined = join_lookup(pages, large_hosts, ["host"], ["identity"], "left")
    return joined.withColumn("chunk", pmod("identity", "n_chunks"))


def _group_by_chunk(pages: DataFrame) -> GroupedData:
    return pages.select(
        *_CHUNK_KEYS, "host_pages", "identity", "page", "blocks"
    ).groupBy(*_CHUNK_KEYS)


def _find_candidate_runs(
    search_results: DataFrame, repetition: BoilerplateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return prose runs that could reach a split host's ``needed`` page count, and the chunks yet to count each one.

    A run is pruned only if it misses the threshold even with the upper-bound count for chunks that did not report it.
    """
    chunked_results = search_results.filter("chunk IS NOT NULL AND prose_pages > 0")
    chunked_results = chunked_results.withColumn(
        "slack", expr(f"prose_pages DIV {_REPORT_THRESHOLD_DIVISOR}")
    )
    chunk_stats = materialise(
        chunked_results.select(*_CHUNK_KEYS, "prose_pages", "slack").distinct()
    )
    min_pages = lit(max(repetition.min_prose_pages, repetition.min_pages))
    host_stats = chunk_stats.groupBy("host").agg(
        greatest(expr("sum(prose_pages) DIV 2 + 1"), min_pages).alias("needed"),
        *(F.sum(name).alias(name) for name in ("prose_pages", "slack")),
    )
    reported_runs = chunked_results.select(
        *_CHUNK_KEYS, "slack", inline("tallies")
    ).filter("in_prose")
    runs = reported_runs.groupBy("host", "run").agg(
        expr("sum(pages - slack) AS surplus")
    )
    runs = join_lookup(runs, host_stats, ["host"], ["run"]).filter(
        "surplus + slack >= needed"
    )
    candidate_runs = materialise(runs.select("host", "run", "needed", "prose_pages"))
    required_runs = join_lookup(
        chunk_stats.filter("slack > 0"), candidate_runs, ["host"], ["chunk"]
    ).select(*_CHUNK_KEYS, "run")
    return candidate_runs.drop("host"), materialise(
        required_runs.join(reported_runs, [*_CHUNK_KEYS, "run"], "left_anti")
    )


def _count_unreported_runs(
    pages: DataFrame, unreported_runs: DataFrame, repetition: BoilerplateConfig
) -> DataFrame:
    """Count and locate ``unreported_runs``, parsing only the pages in the affected chunks."""
    chunks = materialise(unreported_runs.select(*_CHUNK_KEYS).distinct())
    groups = _group_by_chunk(
        _with_parsed_blocks(
            join_lookup(pages, chunks, _CHUNK_KEYS, ["identity"], "left_semi")
        )
    )
    search_results = groups.cogroup(unreported_runs.groupBy(*_CHUNK_KEYS)).applyInArrow(
        lambda table, requested_runs: _search_chunk(
            repetition, table, requested_runs["run"].to_numpy()
        ),
        _SEARCH_RESULT_SCHEMA,
    )
    return materialise(search_results, compression="zstd")


def _find_host_repeats(
    search_results: DataFrame, candidate_runs: DataFrame, repetition: BoilerplateConfig
) -> DataFrame:
    """Merge the chunk-level and host-level ``repeats`` and ``notices`` for each ``page`` with boilerplate."""
    totals = (
        search_results.select(inline("tallies"))
        .groupBy("run", "in_prose")
        .agg(F.sum("pages").alias("pages"))
    )
    totals = totals.filter(col("pages") >= repetition.min_pages).join(
        candidate_runs, "run", "left"
    )
    is_template = expr(
        f"NOT in_prose OR 100 * pages >= {repetition.min_template_percent} * prose_pages"
    )
    repeated_runs = materialise(
        totals.filter("NOT in_prose OR pages >= needed").select(
            "run", is_template.alias("template")
        )
    )
    host_matches = join_lookup(
        search_results.select("page", inline("undecided")),
        repeated_runs,
        ["run"],
        ["page"],
    )
    host_matches = host_matches.selectExpr(
        "page",
        "if(template, array(start), array())",
        "if(template, array(), array(start))",
    )
    all_matches = (
        search_results.filter("size(repeats) + size(notices) > 0")
        .select("page", "repeats", "notices")
        .union(host_matches)
    )
    offset_aggs = (
        flatten(collect_set(name)).alias(name) for name in ("repeats", "notices")
    )
    return materialise(all_matches.groupBy("page").agg(*offset_aggs))


def _parse_and_compress(pages: pa.Array) -> pa.Array:
    """Parse each page into blocks and compress them, since they make up most of the shuffle data."""
    zstd_compress = zstandard.ZstdCompressor().compress
    parsed_pages = (
        extract_blocks(html.as_py().decode(errors="replace")) for html in pages
    )
    return pa.array(
        [
            zstd_compress(json.dumps(blocks, ensure_ascii=False).encode())
            for blocks in parsed_pages
        ],
        pa.binary(),
    )


def _decompress_blocks(pages: pa.Array | pa.ChunkedArray) -> Iterator[list[Block]]:
    decompressed = map(zstandard.ZstdDecompressor().decompress, pages.to_pylist())
    return ([Block(*fields) for fields in json.loads(page)] for page in decompressed)


class _TokenStreams:
    """The concatenated token streams of all pages in a chunk."""

    def __init__(self, pages: list[list[Block]]) -> None:
        blocks = [block for page in pages for block in page]
        tokens = pc.split_pattern(
            pa.array([f"<{block.tag}> {block.text}" for block in blocks], pa.string()),
            " ",
        )
        self._tokens = tokens.flatten().dictionary_encode()
        block_bounds = tokens.offsets.to_numpy().astype(np.int64)
        self._page_bounds = block_bounds[
            sizes_to_offsets([len(page) for page in pages])
        ]
        self._page_of = np.repeat(np.arange(len(pages)), np.diff(self._page_bounds))
        block_flags = np.array(
            [(block.prose, block.furniture) for block in blocks], bool
        ).reshape(-1, 2)
        self.in_prose, self.in_furniture = np.repeat(
            block_flags, np.diff(block_bounds), axis=0
        ).T

    def runs(
        self, page_ids: np.ndarray, run_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start offset, distinct page count and first-occurrence flag."""
        # Prose matches only prose, and a unique sentinel after each page stops runs from crossing page boundaries.
        ends = self._page_bounds[1:]
        sentinels = np.arange(len(page_ids))
        tokens = 2 * self._tokens.indices.to_numpy().astype(np.int64) + self.in_prose
        tokens = np.insert(tokens, ends, 2 * len(self._tokens.dictionary) + sentinels)
        page_counts, is_first = count_shared_runs(
            tokens, np.insert(page_ids[self._page_of], ends, page_ids), run_length
        )
        starts = np.flatnonzero(
            np.arange(len(self._page_of)) + run_length <= ends[self._page_of]
        )
        shifted_starts = starts + self._page_of[starts]
        return starts, page_counts[shifted_starts], is_first[shifted_starts]

    def run_names(self, host: str, starts: np.ndarray, run_length: int) -> np.ndarray:
        """Return 64-bit hashes of the runs at ``starts``. Hashes are consistent across all chunks of a host."""
        positions = starts[:, None] + np.arange(run_length)
        token_ids, inverse = np.unique(
            self._tokens.indices.to_numpy()[positions], return_inverse=True
        )
        token_bytes = (
            self._tokens.dictionary.take(token_ids).cast(pa.binary()).to_pylist()
        )
        token_hashes = (
            np.fromiter(map(xxhash.xxh64_intdigest, token_bytes), np.uint64)[inverse]
            + self.in_prose[positions]
        )
        run_hashes = np.full(
            len(starts), xxhash.xxh64_intdigest(host.encode()), np.uint64
        )
        for column in token_hashes.T:
            run_hashes = (run_hashes ^ (run_hashes >> 29) ^ column) * np.uint64(
                0x9E3779B97F4A7C15
            )
        return run_hashes.view(np.int64)

    def count_prose_pages(self, page_ids: np.ndarray) -> int:
        """Count the distinct pages that contain prose."""
        return len(np.unique(page_ids[self._page_of[self.in_prose]]))

    def within_page(self, positions: np.ndarray) -> np.ndarray:
        """Convert chunk-level token positions to page-relative offsets."""
        return positions - self._page_bounds[self._page_of[positions]]

    def by_page(self, positions: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
        """Group ``values`` into one list per page by their ``positions``, which must be in ascending order."""
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, self._page_bounds), values
        )


def _search_chunk(
    repetition: BoilerplateConfig,
    table: pa.Table,
    requested_runs: np.ndarray | None = None,
) -> pa.Table:
    """Resolve runs locally where possible and report potential host-level repeats, or only ``requested_runs`` if set."""
    table = table.sort_by("identity")
    run_length = repetition.min_tokens
    streams = _TokenStreams(list(_decompress_blocks(table["blocks"])))
    page_ids = np.cumsum(run_start_mask(table["identity"].to_numpy()))
    starts, page_counts, is_first = streams.runs(page_ids, run_length)

    host = table["host"][0].as_py()
    host_pages = table["host_pages"][0].as_py() or page_ids[-1]
    prose_pages = streams.count_prose_pages(page_ids)
    other_chunk_pages = host_pages - page_ids[-1]
    prose_threshold = max(
        prose_pages // 2 + 1, repetition.min_prose_pages, repetition.min_pages
    )
    in_prose = _any_in_window(streams.in_prose, starts, run_length)
    thresholds = np.where(in_prose, prose_threshold, repetition.min_pages)
    has_content = _any_in_window(~streams.in_furniture, starts, run_length)
    is_resolved = (
        has_content
        & (page_counts >= thresholds)
        & (~in_prose | (other_chunk_pages == 0))
    )
    is_template = ~in_prose | (
        100 * page_counts >= repetition.min_template_percent * prose_pages
    )
    repeats = starts[is_resolved & is_template]
    notices = starts[is_resolved & ~is_template]
    if requested_runs is None:
        is_frequent = page_counts > prose_pages // _REPORT_THRESHOLD_DIVISOR
        should_report = np.where(
            in_prose, is_frequent, page_counts + other_chunk_pages >= thresholds
        ) & (other_chunk_pages > 0)
    else:
        should_report = np.isin(
            streams.run_names(host, starts, run_length), requested_runs
        )

    def build_run_structs(mask: np.ndarray, **fields: np.ndarray) -> pa.Array:
        run_hashes = streams.run_names(host, starts[mask], run_length)
        values = [run_hashes, *(field[mask] for field in fields.values())]
        return streams.by_page(
            starts[mask], pa.StructArray.from_arrays(values, ["run", *fields])
        )

    is_undecided = has_content & should_report & ~is_resolved
    return pa.table(
        {
            "host": table["host"],
            "chunk": table["chunk"],
            "prose_pages": np.full(len(table), prose_pages, np.int64),
            "page": table["page"],
            "repeats": streams.by_page(repeats, streams.within_page(repeats)),
            "notices": streams.by_page(notices, streams.within_page(notices)),
            "undecided": build_run_structs(
                is_undecided, start=streams.within_page(starts)
            ),
            "tallies": build_run_structs(
                should_report & is_first, pages=page_counts, in_prose=in_prose
            ),
        }
    )


def _any_in_window(mask: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = sizes_to_offsets(mask)
    return prefix_sums[starts + length] > prefix_sums[starts]


def _assemble_main_text(
    repetition: BoilerplateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(
            _decompress_blocks(batch["blocks"]),
            batch["repeats"].to_pylist(),
            batch["notices"].to_pylist(),
        )
        texts, removed_counts = zip(
            *(_remove_boilerplate(repetition, *page) for page in pages)
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "n_repeated_words": removed_counts,
            }
        )


def _remove_boilerplate(
    repetition: BoilerplateConfig,
    blocks: list[Block],
    repeats: list[int] | None,
    notices: list[int] | None,
) -> tuple[str, int]:
    """Return the page text without non-content blocks or boilerplate, and the number of words removed as repeats."""
    content_indices = [i for i, block in enumerate(blocks) if not block.furniture]
    text = " ".join(blocks[i].text for i in content_indices)
    if not repeats and not notices:
        return text, 0
    word_counts = np.array([block.text.count(" ") + 1 for block in blocks])
    block_ids, positions = expand_ranges(
        sizes_to_offsets(word_counts + 1)[content_indices] + 1,
        word_counts[content_indices],
    )

    def build_coverage_mask(starts: list[int]) -> np.ndarray:
        return np.isin(
            positions,
            np.array(starts, np.int64)[:, None] + np.arange(repetition.min_tokens),
        )

    drop_mask = _boilerplate_word_mask(
        repetition, block_ids, build_coverage_mask(repeats)
    )
    if notices:
        is_covered = build_coverage_mask(repeats + notices)
        drop_mask |= _boilerplate_word_mask(
            repetition, block_ids, is_covered
        ) & _majority_covered_mask(block_ids, is_covered)

    # A duplicated page looks like boilerplate throughout, but its article must be preserved.
    in_prose = np.array([blocks[i].prose for i in content_indices])[block_ids]
    if 2 * (drop_mask & in_prose).sum() > in_prose.sum():
        drop_mask &= ~in_prose
    elif drop_mask.all():
        section_ids = np.unique(
            [blocks[i].section for i in content_indices], return_inverse=True
        )[1][block_ids]
        section_sizes = np.bincount(section_ids)
        if section_sizes.max() >= repetition.min_copy_words:
            drop_mask = section_ids != section_sizes.argmax()
    return " ".join(compress(text.split(" "), ~drop_mask)), int(drop_mask.sum())


def _boilerplate_word_mask(
    repetition: BoilerplateConfig, block_ids: np.ndarray, is_covered: np.ndarray
) -> np.ndarray:
    """Flag words to drop. Templates surround content, so repeats inside a mostly unique block are kept as quotations."""
    is_block_start = run_start_mask(block_ids)
    span_ids = np.cumsum(is_block_start | run_start_mask(is_covered)) - 1
    is_long = np.bincount(span_ids) >= repetition.min_stretch_words
    at_block_edge = (
        np.bincount(span_ids, is_block_start | np.roll(is_block_start, -1)) > 0
    )
    return np.where(
        is_long[span_ids] & (at_block_edge[span_ids] | ~is_covered),
        is_covered,
        _majority_covered_mask(block_ids, is_covered),
    )


def _majority_covered_mask(block_ids: np.ndarray, is_covered: np.ndarray) -> np.ndarray:
    return (2 * np.bincount(block_ids, is_covered) > np.bincount(block_ids))[block_ids]
