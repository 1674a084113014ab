"""Finding the training documents that hold passages of a benchmark, through a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, sort_array, struct

from airshed.llm.corpus import drop_documents
from airshed.llm.phrase_index import PhraseIndex
from airshed.storage.scratch import create_scratch_folder

_WORDS_IN_SPANS_SQL = """
    aggregate(
        spans,
        struct(0L AS words, 0L AS reach),
        (seen, span) -> struct(
            seen.words + greatest(span.end - greatest(span.start, seen.reach), 0) AS words,
            greatest(seen.reach, span.end) AS reach),
        seen -> seen.words)
"""


def build_temporary_index(documents: DataFrame) -> PhraseIndex:
    """Index a corpus in the shared scratch space, for searches within this application."""
    return PhraseIndex.build(
        documents, f"{create_scratch_folder(documents.sparkSession)}/index"
    )


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """What every indexed row shares with the benchmark's items (``item_id``, ``text``).

    The result has ``doc_id``, ``n_words``, ``n_hit`` (the words inside any match), ``item_ids`` (as text, sorted,
    each once), ``contaminated`` and the matching ``spans`` of words. See ``PhraseIndex.search`` for what matches.
    An item whose id is null contaminates like any other, but is not listed in ``item_ids``.
    """
    row = ["segment", "ordinal"]
    spans = sort_array(collect_set(struct("start", "end", "item_id"))).alias("spans")
    hits = index.search(benchmark, window_words, slop).groupBy(*row).agg(spans)
    return (
        index.documents()
        .join(hits, row, "left")
        .withColumn("spans", coalesce("spans", array()))
        .selectExpr(
            "doc_id",
            "n_words",
            f"{_WORDS_IN_SPANS_SQL} AS n_hit",
            "sort_array(array_compact(array_distinct(spans.item_id))) AS item_ids",
            "size(spans) > 0 AS contaminated",
            "spans",
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """The documents without any match, with all their columns. Rows that share an id go together."""
    return drop_documents(
        documents,
        build_temporary_index(documents).search(benchmark, window_words, slop),
    )
