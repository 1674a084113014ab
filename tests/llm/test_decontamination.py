"""Test phrase and proximity search against a brute-force sliding-window reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from airshed.llm import decontamination, queries
from airshed.llm.phrase_index import PhraseIndex
from tests.llm.support import (
    create_df,
    get_documents_with_edge_cases,
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def compute_reference_report(
    documents, items, window_size: int, slop: int = 0
) -> list[tuple]:
    windows_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for offset in range(max(len(words) - window_size + 1, 1) if words else 0):
            windows_by_first_word[words[offset]].add(
                (str(item_id), words[offset : offset + window_size])
            )
    report = []
    for doc_id, text in sorted(documents):
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, window in windows_by_first_word[word]:
                end = start
                try:
                    for query_word in window:
                        end = (
                            words.index(query_word, end, start + len(window) + slop) + 1
                        )
                except ValueError:
                    continue
                matched_positions.update(range(start, end))
                matched_item_ids.add(item_id)
        report.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return report


def test_benchmark_overlap_matches_reference(spark, tmp_path):
    documents = get_documents_with_edge_cases()
    items = [
        *read_sample_rows("benchmark"),
        (100, "two, words!"),
        (101, None),
        (102, "..."),
        (103, "la " * 11),
        (9, "漢字 🙂"),
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in compute_reference_report(
            documents, items, 10
        )
    ]
    assert sum(row[-1] for row in expected) > 10
    assert (
        collect_sorted_rows(
            queries.benchmark_overlap(
                spark, write_corpus(tmp_path, documents=documents, benchmark=items)
            )
        )
        == expected
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_matches_are_independent_of_segment_and_query_block_size(spark, tmp_path, slop):
    rng = random.Random(slop)

    def generate_texts(count: int, max_words: int) -> list[tuple[int, str]]:
        return [
            (n, " ".join(rng.choices("aaaabbcdef", k=rng.randint(0, max_words))))
            for n in range(count)
        ]

    documents = generate_texts(150, 30)
    items = generate_texts(25, 7)
    PhraseIndex.build(
        create_df(spark, documents), str(tmp_path / "index"), segment_bytes=200
    )
    index = PhraseIndex(spark, str(tmp_path / "index"))
    report_df = decontamination.measure_contamination(
        index, create_df(spark, items, ITEM_SCHEMA), 4, slop
    )
    assert collect_sorted_rows(
        report_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == compute_reference_report(documents, items, 4, slop)
    single_block_df, multi_block_df = (
        index.search(create_df(spark, items, ITEM_SCHEMA), 4, slop, block_size)
        for block_size in (10_000, 80)
    )
    assert collect_sorted_rows(single_block_df) == collect_sorted_rows(multi_block_df)


def test_drops_only_contaminated_documents(spark):
    rows = [
        (1, "the secret"),
        (2, "answer is here"),
        (3, "The SECRET answer."),
        (3, "The SECRET answer."),
        (4, None),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, [*rows, (None, "secret answer"), (4, None)])
    )
    decontaminated_df = decontamination.decontaminate(
        documents_df,
        with_conflicting_columns(
            create_df(spark, [(None, "secret answer")] * 2, ITEM_SCHEMA)
        ),
    )
    assert decontaminated_df.columns == documents_df.columns
    assert collect_sorted_rows(decontaminated_df, "doc_id") == [(1,), (2,), (4,), (4,)]


@pytest.mark.parametrize(
    ("text", "items"), [("some words", []), (None, [(1, "some words")])]
)
def test_no_matches_when_corpus_or_benchmark_has_no_words(spark, text, items):
    index = decontamination.build_temporary_index(create_df(spark, [(1, text)]))
    report_df = decontamination.measure_contamination(
        index, create_df(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_rows(report_df, "n_hit", "item_ids", "contaminated") == [
        (0, [], False)
    ]
