"""End-to-end pipeline tests and empty-table tests for every query."""

import pytest

import corpus_pipeline
from airshed.llm import queries
from airshed.llm.__main__ import main
from tests.llm.support import (
    create_df,
    packed_ids,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_quality_classifier import make_low_quality_text
from tests.llm.test_tokens import compute_expected_ids


def test_pipeline_applies_every_stage(spark, tmp_path):
    high_quality_texts = {n: prose(n, 60 + 5 * n) for n in range(100)}
    benchmark_passage = prose(999, 12)
    texts = {
        **high_quality_texts,
        **{n: make_low_quality_text(n) for n in range(100, 140)},
        200: f"All rights reserved.\n{prose(200, 300)}",
        201: prose(201, 100) + f" {prose(202, 20)}" * 2,
        202: f"{high_quality_texts[90]}\nThis site uses cookies.",
        203: f"{prose(203, 200)} {benchmark_passage}",
        204: None,
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", "web", len(text or "")) for n, text in texts.items()
        ],
        labels=[(n, int(n in high_quality_texts)) for n in range(0, 140, 2)],
        benchmark=[(1, benchmark_passage)],
    )
    expected_texts = {**high_quality_texts, 200: prose(200, 300)}
    ids = compute_expected_ids("byte_bpe_50k.json", list(expected_texts.values()), 0)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids"
    ) == list(zip(expected_texts, map(packed_ids, ids)))


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [None, 1, 2, 3, 4, 4, 5]),
        ("quality_rules", [None, 3, 4, 4, 5]),
        ("simhash_near_dedup", [None, 1, 3, 4]),
        ("benchmark_decontamination", [None, 1, 2, 3, 4, 4, 5]),
        ("best_fit_packing", [None, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, empty_corpus, stage, kept):
    rows = [
        (None, prose(1, 30)),
        (1, None),
        (2, ""),
        (3, prose(3, 200_000)),
        *((n, prose(4, 30)) for n in (4, 4, 5)),
    ]
    null_exprs = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    documents_df = with_conflicting_columns(
        create_df(spark, rows).selectExpr("*", *null_exprs)
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, documents_df, empty_corpus)
    if stage == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(result_df, "doc_id") == list(zip(kept))


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "rule_verdicts",
            write_corpus(tmp_path, documents=[(1, prose(1, 50)), (2, None)]),
            f"{tmp_path}/verdicts",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/verdicts"), "doc_id", "kept"
    ) == [(1, True), (2, False)]


@pytest.mark.concurrent
@pytest.mark.parametrize("query", [*queries.QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
