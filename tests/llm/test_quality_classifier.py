"""Tests for the co-trained quality classifier, evaluated on held-out documents."""

import random

import pytest

from airshed.llm import queries
from airshed.llm.quality_classifier import (
    CoTrainingConfig,
    filter_by_quality,
    score_quality,
)
from airshed.llm.vocabulary import learn_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int) -> str:
    return "!! ".join(prose(seed, 40).upper().split())


def test_classifies_held_out_documents_accurately(spark):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, get_sample_dir()).collect()
    }
    held_out = [
        (quality, scores[n])
        for n, quality, _ in read_sample_rows("labels")
        if scores[n].held_out
    ]
    assert len(scores) == 1000
    assert sum(
        quality == row.predicted == row.kept for quality, row in held_out
    ) >= 0.97 * len(held_out)
    assert sum((quality - row.score) ** 2 for quality, row in held_out) < 0.02 * len(
        held_out
    )


def test_co_training_extends_metadata_view_to_unlabelled_sources(spark):
    rows = [
        (
            n,
            prose(n, 40) if n % 2 else make_low_quality_text(n),
            f"{'known' if n < 100 else 'new'}-{n % 2}",
        )
        for n in range(600)
    ]
    documents_df = create_df(spark, rows, "doc_id long, text string, source string")
    labels_df = create_df(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    baseline_scores, co_trained_scores = (
        dict(
            collect_sorted_rows(
                score_quality(documents_df, labels_df, CoTrainingConfig(rounds=rounds)),
                "doc_id",
                "metadata_score",
            )
        )
        for rounds in (0, 2)
    )
    assert baseline_scores[500] == baseline_scores[501] == pytest.approx(0.5, abs=0.1)
    assert co_trained_scores[500] < 0.1 and co_trained_scores[501] > 0.9


def test_detects_well_formed_gibberish_by_vocabulary(spark):
    vowel_map = str.maketrans("aeiou", "eioua")
    rows = [
        (n, prose(n, 80) if n % 2 else prose(n, 80).translate(vowel_map))
        for n in range(500)
    ]
    labels_df = create_df(spark, [(n, n % 2) for n in range(300)], LABEL_SCHEMA)
    filtered_df = filter_by_quality(
        create_df(spark, rows), labels_df, CoTrainingConfig(rounds=1)
    )
    assert collect_sorted_rows(filtered_df.filter("doc_id >= 300"), "doc_id") == list(
        zip(range(301, 500, 2))
    )


def test_vocabulary_score_avoids_label_leakage(spark):
    rng = random.Random(0)
    rows = [(f"only{n} here{n}", rng.randint(0, 1)) for n in range(40)]
    vocabulary = learn_vocabulary(
        create_df(spark, [*rows, *rows, (None, 1)], "text string, label int")
    )
    assert vocabulary.log_odds.any()
    assert {
        vocabulary.leaning(text.encode(), text.encode().split()) for text, _ in rows
    } == {0}


def test_scores_edge_case_rows_and_preserves_high_quality_rows(spark):
    rows = [
        (n, prose(n, 40) if n % 2 else make_low_quality_text(n), None, None)
        for n in range(60)
    ]
    rows += [rows[1], *((None, text, "", -5) for text in EDGE_CASE_TEXTS)]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, source string, n_chars long")
    )
    labels_df = with_conflicting_columns(
        create_df(
            spark,
            [*((n, n % 2) for n in range(40)), (1, 0), (None, 1), (50, None), (999, 1)],
            LABEL_SCHEMA,
        )
    )
    config = CoTrainingConfig(max_labelled=30, rounds=1)
    scores = collect_sorted_rows(
        score_quality(documents_df, labels_df, config), "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for (score,) in scores)
    filtered_df = filter_by_quality(documents_df, labels_df, config)
    assert filtered_df.columns == documents_df.columns
    assert [
        n for (n,) in collect_sorted_rows(filtered_df, "doc_id") if n is not None
    ] == [1, *range(1, 60, 2)]


def test_filter_uses_one_python_worker_per_task(spark, capsys):
    documents_df = create_df(spark, [(1, prose(1, 20)), (2, make_low_quality_text(2))])
    filter_by_quality(
        documents_df,
        create_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA),
        CoTrainingConfig(rounds=0),
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1)], 0.51, 1), ([(1, 0), (2, 0)], 0, 0.49)],
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, low, high):
    documents_df = create_df(spark, [(n, "The same words.") for n in range(4)])
    scores_df = score_quality(
        documents_df, create_df(spark, labels, LABEL_SCHEMA), CoTrainingConfig(rounds=1)
    )
    assert all(
        low <= score <= high for (score,) in collect_sorted_rows(scores_df, "score")
    )
