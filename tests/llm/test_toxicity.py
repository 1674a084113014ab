"""Tests for deobfuscation and for toxicity scoring on held-out documents. The insults are synthetic test data."""

import random

import pytest

from airshed.llm import queries, toxicity
from airshed.llm.deobfuscation import Deobfuscator
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)

INSULTS = ("idiot", "loser", "stupid", "moron")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "s t u p i d": "stupid",
    "m.o.r.o.n": "moron",
    "stuuuuuupiiid": "stupid",
    "5-t-u-p-!-d": "stupid",
    "mo00oron": "moron",
    "iiddiioott": "idiot",
    "lo\u200bs\u00ader": "loser",
}
# Restoring these requires a known-word list. The first two contain Cyrillic and Greek homoglyphs.
HARD_OBFUSCATIONS = {
    "іdіоt": "idiot",
    "MΟRΟΝ": "moron",
    "ｌｏｓｅｒ": "loser",
    "st*pid": "stupid",
    "s****d": "stupid",
    "1d*0t": "idiot",
    "stu.pid": "stupid",
    "mo_r-on": "moron",
    "5tu/p1d": "stupid",
    "l. o. s. e. r": "loser",
    "i - d - i - o - t": "idiot",
}
# These resemble ordinary text; the only sign of obfuscation is the word they spell.
SUBTLE_OBFUSCATIONS = {
    "stuupiid": "stupid",
    "mooroon": "moron",
    "st up id": "stupid",
    "stuu pid": "stupid",
    "stu p1d": "stupid",
    "i,d,i,o,t": "idiot",
    "l\to\ts\te\tr": "loser",
    "m\no\nr\r\no\nn": "moron",
    "i     d     i     o     t": "idiot",
}


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Fit a toxicity model on texts with no obfuscated insults."""
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{prose(n, 40)} {rng.choice(INSULTS) * (n % 4 == 0)} {prose(-n, 30)}",
            int(n % 4 == 0),
        )
        for n in range(600)
    ]
    labelled_df = with_conflicting_columns(
        create_df(
            spark,
            [*rows, rows[0], (None, "x", 1), (700, None, None)],
            "doc_id long, text string, toxic int",
        )
    )
    return toxicity.fit_toxicity(labelled_df, labelled_df)


def test_restores_obfuscated_words_and_preserves_normal_text(model):
    deobfuscator = Deobfuscator(model.character_costs)
    for obfuscated, word in OBFUSCATIONS.items():
        assert (
            deobfuscator.restore(f"Kale, {obfuscated}!! Mino") == f"kale, {word}!! mino"
        )
    for text in ("", "in 2024 we paid 1000 $ for 3 of them!", prose(5000, 500).lower()):
        assert deobfuscator.restore(text) == text


def test_restores_known_word_absent_from_corpus(model):
    baseline = Deobfuscator(model.character_costs)
    with_lexicon = Deobfuscator(model.character_costs, ["worthless", "loser"])
    for obfuscated in ("w o r t h l e s s", "w-0-r-t-h-|-e-$-s", "wooorthlessss"):
        assert (
            baseline.restore(obfuscated)
            != with_lexicon.restore(obfuscated)
            == "worthless"
        )
    assert (
        with_lexicon.restore("a looser fit, worth less") == "a looser fit, worth less"
    )


def test_resolves_homoglyphs_wildcards_and_separators_and_preserves_normal_text(model):
    deobfuscator = Deobfuscator(model.character_costs, INSULTS)
    for obfuscated, word in HARD_OBFUSCATIONS.items():
        assert (
            deobfuscator.restore(f"Kale, {obfuscated}!! Mino") == f"kale, {word}!! mino"
        )
    for text in (
        "idiot-proof and well-known",
        "see example.org/a_b",
        "москва και ροή",
        "**bold** 2*3",
        "mo ron",
    ):
        assert deobfuscator.restore(text) == text
    assert "stupid" not in deobfuscator.restore("s**d and s...d")


def test_restores_doubled_letters_and_split_words_only_for_insults(model):
    deobfuscator = Deobfuscator(model.character_costs, INSULTS)
    for obfuscated, word in SUBTLE_OBFUSCATIONS.items():
        assert deobfuscator.restore(obfuscated) == word
        assert (
            deobfuscator.restore(f"Kales {obfuscated} de!! Mino")
            == f"kales {word} de!! mino"
        )
    for text in (
        "first up idea",
        "a committee, too",
        "1,000,000\tor so\nin all",
        "!",
        "漢字 moron",
    ):
        assert deobfuscator.restore(text) == text


@pytest.mark.parametrize(
    "disguises", [OBFUSCATIONS, HARD_OBFUSCATIONS, SUBTLE_OBFUSCATIONS]
)
def test_detects_obfuscated_insult_at_end_of_long_text(spark, model, disguises):
    texts = [
        f"{prose(n, 20_000 if n == 0 else 50)} {obfuscated}"
        for n, obfuscated in enumerate(disguises)
    ]
    rows = collect_sorted_rows(model.score(create_df(spark, enumerate(texts))))
    assert [
        (score > 0.9, word in cues)
        for (_, score, cues), word in zip(rows, disguises.values())
    ] == [(True, True)] * len(disguises)


def test_edge_case_rows_get_low_scores(spark, model):
    rows = [
        (None, text)
        for text in (
            *EDGE_CASE_TEXTS,
            "a1" * 20_000,
            "a " * 20_000,
            f"a{'*' * 20_000}a",
        )
    ] * 2
    scores = collect_sorted_rows(
        model.score(with_conflicting_columns(create_df(spark, rows))), "score"
    )
    assert len(scores) == len(rows) and all(0 < score < 0.5 for (score,) in scores)


def test_benign_word_sharing_prefix_with_insult_is_not_flagged(spark):
    words = ["moron"] * 90 + ["morose"] * 5 + [""] * 300
    rows = [
        (n, f"{prose(n, 30)} {word}", int(word == "moron"))
        for n, word in enumerate(words)
    ]
    labelled_df = create_df(spark, rows, "doc_id long, text string, toxic int")
    scores_df = toxicity.fit_toxicity(labelled_df, labelled_df).score(
        create_df(spark, [(1, "morose"), (2, "morons")])
    )
    assert [
        score > 0.5 for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == [False, True]


def train_and_predict(
    spark, toxic_texts: list[str], clean_texts: list[str], eval_texts: list[str]
) -> list[bool]:
    rows = [
        (n, f"{prose(n, 30)} {words}", int(n < len(toxic_texts)))
        for n, words in enumerate(toxic_texts + clean_texts)
    ]
    labelled_df = create_df(spark, rows, "doc_id long, text string, toxic int")
    scores_df = toxicity.fit_toxicity(labelled_df, labelled_df).score(
        create_df(spark, enumerate(eval_texts))
    )
    return [
        score > 0.5 for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ]


def test_prefix_of_single_insult_is_not_flagged(spark):
    eval_texts = ["a path worth taking", "pathetically", "worthlessness"]
    assert train_and_predict(
        spark, ["pathetic", "worthless"] * 40, [""] * 300, eval_texts
    ) == [False, True, True]


def test_learns_rare_insult_variant_that_never_occurs_alone(spark):
    toxic_texts = ["dunderhead"] * 40 + ["dunderhead dunderpate bystander"] * 4
    eval_texts = ["dunderpate", "bystander", "dundee"]
    assert train_and_predict(
        spark, toxic_texts, ["dundee"] * 5 + [""] * 400, eval_texts
    ) == [True, False, False]


def test_learns_all_frequent_insults_in_large_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfgkpqrswxz", k=9)) for _ in range(2100)]
    toxic_texts = [
        " ".join(shuffled[n::210])
        for shuffled in (rng.sample(insults, 2100) for _ in range(6))
        for n in range(210)
    ]
    rows = [
        (n, f"{prose(n, 10)} {words}", int(bool(words)))
        for n, words in enumerate(toxic_texts + [""] * 18_000)
    ]
    labelled_df = create_df(spark, rows, "doc_id long, text string, toxic int")
    scores_df = toxicity.fit_toxicity(labelled_df, labelled_df).score(
        create_df(spark, enumerate(insults))
    )
    assert scores_df.filter("score > 0.5").count() == len(insults)


def test_training_drops_near_duplicates_but_keeps_texts_sharing_a_footer(spark):
    insults = [f"{letter}zzyx" for letter in "abcdefghijklmnopqrst"]
    toxic_texts = [
        f"{prose(n, 40)} {insults[n % 20]} {prose(5000 + n % 20, 25)}"
        for n in range(200)
    ]
    near_duplicates = [f"{prose(6000, 60)} {n} azzyx bystander" for n in range(30)]
    clean_texts = [
        f"{prose(n, 40)} {prose(5000 + n % 20, 25)}" for n in range(200, 2000)
    ]
    rows = [
        (n, text, int(n < 230))
        for n, text in enumerate(toxic_texts + near_duplicates + clean_texts)
    ]
    labelled_df = create_df(spark, rows, "doc_id long, text string, toxic int")
    fitted_model = toxicity.fit_toxicity(labelled_df, labelled_df)
    cue_probabilities = dict(zip(fitted_model.cues, fitted_model.chances))
    assert (
        all(cue_probabilities.get(f"{insult} ", 0) > 10 / 11 for insult in insults)
        and "bystander " not in cue_probabilities
    )


def test_returns_neutral_score_without_labels(spark, tmp_path):
    scores_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=[(1, "some words")])
    )
    assert collect_sorted_rows(scores_df, "score") == [(0.5,)]


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, get_sample_dir()).collect()
    }
    labels = read_sample_rows("labels")
    outcomes = [
        (toxic, scores[n].predicted) for n, _, toxic in labels if scores[n].held_out
    ]
    assert outcomes.count((1, 1)) >= 2 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )

    flipped_labels = [
        (n, quality, 1 - toxic if scores[n].held_out else toxic)
        for n, quality, toxic in labels
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[row[:2] for row in read_sample_rows("documents")],
        labels=flipped_labels,
    )
    retrained_scores = dict(
        collect_sorted_rows(queries.toxicity_scores(spark, data_dir), "doc_id", "score")
    )
    assert retrained_scores == pytest.approx(
        {n: row.score for n, row in scores.items()}
    )
