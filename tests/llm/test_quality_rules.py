"""Tests for line rules on handwritten texts and for base metrics against a pure-Python reference."""

import random
import re
from collections import Counter

from airshed.llm import quality_rules, queries
from tests.llm.support import (
    create_df,
    get_documents_with_edge_cases,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    write_corpus,
)


def compute_reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_metrics_match_reference(spark, tmp_path):
    rng = random.Random(0)
    ambiguous_words = ["a", "a,", ",", "{a", "a}", "null", "b\n"]
    documents = get_documents_with_edge_cases() + [
        (n, " ".join(rng.choices(ambiguous_words, k=n % 300)))
        for n in range(5000, 5300)
    ]
    rows = collect_sorted_rows(
        queries.rule_verdicts(spark, write_corpus(tmp_path, documents=documents))
    )
    assert [row[:7] for row in rows] == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in sorted(documents)
    ]
    assert not any(
        base_failed and kept for *_, base_failed, kept in (row[:8] for row in rows)
    )


def test_each_rule_removes_matching_lines(spark):
    body = prose(1, 200)
    violations_by_line = {
        "Home | News | Sport | Weather": (1, 0, 0),
        "Start › Garden › Tools": (1, 0, 0),
        "« Back to top »": (1, 0, 0),
        "© 2020 Nobody. All Rights Reserved.": (0, 1, 0),
        "This site uses cookies.": (0, 1, 0),
        "BUY!! NOW!! WHILE!! IT!! LASTS!!": (0, 0, 1),
        "a heading without an end": (0, 0, 1),
        'She said: "Is it so?"': (0, 0, 0),
        "One sentence ends. The next is cut": (0, 0, 0),
        "これは文です。": (0, 0, 0),
        "The privacy policy is discussed " + prose(2, 60).replace("\n", " "): (0, 0, 0),
        "  ": (0, 0, 0),
    }
    result_df = quality_rules.apply_quality_rules(
        create_df(
            spark, [(n, f"{line}\n{body}") for n, line in enumerate(violations_by_line)]
        )
    )
    count_columns = [f"n_{rule}_lines" for rule in quality_rules.RULES]
    assert collect_sorted_rows(
        result_df, "doc_id", *count_columns, "lost_chars", "clean_text", "kept"
    ) == [
        (
            n,
            *violations,
            len(line) * any(violations),
            body if any(violations) else f"{line}\n{body}",
            True,
        )
        for n, (line, violations) in enumerate(violations_by_line.items())
    ]


def test_drops_document_when_over_half_of_text_is_removed(spark):
    body = "One two three four five six seven eight nine ten."
    at_limit = f"{body}\n{'x' * len(body)}"
    rows = [
        (None, body, None),
        (1, at_limit, 0),
        (1, at_limit, 0),
        (2, at_limit + "x", 0),
        (3, None, 0),
        (4, "Short.", 6),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    cleaned_df = quality_rules.clean(documents_df)
    assert cleaned_df.columns == documents_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars", "kept") == [
        (n, body, len(body), "theirs") for n in (None, 1, 1)
    ]


def test_cleaning_runs_in_jvm_and_splits_each_text_once(spark, tmp_path, capsys):
    quality_rules.clean(
        spark.read.parquet(f"{write_corpus(tmp_path)}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
