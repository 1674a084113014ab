"""Rule-based cleaning: remove lines that fail a rule, then reject documents that lose too much text.

All logic uses row-level column expressions, so it runs in the JVM without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from airshed.llm.corpus import text_or_empty

WINDOW_WORDS = 5
RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOLS = "#*$%&|<>"
_NOISY_PUNCTUATION = "!?#*$%&|<>~^"
_MENU_SEPARATORS = "|›•·→"
_SENTENCE_END_PATTERN = r"""[.!?…]["')\]»”’]*(?:\s|$)|[。！？।؟]"""

# Link and button labels, matched only when they make up a whole line.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    # A line is a menu if it has at least two separators and at most this many characters per entry.
    max_menu_entry_chars: int = 30
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_notice_chars: int = 200
    # A line fails if it has at least this many noisy punctuation marks and they exceed this percentage of its length.
    min_loud_marks: int = 4
    max_loud_percent: int = 10
    # A document is rejected if failed lines account for more than this percentage of its non-newline characters.
    max_lost_percent: int = 50
    # Base rules, applied to the raw text: minimum word count and maximum percentage of words in repeated windows.
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_quality_rules(
    documents: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, pass/fail flags and ``clean_text``.

    - ``n_words`` counts words delimited by ASCII whitespace, ``word_chars`` counts their code points, and
      ``n_symbols`` counts occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts words covered by a five-word window that occurs more than once.
    - ``base_failed`` is true if there are too few words (as in null or empty text) or too many repeated words.
    - ``kept`` is true if the document passes the base rules and does not lose too much text to line removal.
    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count removed lines by the
      first rule they fail, and ``lost_chars`` is their total length. Blank lines never fail a rule.
    """
    return _evaluate_documents(documents, col("doc_id"), thresholds).withColumnRenamed(
        "carried", "doc_id"
    )


def clean(
    documents: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return passing documents with all columns, removing failed lines from ``text`` and updating any ``n_chars``."""
    document = col("carried").withField("text", col("clean_text"))
    if "n_chars" in documents.columns:
        document = document.withField("n_chars", length("clean_text").cast("long"))
    return (
        _evaluate_documents(documents, struct("*"), thresholds)
        .filter("kept")
        .select(document.alias("row"))
        .select("row.*")
    )


def _evaluate_documents(
    documents: DataFrame, passthrough: Column, thresholds: RuleThresholds
) -> DataFrame:
    """Evaluate all rules. Word-level steps use whole-array functions, which Spark compiles; lambdas are interpreted."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenised = documents.select(
        passthrough.alias("carried"), text_or_empty()
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(r"\S+"), 0),
            "lines": _evaluate_lines(text, thresholds),
        }
    )
    with_metrics = (
        tokenised.withColumn("windows", _word_windows(words))
        .withColumn("ordered", _sort_if_duplicated(col("windows")))
        .withColumn("twins", _adjacent_duplicates(col("ordered")))
        .withColumn(
            "starts", sort_array(array_union("twins.one.start", "twins.other.start"))
        )
        .withColumn("n_repeat_words", _count_covered_words(col("starts")))
        .withColumn(
            "lost_chars",
            _count_chars(
                F.filter(lines, lambda line: line["rule"].isNotNull())["text"]
            ),
        )
        .withColumn("written", F.filter(lines["text"], _has_word))
    )
    n_words = _array_size(words)
    n_repeat_words = col("n_repeat_words")
    removed_chars = col("lost_chars")
    nonblank_lines = col("written")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    line_chars = length(text) - _array_size(lines) + 1
    result = struct(
        n_words.alias("n_words"),
        _count_chars(words).alias("word_chars"),
        length(_keep_chars(_SYMBOLS, text)).cast("long").alias("n_symbols"),
        (
            _array_size(nonblank_lines) - _array_size(array_distinct(nonblank_lines))
        ).alias("n_dup_lines"),
        n_repeat_words,
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & (100 * removed_chars <= thresholds.max_lost_percent * line_chars)
        ).alias("kept"),
        *(
            (_array_size(lines) - _array_size(array_remove(lines["rule"], rule))).alias(
                f"n_{rule}_lines"
            )
            for rule in RULES
        ),
        removed_chars,
        concat_ws(
            "\n", F.filter(lines, lambda line: line["rule"].isNull())["text"]
        ).alias("clean_text"),
    )
    # Emit the result through a generator so predicate pushdown cannot copy it into a later filter and recompute it.
    return with_metrics.select("carried", inline(array(result)))


def _evaluate_lines(text: Column, thresholds: RuleThresholds) -> Column:
    """Return each line's ``text`` and the first ``rule`` it fails (null if it passes)."""
    navigation_pattern = rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$"

    def compute_line_metrics(line: Column) -> Column:
        # A Java regex character class that extends beyond Latin-1 is ten times slower than these replacements.
        without_separators = reduce(replace, map(lit, _MENU_SEPARATORS), line)
        metric_inputs = {
            "chars": line,
            "plain_chars": without_separators,
            "marks": _keep_chars(_NOISY_PUNCTUATION, line),
        }
        return struct(
            line.alias("text"),
            *(
                length(value).cast("long").alias(name)
                for name, value in metric_inputs.items()
            ),
        )

    def classify_line(metrics: Column) -> Column:
        line = metrics["text"]
        n_chars = metrics["chars"]
        n_marks = metrics["marks"]
        n_separators = n_chars - metrics["plain_chars"]
        is_menu = (n_separators >= 2) & (
            n_chars <= thresholds.max_menu_entry_chars * (n_separators + 1)
        )
        is_boilerplate = (n_chars <= thresholds.max_notice_chars) & line.rlike(
            f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
        )
        is_noisy = (n_marks >= thresholds.min_loud_marks) & (
            100 * n_marks > thresholds.max_loud_percent * n_chars
        )
        rule = (
            when(is_menu | line.rlike(navigation_pattern), "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                is_noisy
                | (
                    _has_word(line)
                    & ~line.endswith(".")
                    & ~line.rlike(_SENTENCE_END_PATTERN)
                ),
                "punctuation",
            )
        )
        return struct(line.alias("text"), rule.alias("rule"))

    return transform(transform(split(text, "\n"), compute_line_metrics), classify_line)


def _word_windows(words: Column) -> Column:
    """Return word windows as strings, or null if fewer than two. Words have no spaces, so distinct windows never collide."""
    n_windows = size(words) - WINDOW_WORDS + 1
    shifted = (F.slice(words, offset + 1, n_windows) for offset in range(WINDOW_WORDS))
    return when(n_windows > 1, arrays_zip(*shifted).cast("array<string>"))


def _sort_if_duplicated(windows: Column) -> Column:
    indexed_windows = arrays_zip(windows, sequence(lit(1), size(windows))).cast(
        "array<struct<text:string,start:int>>"
    )
    return when(
        size(array_distinct(windows)) < size(windows), sort_array(indexed_windows)
    )


def _adjacent_duplicates(sorted_windows: Column) -> Column:
    return F.filter(
        _zip_with_next(sorted_windows),
        lambda pair: pair["one"]["text"] == pair["other"]["text"],
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps once."""

    def add_coverage(acc: Column, pair: Column) -> Column:
        return acc + least(pair["other"] - pair["one"], lit(WINDOW_WORDS))

    return coalesce(
        aggregate(_zip_with_next(starts), lit(0), add_coverage), lit(0)
    ).cast("long")


def _zip_with_next(items: Column) -> Column:
    return arrays_zip(items.alias("one"), F.slice(items, 2, size(items)).alias("other"))


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _keep_chars(characters: str, text: Column) -> Column:
    return regexp_replace(text, f"[^{characters}]+", "")


def _count_chars(texts: Column) -> Column:
    return length(concat_ws("", texts)).cast("long")


def _array_size(items: Column) -> Column:
    return size(items).cast("long")
