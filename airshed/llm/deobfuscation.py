"""Restore words obfuscated with leetspeak, homoglyphs, asterisks, spacing or repeated letters.

An obfuscated word is modelled as the output of a noisy channel. Its characters define a lattice of candidate
decodings, and the Viterbi algorithm finds the lowest-cost path under the channel costs and a character-level
language model trained on the corpus. Costs are negative natural log probabilities.

Commonly obfuscated words are rare in the corpus, so the language model tends to split them into more frequent
fragments. To compensate, a path may also match a word from a supplied vocabulary at a fixed cost. Only vocabulary
paths can expand a wildcard into a letter, which keeps the lattice small.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Container, Iterable, Iterator
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.arrays import run_start_mask, iter_text_blocks
from airshed.llm.corpus import utf8_or_empty

# Maps each leetspeak character to its candidate letters.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Maps Cyrillic and Greek letters to the Latin letters they resemble in lower or upper case.
HOMOGLYPHS = {
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "ԁ": "d",
    "α": "a",
    "β": "b",
    "ε": "e",
    "η": "hn",
    "ι": "i",
    "κ": "k",
    "μ": "mu",
    "ν": "nv",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
    "χ": "x",
}
# Separators are inserted between the letters of a word; the wildcard replaces a letter.
WHITESPACE = " \t\n\r"
SEPARATORS = f"{WHITESPACE}*,-./_~"
WILDCARD = "*"
# Maximum number of separators between single letters of one word, unless they spell a vocabulary word.
MAX_GAP = 3

LEET_COST = 1.0
WILDCARD_COST = 1.0
REPEAT_COST = 1.0
SEPARATOR_COST = 0.5
# A leetspeak character inside a word is rarely meant literally.
LITERAL_COST = 4.0
# Assumes each vocabulary word accounts for one in a thousand obfuscated words.
LIKELY_WORD_COST = 7.0

# Model alphabet: a word boundary (0), a to z, one symbol for all digits, and four buckets for other characters.
N_SYMBOLS = 32
NGRAM_ORDER = 4
# Pseudocount given to the next lower-order model.
SMOOTHING = 20.0

_N_CONTEXTS = N_SYMBOLS ** (NGRAM_ORDER - 1)
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_TO_SYMBOL = bytes(
    (
        28 + byte % 4
        if byte > 127
        else byte % 32 if chr(byte).isalpha() else 27 * chr(byte).isdigit()
    )
    for byte in range(256)
)
# Character classes are bit flags, so one bitmask can describe a whole token or the gap after it.
_OTHER, _SPACE, _SPACER, _SIGN, _LETTER, _LATIN, _LOOK_ALIKE, _STUTTER = (
    1 << bit for bit in range(8)
)
# Indexed by code point, up to and including Cyrillic. The last entry covers all higher code points.
_CHAR_CLASSES = np.array(
    [_LETTER if chr(code_point).isalpha() else _OTHER for code_point in range(0x531)],
    np.uint8,
)
_CHAR_CLASSES[ord("a") : ord("z") + 1] |= _LATIN
_CHAR_CLASSES[list(map(ord, HOMOGLYPHS))] |= _LOOK_ALIKE
_CHAR_CLASSES[list(map(ord, LEET))] = _SIGN
_CHAR_CLASSES[list(map(ord, SEPARATORS))] = _SPACER
_CHAR_CLASSES[list(map(ord, WHITESPACE))] |= _SPACE
_WORD_PATTERN = re.compile(r"[^\W_]+")
_LONG_RUN_PATTERN = re.compile(rf"([^{WILDCARD}])\1{{3,}}")
# The soft hyphen and zero-width spaces and joiners, which can split a word invisibly.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_SPAN_CACHE_SIZE = 100_000

# Viterbi state: an n-gram context (int) or a prefix of a vocabulary word (str).
_State = int | str
# Maps each state to the cost of its best path and that path's output, stored as a reversed linked list.
_Paths = dict[_State, tuple[float, tuple]]


def learn_character_costs(documents: DataFrame) -> np.ndarray:
    """Estimate the cost of each symbol given the previous three in its word, using corpus-wide n-gram counts."""
    partial_counts = documents.select(utf8_or_empty()).mapInArrow(
        _count_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((N_SYMBOLS,) * NGRAM_ORDER)
    counts.flat[totals["gram"].to_numpy()] = totals["n"].to_numpy()

    # Truncate contexts at the start of the word and collapse consecutive boundaries into one.
    for boundary in range(1, NGRAM_ORDER - 1):
        boundary_slice = (slice(None),) * boundary + (0,)
        pooled = counts[boundary_slice].sum(axis=tuple(range(boundary)))
        counts[boundary_slice] = 0
        counts[(0,) * (boundary + 1)] = pooled
    counts[(0,) * NGRAM_ORDER] = 0

    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for n_dropped in reversed(range(NGRAM_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_dropped)))
        probs = (ngram_counts + SMOOTHING * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + SMOOTHING
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0
    return costs


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_SYMBOLS**NGRAM_ORDER, np.int64)
    for block in iter_text_blocks(batches, 2 << 20):
        symbols = np.frombuffer(
            _to_symbols(
                b" ".join([b" " * NGRAM_ORDER, *block["text"].to_pylist(), b""])
            ),
            np.uint8,
        )
        ngrams = symbols[: 1 - NGRAM_ORDER].astype(np.int32)
        for offset in range(1, NGRAM_ORDER):
            ngrams *= N_SYMBOLS
            ngrams += symbols[offset : offset + len(ngrams)]
        counts += np.bincount(ngrams, minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "n": counts[observed]})


def _to_symbols(utf8: bytes) -> bytes:
    return utf8.translate(_BYTE_TO_SYMBOL, _LEAD_BYTES)


class Deobfuscator:
    """Decodes text using the costs from ``learn_character_costs`` and an optional lowercase ``vocabulary``."""

    def __init__(
        self, character_costs: np.ndarray, vocabulary: Iterable[str] = ()
    ) -> None:
        self._costs = memoryview(character_costs)
        self._words = frozenset(vocabulary)
        self._beginnings = {
            word[: i + 1] for word in self._words for i in range(len(word))
        }
        self._next_letters: dict[_State, list[str]] = {}
        for prefix in sorted(self._beginnings):
            self._next_letters.setdefault(prefix[:-1], []).append(prefix[-1])
        self._readings: dict[str, list[tuple[str, int | None, float]]] = {}
        self._decoded: dict[str, str] = {}
        self._outlines = _SkeletonIndex(self._words)

    def restore(self, text: str) -> str:
        """Normalise text to lowercase NFKC and replace each suspected obfuscation with its most likely decoding."""
        text = unicodedata.normalize("NFKC", text).lower()
        for char in _INVISIBLE_CHARS:
            text = text.replace(char, "")
        code_points = np.frombuffer(f"\0{text}\0".encode("utf-32-le"), "<u4")
        char_classes = _classify_characters(code_points)
        token_bounds = np.flatnonzero(
            np.diff(_has_any_flag(char_classes, _LETTER | _SIGN))
        )
        vocab_matches = [
            (first, last)
            for first, last in self._outlines.find(
                code_points, char_classes, token_bounds
            )
            if not self._words.isdisjoint(
                _WORD_PATTERN.findall(
                    self._reading(
                        text[token_bounds[2 * first] : token_bounds[2 * last + 1]]
                    )
                )
            )
        ]
        parts, cursor = [], 0
        for start, end in _find_obfuscated_spans(
            text, char_classes, token_bounds, self._beginnings, vocab_matches
        ):
            parts += text[cursor:start], self._reading(text[start:end])
            cursor = end
        return "".join([*parts, text[cursor:]])

    def _reading(self, span: str) -> str:
        if span not in self._decoded:
            if len(self._decoded) == _SPAN_CACHE_SIZE:
                self._decoded.clear()
            self._decoded[span] = self.decode(span)
        return self._decoded[span]

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span using Viterbi search, keeping only the best path per state."""
        paths: _Paths = {0: (0.0, ("", None))}
        for char in _LONG_RUN_PATTERN.sub(r"\1\1\1", span):
            next_paths = self._guesses(paths) if char == WILDCARD else {}
            for candidate, symbol, channel_cost in self._readings.get(
                char
            ) or self._learn_readings(char):
                for state, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    if symbol is None or (symbol and candidate == backpointer[0]):
                        skip_cost = cost if symbol is None else cost + REPEAT_COST
                        if state not in next_paths or skip_cost < next_paths[state][0]:
                            next_paths[state] = skip_cost, backpointer
                    for next_state, transition_cost in self._steps(
                        state, candidate, symbol
                    ):
                        if (
                            next_state not in next_paths
                            or cost + transition_cost < next_paths[next_state][0]
                        ):
                            next_paths[next_state] = cost + transition_cost, (
                                candidate,
                                backpointer,
                            )
            paths = next_paths
        final_costs = {
            state: paths[state][0] + cost
            for state in paths
            for _, cost in self._steps(state, " ", 0)
        }
        _, backpointer = paths[min(final_costs, key=final_costs.get)]
        letters = []
        while backpointer:
            letter, backpointer = backpointer
            letters.append(letter)
        return "".join(reversed(letters))

    def _guesses(self, paths: _Paths) -> _Paths:
        """Expand a wildcard by extending each vocabulary path with every valid next letter."""
        return {
            state + letter: (cost + WILDCARD_COST, (letter, backpointer))
            for state, (cost, backpointer) in paths.items()
            for letter in self._next_letters.get(state, ())
        }

    def _steps(
        self, state: _State, candidate: str, symbol: int | None
    ) -> list[tuple[_State, float]]:
        """Return the transitions for one symbol as (next state, language model cost) pairs."""
        if symbol is None:
            return []
        if isinstance(state, str):
            if not symbol:
                return [(0, 0.0)] if state in self._words else []
            return (
                [(state + candidate, 0.0)]
                if state + candidate in self._beginnings
                else []
            )
        ngram = state * N_SYMBOLS + symbol
        transition = (ngram % _N_CONTEXTS if symbol else 0, self._costs[ngram])
        return (
            [transition, (candidate, LIKELY_WORD_COST)]
            if not state and candidate in self._beginnings
            else [transition]
        )

    def _learn_readings(self, char: str) -> list[tuple[str, int | None, float]]:
        """Build and cache a character's candidate decodings as (text, symbol, cost). Deletions have symbol ``None``."""
        letters = LEET.get(char) or HOMOGLYPHS.get(char, "")
        costs = {
            char: LITERAL_COST if char in LEET else 0.0,
            **dict.fromkeys(letters, LEET_COST),
        }
        candidates = [
            (candidate, _to_symbols(candidate.encode())[-1], cost)
            for candidate, cost in costs.items()
        ]
        self._readings[char] = (
            [*candidates, ("", None, SEPARATOR_COST)]
            if char in SEPARATORS
            else candidates
        )
        return self._readings[char]


class _SkeletonIndex:
    """Matches words by skeleton: separators removed, repeats collapsed and confusable characters treated as equal."""

    def __init__(self, words: Iterable[str]) -> None:
        self._plain = np.arange(len(_CHAR_CLASSES), dtype="<u4")
        for char, letters in (LEET | HOMOGLYPHS).items():
            confusables = self._plain[list(map(ord, char + letters))]
            self._plain[np.isin(self._plain, confusables)] = confusables[-1]
        self._automaton, translation_table = (
            ahocorasick.Automaton(),
            self._plain.tolist(),
        )
        for word in sorted(words, key=len, reverse=True):
            skeleton = "".join(
                letter for letter, _ in groupby(word.translate(translation_table))
            )
            self._automaton.add_word(skeleton, (len(skeleton), len(word)))
        self._automaton.make_automaton()

    def find(
        self,
        code_points: np.ndarray,
        char_classes: np.ndarray,
        token_bounds: np.ndarray,
    ) -> list[list[int]]:
        """Return the [first, last] token ranges that match a word's skeleton and are at least two edits from the word.

        A single doubled letter or gap can be ordinary spelling, as in "looser" and "worth less".
        """
        if not len(self._automaton) or not len(token_bounds):
            return []
        positions = np.flatnonzero(~_has_any_flag(char_classes, _SPACER))
        canonical = np.where(
            code_points < len(self._plain),
            self._plain.take(code_points, mode="clip"),
            code_points,
        )[positions]
        is_run_start = run_start_mask(canonical)
        skeleton = canonical[is_run_start].tobytes().decode("utf-32-le")
        if not (
            matches := [
                (end, *lengths) for end, lengths in self._automaton.iter(skeleton)
            ]
        ):
            return []
        (last_run, n_runs, n_letters), run_bounds = (
            np.array(matches).T,
            positions[is_run_start] - 1,
        )
        starts = token_bounds[::2]
        ends = token_bounds[1::2]
        first_run = last_run - n_runs + 1
        first = np.searchsorted(starts, run_bounds[first_run]).clip(max=len(starts) - 1)
        last = np.searchsorted(ends, run_bounds[last_run + 1], "right") - 1
        is_aligned = (run_bounds[first_run] <= starts[first]) & (
            starts[first] < run_bounds[first_run + 1]
        )
        is_aligned &= (first <= last) & (ends[last] > run_bounds[last_run])
        first, last, n_letters = (
            first[is_aligned],
            last[is_aligned],
            n_letters[is_aligned],
        )

        def count_per_match(indices: np.ndarray) -> np.ndarray:
            return np.searchsorted(indices, ends[last] + 1) - np.searchsorted(
                indices, starts[first] + 1
            )

        n_edits = (
            last
            - first
            + count_per_match(positions)
            - n_letters
            + count_per_match(
                np.flatnonzero(_has_any_flag(char_classes, _SIGN | _LOOK_ALIKE))
            )
        )
        return np.column_stack([first, last])[n_edits >= 2].tolist()


def _find_obfuscated_spans(
    text: str,
    char_classes: np.ndarray,
    token_bounds: np.ndarray,
    prefixes: Container[str],
    vocab_matches: Iterable[tuple[int, int]],
) -> list[list[int]]:
    """Return the start and end offsets of the spans to decode. ``token_bounds`` alternates token starts and ends.

    Tokens are merged into one span if only punctuation separators lie between them, if they are single characters a
    few separators apart, or if they fall in one ``vocab_matches`` range. Vocabulary matches are always returned. Other
    spans need evidence of obfuscation: a token that repeats letters excessively or mixes letters with leetspeak or
    homoglyphs, three consecutive single characters, or punctuation within one of the vocabulary ``prefixes``.
    """
    if not len(token_bounds):
        return []
    starts = token_bounds[::2]
    ends = token_bounds[1::2]
    segment_flags = np.bitwise_or.reduceat(char_classes[1:], token_bounds)
    token_flags = segment_flags[::2]
    gap_flags = segment_flags[1:-1:2]
    is_single_char = ends - starts == 1
    is_punct_gap = gap_flags == _SPACER
    is_spaced = (
        is_single_char[:-1]
        & is_single_char[1:]
        & ~_has_any_flag(gap_flags, _OTHER)
        & (starts[1:] - ends[:-1] <= MAX_GAP)
    )

    is_suspect = _has_any_flag(token_flags, _STUTTER)
    for mixed_flags in (_LETTER | _SIGN, _LATIN | _LOOK_ALIKE):
        is_suspect |= token_flags & mixed_flags == mixed_flags
    is_suspect[1:-1] |= is_spaced[:-1] & is_spaced[1:]
    for i in np.flatnonzero(is_punct_gap).tolist():
        left, gap, right = (
            text[start:end]
            for start, end in pairwise(token_bounds[2 * i : 2 * i + 4].tolist())
        )
        is_suspect[i] |= (left if WILDCARD in gap else left + right) in prefixes
    merge_with_next = is_spaced | is_punct_gap
    for first, last in vocab_matches:
        is_suspect[first] = merge_with_next[first:last] = True
    if not is_suspect.any():
        return []
    span_bounds = np.flatnonzero(np.concatenate([[True], ~merge_with_next, [True]]))
    spans = np.column_stack([starts[span_bounds[:-1]], ends[span_bounds[1:] - 1]])
    return spans[np.logical_or.reduceat(is_suspect, span_bounds[:-1])].tolist()


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return context-dependent class flags for each character. The input must start and end with a null character.

    ``_STUTTER`` flags a tripled letter or three consecutive doubled letters. One doubled letter is ordinary spelling.
    """
    char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
    # Treat an exclamation mark as leetspeak only if the word continues or it lies between two separators.
    exclamations = np.flatnonzero(code_points == ord("!"))
    char_classes[exclamations] = _OTHER
    before = char_classes[exclamations - 1]
    after = char_classes[exclamations + 1]
    char_classes[
        exclamations[
            _has_any_flag(after, _LETTER | _SIGN)
            | _has_any_flag(before & after, _SPACER)
        ]
    ] = _SIGN
    is_doubled = _has_any_flag(char_classes[1:], _LETTER) & (
        code_points[:-1] == code_points[1:]
    )
    for repeat_mask in (
        is_doubled[:-1] & is_doubled[1:],
        is_doubled[:-4] & is_doubled[2:-2] & is_doubled[4:],
    ):
        char_classes[np.flatnonzero(repeat_mask)] |= _STUTTER
    return char_classes


def _has_any_flag(char_classes: np.ndarray, flags: int) -> np.ndarray:
    return char_classes & flags != 0
