"""Toxicity scoring for documents, applied after text deobfuscation.

A single insult makes a text toxic regardless of its length, so the score uses a noisy-OR model: each cue in the
deobfuscated text has an independent probability of making the text toxic. A cue is a whole word or a stem (word
prefix). Both the cues and their probabilities are learnt from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if, log

from airshed.llm.arrays import iter_text_blocks
from airshed.llm.corpus import doc_id, sample_labels, utf8_or_empty
from airshed.llm.deobfuscation import Deobfuscator, learn_character_costs
from airshed.storage.scratch import materialise

# Lengths of the word prefixes used as cues, so that one cue can match a word's inflections.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum log-likelihood gain for a candidate cue, since each one adds a parameter (Akaike information criterion).
MIN_EVIDENCE = 1.0
# Sparsity penalty: a cue must explain more toxic documents than this to keep a non-zero weight.
SPARSITY = 0.1
# Insults co-occur and explain each other away. A cue with no clean examples and at least this log-likelihood
# ratio (one in a million by chance) keeps its toxic rate as a lower bound on its probability.
STRONG_EVIDENCE = 14.0
# Lower threshold for words whose stem has strong evidence: there are few of them, so fewer pass by chance.
RELATED_EVIDENCE = 5.0
EM_STEPS = 100
# Near-duplicate threshold on the Jaccard similarity of three-word shingles, estimated with MinHash.
MIN_COPY_SIMILARITY = 0.5

# LSH banding: texts are compared only if their MinHash signatures match on a whole band.
_BANDS, _BAND_HASHES = 42, 3
_MINHASH_MULTIPLIERS = np.array(
    [xxhash.xxh64_intdigest(bytes([n])) | 1 for n in range(_BANDS * _BAND_HASHES)],
    np.uint64,
)
_WORD_PATTERN = re.compile(r"[^\W_]+")


class _CueStats(NamedTuple):
    """A cue's toxic and clean example counts, smoothed toxic rate and log-likelihood ratio."""

    toxic: int
    clean: int
    share: float
    evidence: float


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model. A cue ending in a space is a whole word, and ``leak`` is P(toxic | no cues)."""

    character_costs: np.ndarray
    cues: list[str]
    chances: np.ndarray
    leak: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1) and matched ``cues``, based only on its text.

        A null or empty text has no cues and scores ``leak``.
        """
        return documents.select(doc_id(), utf8_or_empty()).mapInArrow(
            self._score, "doc_id long, score double, cues array<string>"
        )

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic_words = (cue.strip() for cue in self.cues if cue.endswith(" "))
        deobfuscator = Deobfuscator(self.character_costs, toxic_words)
        matcher = _CueMatcher(self.cues)
        for block in iter_text_blocks(batches):
            matches = [
                matcher.find(deobfuscator.restore(text.decode(errors="replace")))
                for text in block["text"].to_pylist()
            ]
            scores = [
                (
                    1 - (1 - self.leak) * np.prod(1 - self.chances[cue_ids])
                    if cue_ids
                    else self.leak
                )
                for cue_ids in matches
            ]
            matched_cues = pa.array(
                [
                    [self.cues[cue_id].strip() for cue_id in cue_ids]
                    for cue_ids in matches
                ],
                pa.list_(pa.string()),
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "score": scores, "cues": matched_cues}
            )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit the language model on all documents, and the cues on at most ``max_labelled`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic``. All cues associated with the label are fitted jointly, with no
    limit on their number. Near-duplicates count as one example, since their rare words would otherwise look like
    cues. With no labels, every text scores 0.5.
    """
    character_costs = learn_character_costs(documents)
    sampled_labels = broadcast(sample_labels(labels, "toxic", max_labelled))
    labelled = documents.select(doc_id(), utf8_or_empty()).join(
        sampled_labels, "doc_id"
    )
    labelled = materialise(
        labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    examples = materialise(
        _drop_near_duplicates(labelled).withColumn(
            "text", deobfuscate_text(character_costs)
        )
    )
    candidates = _find_candidate_cues(examples)
    cues = _drop_redundant_stems(candidates)

    @arrow_udf("array<int>")
    def find_cues(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _CueMatcher(cues)
        return (
            pa.array(map(matcher.find, texts.to_pylist()), pa.list_(pa.int32()))
            for texts in batches
        )

    matches = (
        examples.select("doc_id", "label", find_cues("text").alias("cues"))
        .toArrow()
        .sort_by("doc_id")
    )
    cue_probs, leak = _fit_noisy_or(
        matches["cues"].combine_chunks(), matches["label"].to_numpy(), len(cues)
    )
    cue_probs = np.maximum(
        cue_probs, [_min_cue_probability(cue, candidates) for cue in cues]
    )
    nonzero_ids = np.flatnonzero(cue_probs)
    return ToxicityModel(
        character_costs,
        [cues[cue_id] for cue_id in nonzero_ids],
        cue_probs[nonzero_ids],
        leak,
    )


def deobfuscate_text(character_costs: np.ndarray, column: str = "text") -> Column:
    """Lowercase a text column and restore its obfuscated words. Nulls become empty strings."""

    @arrow_udf("string")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(character_costs)
        for texts in batches:
            yield pa.array(
                [
                    deobfuscator.restore(text.decode(errors="replace"))
                    for text in texts.to_pylist()
                ],
                pa.string(),
            )

    return restore(utf8_or_empty(column))


def _drop_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Drop rows that are near-duplicates of a retained row with the same label and a smaller ``doc_id``."""
    signatures_df = labelled.select(
        "doc_id",
        "label",
        arrow_udf(_minhash_signatures, "binary")("text").alias("hashes"),
    )
    table = signatures_df.toArrow().sort_by("doc_id")
    signatures = np.frombuffer(b"".join(table["hashes"].to_pylist()), "<u4").reshape(
        -1, len(_MINHASH_MULTIPLIERS)
    )
    lsh_buckets = defaultdict(list)
    keep_mask = np.zeros(len(table), bool)
    for row_index, (label, signature) in enumerate(
        zip(table["label"].to_pylist(), signatures)
    ):
        band_keys = [
            hash((label, n, *band))
            for n, band in enumerate(signature.reshape(_BANDS, -1).tolist())
        ]
        candidate_indices = list(
            set().union(*(lsh_buckets.get(band_key, ()) for band_key in band_keys))
        )
        if not (
            (signatures[candidate_indices] == signature).mean(axis=1)
            >= MIN_COPY_SIMILARITY
        ).any():
            keep_mask[row_index] = True
            for band_key in band_keys:
                lsh_buckets[band_key].append(row_index)
    retained_ids = labelled.sparkSession.createDataFrame(
        pa.table({"doc_id": table["doc_id"].to_numpy()[keep_mask]})
    )
    return labelled.join(broadcast(retained_ids), "doc_id", "left_semi")


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature over three-word shingles, for near-duplicate detection."""

    def compute_signature(text: bytes) -> bytes:
        words = text.split()
        shingles = (
            map(b" ".join, zip(words, words[1:], words[2:]))
            if len(words) > 2
            else [text]
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64)
        chunk_minima = [
            np.outer(hashes[n : n + 4096], _MINHASH_MULTIPLIERS).min(axis=0)
            for n in range(0, len(hashes), 4096)
        ]
        return (np.min(chunk_minima, axis=0) >> 16).astype("<u4").tobytes()

    return pa.array(map(compute_signature, texts.to_pylist()), pa.binary())


def _find_candidate_cues(examples: DataFrame) -> dict[str, _CueStats]:
    """Return cues in at least two toxic documents that exceed the base toxic rate and meet ``MIN_EVIDENCE``."""
    n_toxic, n_examples = examples.agg(count_if(col("label") == 1), count("*")).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)
    counts_by_cue = examples.mapInArrow(
        _count_cues, "cue string, toxic long, clean long"
    ).groupBy("cue")
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = (toxic + base_rate) / (toxic + clean + 1)
    evidence = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    totals = counts_by_cue.agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    candidates = totals.filter(
        (toxic >= 2) & (toxic_rate > base_rate) & (evidence >= MIN_EVIDENCE)
    )
    table = candidates.withColumns(
        {"share": toxic_rate, "evidence": evidence}
    ).toArrow()
    ranked_rows = table.sort_by(
        [("evidence", "descending"), ("cue", "ascending")]
    ).to_pylist()
    return {row.pop("cue"): _CueStats(**row) for row in ranked_rows}


def _drop_redundant_stems(candidates: dict[str, _CueStats]) -> list[str]:
    """Drop a stem if a longer one matches the same toxic examples, so "pathetic" does not make "path" a cue."""
    stem_counts = {
        cue: stats.toxic for cue, stats in candidates.items() if not cue.endswith(" ")
    }
    redundant_stems = {
        stem[:-1]
        for stem, n_toxic in stem_counts.items()
        if stem_counts.get(stem[:-1]) == n_toxic
    }
    return [cue for cue in candidates if cue not in redundant_stems]


def _min_cue_probability(cue: str, candidates: dict[str, _CueStats]) -> float:
    """Return the lower bound on a cue's probability, which applies even if other cues explain all its examples."""
    cue_stats = candidates[cue]
    stem_stats = (candidates.get(cue[:length]) for length in STEM_LENGTHS)
    has_strong_stem = cue.endswith(" ") and any(
        stats and stats.evidence >= STRONG_EVIDENCE for stats in stem_stats
    )
    return (
        cue_stats.share
        if not cue_stats.clean
        and cue_stats.evidence
        >= (RELATED_EVIDENCE if has_strong_stem else STRONG_EVIDENCE)
        else 0.0
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 2 << 20):
        counters = Counter(), Counter()
        for text, label in zip(block["text"].to_pylist(), block["label"].to_pylist()):
            words = set(_WORD_PATTERN.findall(text))
            counters[label].update([f"{word} " for word in words])
            counters[label].update(
                {
                    word[:length]
                    for length in STEM_LENGTHS
                    for word in words
                    if len(word) >= length
                }
            )
        for label, counter in enumerate(counters):
            counts = np.fromiter(counter.values(), np.int64)
            yield pa.record_batch(
                {
                    "cue": pa.array(list(counter), pa.string()),
                    "toxic": counts * label,
                    "clean": counts * (1 - label),
                }
            )


def _fit_noisy_or(
    matches: pa.ListArray, labels: np.ndarray, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit cue and leak probabilities by expectation maximisation. Cues seen only with stronger ones shrink to zero."""
    cue_ids = matches.flatten().to_numpy()
    row_indices = matches.value_parent_indices().to_numpy()
    smoothed_counts = np.bincount(cue_ids, minlength=n_cues) + 1.0
    cue_probs = np.bincount(cue_ids, labels[row_indices], n_cues) / smoothed_counts
    leak = 0.5
    for _ in range(EM_STEPS):
        toxic_probs = 1 - (1 - leak) * np.exp(
            np.bincount(row_indices, np.log1p(-cue_probs)[cue_ids], len(labels))
        )
        posterior_weights = labels / toxic_probs
        cue_probs = (
            np.maximum(
                cue_probs * np.bincount(cue_ids, posterior_weights[row_indices], n_cues)
                - SPARSITY,
                0,
            )
            / smoothed_counts
        )
        leak = (leak * posterior_weights.sum() + 1) / (len(labels) + 2)
    return cue_probs, float(leak)


class _CueMatcher:
    """Aho-Corasick matcher that finds all cues in a single pass over a text."""

    def __init__(self, cues: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for cue_id, cue in enumerate(cues):
            pattern = cue.strip()
            self._automaton.add_word(
                pattern,
                [
                    *self._automaton.get(pattern, []),
                    (cue_id, len(pattern), pattern != cue),
                ],
            )
        self._automaton.make_automaton()

    def find(self, text: str) -> list[int]:
        """Return the indices of the cues found in ``text``, in ascending order."""
        text, matched_ids = f" {text} ", set()
        for end_index, entries in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            for cue_id, length, is_whole_word in entries:
                if not text[end_index - length].isalnum() and not (
                    is_whole_word and text[end_index + 1].isalnum()
                ):
                    matched_ids.add(cue_id)
        return sorted(matched_ids)
