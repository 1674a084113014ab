"""A bag-of-words log-odds score, for use as a single classifier feature.

Words are hashed into a fixed-size table of log-odds. Texts are split into two folds by checksum, and each text is
scored with the other fold's table. This prevents target leakage: a labelled text is never scored on its own counts,
so its score is no more predictive than that of an unseen text.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, crc32, explode

from airshed.llm.corpus import utf8_or_empty

N_BUCKETS = 1 << 17
# Pseudocount added to every word, split between the labels according to the class priors.
SMOOTHING = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Each word's contribution to the log-odds of label 1, indexed by fold and hash bucket."""

    log_odds: np.ndarray

    def leaning(self, text: bytes, words: Collection[bytes]) -> float:
        """Return the mean out-of-fold log-odds of a text's distinct ``words``; 0 if empty or all unseen."""
        out_of_fold_log_odds = self.log_odds[1 - zlib.crc32(text) % 2]
        return float(
            out_of_fold_log_odds[_hash_to_buckets(words)].sum(dtype=np.float64)
        ) / max(len(words), 1)


def learn_vocabulary(examples: DataFrame) -> Vocabulary:
    """Fit word log-odds on deduplicated rows of ``text`` and 0/1 ``label``. Null text is treated as empty."""

    @arrow_udf("array<int>")
    def hash_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_to_buckets(set(text.as_py().split())) for text in texts],
            pa.list_(pa.int32()),
        )

    distinct_examples = examples.select(utf8_or_empty(), "label").distinct()
    occurrences = distinct_examples.select(
        (crc32("text") % 2).alias("half"),
        "label",
        explode(hash_words("text")).alias("bucket"),
    )
    totals = occurrences.groupBy(*occurrences.columns).count().toArrow()
    counts = np.zeros((2, 2, N_BUCKETS))
    counts[tuple(totals[name].to_numpy() for name in occurrences.columns)] = totals[
        "count"
    ].to_numpy()

    class_priors = (counts.sum(axis=2, keepdims=True) + 1) / (
        counts.sum(axis=(1, 2), keepdims=True) + 2
    )
    log_counts = np.log(counts / class_priors + SMOOTHING)
    return Vocabulary((log_counts[:, 1] - log_counts[:, 0]).astype(np.float32))


def _hash_to_buckets(words: Collection[bytes]) -> np.ndarray:
    return (
        np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % N_BUCKETS
    ).astype(np.int32)
