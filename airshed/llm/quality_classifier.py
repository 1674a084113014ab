"""Score document quality with co-training (Blum and Mitchell, 1998).

One classifier uses only text features (structure and vocabulary), and the other uses only metadata. In each round,
both score all unlabelled documents and pass their most confident predictions to the other as pseudo-labels.
Each is calibrated on held-out ground-truth labels, so a weak view is rarely confident and has little influence
on the final score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from airshed.llm.corpus import doc_id, sample_labels, utf8_or_empty
from airshed.llm.logistic import (
    Scorer,
    fit_categorical,
    fit_logistic,
    fit_numeric,
    sigmoid,
)
from airshed.llm.vocabulary import Vocabulary, learn_vocabulary
from airshed.storage.scratch import materialise

METADATA_COLUMNS = ("source", "lang", "n_chars")
N_FOLDS = 3
# The values of each metadata column are hashed into this many categories.
N_CATEGORIES = 4096

# Byte classes whose relative frequencies in a text are used as features. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#$%&*",
    "\"'()[]{}<>",
    "+-/=@\\^_`~",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)
_FITTERS: dict[str, Callable[[np.ndarray, np.ndarray], Scorer]] = {
    "content": fit_numeric,
    "metadata": lambda features, labels: fit_categorical(
        features, labels, N_CATEGORIES
    ),
}
_SCORES_SCHEMA = "score double, content_score double, metadata_score double"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training settings. Each view uses at most ``max_labelled`` labels and ``rounds * growth`` pseudo-labels."""

    metadata: Sequence[str] = METADATA_COLUMNS
    max_labelled: int = 20_000
    rounds: int = 3
    growth: int = 300
    min_confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """A calibrated log-odds scorer per view, the blending weights, and the pseudo-label count per view."""

    views: dict[str, Scorer]
    blend: np.ndarray
    n_taught: dict[str, int]

    def predict(self, content: pa.Array, metadata: pa.Array) -> pa.StructArray:
        """Return the combined ``score`` and both per-view scores for a batch of features."""
        log_odds = [
            self.views["content"](_to_matrix(content)),
            self.views["metadata"](_to_matrix(metadata)),
        ]
        combined = self.blend[0] + self.blend[1:] @ log_odds
        probabilities = [sigmoid(values) for values in (combined, *log_odds)]
        return pa.StructArray.from_arrays(
            probabilities, ["score", "content_score", "metadata_score"]
        )

    def scores(self) -> Column:
        """Apply ``predict`` to the ``content`` and ``metadata`` columns and return a ``scores`` struct column."""

        @arrow_udf(_SCORES_SCHEMA)
        def score_udf(content: pa.Array, metadata: pa.Array) -> pa.Array:
            return self.predict(content, metadata)

        return score_udf("content", "metadata").alias("scores")


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (probability of high quality), ``content_score`` and ``metadata_score``.

    ``labels`` must have ``doc_id`` and ``quality``. Null metadata is treated as a category, and missing metadata
    columns are ignored. If there are no labels, every document scores 0.5.
    """
    sample = sample_labels(labels, "quality", config.max_labelled)
    features = _build_feature_table(
        documents, _learn_sample_vocabulary(documents, sample), config
    )
    return features.select(
        "doc_id", co_train(features, sample, config).scores()
    ).select("doc_id", "scores.*")


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns.

    Features are recomputed because that is cheaper than shuffling the texts to join them with their scores.
    """
    sample = sample_labels(labels, "quality", config.max_labelled)
    vocabulary = _learn_sample_vocabulary(documents, sample)
    model = co_train(
        _build_feature_table(documents, vocabulary, config), sample, config
    )

    # Featurise and score in one UDF: two would each need a Python worker, and executors retain workers and their memory.
    @arrow_udf("double")
    def score_udf(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return model.predict(_content_features(texts, vocabulary), metadata).field(
            "score"
        )

    return documents.filter(
        score_udf(utf8_or_empty(), _metadata_features(documents, config)) >= min_score
    )


def co_train(
    features: DataFrame,
    sample: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Fit a model on ``sample_labels`` output and a materialised table of ``doc_id``, ``content`` and ``metadata``."""
    examples = features.join(broadcast(sample), "doc_id", "left")
    labelled_df = (
        examples.dropna(subset="label")
        .groupBy("doc_id", "label")
        .agg(F.max(struct(*_FITTERS)).alias("views"))
    )
    labelled = labelled_df.select("doc_id", "label", "views.*").toArrow()
    labelled = labelled.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    if not len(labelled):
        neutral_scorers = dict.fromkeys(
            _FITTERS, lambda features: np.zeros(len(features))
        )
        return QualityModel(neutral_scorers, np.zeros(3), dict.fromkeys(_FITTERS, 0))

    model = _fit_quality_model(labelled, dict.fromkeys(_FITTERS, labelled[:0]))
    positive_rate = float(labelled["label"].to_numpy().mean())
    for round_number in range(1, config.rounds + 1):
        pseudo_labels = _select_pseudo_labels(
            examples.filter("label IS NULL"),
            model,
            round_number * config.growth,
            positive_rate,
            config,
        )
        model = _fit_quality_model(labelled, pseudo_labels)
    return model


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    count: int,
    positive_rate: float,
    config: CoTrainingConfig,
) -> dict[str, pa.Table]:
    """For each view, select the other view's ``count`` most confident predictions, matching the labelled class ratio."""
    predictions = (
        unlabelled.select("doc_id", *_FITTERS, model.scores())
        .selectExpr(
            "*",
            "stack(2, 'metadata', scores.content_score, 'content', scores.metadata_score) AS (pupil, chance)",
        )
        .selectExpr(
            "doc_id",
            *_FITTERS,
            "pupil",
            "int(chance >= 0.5) AS label",
            "greatest(chance, 1 - chance) AS confidence",
        )
        .filter(col("confidence") >= config.min_confidence)
    )
    # Spark applies the limit on this rank within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("pupil", "label").orderBy(
            desc("confidence"), xxhash64("doc_id")
        )
    )
    class_quota = (
        when(col("label") == 1, positive_rate).otherwise(1 - positive_rate) * count
    )
    selected = predictions.withColumn("rank", rank).filter(
        (col("rank") <= count) & (col("rank") <= ceil(class_quota))
    )
    pseudo_labels = selected.toArrow().sort_by(
        [("label", "ascending"), ("rank", "ascending")]
    )
    return {
        view: pseudo_labels.filter(pseudo_labels["pupil"].to_numpy() == view)
        for view in _FITTERS
    }


def _fit_quality_model(
    labelled: pa.Table, pseudo_labels: dict[str, pa.Table]
) -> QualityModel:
    labels = labelled["label"].to_numpy()
    scorers, oof_log_odds = zip(
        *(_fit_view(view, labelled, pseudo_labels[view]) for view in _FITTERS)
    )
    # If the views are conditionally independent given the label, their log-odds add, with the prior counted once.
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    blend_weights = fit_logistic(
        np.column_stack(oof_log_odds), labels, expected=np.array([-prior, 1.0, 1.0])
    )
    return QualityModel(
        dict(zip(_FITTERS, scorers)),
        blend_weights,
        {view: len(table) for view, table in pseudo_labels.items()},
    )


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labels: pa.Table
) -> tuple[Scorer, np.ndarray]:
    """Fit a calibrated scorer and return it with the out-of-fold log-odds of each labelled example."""
    fit = _FITTERS[view]
    features = np.vstack(
        [
            _to_matrix(table[view].combine_chunks())
            for table in (labelled, pseudo_labels)
            if len(table)
        ]
    )
    labels = np.concatenate(
        [labelled["label"].to_numpy(), pseudo_labels["label"].to_numpy()]
    )
    folds = np.concatenate(
        [np.arange(len(labelled)) % N_FOLDS, np.full(len(pseudo_labels), -1)]
    )
    oof_log_odds = np.zeros(len(labelled))
    for fold in range(N_FOLDS):
        oof_log_odds[fold::N_FOLDS] = fit(
            features[folds != fold], labels[folds != fold]
        )(features[folds == fold])
    intercept, slope = fit_logistic(
        oof_log_odds[:, None], labels[: len(labelled)], expected=np.array([0.0, 1.0])
    )
    scorer = fit(features, labels)
    return (
        lambda rows: intercept + slope * scorer(rows),
        intercept + slope * oof_log_odds,
    )


def _learn_sample_vocabulary(documents: DataFrame, sample: DataFrame) -> Vocabulary:
    return learn_vocabulary(
        documents.select(doc_id(), "text").join(broadcast(sample), "doc_id")
    )


def _build_feature_table(
    documents: DataFrame, vocabulary: Vocabulary, config: CoTrainingConfig
) -> DataFrame:
    @arrow_udf("array<float>")
    def content_features_udf(texts: pa.Array) -> pa.Array:
        return _content_features(texts, vocabulary)

    return materialise(
        documents.select(
            doc_id(),
            content_features_udf(utf8_or_empty()).alias("content"),
            _metadata_features(documents, config),
        )
    )


def _content_features(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    return pa.array(
        [_text_features(text.as_py(), vocabulary) for text in texts],
        pa.list_(pa.float32()),
    )


def _metadata_features(documents: DataFrame, config: CoTrainingConfig) -> Column:
    categories = [
        pmod(xxhash64(value), lit(N_CATEGORIES))
        for value in _metadata_values(documents, config)
    ]
    return array(*categories).cast("array<int>").alias("metadata")


def _metadata_values(
    documents: DataFrame, config: CoTrainingConfig
) -> Iterator[Column]:
    """Yield the metadata columns, bucketing numeric ones on a log2 scale and casting the rest to string."""
    for name, dtype in documents.dtypes:
        if name in config.metadata:
            is_numeric = dtype in ("int", "bigint", "float", "double")
            yield (
                floor(log2(F.abs(col(name).cast("double")) + 1))
                if is_numeric
                else col(name).cast("string")
            )


def _text_features(text: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Compute character, word and line features. Ratios are square-root transformed to separate small values."""
    words, lines = text.split(), text.splitlines()
    unique_words = set(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_class_ratios = np.bincount(
        _BYTE_TO_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ) / max(len(text), 1)
    ratios = [
        (len(words) - len(unique_words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
    ]
    length_stats = [len(words), len(text) / n_words, len(words) / n_lines]
    vocabulary_score = vocabulary.leaning(text, unique_words)
    return np.concatenate(
        [
            np.sqrt(byte_class_ratios),
            np.sqrt(ratios),
            np.log1p(length_stats),
            [vocabulary_score],
        ],
        dtype=np.float32,
    )


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    values = rows.flatten().to_numpy()
    return values.reshape(len(rows), len(values) // len(rows))
