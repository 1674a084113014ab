"""Early-warning model for the probability that a series exceeds the hazard threshold a few hours ahead."""

from __future__ import annotations

import logging
import math
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, expr, log1p

from airshed.functions.levels import epoch_hour, observation_hour
from airshed.models.daily_cycle import clip, fit_daily_cycle, expected_log_level
from airshed.schemas import HAZARD_THRESHOLD, SERIES_KEYS
from airshed.storage.scratch import cached, materialise

log = logging.getLogger(__name__)

# Each feature is a log level minus the log threshold, so one model works for all pollutants.
_FEATURES = ("now", "last_hours", "typical_now", "typical_later")

# Clip features to this log distance from the threshold; larger distances add no predictive signal.
_FEATURE_LIMIT = 2


def alert_risk(
    readings: DataFrame,
    train_before: datetime,
    lead_hours: int = 3,
    threshold: float = HAZARD_THRESHOLD,
) -> DataFrame:
    """Predict the exceedance ``probability`` ``lead_hours`` ahead, per series and hour from ``train_before`` on.

    A logistic regression is trained on the hours whose outcome was known before that cutoff. Only hours with an
    observed outcome are returned, with the outcome in ``exceeded``.
    """
    examples = materialise(
        _build_examples(readings, train_before, lead_hours, threshold)
    )
    training_df = examples.filter(
        col("hour_start") < train_before - timedelta(hours=lead_hours)
    )
    return examples.filter(col("hour_start") >= train_before).select(
        *SERIES_KEYS,
        "hour_start",
        "current_peak",
        _fit(training_df).alias("probability"),
        "exceeded",
    )


def _build_examples(
    readings: DataFrame, train_before: datetime, lead_hours: int, threshold: float
) -> DataFrame:
    hourly_peaks = readings.groupBy(*SERIES_KEYS, observation_hour()).agg(
        F.max("pollutant_avg").alias("level")
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    log_levels = {
        "last_hours": avg("now").over(series_window.rangeBetween(-3, 0)),
        # A series not seen in training has no daily cycle, so fall back to its current level.
        "typical_now": coalesce(expected_log_level("hour_of_day"), "now"),
        "typical_later": coalesce(
            expected_log_level(f"hour_of_day + {lead_hours}"), "now"
        ),
    }
    future_peak = F.max("level").over(
        series_window.rangeBetween(lead_hours, lead_hours)
    )
    return (
        fit_daily_cycle(hourly_peaks, train_before)
        .withColumns({"hour": epoch_hour("hour_start"), "now": log1p("level")})
        .withColumns({**log_levels, "exceeded": future_peak > threshold})
        .filter("exceeded IS NOT NULL")
        .select(
            *SERIES_KEYS,
            "hour_start",
            col("level").alias("current_peak"),
            "exceeded",
            *(
                clip(col(name) - math.log1p(threshold), _FEATURE_LIMIT).alias(name)
                for name in _FEATURES
            ),
        )
    )


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over ``_FEATURES``."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    with cached(
        assembler.transform(training_df).selectExpr(
            "features", "double(exceeded) AS label"
        )
    ) as labelled:
        n_examples, n_exceeded = labelled.agg(
            count("*"), expr("count_if(label = 1)")
        ).first()
        if n_exceeded in (0, n_examples):
            log.warning(
                "%d of %d training examples exceeded, so the risk goes by the level alone",
                n_exceeded,
                n_examples,
            )
            # The probability is 0.5 at the threshold and moves towards 0 or 1 with distance from it.
            log_odds = 4 * col("now")
        else:
            # Regularisation has the weight of one example: it stabilises small samples and vanishes for large ones.
            model = GeneralizedLinearRegression(
                family="binomial", regParam=1 / n_examples, tol=1e-2
            ).fit(labelled)
            terms = [
                float(coefficient) * col(name)
                for coefficient, name in zip(model.coefficients, _FEATURES)
            ]
            log_odds = sum(terms, model.intercept)
    return 1 / (1 + exp(-log_odds))
