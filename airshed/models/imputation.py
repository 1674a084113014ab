"""Imputation of missing PM2.5 levels, using one ridge regression per archive file.

The regression needs only the means and covariances of its variables. Spark computes these with partial
aggregation, and the 3x3 system is solved in closed form, so a file's rows are never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from airshed.functions.levels import is_plausible
from airshed.functions.parsing import to_number
from airshed.operators.joins import join_lookup
from airshed.storage.scratch import materialise

_TARGET = "pm25"
_PREDICTORS = ("pm10", "no2", "co")


def impute_pm25(
    archive_df: DataFrame, penalty: float = 0.1, min_training_rows: int = 30
) -> DataFrame:
    """Return a ``pm25_estimate`` for each archive row with valid PM10, NO2 and CO levels but no valid PM2.5.

    The model is linear in ``ln(1 + level)``, with an L2 ``penalty`` on the slopes. The estimate is null if the
    file has fewer than ``min_training_rows`` complete rows to train on.
    """
    variables = (_TARGET, *_PREDICTORS)
    # Filters are not pushed down through a generator, so each value is parsed only once per pass.
    parsed_values = inline(
        array(struct(*(to_number(name).alias(name) for name in variables)))
    )
    log_levels = (
        archive_df.select("file_name", "from_date", parsed_values)
        .withColumns(
            {name: when(is_plausible(name), log1p(name)) for name in variables}
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in _PREDICTORS))
    )
    models = materialise(_fit(log_levels.filter(f"{_TARGET} IS NOT NULL"), penalty))
    prediction_sql = " + ".join(
        [
            f"mean_{_TARGET}",
            *(f"slope_{name} * ({name} - mean_{name})" for name in _PREDICTORS),
        ]
    )
    missing_target_df = log_levels.filter(f"{_TARGET} IS NULL")
    return join_lookup(
        missing_target_df, models, ["file_name"], spread_by=["from_date"], how="left"
    ).select(
        "file_name",
        "from_date",
        coalesce("training_rows", lit(0)).alias("training_rows"),
        when(
            col("training_rows") >= min_training_rows, expm1(expr(prediction_sql))
        ).alias("pm25_estimate"),
    )


def _fit(training_df: DataFrame, penalty: float) -> DataFrame:
    """Compute variable means and predictor slopes per file, solving the normal equations by Cramer's rule."""

    def cross_product_name(a: str, b: str) -> str:
        return "_".join(sorted([a, b]))

    means = [avg(name).alias(f"mean_{name}") for name in (_TARGET, *_PREDICTORS)]
    cross_products = {
        cross_product_name(a, b): expr(f"count(*) * covar_pop({a}, {b})")
        + (penalty if a == b else 0.0)
        for a in _PREDICTORS
        for b in (_TARGET, *_PREDICTORS)
    }
    file_stats = training_df.groupBy("file_name").agg(
        count("*").alias("training_rows"),
        *means,
        *(column.alias(name) for name, column in cross_products.items()),
    )

    def determinant_sql(replaced_predictor: str | None) -> str:
        columns = [
            _TARGET if name == replaced_predictor else name for name in _PREDICTORS
        ]
        return _determinant(
            [[cross_product_name(a, b) for b in columns] for a in _PREDICTORS]
        )

    slopes = [
        f"try_divide({determinant_sql(name)}, {determinant_sql(None)}) AS slope_{name}"
        for name in _PREDICTORS
    ]
    return file_stats.selectExpr("*", *slopes).drop(*cross_products)


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"
