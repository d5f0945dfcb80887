"""Predict a flight's CO2 emissions from its aircraft type and distance."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
)

from sunward.functions.logic import holds
from sunward.functions.measures import weighted_mean
from sunward.functions.time import timestamp
from sunward.operators.joins import broadcast_if_small
from sunward.sources.scratch import materialize

_TONNES_COLUMN = "estimated_co2_total_tonnes"
# An estimate off its aircraft type's trend by more than this factor is treated as a misplaced decimal point.
_OUTLIER_FACTOR = 3.0


def _fit_regression_lines(examples: DataFrame, y: str, x: str) -> DataFrame:
    """Fit a least-squares line per aircraft type, with zero slope if all distances are equal."""
    coefficients = examples.groupBy("aircraft_type").agg(
        coalesce(regr_intercept(y, x), avg(y)).alias("intercept"),
        coalesce(regr_slope(y, x), lit(0.0)).alias("slope"),
        count("*").alias("n_examples"),
    )
    return broadcast_if_small(coefficients)


@dataclass(frozen=True)
class EmissionsModel:
    """Linear model per aircraft type: fixed tonnes for take-off and landing plus tonnes per kilometre.

    `lines` has one row (aircraft_type, intercept, slope, n_examples) for each type seen in training.
    """

    lines: DataFrame

    @staticmethod
    def fit(estimates: DataFrame) -> EmissionsModel:
        """Fit the model on estimates that have an aircraft type, a positive distance and positive tonnes.

        An initial log-log fit, which is robust to gross errors, identifies outliers to exclude from the final fit.
        """
        examples = estimates.withColumns(
            {"log_tonnes": log(_TONNES_COLUMN), "log_km": log("distance_km")}
        )
        residual = col("log_tonnes") - col("intercept") - col("slope") * col("log_km")
        with_log_fit = examples.join(
            _fit_regression_lines(examples, "log_tonnes", "log_km"), "aircraft_type"
        )
        inliers = with_log_fit.where(exp(F.abs(residual)) <= _OUTLIER_FACTOR)
        return EmissionsModel(
            _fit_regression_lines(inliers, _TONNES_COLUMN, "distance_km")
        )

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add `predicted_tonnes`. Unseen aircraft types use the mean coefficients, weighted by example count."""
        intercept, slope = (
            coalesce(
                name,
                self.lines.agg(weighted_mean(col(name), col("n_examples"))).scalar(),
            )
            for name in ("intercept", "slope")
        )
        predicted = greatest(intercept + slope * col("distance_km"), lit(0.0)).alias(
            "predicted_tonnes"
        )
        return flights.join(self.lines, "aircraft_type", "left").select(
            *flights.columns, predicted
        )


def predict_held_out_estimates(emissions: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the positive estimates received before `cutoff` and predict the rest."""
    is_training = holds(
        (col("received_at") < timestamp(cutoff)) & (col(_TONNES_COLUMN) > 0)
    )
    valid = materialize(
        emissions.where(col("aircraft_type").isNotNull() & (col("distance_km") > 0))
        .select(
            "estimate_id",
            "aircraft_type",
            "distance_km",
            _TONNES_COLUMN,
            is_training.alias("is_example"),
        )
        .distinct()
    )
    predictions = EmissionsModel.fit(valid.where("is_example")).predict(
        valid.where(~col("is_example"))
    )
    return predictions.select(
        "estimate_id", col(_TONNES_COLUMN).alias("reported_tonnes"), "predicted_tonnes"
    )
