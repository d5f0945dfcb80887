"""Predict the probability that a flight arrives early or on time, using only schedule features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit

from sunward.functions.logic import all_not_null
from sunward.functions.measures import is_punctual
from sunward.functions.time import timestamp
from sunward.plans.flights import newest_messages
from sunward.sources.scratch import materialize, materialize_with_aggregates
from sunward.vocabulary import ROUTE_KEYS

_FEATURES = ["carrier_code", *ROUTE_KEYS, "departure_hour"]
_NUM_HASHED_FEATURES = 1 << 15
# L2 regularization strength: the precision of each coefficient's zero-mean prior on the log-odds scale.
_PRIOR_PRECISION = 4.0


def _with_departure_hour(flights: DataFrame) -> DataFrame:
    return flights.withColumn("departure_hour", hour("scheduled_departure"))


def _hash_features(flights: DataFrame) -> DataFrame:
    """Apply feature hashing, which needs no vocabulary, fixes the model size, and handles null and unseen values."""
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(flights)


@dataclass(frozen=True)
class PunctualityModel:
    """Logistic regression on carrier, airports and departure hour. Predicts 0.5 if there was no training data."""

    regression: LogisticRegressionModel | None

    @staticmethod
    def fit(flights: DataFrame) -> PunctualityModel:
        """Train on flights with a non-null `punctual`. Identical examples are aggregated into one weighted row."""
        grouped = (
            _with_departure_hour(flights)
            .where(all_not_null("punctual"))
            .groupBy(*_FEATURES, "punctual")
            .count()
        )
        examples, stats = materialize_with_aggregates(grouped, flights=F.sum("count"))
        if not stats["flights"]:
            return PunctualityModel(None)
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / stats["flights"],
            standardization=False,
            tol=1e-4,
        )
        labelled = examples.withColumn("label", col("punctual").cast("double"))
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return PunctualityModel(
            estimator.fit(
                _hash_features(labelled.withMetadata("label", label_metadata))
            )
        )

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add `p_punctual`, each flight's predicted probability of arriving early or on time."""
        if self.regression is None:
            return flights.withColumn("p_punctual", lit(0.5))
        scored = self.regression.transform(
            _hash_features(_with_departure_hour(flights))
        )
        return scored.select(
            *flights.columns, vector_to_array(col("probability"))[1].alias("p_punctual")
        )


def predict_held_out_flights(flight_status: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on flights scheduled before `cutoff`; return predictions and outcomes for those at or after it."""
    outcomes = flight_status.withColumn("punctual", is_punctual())
    flights = materialize(
        newest_messages(
            outcomes, "carrier_code", *ROUTE_KEYS, "scheduled_departure", "punctual"
        )
    )
    is_training = col("scheduled_departure") < timestamp(cutoff)
    model = PunctualityModel.fit(flights.where(is_training))
    return model.predict(flights.where(~is_training)).select(
        "flight_id", "punctual", "p_punctual"
    )
