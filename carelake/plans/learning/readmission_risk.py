"""Predict 30-day readmission risk at the time of discharge."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    inline,
    isnotnull,
    lit,
    log1p,
)

from carelake.functions.numbers import null_to_zero, ratio, total
from carelake.functions.records import alias_columns, record
from carelake.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    timestamp_literal,
    seconds_between,
    years_between,
)
from carelake.operators.joins import keep_matching, lookup, union_all
from carelake.operators.literals import single_row_df
from carelake.operators.sequences import running_totals
from carelake.plans.journeys.readmissions import (
    is_follow_up_complete,
    label_readmissions,
)
from carelake.plans.model.schema import Model
from carelake.session import checkpoint
from carelake.sources.layers import Layer, Release
from carelake.window import StudyWindow

FEATURES = ("age", "log_stay_days", "log_diagnoses", "log_recent_stays")

# A stay counts as recent for this many seconds after admission.
RECENT_STAY_LOOKBACK = 90 * SECONDS_PER_DAY

# Just enough L2 regularization to keep the weights finite when a small sample is separable.
RIDGE_PENALTY = 0.001

# Probabilities are ranked in buckets of this width so that the work is spread across tasks.
PROBABILITY_BUCKET_WIDTH = 1e-5


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression model of readmission, scored with a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, stays: DataFrame) -> Self:
        """Train on the output of ``build_stay_features``.

        Falls back to predicting a smoothed base rate if either class is missing.
        """
        num_positives, num_negatives = stays.agg(
            count_if("readmitted"), count_if(~col("readmitted"))
        ).first()
        if not num_positives or not num_negatives:
            return cls(
                math.log((num_positives + 1) / (num_negatives + 1)),
                dict.fromkeys(FEATURES, 0.0),
            )
        training_df = stays.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("readmitted").cast("double").alias("label"),
        )
        lr_model = LogisticRegression(regParam=RIDGE_PENALTY).fit(training_df)
        return cls(
            lr_model.intercept, dict(zip(FEATURES, map(float, lr_model.coefficients)))
        )

    @classmethod
    def load(cls, release: Release) -> Self:
        """Load a model saved by ``publish_risk_model``."""
        coefficients = release["coefficients"].first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)

    def score(self, stays: DataFrame) -> DataFrame:
        """Add a readmission ``probability`` column to the output of ``build_stay_features``."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        log_odds = sum(terms, self.intercept)
        return stays.withColumn("probability", 1 / (1 + exp(-log_odds)))


def publish_risk_model(
    model: Model, window: StudyWindow, split_date: date, layer: Layer
) -> Release:
    """Train on outcomes known at ``split_date`` and score the stays discharged on or after it.

    The release contains the ``coefficients``, ``scores`` and ``quality`` (evaluation) tables.
    """
    stays = checkpoint(
        build_stay_features(model).filter(is_follow_up_complete(window.end))
    )
    risk_model = RiskModel.fit(stays.filter(is_follow_up_complete(split_date)))
    scores = risk_model.score(
        stays.filter(col("stop_time") >= timestamp_literal(split_date))
    ).select("encounter_source_id", "patient_source_id", "readmitted", "probability")
    weights = {name: lit(weight) for name, weight in risk_model.weights.items()}
    coefficients = single_row_df(
        layer.spark, intercept=lit(risk_model.intercept), **weights
    )
    return layer.publish(
        {
            "coefficients": coefficients,
            "scores": scores,
            "quality": evaluate_predictions(scores),
        }
    )


def build_stay_features(model: Model) -> DataFrame:
    """Return each completed stay with its label and its ``FEATURES`` as of discharge."""
    start = col("start_time")
    stop = col("stop_time")
    stays = label_readmissions(model, "encounter_source_id")
    discharges = stays.filter(stop.isNotNull()).withColumn(
        "second", to_epoch_seconds(stop)
    )
    diagnoses = model.select("conditions", "patient_id", "start_time", any_patient=True)
    history = _compute_point_in_time_history(
        discharges.select("patient_id", "second"), diagnoses, stays
    )
    patients = model.select(
        "patients", "patient_id", "patient_source_id", "birthdate", any_patient=True
    )
    return lookup(
        lookup(discharges, history, "patient_id", "second"), patients, "patient_id"
    ).select(
        "encounter_source_id",
        "patient_source_id",
        "stop_time",
        "readmitted",
        *alias_columns(
            age=null_to_zero(years_between(col("birthdate"), stop)).cast("double"),
            log_stay_days=log1p(seconds_between(start, stop) / SECONDS_PER_DAY),
            log_diagnoses=log1p("diagnoses.so_far"),
            log_recent_stays=log1p("recent_stays.so_far"),
        ),
    )


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Return one row with the stay count, observed and predicted rates, and exact ROC AUC."""
    label = col("readmitted").cast("bigint")
    counts_by_score = running_totals(
        scores,
        [],
        "probability",
        PROBABILITY_BUCKET_WIDTH,
        positives=label,
        negatives=1 - label,
    )
    negatives_ranked_below = col("negatives.so_far") - col("negatives.here") / 2
    expected_positives = col("probability") * (
        col("positives.here") + col("negatives.here")
    )
    positives = total("positives.here")
    negatives = total("negatives.here")
    return counts_by_score.withColumn(
        "wins", col("positives.here") * negatives_ranked_below
    ).agg(
        *alias_columns(
            num_stays=positives + negatives,
            observed_rate=ratio(positives, positives + negatives),
            predicted_rate=ratio(F.sum(expected_positives), positives + negatives),
            area_under_roc=ratio(F.sum("wins"), positives.cast("double") * negatives),
        )
    )


def _compute_point_in_time_history(
    as_of_times: DataFrame, diagnoses: DataFrame, stays: DataFrame
) -> DataFrame:
    """Count each patient's ``diagnoses`` and ``recent_stays`` that started before each as-of time.

    The three inputs are unioned into one event timeline. A diagnosis or stay counts from the
    second after it starts, and a stay is subtracted again after ``RECENT_STAY_LOOKBACK``. Rows
    from ``as_of_times`` contribute zero and only mark where the running totals are read.
    """
    effective_from = to_epoch_seconds(col("start_time")) + 1
    stay_deltas = array(
        record(second=effective_from, stay=lit(1)),
        record(second=effective_from + RECENT_STAY_LOOKBACK, stay=lit(-1)),
    )
    inpatient_ids = as_of_times.select("patient_id").distinct()
    dated_diagnoses = keep_matching(
        diagnoses.filter(isnotnull("start_time")), inpatient_ids, "patient_id"
    )
    timeline = union_all(
        [
            as_of_times,
            dated_diagnoses.select(
                "patient_id", *alias_columns(second=effective_from, diagnosis=lit(1))
            ),
            stays.select("patient_id", inline(stay_deltas)),
        ]
    )
    deltas = {
        "diagnoses": null_to_zero("diagnosis"),
        "recent_stays": null_to_zero("stay"),
    }
    return running_totals(
        timeline, ["patient_id"], "second", 90 * SECONDS_PER_DAY, **deltas
    )
