"""Forecast each facility's daily visits as its baseline level times network-wide seasonality."""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, isnotnull, lit, posexplode, when

from carelake.functions.numbers import null_to_zero, total
from carelake.functions.records import alias_columns
from carelake.operators.literals import nested_literal
from carelake.plans.model.schema import Model
from carelake.session import scratch_table
from carelake.window import StudyWindow

# Prior strength: at this many visits, a facility's weekday and overall levels have equal weight.
PRIOR_VISITS = 100

# L2 penalty that shrinks seasonal and weekday effects toward zero, weighted as this many visits.
RIDGE_PENALTY = 5
MAX_NEWTON_ITERATIONS = 50


def forecast_demand(
    model: Model, training: StudyWindow, horizon: StudyWindow
) -> DataFrame:
    """Return actual and forecast daily visits over ``horizon`` for each facility in ``training``.

    Individual facilities have too little data to estimate seasonality, so weekly and annual
    effects are fitted on the whole network. Each facility's weekday levels are shrunk toward that
    pattern, more strongly the fewer visits it has.
    """
    date_col = col("forecast_date")
    daily_visits_df = scratch_table(
        model.facility_visits("start_time")
        .filter(isnotnull("facility"))
        .groupBy("facility", col("start_time").cast("date").alias("forecast_date"))
        .count()
    )
    training_df = daily_visits_df.filter(
        (date_col >= training.start) & (date_col < training.end)
    )
    # Collects at most one row per day of the training period.
    seasonality = fit_network_seasonality(
        dict(training_df.groupBy(date_col).sum("count").collect()), training, horizon
    )

    exposure = [
        sum(seasonality[d] for d in training.days if d.weekday() == weekday)
        for weekday in range(7)
    ]
    base_level = F.sum("count") / sum(exposure)
    weekday_levels = (
        base_level
        * (total(when(F.weekday(date_col) == weekday, col("count"))) + PRIOR_VISITS)
        / (base_level * exposure[weekday] + PRIOR_VISITS)
        for weekday in range(7)
    )
    horizon_seasonality = nested_literal(
        [seasonality[d] for d in horizon.days], "array<double>"
    )
    return (
        training_df.groupBy("facility")
        .agg(array(*weekday_levels).alias("levels"))
        .select("*", posexplode(horizon_seasonality).alias("days_ahead", "rhythm"))
        .withColumn("forecast_date", date_add(lit(horizon.start), "days_ahead"))
        .join(daily_visits_df, ["facility", "forecast_date"], "left")
        .select(
            "facility",
            date_col,
            *alias_columns(
                actual_visits=null_to_zero("count"),
                forecast_visits=col("levels")[F.weekday(date_col)] * col("rhythm"),
            ),
        )
    )


def fit_network_seasonality(
    daily_visits: Mapping[date, int], training: StudyWindow, horizon: StudyWindow
) -> dict[date, float]:
    """Fit a Poisson regression on daily totals and return relative demand per day of both periods.

    The features are the one-hot encoded weekday and, given at least a year of training data, one
    pair of annual Fourier terms.
    """
    days = [*training.days, *horizon.days]
    num_training_days = len(training.days)
    angle = 2 * np.pi * np.array([day.toordinal() for day in days]) / 365.25
    fourier_terms = [np.sin(angle), np.cos(angle)] if num_training_days >= 365 else []
    features = np.column_stack(
        [np.eye(7)[[day.weekday() for day in days]], *fourier_terms]
    )

    x_train = features[:num_training_days]
    y_train = np.array([daily_visits.get(day, 0) for day in training.days])
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_ITERATIONS):
        y_pred = y_train.mean() * np.exp(x_train @ weights)
        gradient = x_train.T @ (y_train - y_pred) - RIDGE_PENALTY * weights
        neg_hessian = x_train.T * y_pred @ x_train + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return dict(zip(days, np.exp(features @ weights).tolist()))
