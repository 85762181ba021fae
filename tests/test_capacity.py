"""Test nearest-site distances, hourly occupancy and demand forecasts against simple baselines."""

import numpy as np
import pandas as pd
import pytest

from carelake.operators.nearest import EARTH_RADIUS_KM, nearest_km
from carelake.plans.capacity import queries
from tests.comparison import collect_rows, sql_rows, collect_tuples
from tests.hospital import encounter


def test_nearest_site_matches_brute_force_at_any_distance(spark):
    rng = np.random.default_rng(0)

    def generate_unit_vectors(count: int) -> np.ndarray:
        vectors = rng.normal(size=(count, 3)) * 10 ** rng.uniform(-4, 1, (count, 1)) + [
            0,
            0,
            1,
        ]
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def to_df(positions: np.ndarray, column: str):
        return spark.createDataFrame(
            [(row,) for row in positions.tolist()], f"{column} array<double>"
        )

    sites = generate_unit_vectors(200)
    actual = collect_tuples(
        nearest_km(to_df(generate_unit_vectors(1000), "place"), to_df(sites, "site"))
    )
    assert len(actual) == 1000
    for place, km in actual:
        chord = np.linalg.norm(sites - place, axis=1).min()
        assert km == pytest.approx(2 * EARTH_RADIUS_KM * np.arcsin(chord / 2))


def test_occupancy_counts_every_hour_of_stay_until_window_end(spark, landing):
    stays = [
        encounter(
            "long", "ann", "2018-12-24T23:30:00", 30 * 24 * 60, organization="north"
        ),
        encounter("open", "ann", "2018-12-24T23:59:59", None, organization="north"),
    ]
    organizations = [{"id": "north", "org_name": "North"}]
    folder = landing(
        patients=[{"id": "ann"}], organizations=organizations, encounters=stays
    )
    slots = {
        row[1:3]: row[3:]
        for row in collect_tuples(queries.occupancy_heatmap(spark, folder))
    }
    assert len(slots) == 168
    # The study window has 105 Mondays and 104 Tuesdays.
    assert slots[1, 23] == (2, pytest.approx(1.5 / 105))
    assert slots[2, 0] == (0, pytest.approx(1 / 104))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_weekday_mean_baseline_and_capture_seasonality(
    spark, data_dir, scale
):
    folder = str(data_dir / scale)
    forecasts = pd.DataFrame(
        collect_rows(queries.forecast_facility_demand(spark, folder))
    )
    visits = pd.DataFrame(
        sql_rows("SELECT facility, start_time FROM visits", folder)
    ).dropna()
    training = visits.query("start_time < '2018-10-01'")
    holdout = visits.query("start_time >= '2018-10-01'")
    assert len(forecasts) == 92 * training.facility.nunique()
    assert (
        forecasts.actual_visits.sum() == holdout.facility.isin(training.facility).sum()
    )

    visit_counts = (
        training.groupby(["facility", training.start_time.dt.weekday]).size().to_dict()
    )
    day_counts = (
        pd.date_range("2017-01-01", "2018-09-30").weekday.value_counts().to_dict()
    )
    weekdays = (day.weekday() for day in forecasts.forecast_date)
    baseline = [
        visit_counts.get(key, 0) / day_counts[key[1]]
        for key in zip(forecasts.facility, weekdays)
    ]
    actual = forecasts.actual_visits
    assert ((forecasts.forecast_visits - actual) ** 2).sum() < (
        (baseline - actual) ** 2
    ).sum()
    assert forecasts.forecast_visits.sum() == pytest.approx(actual.sum(), rel=0.05)


def test_holdout_visits_do_not_leak_into_forecast(spark, landing, empty):
    def run_forecast(*start_times: str) -> list[tuple]:
        visits = [
            encounter(start, "ann", start, organization="north")
            for start in start_times
        ]
        organizations = [{"id": "north", "org_name": "North"}]
        folder = landing(
            patients=[{"id": "ann"}], organizations=organizations, encounters=visits
        )
        return collect_tuples(
            queries.forecast_facility_demand(spark, folder).drop("actual_visits")
        )

    assert run_forecast("2018-09-30T23:59:59") == run_forecast(
        "2018-09-30T23:59:59", "2018-10-01T00:00:00"
    )
    assert queries.forecast_facility_demand(spark, empty).isEmpty()
