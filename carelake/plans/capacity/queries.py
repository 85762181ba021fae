"""Entry points that run the capacity reports on a landing folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.capacity import access, demand, occupancy
from carelake.plans.model.study import open_study
from carelake.window import STUDY_WINDOW, StudyWindow


def facility_access(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients' nearest-facility and actual travel distances, aggregated by town."""
    return access.access_by_town(
        open_study(spark, folder).with_stored_encounters("organization")
    )


def occupancy_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrivals and mean occupancy for each facility by weekday and hour."""
    return occupancy.occupancy_heatmap(open_study(spark, folder), STUDY_WINDOW)


def forecast_facility_demand(
    spark: SparkSession, folder: str, cutover: date = date(2018, 10, 1)
) -> DataFrame:
    """Forecast each facility's daily visits from ``cutover`` on, training on the earlier visits.

    By default, the forecast covers the last quarter of the study window.
    """
    training = StudyWindow(STUDY_WINDOW.start, cutover)
    horizon = StudyWindow(cutover, STUDY_WINDOW.end)
    return demand.forecast_demand(open_study(spark, folder), training, horizon)
