"""Distances between patients' homes and facilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from carelake.functions.records import alias_columns
from carelake.operators.joins import lookup, union_all
from carelake.operators.nearest import great_circle_distance_km, nearest_km, position
from carelake.plans.model.study import Study
from carelake.session import scratch_table

# The source uses 0 as a sentinel for a missing coordinate.
HAS_VALID_COORDINATES = "abs(lat) <= 90 AND abs(lon) <= 180 AND lat != 0 AND lon != 0"


def access_by_town(study: Study) -> DataFrame:
    """Aggregate geocoded patients' distances to their nearest and visited facilities by town."""
    patients_df = study.select("patients", "patient_id", "state", "city", "lat", "lon")
    homes_df = scratch_table(
        patients_df.filter(HAS_VALID_COORDINATES).withColumn(
            "place", position("lat", "lon")
        )
    )
    organizations_df = study.in_use(
        "organizations", study.select("organizations", "org_id", "lat", "lon")
    )
    facilities_df = scratch_table(
        organizations_df.filter(HAS_VALID_COORDINATES).select(
            "org_id", position("lat", "lon").alias("site")
        )
    )

    nearest_df = lookup(homes_df, nearest_km(homes_df, facilities_df), "place")
    visits_df = study.select("encounters", "patient_id", "org_id", any_patient=True)
    trips_df = lookup(
        lookup(visits_df, facilities_df, "org_id", how="inner"),
        homes_df,
        "patient_id",
        how="inner",
    )
    return (
        union_all(
            [
                nearest_df.select("state", "city", "patient_id", "nearest_km"),
                trips_df.select(
                    "state",
                    "city",
                    great_circle_distance_km("place", "site").alias("travel_km"),
                ),
            ]
        )
        .groupBy("state", "city")
        .agg(
            *alias_columns(
                num_patients=count("patient_id"),
                avg_nearest_km=avg("nearest_km"),
                max_nearest_km=F.max("nearest_km"),
                num_visits=count("travel_km"),
                avg_travel_km=avg("travel_km"),
            )
        )
    )
