"""Reports on the distribution of appointments across providers."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnotnull, least, lit

from carelake.functions.numbers import ratio, rounded_ratio, total, integer_divide
from carelake.operators.joins import lookup
from carelake.operators.ranking import largest_first, top
from carelake.operators.sequences import KeySet
from carelake.plans.model.schema import Model
from carelake.session import checkpoint
from carelake.window import StudyWindow


def provider_workload(model: Model, k: int = 10) -> DataFrame:
    """Return the top ``k`` pairs of provider and appointment facility by appointment count."""
    appointments = model.select(
        "appointments", "provider_id", "org_id", "duration_minutes"
    )
    organizations = model.select("organizations", "org_id", "org_source_id", "org_name")
    provider_appointments = lookup(
        appointments, _select_providers(model), "provider_id", how="inner"
    )
    workloads = (
        lookup(provider_appointments, organizations, "org_id")
        .groupBy(
            "provider_source_id",
            "provider_name",
            "org_source_id",
            col("org_name").alias("organization_name"),
        )
        .agg(
            *_build_workload_aggregates(),
            _avg_duration_minutes().alias("avg_minutes_per_appt")
        )
    )
    sort_order = largest_first(
        "num_appointments", "provider_source_id", "org_source_id"
    )
    return top(workloads, k, sort_order)


def overloaded_providers(model: Model) -> DataFrame:
    """Return providers with an above-average appointment count.

    The average excludes providers without appointments and treats all appointments with no
    matching provider as belonging to one additional provider.
    """
    appointments = model.select("appointments", "provider_id", "duration_minutes")
    workloads = checkpoint(
        lookup(appointments, _select_providers(model), "provider_id")
        .groupBy("provider_source_id", "provider_name", "department")
        .agg(*_build_workload_aggregates())
    )
    avg_appointments = workloads.agg(avg("num_appointments")).scalar()
    return workloads.filter(
        isnotnull("provider_source_id") & (col("num_appointments") > avg_appointments)
    )


def provider_daily_workload(
    model: Model, first_day: date, last_day: date, provider_source_id: str | None = None
) -> DataFrame:
    """Aggregate daily appointments and minutes for one or all providers; both dates are inclusive."""
    providers = _select_providers(model)
    period = StudyWindow(first_day, last_day + timedelta(days=1))
    appointments = model.appointments_in(period, "provider_id", "duration_minutes")
    if provider_source_id is not None:
        providers = providers.filter(col("provider_source_id") == provider_source_id)
        appointments = KeySet(providers.select("provider_id")).keep(appointments)
    return (
        lookup(appointments, providers, "provider_id", how="inner")
        .groupBy(
            "provider_source_id",
            "provider_name",
            "department",
            col("appointment_datetime").cast("date").alias("appt_date"),
        )
        .agg(
            *_build_workload_aggregates(), _avg_duration_minutes().alias("avg_minutes")
        )
    )


def workload_concentration(
    model: Model, busiest: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return the appointment share of the ``busiest`` fraction of providers (count rounded up).

    Uses a histogram of appointment counts instead of ranking providers. With n appointments there
    are fewer than sqrt(2n) distinct counts, which bounds the size of the unpartitioned window.
    """
    load_histogram = (
        model.select("appointments", "provider_id")
        .groupBy("provider_id")
        .agg(count("*").alias("load"))
        .join(model.select("providers", "provider_id"), "provider_id", "left_semi")
        .groupBy("load")
        .agg(count("*").alias("providers"))
    )
    load = col("load")
    provider_count = col("providers")
    load_window = Window.orderBy(load.desc())
    total_providers = F.sum(provider_count).over(
        load_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    top_n = (
        integer_divide(total_providers * busiest.numerator - 1, busiest.denominator) + 1
    )
    remaining_slots = top_n - (F.sum(provider_count).over(load_window) - provider_count)
    selected_count = greatest(least(provider_count, remaining_slots), lit(0))

    total_appointments = total(load * provider_count)
    top_appointments = total(load * col("placed"))
    return load_histogram.withColumn("placed", selected_count).agg(
        total(provider_count).alias("num_providers"),
        total("placed").alias("top_providers"),
        total_appointments.alias("num_appointments"),
        top_appointments.alias("top_appointments"),
        ratio(top_appointments, total_appointments).alias("top_share"),
    )


def _select_providers(model: Model) -> DataFrame:
    return model.select(
        "providers",
        "provider_id",
        "provider_source_id",
        "provider_name",
        "speciality_group",
    ).withColumnRenamed("speciality_group", "department")


def _build_workload_aggregates() -> list[Column]:
    return [
        count("*").alias("num_appointments"),
        F.sum("duration_minutes").alias("total_minutes"),
    ]


def _avg_duration_minutes() -> Column:
    return rounded_ratio(F.sum("duration_minutes"), count("duration_minutes"), 18, 1)
