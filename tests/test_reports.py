"""Report tests on small datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from carelake.plans.dashboard.alerts import evaluate_alerts
from carelake.plans.dashboard.feeds import headline_metrics
from carelake.plans.finance import queries as finance
from carelake.plans.journeys import queries as journeys
from carelake.plans.model.queries import derive_appointments
from carelake.plans.model.study import open_study
from carelake.plans.operations import queries as operations
from carelake.plans.operations import workload
from carelake.plans.population import conditions, facilities, patients
from carelake.plans.population.views import open_population
from carelake.plans.refresh.queries import reconcile_layers
from tests.comparison import collect_tuples
from tests.hospital import diagnosis, encounter, make_event

SINGLE_PATIENT_ROWS = [{"id": "ann"}]
NORTH = [{"id": "north", "org_name": "NORTH CLINIC"}]


def visits(patient: str, count: int, **fields) -> list[dict]:
    id_prefix = "-".join([patient, *map(str, fields.values())])
    return [encounter(f"{id_prefix}-{n}", patient, **fields) for n in range(count)]


def test_length_of_stay_uses_whole_hours_and_utilization_uses_whole_minutes(
    spark, landing
):
    encounters = [
        encounter(str(minutes), "ann", minutes=minutes) for minutes in (59, 119, None)
    ]
    folder = landing(patients=SINGLE_PATIENT_ROWS, encounters=encounters)
    department = "Ambulatory / Clinic"
    stays_df = operations.length_of_stay(spark, folder)
    assert collect_tuples(stays_df) == [(None, department, 2, Decimal("0.5"))]
    operations.department_utilization(spark, folder)
    assert collect_tuples(spark.table("department_utilization")) == [
        (department, 3, 3, Decimal("3.0"), Decimal("1.48"))
    ]


def test_appointments_exclude_encounters_of_25_hours_or_more(spark, landing):
    candidates = [
        encounter("just in", "ann", minutes=25 * 60 - 1 / 60),
        encounter("too long", "ann", minutes=25 * 60),
        encounter("no class", "ann", minutes=None, encounterclass=""),
        encounter("inpatient", "ann", encounterclass="inpatient"),
    ]
    result_df = derive_appointments(
        spark, landing(patients=SINGLE_PATIENT_ROWS, encounters=candidates)
    )
    assert collect_tuples(result_df, "encounter_source_id", "duration_minutes") == [
        ("just in", 1499),
        ("no class", None),
    ]


def test_unassigned_appointments_increase_mean_provider_load(spark, landing):
    visit_counts = {"a": 4, "b": 1, "unknown": 3, "": 4}
    encounters = [
        visit
        for id, n in visit_counts.items()
        for visit in visits("ann", n, provider=id)
    ]
    folder = landing(
        patients=SINGLE_PATIENT_ROWS,
        providers=[{"id": "a"}, {"id": "b"}],
        encounters=encounters,
    )
    assert operations.overloaded_providers(spark, folder).isEmpty()


@pytest.mark.parametrize(("providers", "busiest"), [(30, 3), (31, 4)])
def test_top_decile_provider_count_rounds_up(spark, landing, providers, busiest):
    provider_rows = [{"id": str(n)} for n in range(providers)]
    encounters = [
        v
        for n in range(providers)
        for v in visits("ann", 1 if n else 5, provider=str(n))
    ]
    folder = landing(
        patients=SINGLE_PATIENT_ROWS, providers=provider_rows, encounters=encounters
    )
    assert collect_tuples(operations.workload_concentration(spark, folder)) == [
        (
            providers,
            busiest,
            providers + 4,
            busiest + 4,
            (busiest + 4) / (providers + 4),
        )
    ]


def test_daily_workload_filters_by_provider_and_includes_end_date(spark, landing):
    start_times = ("2017-05-31T23:59:59", "2017-06-02T23:59:59", "2017-06-03T00:00:00")
    encounters = [
        encounter(id + start, "ann", start, provider=id)
        for start in start_times
        for id in "ab"
    ]
    folder = landing(
        patients=SINGLE_PATIENT_ROWS,
        providers=[{"id": "a"}, {"id": "b"}],
        encounters=encounters,
    )
    workload_df = workload.provider_daily_workload(
        open_study(spark, folder), date(2017, 6, 1), date(2017, 6, 2), "a"
    )
    assert collect_tuples(workload_df, "provider_source_id", "appt_date") == [
        ("a", date(2017, 6, 2))
    ]


def test_cost_and_risk_threshold_boundaries(spark, landing):
    expenses = {"ann": "10000", "bob": "50000", "cy": "5000000"}
    folder = landing(
        patients=[
            {"id": id, "healthcare_expenses": amount} for id, amount in expenses.items()
        ],
        encounters=[
            *visits("ann", 6),
            *visits("bob", 5),
            encounter("later", "cy", "2018-02-01"),
        ],
        conditions=[
            diagnosis(id, description)
            for id in ("ann", "cy")
            for description in ("Prediabetes", "Diabetes")
        ],
    )
    population = open_population(spark, folder)
    id_col = "patient_source_id"
    assert collect_tuples(patients.risk_scores(population), id_col, "risk_score") == [
        ("ann", 32.0)
    ]
    assert collect_tuples(
        patients.high_cost_patients(population), id_col, "active_conditions"
    ) == [("cy", "Prediabetes, Diabetes")]
    brackets = collect_tuples(
        patients.cost_distribution(population), "min_cost", "num_patients"
    )
    assert [count for _, count in brackets] == [0, 1, 1, 0, 0]
    assert collect_tuples(patients.chronic_burden(population), "rank", id_col) == [
        (1, "cy"),
        (2, "ann"),
    ]
    assert collect_tuples(
        patients.extreme_cost_patients(population), "chronic_conditions"
    ) == [(1,)]
    assert collect_tuples(conditions.search(population, ""), id_col) == [
        ("ann",),
        ("cy",),
    ]
    assert collect_tuples(
        facilities.monthly_trend(population, 1), "encounter_count"
    ) == [(11,)]


@pytest.mark.parametrize("excess", [0, 1])
def test_alerts_fire_only_above_thresholds(spark, landing, excess):
    patient_ids = [f"p{n}" for n in range(60)]
    frequent_visits = [
        v
        for id in patient_ids[: 50 + excess]
        for v in visits(id, 51, organization="north")
    ]
    other_visits = [
        v
        for id in patient_ids[50 + excess :]
        for v in visits(id, 50, organization="north")
    ]
    folder = landing(
        patients=[
            {
                "id": id,
                "healthcare_expenses": "50000.01" if n < 48 + excess else "50000",
            }
            for n, id in enumerate(patient_ids)
        ],
        organizations=[*NORTH, {"id": "south", "org_name": "South"}],
        encounters=frequent_visits
        + other_visits
        + visits("p0", 250 + excess, organization="south"),
    )
    population = open_population(spark, folder)
    boundary_alerts = [
        ("facility_utilization", "South", "warning", 251.0),
        ("frequent_visitors", "North Clinic", "alert", 51.0),
        ("high_cost_share", None, "critical", 4900 / 60),
    ]
    alerts_df = evaluate_alerts(population)
    assert "North Clinic has extreme utilization (3" in collect_tuples(alerts_df)[0][-1]
    assert collect_tuples(alerts_df.drop("message")) == [
        ("facility_utilization", "North Clinic", "warning", 3050.0 + excess),
        *(boundary_alerts if excess else []),
    ]
    assert (
        facilities.frequent_visitors(population, facility="NORTH CLINIC").count()
        == 50 + excess
    )
    for watched_facility, expected in {
        "SOUTH": ("South", 1),
        "Nowhere": ("Nowhere", 0),
    }.items():
        metrics_df = headline_metrics(population, watched_facility)
        assert collect_tuples(metrics_df, "watched_facility", "frequent_visitors") == [
            expected
        ]


def test_readmission_starts_after_discharge_and_within_720_hours(spark, landing):
    second_admission_times = {
        "at the stop": "2017-06-01T09:00:00",
        "just after": "2017-06-01T09:00:01",
        "last second": "2017-07-01T09:00:00",
        "too late": "2017-07-01T09:00:01",
    }
    stays = [
        encounter(
            id + start, id, start, minutes, encounterclass="inpatient", organization=id
        )
        for id, second_start in second_admission_times.items()
        for start, minutes in (("2017-06-01T08:00:00", 60), (second_start, None))
    ]
    folder = landing(
        patients=[{"id": id} for id in second_admission_times],
        organizations=[{"id": id, "org_name": id} for id in second_admission_times],
        encounters=stays,
    )
    assert collect_tuples(
        journeys.readmission_rates(spark, folder), "facility", "num_readmitted"
    ) == [
        ("At The Stop", 0),
        ("Just After", 1),
        ("Last Second", 1),
        ("Too Late", 0),
    ]


def test_peak_load_counts_overlapping_but_not_adjacent_visits(spark, landing):
    durations = {
        "2017-01-01T00:00:00": 10**6,
        "2017-06-01T08:00:00": 60,
        "2017-06-01T09:00:00": 60,
    }
    stays = [
        encounter(start, "ann", start, durations[start], organization="north")
        for start in durations
    ]
    folder = landing(
        patients=SINGLE_PATIENT_ROWS, organizations=NORTH, encounters=stays
    )
    assert collect_tuples(journeys.facility_peak_load(spark, folder)) == [
        ("North Clinic", 2, datetime(2017, 6, 1, 8))
    ]


def spans(
    patient: str, payer: str, *year_ranges: tuple[str | None, str | None]
) -> list[dict]:
    return [
        {"patient": patient, "payer": payer, "start_year": start, "end_year": end}
        for start, end in year_ranges
    ]


def test_overlapping_coverage_spans_do_not_double_count_visits(spark, landing):
    costs = {"total_claim_cost": "10", "payer_coverage": "4"}
    folder = landing(
        patients=SINGLE_PATIENT_ROWS,
        payers=[{"id": "fund", "payer_name": "Fund"}],
        payer_transitions=spans(
            "ann", "fund", ("2016", "2017"), ("2017", "2017"), (None, "2018")
        ),
        encounters=[
            *visits("ann", 2, payer="fund", **costs),
            encounter("later", "ann", "2018-01-01T00:00:00", payer="fund"),
            encounter("stray", "ann", payer="unknown", **costs),
        ],
    )
    assert collect_tuples(finance.payer_coverage_mix(spark, folder)) == [
        ("fund", 2017, "Fund", 2, 20, 8, 0),
        ("fund", 2018, "Fund", 1, 0, 0, 1),
        (None, 2017, None, 1, 10, 4, 1),
    ]


def test_coverage_gaps_are_bounded_by_merged_spans_and_observation_end(spark, landing):
    patient_rows = [
        *SINGLE_PATIENT_ROWS,
        {"id": "bob", "deathdate": "2018-02-01"},
        {"id": "cy"},
    ]
    folder = landing(
        patients=patient_rows,
        encounters=[
            encounter(patient["id"], patient["id"], minutes=-1)
            for patient in patient_rows
        ],
        payers=[
            {"id": "fund", "payer_name": "Fund"},
            {"id": "none", "payer_name": "NO_INSURANCE"},
        ],
        payer_transitions=[
            *spans(
                "ann",
                "fund",
                ("2005", "2010"),
                ("2006", "2007"),
                ("2011", "2015"),
                ("2018", "1"),
            ),
            *spans("cy", "none", ("-2147483648", "2019")),
            *spans("cy", "fund", ("2001", "2001"), ("2003", None)),
        ],
    )
    assert collect_tuples(finance.coverage_gaps(spark, folder)) == [
        ("ann", 2016, 2019, 4),
        ("bob", 2017, 2018, 2),
        ("cy", -(2**31), 2000, 2**31 + 2001),
        ("cy", 2002, 2002, 1),
    ]


def test_costs_are_grouped_by_each_records_reason_code(spark, landing):
    folder = landing(
        patients=[*SINGLE_PATIENT_ROWS, {"id": "bob"}],
        encounters=[
            encounter("a", "ann", reasoncode="flu", total_claim_cost="100"),
            encounter("b", "bob"),
        ],
        procedures=[
            diagnosis("bob", "Scan", encounter="a", reasoncode="flu", base_cost="20")
        ]
        * 2,
        medications=[
            diagnosis("ann", "Pill", encounter=id, totalcost="3")
            for id in ("a", "none")
        ],
    )
    assert collect_tuples(finance.diagnosis_cost_drivers(spark, folder)) == [
        ("flu", 100, 40, 0, 140, 2),
        (None, 0, 0, 3, 3, 2),
    ]


def test_cost_by_segment_and_demographic_summary(spark, landing):
    columns = ("id", "gender", "birthdate", "healthcare_expenses")
    patient_rows = [
        ("ann", "F", "1989-02-28", "10"),
        ("bea", "F", "1979-03-01", "60000"),
        ("cy", "M", "1985-01-01", None),
        ("dan", "M", None, "30"),
    ]
    folder = landing(
        patients=[dict(zip(columns, row)) for row in patient_rows],
        encounters=[encounter(name, name) for name, *_ in patient_rows],
    )
    assert collect_tuples(finance.cost_by_segment(spark, folder)) == [
        ("all", None, None, 4, 60040, 20, 1),
        ("decade", 30, None, 3, 60010, 10, 1),
        ("decade", None, None, 1, 30, 30, 0),
        ("decade_gender", 30, "F", 2, 60010, 30005, 1),
        ("decade_gender", 30, "M", 1, 0, 0, 0),
        ("decade_gender", None, "M", 1, 30, 30, 0),
    ]
    assert collect_tuples(
        patients.demographic_summary(open_population(spark, folder))
    ) == [
        ("F", 2, 34.5, Decimal("34.3")),
        ("M", 2, 34, Decimal("34.3")),
    ]


def test_patient_flow_orders_encounters_by_start_time_then_id(spark, landing):
    stays = [
        ("b", 0, "inpatient"),
        ("a", 0, "emergency"),
        ("c", 3, "urgentcare"),
        ("d", 8, "inpatient"),
    ]
    encounters = [
        encounter(
            id, "ann", f"2017-06-01T0{hour}:00:00", encounterclass=encounter_class
        )
        for id, hour, encounter_class in stays
    ]
    assert collect_tuples(
        journeys.patient_flow(
            spark, landing(patients=SINGLE_PATIENT_ROWS, encounters=encounters)
        )
    ) == [
        ("Acute Care (ER/Urgent)", "Inpatient / Acute", 2, 1, 2.5),
        ("Inpatient / Acute", "Acute Care (ER/Urgent)", 1, 1, 3),
    ]


def test_cooccurrence_counts_distinct_patients_and_keeps_top_three(spark, landing):
    histories = {
        "ann": ["COPD", "Zoster", "Flu", "Flu", "Gout", "Acne"],
        "bob": ["COPD", "Zoster"],
    }
    histories["cy"] = ["Diabetes"]
    folder = landing(
        patients=[{"id": name} for name in histories],
        encounters=[encounter(name, name) for name in histories],
        conditions=[
            diagnosis(name, condition)
            for name in histories
            for condition in histories[name]
        ],
    )
    assert collect_tuples(conditions.cooccurrence(open_population(spark, folder))) == [
        ("COPD", 1, "Zoster", 2, 2),
        ("COPD", 2, "Acne", 1, 2),
        ("COPD", 3, "Flu", 1, 2),
    ]


def test_reconciliation_counts_added_and_removed_patients(spark, landing):
    encounter_years = {"gone": 2016, "ann": 2017, "new": 2018, "newer": 2018}
    folder = landing(
        patients=[{"id": name} for name in encounter_years],
        encounters=[
            encounter(name, name, f"{year}-06-01T00:00:00")
            for name, year in encounter_years.items()
        ],
        activity_feed=[make_event(n % 5, None, "registration") for n in range(8)],
    )
    assert collect_tuples(reconcile_layers(spark, folder)) == [(3, 2, 7, 2, 1)]
