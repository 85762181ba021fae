"""Tests for approximate aggregates and ML models, which have no exact SQL equivalent."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from carelake.plans.finance.queries import approx_claim_percentiles
from carelake.plans.learning import queries, readmission_risk, segments
from carelake.plans.model.study import open_study
from carelake.plans.population.queries import approx_facility_patients
from carelake.plans.population.views import open_population
from carelake.sources.layers import Layer
from carelake.window import STUDY_WINDOW
from tests.comparison import assert_same_rows, collect_rows, sql_rows, collect_tuples
from tests.hospital import encounter

STAY_FEATURES_SQL = """
    SELECT
        s.id AS encounter_source_id,
        s.readmitted,
        s.stop_time,
        coalesce(p.age, 0) AS age,
        date_sub('second', s.start_time, s.stop_time) AS seconds,
        (
            SELECT count(*) FROM diagnoses AS d
            WHERE d.patient = s.patient AND d.start_time < s.stop_time
        ) AS known_diagnoses,
        (
            SELECT count(*) FROM inpatient_stays AS r
            WHERE r.patient = s.patient
                AND r.start_time < s.stop_time
                AND r.start_time >= s.stop_time - INTERVAL 90 DAY
        ) AS recent_stays
    FROM inpatient_stays AS s
    JOIN patients AS p ON p.id = s.patient
    WHERE s.stop_time IS NOT NULL
"""


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request, data_dir) -> str:
    is_generated = request.param == "generated"
    return (
        str(data_dir / "sf0.1")
        if is_generated
        else request.getfixturevalue(request.param)
    )


def test_approx_patient_counts_are_within_tolerance(spark, folder):
    exact_rows = sql_rows(
        "SELECT facility, period, count(*) AS visits, count(DISTINCT patient) AS patients "
        "FROM (SELECT *, unnest([strftime(start_time, '%Y-%m'), 'all']) AS period FROM visits) "
        "GROUP BY ALL ORDER BY ALL",
        folder,
    )
    estimates = collect_tuples(approx_facility_patients(spark, folder))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        *group, num_patients = exact.values()
        assert list(estimate[:3]) == group
        assert estimate[3] >= 1 and abs(estimate[3] - num_patients) <= max(
            2, 0.05 * num_patients
        )


def test_approx_claim_percentiles_are_within_rank_error_bound(spark, folder):
    groups = sql_rows(
        "SELECT dept_group, list_sort(list(total_claim_cost)) AS claims FROM visits "
        "WHERE total_claim_cost IS NOT NULL GROUP BY 1 ORDER BY 1",
        folder,
    )
    for row, group in zip(
        collect_rows(approx_claim_percentiles(spark, folder)), groups, strict=True
    ):
        claims = group["claims"]
        num_claims = len(group["claims"])
        assert (row["department"], row["num_claims"]) == (
            group["dept_group"],
            num_claims,
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.001) * num_claims), 1)
            max_rank = min(math.ceil((quantile + 0.001) * num_claims + 1), num_claims)
            assert claims[min_rank - 1] <= row[column] <= claims[max_rank - 1]


def test_comorbidity_patterns_match_exhaustive_search(spark, folder):
    profiles = sql_rows("SELECT descriptions FROM profiles", folder)
    histories = [profile["descriptions"] for profile in profiles]
    patients_by_condition: dict[str, set[int]] = {}
    for patient, descriptions in enumerate(histories):
        for description in descriptions:
            patients_by_condition.setdefault(description, set()).add(patient)
    expected = []

    def mine_itemsets(
        itemset: list[str], patients: set[int], candidates: list[str]
    ) -> None:
        if len(patients) < max(5, len(histories) / 200):
            return
        if len(itemset) >= 2:
            support = len(patients) / len(histories)
            expected.append(
                {
                    "conditions": itemset,
                    "num_patients": len(patients),
                    "support": support,
                }
            )
        for i, item in enumerate(candidates, 1):
            mine_itemsets(
                [*itemset, item], patients & patients_by_condition[item], candidates[i:]
            )

    mine_itemsets([], set(range(len(histories))), sorted(patients_by_condition))
    assert_same_rows(
        collect_rows(queries.comorbidity_patterns(spark, folder)), expected
    )


def test_stay_features_use_only_events_started_before_discharge(spark, awkward):
    expected = sql_rows(
        "SELECT encounter_source_id, readmitted, ln(1 + known_diagnoses) AS log_diagnoses, "
        f"ln(1 + recent_stays) AS log_recent_stays FROM ({STAY_FEATURES_SQL})",
        awkward,
    )
    features_df = readmission_risk.build_stay_features(open_study(spark, awkward))
    assert_same_rows(collect_rows(features_df.select(*expected[0])), expected)


def test_readmission_model_beats_single_feature_baselines_on_holdout(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    study = open_study(spark, folder)
    release = readmission_risk.publish_risk_model(
        study, STUDY_WINDOW, date(2018, 1, 1), Layer.scratch(spark, "risk")
    )
    completed_stays = pd.DataFrame(sql_rows(STAY_FEATURES_SQL, folder))
    holdout = completed_stays.query("'2018-01-01' <= stop_time < '2018-12-02'")
    scores = pd.DataFrame(collect_rows(release["scores"]))
    stays = scores.merge(holdout, on=["encounter_source_id", "readmitted"])
    assert len(stays) == len(scores) == len(holdout)

    def compute_auc(column: str) -> float:
        positives = stays.readmitted.sum()
        u_statistic = (
            stays[column].rank()[stays.readmitted].sum()
            - positives * (positives + 1) / 2
        )
        return u_statistic / positives / (len(stays) - positives)

    auc = compute_auc("probability")
    assert auc > max(map(compute_auc, ["age", "seconds", "known_diagnoses"]))
    assert stays.probability.mean() == pytest.approx(stays.readmitted.mean(), abs=0.03)
    assert release["quality"].first().area_under_roc == pytest.approx(auc, abs=1e-12)

    rescored_df = readmission_risk.RiskModel.load(release).score(
        readmission_risk.build_stay_features(study)
    )
    assert release["scores"].subtract(rescored_df.select(*scores.columns)).isEmpty()


def test_stays_are_scored_even_without_training_data(spark, landing, empty):
    stay = encounter("stay", "ann", "2018-03-01T00:00:00", encounterclass="inpatient")
    folder = landing(patients=[{"id": "ann"}], encounters=[stay])
    assert collect_tuples(queries.predict_readmission(spark, folder)) == [
        ("stay", "ann", False, 0.5)
    ]
    assert queries.predict_readmission(spark, empty).isEmpty()


def compute_squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def assert_segment_quality(rows: list[dict]) -> None:
    features = np.array(
        [[float(row[name]) for name in segments.FEATURE_COLUMNS] for row in rows]
    )
    features[:, 1:] = np.log1p(features[:, 1:].clip(0))
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row["segment"] for row in rows])
    distances = compute_squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95

    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(25):
        trial_distances = (
            (points[:, None] - rng.choice(points, 5, replace=False)) ** 2
        ).sum(axis=2)
        for _ in range(25):
            trial_distances = compute_squared_distances(
                points, trial_distances.argmin(axis=1)
            )
        best_inertia = min(best_inertia, trial_distances.min(axis=1).sum())
    assert distances[np.arange(len(rows)), labels].sum() <= 1.1 * best_inertia


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_dir, scale):
    folder = str(data_dir / scale)
    release = segments.publish_segments(
        open_population(spark, folder), Layer.scratch(spark, "s")
    )
    assignments = collect_rows(release["segments"])
    patients_df = release["segments"].drop("segment")
    expected_sql = (
        f"SELECT {', '.join(patients_df.columns)} FROM profiles WHERE age IS NOT NULL"
    )
    assert_same_rows(collect_rows(patients_df), sql_rows(expected_sql, folder))
    assert_segment_quality(assignments)
    assert (
        collect_rows(segments.Segmentation.load(release).assign(patients_df))
        == assignments
    )


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_few_distinct_profiles_get_one_segment_each(spark, landing, different):
    birth_years = [1950 + n for n in range(different)] + [1950] * (
        40 if different else 0
    )
    patients = [
        {"id": str(n), "birthdate": f"{year}-01-01"}
        for n, year in enumerate(birth_years)
    ]
    patients.append({"id": "no age"})
    folder = landing(
        patients=patients, encounters=[encounter(p["id"], p["id"]) for p in patients]
    )
    result = collect_tuples(queries.patient_segments(spark, folder), "segment", "age")
    assert len(result) == len(birth_years)
    assert sorted(segment for segment, _ in Counter(result)) == list(range(different))
