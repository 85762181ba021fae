"""Test every query against its SQL definition on generated, edge-case and empty datasets."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

from carelake.catalog import all_queries
from carelake.definitions import list_sql_queries
from tests.comparison import assert_matches_sql, get_physical_plan, recorded_plans
from tests.inputs import isolate_query_inputs

QUERIES = all_queries()
UNSCALABLE_OPERATOR_PATTERN = "Python|Pandas|Arrow|Cartesian|NestedLoop"


@pytest.fixture(scope="module")
def plans():
    with recorded_plans() as recorded:
        yield recorded


@pytest.fixture(scope="module")
def comparisons(request, spark, plans, tmp_path_factory):
    """Run a dataset's selected comparisons concurrently, since each leaves most cores idle."""
    selected_queries = {
        item.callspec.params["query"]: None
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    }

    @cache
    def submit_comparisons(folder: str) -> dict[str, Future]:
        inputs_dir = tmp_path_factory.mktemp("inputs")

        def compare(query: str) -> None:
            result_df = QUERIES[query](
                spark, isolate_query_inputs(query, folder, inputs_dir / query)
            )
            plans.append(get_physical_plan(result_df))
            assert_matches_sql(result_df, query, folder)

        return {query: pool.submit(compare, query) for query in selected_queries}

    pool = ThreadPoolExecutor(5)
    yield submit_comparisons
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list_sql_queries())
@pytest.mark.parametrize("data", ["generated", "awkward", "empty"])
def test_query_matches_its_definition(request, comparisons, query, data):
    comparisons(request.getfixturevalue(data))[query].result()


def test_physical_plans_have_no_python_udfs_or_cross_joins(plans):
    assert not [plan for plan in plans if re.search(UNSCALABLE_OPERATOR_PATTERN, plan)]


def test_only_separately_tested_queries_lack_sql_definition():
    assert set(QUERIES) - set(list_sql_queries()) == {
        "approx_claim_percentiles",
        "approx_facility_patients",
        "comorbidity_patterns",
        "forecast_facility_demand",
        "patient_document_pages",
        "patient_segments",
        "predict_readmission",
    }
