"""Fixtures for the corpus tests."""

import re

import pytest

from tests.comparison import recorded_plans


@pytest.fixture
def built_in_functions_only():
    """Fail the test if any written DataFrame uses a Python UDF, cross join or nested loop join."""
    with recorded_plans() as plans:
        yield
    forbidden_operators = "EvalPython|InPandas|InArrow|Cartesian|NestedLoop"
    assert not [plan for plan in plans if re.search(forbidden_operators, plan)]
