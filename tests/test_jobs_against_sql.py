"""Test that every job with a DuckDB reference query returns exactly that query's result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from creditloom.cli import discover_jobs
from tests.support import assert_tables_equal, run_sql, side_by_side

# Form-file jobs need a directory of form files and are tested separately.
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if not name.endswith("_form_files")
}
DATA_SETS = ["small_data", "odd_data", "uniform_data", "blank_data", "empty_data"]
FIXED_ROW_COUNTS = {
    "approx_quantiles": 40,
    "approx_distinct_counts": 9,
    "approx_information_value": 9,
}
SINGLE_CUSTOMER_ROW_COUNTS = {
    "prepare_training_data": 1,
    "train_logistic": 1,
    "train_forest": 1,
    "train_boosting": 1,
    "retrain_and_promote": 1,
    "forest_shap_values": 15,
    "boosting_shap_values": 15,
    "logistic_shap_values": 15,
    "shap_summary": 15,
    "shap_dependence": 15,
    "shap_waterfall": 10,
    "explain_holdout_sample": 15,
}


def get_reference_sql(job_name):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each (job, dataset) pair selected in this test session."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    calls = {
        (case["name"], case["data"]): (
            JOBS[case["name"]],
            request.getfixturevalue(case["data"]),
        )
        for case in cases
    }
    with side_by_side(spark, calls) as futures:
        yield futures


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(results, request, name, data):
    expected = run_sql(request.getfixturevalue(data), get_reference_sql(name))
    assert_tables_equal(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["blank_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_handles_blank_and_empty_tables(results, name, data):
    expected_row_counts = FIXED_ROW_COUNTS | (
        SINGLE_CUSTOMER_ROW_COUNTS if data == "blank_data" else {}
    )
    assert results[name, data].result().num_rows == expected_row_counts.get(name, 0)
