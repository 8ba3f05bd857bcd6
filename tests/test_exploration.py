"""Tests for the published exploratory data analysis (EDA) report."""

import pytest

from creditloom.plans import exploration
from creditloom.sources.schemas import TableSpec
from creditloom.sources.tables import read_table
from tests.support import assert_tables_equal

REPORT_JOBS = {
    "summary_statistics": exploration.explore_transactions,
    "column_overview": exploration.column_overview,
    "histograms": exploration.measure_histograms,
    "category_counts": exploration.category_counts,
    "correlation_matrix": exploration.correlation_matrix,
    "box_and_outlier_summary": exploration.box_and_outlier_summary,
    "fraud_distribution": exploration.fraud_distribution,
    "top_customers": exploration.top_customers,
}


@pytest.fixture(scope="module")
def report_dir(spark, odd_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("report")
    exploration.explore_transactions(spark, odd_data, output_dir)
    return output_dir


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_table_matches_standalone_job_output(spark, odd_data, report_dir, name):
    expected_df = REPORT_JOBS[name](spark, odd_data)
    assert_tables_equal(
        read_table(spark, report_dir, TableSpec(name, dict(expected_df.dtypes))),
        expected_df,
    )
