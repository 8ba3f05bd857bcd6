"""Tests that streaming output matches batch SQL regardless of ordering, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.errors import MissingInputError
from creditloom.streaming import jobs, jobs_sql, state
from tests.odd_tables import copy_models
from tests.support import assert_tables_equal, records, run_sql

SOURCE_TABLE_BY_JOB = {
    "stream_score_requests": "score_requests",
    "stream_assess_profiles": "profile_requests",
    "stream_latest_decisions": "profile_requests",
    "stream_daily_decisions": "profile_requests",
    "stream_customer_rfm": "raw_transactions",
}


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_late_files_and_replayed_batch_are_counted_exactly_once(
    spark, odd_data, tmp_path, name
):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    source_dir = data_dir / f"{SOURCE_TABLE_BY_JOB[name]}.parquet"
    source_dir.mkdir(parents=True)
    copy_models(odd_data, data_dir)
    source_table = pq.read_table(f"{odd_data}/{source_dir.name}")
    part_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 3
    )

    def write_parts_and_run(*part_numbers):
        for part_no in part_numbers:
            pq.write_table(
                source_table.take(part_indices[part_no]),
                source_dir / f"{part_no}.parquet",
            )
        return getattr(jobs, name)(spark, str(data_dir), str(output_dir), max_bytes=1)

    assert write_parts_and_run().isEmpty()
    write_parts_and_run(0, 1)
    # Simulate a crash between the sink write and the checkpoint commit.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "checkpoint" / "commits" / commit_file).unlink()
    result_df = write_parts_and_run(2)

    assert_tables_equal(result_df, run_sql(odd_data, getattr(jobs_sql, name.upper())))
    if (output_dir / "quarantine.parquet").exists():
        quarantine_df = spark.read.parquet(f"{output_dir}/quarantine.parquet")
        assert quarantine_df.count() + result_df.dropna().count() == len(source_table)


def test_table_is_readable_while_stream_is_running(spark, odd_data, tmp_path):
    table = state.activity_table(spark, str(tmp_path))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_customer_rfm, spark, odd_data, tmp_path, every="1 second"
        )
        try:
            deadline = time.monotonic() + 120
            while (
                table.last_load() is None
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            snapshot = state.read_current_rfm(spark, str(tmp_path)).toArrow()
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_tables_equal(future.result(), snapshot)
    assert_tables_equal(snapshot, run_sql(odd_data, jobs_sql.STREAM_CUSTOMER_RFM))


def test_export_headers_are_mapped_to_schema(spark, tmp_path):
    start_times = ["2024-01-01", "2024-01-03"]
    export_table = pa.table(
        {
            "CustomerId": ["a", "b"],
            "Amount": [5.0, 7.0],
            "TransactionStartTime": start_times,
        }
    )
    pq.write_table(export_table, tmp_path / "raw_transactions.parquet")
    rfm_df = jobs.stream_customer_rfm(spark, tmp_path).drop("last_transaction")
    assert records(rfm_df) == [("a", 2, 1, 5), ("b", 0, 1, 7)]


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_missing_column_fails_stream(spark, odd_data, tmp_path, name):
    copy_models(odd_data, tmp_path)
    pq.write_table(
        pa.table({"customer_id": ["a"]}),
        tmp_path / f"{SOURCE_TABLE_BY_JOB[name]}.parquet",
    )
    with pytest.raises(MissingInputError, match="lacks required columns"):
        getattr(jobs, name)(spark, tmp_path)
