"""Tests for table reads, writes and the persisted summary table. Edge-case values are synthetic."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from creditloom.errors import MissingInputError, StorageError
from creditloom.execution import create_local_dataframe
from creditloom.plans.customers import build_customer_aggregates, customer_rfm
from creditloom.plans.exploration import explore_transactions
from creditloom.plans.ingestion import ingest_transaction_files
from creditloom.plans.inputs import customer_features
from creditloom.sources import storage, tables
from creditloom.sources.schemas import CUSTOMER_AGGREGATES, TRANSACTIONS, TableSpec
from creditloom.sources.summary_table import SummaryTable
from tests.odd_tables import UPLOADS
from tests.support import assert_tables_equal, to_pandas, records

COUNTS = TableSpec("counts", {"key": "string", "total": "bigint"})


def test_csv_round_trip_preserves_rows(spark, odd_data, tmp_path):
    aggregates_df = build_customer_aggregates(spark, odd_data, tmp_path)
    assert records(tables.read_table(spark, tmp_path, CUSTOMER_AGGREGATES)) == records(
        aggregates_df
    )


def test_csv_round_trip_preserves_nulls_empty_strings_and_line_endings(spark, tmp_path):
    values = [None, "", '""', "a\r\nb", "a\rb", "\\", "\0", "x" * 100_000]
    df = create_local_dataframe(spark, zip(values, range(8)), COUNTS.ddl).coalesce(1)
    tables.write_csv(df, f"{tmp_path}/counts.csv")
    assert records(tables.read_table(spark, tmp_path, COUNTS)) == records(df)


def test_csv_and_parquet_transactions_give_same_result(spark, odd_data, tmp_path):
    tables.write_csv(
        tables.read_transactions(spark, odd_data), f"{tmp_path}/raw_transactions.csv"
    )
    assert_tables_equal(customer_rfm(spark, tmp_path), customer_rfm(spark, odd_data))


def test_platform_export_headers_are_mapped_to_schema(spark, tmp_path):
    (tmp_path / "raw_transactions.csv").write_text(
        "TransactionStartTime,Batch.Id,Amount,TransactionId,CustomerId,FraudResult\n"
        "2024-03-01T09:00:00Z,b1,1000.0,t1,c1,1.0\n"
        "2024-03-01T09:30:00Z,b2,n/a,t2,c2,0\n"
    )
    df = tables.read_transactions(spark, tmp_path)
    assert df.columns[:4] == ["start_time", "Batch_Id", "amount", "transaction_id"]
    assert [row[2:] for row in records(df)] == [
        (1000.0, "t1", "c1", 1),
        (None, "t2", "c2", 0),
    ]
    assert set(to_pandas(explore_transactions(spark, tmp_path))["column_name"]) == set(
        df.columns
    )


def test_features_from_stored_aggregates_match_features_from_transactions(
    spark, small_data, tmp_path
):
    build_customer_aggregates(spark, small_data, tmp_path)
    features_df = customer_features(spark, tmp_path, aggregates_dir=tmp_path)
    assert_tables_equal(features_df, customer_features(spark, small_data))


def test_naive_timestamps_are_read_as_utc(spark, blank_data):
    loaded_at_df = tables.read_transactions(spark, blank_data).select("loaded_at")
    assert records(loaded_at_df) == [(datetime(2024, 5, 1),), (datetime(2024, 11, 1),)]


def test_missing_table_or_column_fails_job(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no table raw_transactions"):
        customer_rfm(spark, tmp_path)
    (tmp_path / "raw_transactions.csv").write_text("customer_id,AMOUNT\nc1,5\n")
    with pytest.raises(MissingInputError, match="amount, start_time"):
        customer_rfm(spark, tmp_path)


def test_rerun_overwrites_previous_output(spark, odd_data, blank_data, tmp_path):
    build_customer_aggregates(spark, odd_data, tmp_path)
    build_customer_aggregates(spark, blank_data, tmp_path)
    stored_df = tables.read_table(spark, tmp_path, CUSTOMER_AGGREGATES)
    assert records(stored_df) == [("a", 0.0, None, None, 0, None, None)]


def test_unmanaged_files_are_never_overwritten(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(StorageError, match="notes.txt"):
            tables.write_parquet(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


def test_input_table_is_not_overwritten_by_output_with_same_name(
    spark, odd_data, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/raw_transactions.parquet")
    with pytest.raises(StorageError):
        ingest_transaction_files(spark, odd_data, tmp_path)
    assert spark.read.parquet(f"{tmp_path}/raw_transactions.parquet").count() == 3


def test_scratch_folder_is_deleted_on_error_without_affecting_other_paths(spark):
    unrelated_path = storage.new_shared_dir(spark, "kept")
    storage.write_text(spark, unrelated_path, "")
    with pytest.raises(RuntimeError), storage.scratch_folder(
        spark, "kept"
    ) as scratch_dir:
        tables.write_parquet(spark.range(1), f"{scratch_dir}/rows")
        raise RuntimeError
    assert (
        storage.exists(spark, scratch_dir),
        storage.exists(spark, unrelated_path),
    ) == (False, True)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_creates_shared_dir_only_if_not_configured():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///a"}
    )
    assert storage.get_shared_dir(configured_session) == "hdfs:///a"
    assert Path(
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    ).is_dir()


def test_every_uploaded_record_is_loaded_or_quarantined(spark, odd_data, tmp_path):
    loaded_df = ingest_transaction_files(spark, odd_data, tmp_path)
    quarantine = to_pandas(spark.read.parquet(f"{tmp_path}/quarantine.parquet"))
    reasons = quarantine.set_index(["file_id", "line_no"])["reason"]
    uploaded_keys = [
        (file_id, line_no)
        for file_id, lines in UPLOADS.items()
        for line_no, text in enumerate(lines[1:], start=2)
        if text
    ]
    assert (
        sorted([*reasons.index, *records(loaded_df.select("file_id", "line_no"))])
        == uploaded_keys
    )
    assert reasons[1, 9] == "3 cells, not 7"
    assert reasons[1, 11] == "misplaced quote"
    assert reasons[3, 2] == "file lacks customer_id,amount"
    assert (
        tables.read_table(spark, tmp_path, TRANSACTIONS, ["amount"]).count()
        == loaded_df.count()
    )


class TestSummaryTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("total").alias("total"))

        return SummaryTable(spark, str(tmp_path), COUNTS, sum_by_key, rewrite_every=3)

    def load(self, spark, load_no):
        return create_local_dataframe(
            spark, [("every", 1), (f"only {load_no}", load_no)], COUNTS.ddl
        )

    def test_merge_applies_each_load_and_ignores_replays(self, spark, table):
        assert records(table.read()) == [] and table.last_load() is None
        for load_no in range(5):
            table.merge(load_no, self.load(spark, load_no))
            table.merge(load_no // 2, self.load(spark, load_no))
            per_load_rows = [(f"only {i}", i) for i in range(load_no + 1)]
            assert records(table.read()) == [("every", load_no + 1), *per_load_rows]
        assert [path[-9:] for path in table.superseded_folders()][:2] == [
            "2-changes",
            "1-changes",
        ]

    def test_uncommitted_load_is_ignored_and_can_be_retried(
        self, spark, table, tmp_path
    ):
        table.merge(0, self.load(spark, 0))
        table.merge(1, self.load(spark, 1))
        (tmp_path / "counts" / "000000000001-changes" / storage.SUCCESS_MARKER).unlink()
        assert table.last_load() == 0
        assert records(table.read())[0] == ("every", 1)
        table.merge(1, self.load(spark, 1))
        assert records(table.read())[0] == ("every", 2)

    def test_writer_lists_versions_only_once(self, spark, table, monkeypatch):
        table.merge(0, self.load(spark, 0))
        with monkeypatch.context() as patch:
            patch.setattr(SummaryTable, "_all_versions", None)
            for load_no in range(1, 5):
                table.merge(load_no, self.load(spark, load_no))
        assert records(table.read())[0] == ("every", 5)
