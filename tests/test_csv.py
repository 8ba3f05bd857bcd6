"""Tests that CSV reads never drop or misalign rows. All data is synthetic."""

import csv
import io

import numpy as np
import pytest

from creditloom.errors import DamagedInputError
from creditloom.plans.customers import build_customer_aggregates
from creditloom.sources import tables
from creditloom.sources.schemas import TableSpec
from tests.support import physical_plan, records, session_settings

COUNTS = TableSpec("counts", {"key": "string", "total": "bigint"})
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "1500"}


@pytest.mark.parametrize(
    "settings", [{}, SMALL_SPLITS_CONF], ids=["one split", "many splits"]
)
@pytest.mark.parametrize(
    "line, complaint",
    [
        ('c10,5,2024-01-01,"oops', "never closed"),
        ('c"10,5,2024-01-01,"oops', "1 damaged"),
        ('c10,5,2024-01-01,"oops\nc11,5,2024-01-01,"again', "1 damaged"),
        ("c10,1,000,2024-01-01,x", "1 damaged"),
        ("c10,5", "1 damaged"),
        ("customer_id,amount,start_time,memo", "repeats its header"),
    ],
)
def test_malformed_csv_fails_job_regardless_of_split_size(
    spark, tmp_path, settings, line, complaint
):
    valid_lines = [f"c{i},5,2024-01-01,x" for i in range(300)]
    csv_text = "\n".join(
        [
            "customer_id,amount,start_time,memo",
            *valid_lines[:10],
            line,
            *valid_lines[11:],
        ]
    )
    (tmp_path / "raw_transactions.csv").write_text(csv_text)
    with session_settings(spark, settings), pytest.raises(
        DamagedInputError, match=complaint
    ):
        build_customer_aggregates(spark, tmp_path)


@pytest.mark.parametrize(
    "alphabet", ['ab,"', 'ab,"\n\r'], ids=["one line", "line breaks"]
)
def test_stdlib_csv_output_round_trips_across_splits(spark, tmp_path, alphabet):
    rng = np.random.default_rng(0)
    lengths = [*rng.integers(1, 30, 400), 5000]
    rows = [
        ("".join(rng.choice(list(alphabet), length)), i)
        for i, length in enumerate(lengths)
    ]
    (tmp_path / "counts.csv").mkdir()
    for filename, file_rows in (("a", rows[::2]), ("b", rows[1::2]), ("c", [])):
        buffer = io.StringIO()
        csv.writer(buffer).writerows([COUNTS.columns, *file_rows])
        (tmp_path / "counts.csv" / filename).write_bytes(
            buffer.getvalue().encode("utf-8-sig")
        )
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = tables.read_table(spark, tmp_path, COUNTS)
        assert df.rdd.getNumPartitions() > 1
        assert records(df) == sorted(rows)
    assert records(tables.read_table(spark, tmp_path, COUNTS)) == sorted(rows)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "counts.csv").mkdir()
    (tmp_path / "counts.csv" / "a").write_text("key,total\na,1\n")
    (tmp_path / "counts.csv" / "b").write_text("total,key\n2,b\n")
    with pytest.raises(DamagedInputError, match="different headers"):
        tables.read_table(spark, tmp_path, COUNTS)


def test_infers_undeclared_column_types_and_parses_once(spark, tmp_path, capsys):
    (tmp_path / "counts.csv").write_text('key,total,extra\n"two\nlines",1,2.5\n\n')
    df = tables.read_csv(spark, f"{tmp_path}/counts.csv", COUNTS, infer_undeclared=True)
    assert records(df) == [("two\nlines", 1, 2.5)]
    assert "from_csv" not in physical_plan(df, capsys)
