"""Jobs that validate and ingest uploaded transaction CSV files."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.uploads import Uploads
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import TRANSACTIONS, UPLOAD_LINES
from creditloom.sources.tables import read_table


def check_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload passes validation and how many of its records are malformed."""
    return _read_uploads(spark, data_dir).file_checks()


def resolve_upload_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each upload's Weight of Evidence target column and check that it has both classes."""
    return _read_uploads(spark, data_dir).targets()


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploads into one typed table and quarantine records that cannot be parsed.

    The table is written as ``raw_transactions``, so other jobs can use the output as ``data_dir``.
    """
    uploads = _read_uploads(spark, data_dir)
    output = OutputFolder.for_job(spark, "ingest_transaction_files", output_dir)
    return output.with_quarantine(
        TRANSACTIONS.name, uploads.transactions(), uploads.rejected()
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    return Uploads.from_lines(read_table(spark, data_dir, UPLOAD_LINES))
