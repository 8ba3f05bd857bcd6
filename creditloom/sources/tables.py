"""Read and write tables as Parquet or CSV with a header row."""

import csv
import posixpath
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from creditloom.errors import DamagedInputError, MissingInputError, StorageError
from creditloom.execution import checkpoint_to_storage
from creditloom.functions.numbers import parse_number, parse_integer
from creditloom.functions.text_formats import is_valid_csv_record
from creditloom.sources import storage
from creditloom.sources.csv_records import read_records
from creditloom.sources.schemas import CORE_COLUMNS, TRANSACTIONS, TableSpec

_NUMERIC_TYPES = ("double", "int", "bigint")
_CSV_COMMON_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}
# Unquoted empty fields are always null. A unique sentinel keeps a quoted "" from becoming null too.
_CSV_READ_OPTIONS = {**_CSV_COMMON_OPTIONS, "nullValue": uuid.uuid4().hex}
_CSV_WRITE_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def require_columns(rows: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return ``rows``, or raise ``MissingInputError`` listing any missing required columns."""
    missing_columns = [name for name in required if name not in rows.columns]
    if missing_columns:
        raise MissingInputError(
            f"{source} lacks required columns: {', '.join(missing_columns)}."
        )
    return rows


def find_table(spark: SparkSession, data_dir: str, table: TableSpec) -> str | None:
    """Return the first existing path of ``NAME.parquet``, ``NAME.csv`` and ``NAME`` (Parquet)."""
    paths = (
        storage.join_path(data_dir, table.name + suffix)
        for suffix in (".parquet", ".csv", "")
    )
    return next((path for path in paths if storage.exists(spark, path)), None)


def require_table(spark: SparkSession, data_dir: str, table: TableSpec) -> str:
    """Like :func:`find_table`, but raise ``MissingInputError`` if the table does not exist."""
    path = find_table(spark, data_dir, table)
    if path is None:
        raise MissingInputError(f"There is no table {table.name} in {data_dir}.")
    return path


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table from a data directory. All declared columns are required by default."""
    path = require_table(spark, data_dir, table)
    if path.endswith(".csv"):
        df = read_csv(spark, path, table)
    else:
        df = _normalize_column_names(read_parquet(spark, path), table)
    return require_columns(df, table.columns if required is None else required, path)


def table_version(spark: SparkSession, data_dir: str, table: TableSpec) -> str:
    """Hash a table's file paths, sizes and modification times for change detection."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(require_table(spark, data_dir, table))
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def read_transactions(
    spark: SparkSession, data_dir: str, required: Iterable[str] = CORE_COLUMNS
) -> DataFrame:
    """Read the raw transactions, requiring only the columns that the job uses."""
    return read_table(spark, data_dir, TRANSACTIONS, required)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, interpreting timestamps without a time zone as UTC."""
    df = spark.read.parquet(path)
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in df.schema
    ]
    if fields == df.schema.fields:
        return df
    return spark.read.schema(StructType(fields)).parquet(path)


def read_csv(
    spark: SparkSession, path: str, table: TableSpec, infer_undeclared: bool = False
) -> DataFrame:
    """Read CSV, matching columns by header name and applying the types declared in ``table``.

    Invalid quoting or a wrong field count raises ``DamagedInputError``, so no row is dropped or
    misaligned. Unparseable values become null. Undeclared columns remain strings unless
    ``infer_undeclared`` is set, which costs an extra scan. Rows are parsed once and checkpointed
    to shared storage.
    """
    header, expected_header_count, records_df = read_records(spark, path)
    if header is None:
        return records_df.select()
    column_names = next(csv.reader([header]))
    if len(set(column_names)) < len(column_names):
        raise DamagedInputError(f"The header of {path} names a column twice.")
    inferred_types = {}
    if infer_undeclared:
        reader = spark.read.options(
            **_CSV_READ_OPTIONS, multiLine=True, inferSchema=True
        )
        inferred_types = dict(reader.csv(path).dtypes)
    dtypes = [
        table.type_under(name) or inferred_types.get(name, "string")
        for name in column_names
    ]
    ddl_fields = (
        f"c{i} {'string' if dtype in _NUMERIC_TYPES else dtype}"
        for i, dtype in enumerate(dtypes)
    )
    record, cells = F.col("record"), F.col("cells")
    parsed_df = checkpoint_to_storage(
        records_df.withColumn(
            "cells", F.from_csv(record, ", ".join(ddl_fields), _CSV_READ_OPTIONS)
        ).select(
            (record == header).alias("is_header"),
            F.when(
                ~is_valid_csv_record(record, len(column_names)),
                F.left(record, F.lit(80)),
            ).alias("damage"),
            *(
                parse_cell(cells[f"c{i}"], dtype).alias(f"c{i}")
                for i, dtype in enumerate(dtypes)
            ),
        )
    )
    stats_df = parsed_df.agg(
        F.count_if("is_header"), F.count("damage"), F.min("damage")
    )
    header_count, malformed_count, example = stats_df.first()
    if malformed_count:
        raise DamagedInputError(
            f"{path} has {malformed_count} damaged records, such as {example!r}."
        )
    if header_count != expected_header_count:
        raise DamagedInputError(f"{path} repeats its header among the records.")
    df = parsed_df.filter(~F.col("is_header")).drop("is_header", "damage")
    return _normalize_column_names(df.toDF(*column_names), table)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, overwriting previous output, and return a DataFrame backed by the new files."""
    _safe_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV that round-trips through :func:`read_csv`, overwriting previous output."""
    _safe_overwrite_writer(rows, path).options(**_CSV_WRITE_OPTIONS).csv(path)


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse a string cell as ``data_type`` if that type is numeric; otherwise return it as is."""
    if data_type not in _NUMERIC_TYPES:
        return cell
    return (
        parse_number(cell) if data_type == "double" else parse_integer(cell, data_type)
    )


def _safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` holds nothing but job output.

    A hidden marker file next to the table distinguishes an output from an input of the same name.
    """
    spark = rows.sparkSession
    parent_dir, name = posixpath.split(str(path).rstrip("/"))
    marker_path = posixpath.join(parent_dir, f".{name}.output")
    is_output = storage.exists(spark, marker_path)
    for entry in storage.list_names(spark, path):
        if not (is_output and entry.startswith(("part-", "_", "."))):
            raise StorageError(
                f"{path} holds {entry}, which no job wrote; it is left untouched."
            )
    if not is_output:
        storage.write_text(spark, marker_path, "")
    return rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def _normalize_column_names(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Resolve column aliases and replace dots and backticks, which Spark treats as syntax."""
    column_names = [
        re.sub(r"[.`]", "_", table.aliases.get(name, name)) for name in rows.columns
    ]
    return rows if column_names == rows.columns else rows.toDF(*column_names)
