"""Helpers for selecting and reshaping columns by name and type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from creditloom.functions.expressions import constant, inline_rows
from creditloom.functions.numbers import finite

NUMERIC = "numeric"
TEXT = "text"
TIME = "time"
OTHER = "other"
# Substrings of a column name that suggest a string column contains dates.
DATE_KEYWORDS = ("date", "time", "transaction")


def column_kind(field: StructField) -> str:
    """Classify a field as numeric, text, time or other based on its data type."""
    if isinstance(field.dataType, NumericType):
        return NUMERIC
    if isinstance(field.dataType, StringType):
        return TEXT
    if isinstance(field.dataType, (TimestampType, TimestampNTZType, DateType)):
        return TIME
    return OTHER


def is_date_like(field: StructField) -> bool:
    """Return whether a field is a string column whose name contains a date keyword."""
    return column_kind(field) == TEXT and any(
        word in field.name.lower() for word in DATE_KEYWORDS
    )


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns with the given :func:`column_kind`."""
    return [field.name for field in df.schema if column_kind(field) == kind]


def available_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the requested order."""
    existing_cols = set(df.columns)
    return [name for name in columns if name in existing_cols]


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to double, replacing non-numeric and non-finite values with null."""
    return df.withColumns({name: finite(name) for name in columns})


def unpivot_numeric_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, dropping missing values."""
    pairs = [(name, finite(name)) for name in columns]
    return df.select(inline_rows(pairs, "column_name string, value double")).dropna()


def count_categories(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and non-null ``category``."""
    columns = list(columns)
    values = F.array(*(F.col(name).cast("string") for name in columns)).cast(
        "array<string>"
    )
    exploded = F.posexplode(values).alias("column_no", "category")
    counts_df = df.select(exploded).dropna().groupBy("column_no", "category").count()
    name = constant(columns, "array<string>")[F.col("column_no")]
    return counts_df.select(
        name.alias("column_name"), "category", F.col("count").alias("row_count")
    )


def most_frequent_category() -> Column:
    """Aggregate :func:`count_categories` output to the mode, breaking ties in ascending order."""
    return F.min(F.struct(-F.col("row_count"), "category"))["category"]
