"""Parse and validate JSON scoring requests in the JVM. Invalid records do not affect others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.execution import with_columns_no_pushdown
from creditloom.functions import text_formats as formats
from creditloom.functions.expressions import constant
from creditloom.functions.features import (
    BASE_FEATURES,
    MODEL_FEATURES,
    INTEGER_FEATURES,
)

ID_FIELD = "CustomerId"
EMPTY, UNREADABLE = "empty", "unreadable"
_FIELDS = (ID_FIELD, *MODEL_FEATURES)
_FAULTS_SCHEMA = "array<struct<field_name: string, problem: string>>"


def parse_records(requests_df: DataFrame) -> DataFrame:
    """Parse and validate the JSON record in the ``body`` column.

    Adds ``customer_id``, the 15 model features as submitted (null if absent), and ``faults``: an
    array of (field_name, problem) validation errors that is empty for a valid record.
    """
    return _with_parsed_record(requests_df, formats.tag_json_strings(F.col("body")))


def valid_records(requests_df: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_records` that have no validation errors."""
    return parse_records(requests_df).filter(F.size("faults") == 0)


def parse_batches(batches_df: DataFrame) -> DataFrame:
    """Explode each batch's ``customers`` array and parse the elements like :func:`parse_records`.

    Each row has the ``batch_id``, a 1-based ``item_no`` and, if invalid, its ``body``. An empty or
    unparseable batch yields one row with ``item_no`` 0, the full body and a ``batch_problem``.
    """
    members = formats.parse_json_members(
        formats.tag_json_strings(F.col("body")), ["customers"]
    )
    elements = F.col("elements")
    token = F.col("token")
    batch_error = F.col("batch_problem")
    parsed_df = with_columns_no_pushdown(
        batches_df.withColumn("listed", members[0]),
        elements=formats.parse_json_elements(F.col("listed")),
    ).withColumn(
        "batch_problem",
        F.when(elements.isNull(), UNREADABLE).when(F.size(elements) == 0, EMPTY),
    )
    items_df = parsed_df.withColumn(
        "body", F.when(batch_error.isNotNull(), F.col("body"))
    ).select(
        "batch_id",
        "body",
        batch_error,
        F.posexplode_outer(elements).alias("item_no", "token"),
    )
    # Batch sizes vary by orders of magnitude, so repartition the records to avoid skew.
    repartitioned_df = items_df.repartition("batch_id", "item_no")
    records_df = _with_parsed_record(
        repartitioned_df, F.when(token.startswith("{"), token)
    )
    body = F.coalesce(
        "body", F.when(F.size("faults") > 0, formats.untag_json_token(token))
    )
    item_no = F.zeroifnull(F.col("item_no") + 1)
    return records_df.withColumns({"item_no": item_no, "body": body}).drop("token")


def _with_parsed_record(df: DataFrame, tagged_json: Column) -> DataFrame:
    tokens = F.col("_tokens")
    numbers = F.col("_numbers")
    tokenized_df = df.withColumn(
        "_tokens", formats.parse_json_members(tagged_json, _FIELDS)
    )
    converted_df = tokenized_df.withColumn(
        "_numbers", F.transform(tokens, formats.json_number)
    )
    field_errors = [
        _field_error(name, tokens[i], numbers[i]) for i, name in enumerate(_FIELDS)
    ]
    checks = F.arrays_zip(
        constant(_FIELDS, "array<string>"), F.array(*field_errors)
    ).cast(_FAULTS_SCHEMA)
    faults = (
        F.when(
            tokens.isNull(),
            constant([{"field_name": "body", "problem": "malformed"}], _FAULTS_SCHEMA),
        )
        # Fast path: most records are valid, and building their checks array would double the cost.
        .when(
            F.coalesce(*field_errors).isNull(), constant([], _FAULTS_SCHEMA)
        ).otherwise(F.filter(checks, lambda check: check["problem"].isNotNull()))
    )
    validated_df = with_columns_no_pushdown(
        converted_df, customer_id=formats.json_string(tokens[0]), faults=faults
    )
    feature_cols = [
        F.expr(f"_numbers[{_FIELDS.index(name)}] AS {name}") for name in MODEL_FEATURES
    ]
    return validated_df.select(*df.columns, "customer_id", *feature_cols, "faults")


def _field_error(field_name: str, token: Column, number: Column) -> Column:
    """Return the validation error for a field, or null if it is valid."""
    if field_name == ID_FIELD:
        has_valid_type = formats.json_string(token).isNotNull()
    elif field_name in INTEGER_FEATURES:
        has_valid_type = number == F.rint(number)
    else:
        has_valid_type = number.isNotNull()
    missing_error = "missing" if field_name in (ID_FIELD, *BASE_FEATURES) else None
    return (
        F.when(token.isNull(), missing_error)
        .when(has_valid_type, None)
        .otherwise("wrong_type")
    )
