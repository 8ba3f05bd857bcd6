"""Parse uploaded CSV files that arrive as a table of lines, each file with its own header.

Every header is reduced to a fixed-size row of column positions and joined to its file's lines. No
file is ever collected into one partition, so heavily skewed file sizes are supported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.execution import with_columns_no_pushdown, checkpoint_to_storage
from creditloom.functions.expressions import constant
from creditloom.functions.numbers import parse_number
from creditloom.functions.text_formats import csv_cells
from creditloom.operators.lookups import lookup_join
from creditloom.operators.woe import TARGET_COLUMN, TARGET_SOURCES, derive_target
from creditloom.sources.schemas import CORE_COLUMNS, TRANSACTIONS
from creditloom.sources.tables import parse_cell

UPLOAD_COLUMNS = {
    name: data_type
    for name, data_type in TRANSACTIONS.columns.items()
    if name != "loaded_at"
}
_KNOWN_COLUMNS = (*UPLOAD_COLUMNS, TARGET_COLUMN)


@dataclass(frozen=True)
class Uploads:
    """Parsed uploads: one row per file with its header layout, one per record with its cells."""

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Uploads":
        """Parse rows of file_id, line_no and line_text. Line 1 is the header."""
        line_text = F.col("line_text")
        files = checkpoint_to_storage(_header_layouts(lines))
        data_lines = lines.filter((F.col("line_no") > 1) & (line_text != ""))
        records = with_columns_no_pushdown(
            lookup_join(data_lines, files, "file_id"), cells=csv_cells(line_text)
        )
        is_well_formed = F.array_size("cells").eqNullSafe(F.col("header_cells"))
        return cls(files, records.withColumn("well_formed", is_well_formed))

    def transactions(self) -> DataFrame:
        """Return typed, well-formed records from accepted files; invalid numbers become null."""
        typed_columns = [
            parse_cell(_field_value(name), data_type).alias(name)
            for name, data_type in UPLOAD_COLUMNS.items()
        ]
        valid_df = self.records.filter(F.col("accepted") & F.col("well_formed"))
        return valid_df.select("file_id", "line_no", *typed_columns)

    def rejected(self) -> DataFrame:
        """Return the raw lines that cannot be loaded, each with a rejection ``reason``."""
        reason = (
            F.when(
                ~F.col("accepted"), F.concat(F.lit("file lacks "), "missing_columns")
            )
            .when(F.isnull("cells"), "misplaced quote")
            .otherwise(
                F.format_string(
                    "%d cells, not %d", F.array_size("cells"), "header_cells"
                )
            )
        )
        rejected_df = self.records.filter(~F.col("accepted") | ~F.col("well_formed"))
        return rejected_df.select(
            "file_id", "line_no", reason.alias("reason"), "line_text"
        )

    def file_checks(self) -> DataFrame:
        """Check each file for required columns and count malformed records and invalid amounts."""
        amount = _field_value("amount")
        is_well_formed = F.col("well_formed")
        has_invalid_amount = (
            is_well_formed & amount.isNotNull() & parse_number(amount).isNull()
        )
        counts = self.records.groupBy("file_id").agg(
            F.count("*").alias("record_count"),
            F.count_if(~is_well_formed).alias("ill_formed_count"),
            F.count_if(has_invalid_amount).alias("bad_amount_count"),
        )
        headers = self.files.select(
            "file_id", "header_cells", "missing_columns", "accepted"
        )
        return headers.join(counts, "file_id", "left").fillna(0)

    def targets(self) -> DataFrame:
        """Return each file's highest-priority target source and the resulting class counts."""
        source, position = F.lit("none"), F.lit(-1)
        for name in reversed(TARGET_SOURCES):
            source = F.when(_has_column(name), name).otherwise(source)
            position = F.when(_has_column(name), _position(name)).otherwise(position)
        target_exprs = [
            F.when(F.col("source") == name, derive_target(name, F.col("value")))
            for name in TARGET_SOURCES
        ]
        counts = (
            self.records.filter("well_formed")
            .withColumns(
                {"source": source, "value": parse_number(F.get("cells", position))}
            )
            .select("file_id", F.coalesce(*target_exprs).alias("target"))
            .groupBy("file_id")
            .agg(
                F.count_if(F.col("target") == 1).alias("bad_count"),
                F.count_if(F.col("target") == 0).alias("good_count"),
                F.count_if(F.isnull("target")).alias("unknown_count"),
            )
        )
        return (
            self.files.select("file_id", source.alias("target_source"))
            .join(counts, "file_id", "left")
            .fillna(0)
            .withColumn("usable", (F.col("bad_count") > 0) & (F.col("good_count") > 0))
        )


def _header_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header column count and known column positions (-1 if missing)."""
    header = F.col("line_text")
    header_lines = lines.filter((F.col("line_no") == 1) & (header != ""))
    column_names = F.coalesce(csv_cells(header), F.array())
    positions = F.transform(
        constant(_KNOWN_COLUMNS, "array<string>"),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    missing_columns = F.concat_ws(
        ",", *(F.when(~_has_column(name), name) for name in CORE_COLUMNS)
    )
    return (
        lines.select("file_id")
        .distinct()
        .join(header_lines, "file_id", "left")
        .select("file_id", column_names.alias("names"))
        .select(
            "file_id",
            F.size("names").alias("header_cells"),
            positions.alias("positions"),
        )
        .withColumns(
            {"missing_columns": missing_columns, "accepted": missing_columns == ""}
        )
    )


def _position(name: str) -> Column:
    return F.col("positions")[_KNOWN_COLUMNS.index(name)]


def _has_column(name: str) -> Column:
    return _position(name) >= 0


def _field_value(name: str) -> Column:
    """Return a record's value for a known column, or null if it is empty or not in the file."""
    cell = F.get("cells", _position(name))
    return F.when(cell != "", cell)
