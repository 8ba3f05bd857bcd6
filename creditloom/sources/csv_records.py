"""Read records from CSV files with headers, using parallel splits regardless of file size.

Spark's CSV reader either reads a file in a single task or splits multiline fields at line breaks,
and it silently accepts malformed input. This module reads files as text lines instead. A line with
an odd number of quotes opens or closes a multiline field, so a running count of those lines
identifies the record boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.errors import DamagedInputError
from creditloom.execution import checkpoint_to_storage

_SPLIT_KEYS = ["file", "split"]


def read_records(spark: SparkSession, path: str) -> tuple[str | None, int, DataFrame]:
    """Return the common header, the number of files with a header, and all non-empty records.

    The ``record`` column includes the header rows. Raises ``DamagedInputError`` if the headers
    differ between files or a quote is never closed.
    """
    line = F.col("line")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    lines_df = lines_df.withColumn("is_odd", quote_count % 2)
    is_header_candidate = (F.col("split") == 0) & (_strip_trailing_cr(line) != "")
    first_line = F.min_by(
        _strip_trailing_cr(line), F.when(is_header_candidate, F.col("position"))
    )
    split_stats_df = checkpoint_to_storage(
        lines_df.groupBy(_SPLIT_KEYS).agg(
            F.sum("is_odd").alias("odd_lines"), first_line.alias("header")
        )
    )
    file_stats_df = split_stats_df.groupBy("file").agg(
        F.sum("odd_lines").alias("odd_lines"), F.max("header").alias("header")
    )
    header, max_header, header_count, odd_line_count, unclosed_quote_file = (
        file_stats_df.agg(
            F.min("header"),
            F.max("header"),
            F.count("header"),
            F.sum("odd_lines"),
            F.min(F.when(F.col("odd_lines") % 2 == 1, F.col("file"))),
        ).first()
    )
    if unclosed_quote_file:
        raise DamagedInputError(
            f"{unclosed_quote_file} has a quote that is never closed."
        )
    if header != max_header:
        raise DamagedInputError(f"The files of {path} have different headers.")
    merged_df = (
        _merge_multiline_records(lines_df, split_stats_df)
        if odd_line_count
        else lines_df
    )
    records_df = merged_df.select(_strip_trailing_cr(line).alias("record"))
    return header, header_count, records_df.filter(F.col("record") != "")


def _merge_multiline_records(
    lines_df: DataFrame, split_stats_df: DataFrame
) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    Counting only a file's lines with an odd number of quotes, multiline record n starts at line 2n
    and ends at line 2n + 1.
    """
    file_cumsum = F.sum("odd_lines").over(Window.partitionBy("file").orderBy("split"))
    offsets_df = split_stats_df.select(
        *_SPLIT_KEYS, (file_cumsum - F.col("odd_lines")).alias("opening")
    )
    split_cumsum = F.sum("is_odd").over(
        Window.partitionBy(_SPLIT_KEYS).orderBy("position")
    )
    counted_df = lines_df.join(offsets_df, _SPLIT_KEYS).withColumn(
        "odd_before", F.col("opening") + split_cumsum - F.col("is_odd")
    )
    is_single_line = (F.col("odd_before") % 2 == 0) & (F.col("is_odd") == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "position", "line")))
    multiline_groups = counted_df.filter(~is_single_line).groupBy(
        "file", F.shiftright("odd_before", 1)
    )
    multiline_df = multiline_groups.agg(
        F.array_join(sorted_lines["line"], "\n").alias("line")
    )
    return (
        counted_df.filter(is_single_line)
        .select("line")
        .union(multiline_df.select("line"))
    )


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
