"""Read tables as streams and run ``foreachBatch`` sinks with exactly-once semantics.

Spark replays an interrupted micro-batch with the same batch ID and the same rows. Every sink here
derives its output path from that ID, so replays are idempotent.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creditloom.errors import MissingInputError
from creditloom.sources import storage, tables
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import TableSpec

# Cap the micro-batch size so that an interruption while processing a backlog loses little progress.
MAX_BATCH_BYTES = 8 * 1024**3


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    columns: Iterable[str] | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive, in micro-batches of about ``max_bytes``.

    Column aliases are resolved. Raises ``MissingInputError`` if the existing files lack a column.
    """
    path, columns = tables.require_table(spark, data_dir, table), list(
        columns or table.columns
    )
    if path.endswith(".csv"):
        raise MissingInputError(
            f"A stream needs {table.name} as Parquet, but found {path}."
        )
    if any(not name.startswith(("_", ".")) for name in storage.list_names(spark, path)):
        tables.read_table(spark, data_dir, table, columns)
    column_aliases = {
        name: [
            name,
            *(alias for alias, canonical in table.aliases.items() if canonical == name),
        ]
        for name in columns
    }
    # Spark is case-insensitive by default and rejects column names that differ only in case.
    normalize_case = (
        str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    )
    dtypes = {
        normalize_case(alias): table.columns[name]
        for name, aliases in column_aliases.items()
        for alias in aliases
    }
    reader = rate_limited_reader(spark, max_bytes).schema(
        TableSpec(table.name, dtypes).ddl
    )
    # The file source requires a directory or a glob; a glob also supports single-file tables.
    parent_dir, name = path.rsplit("/", 1)
    stream_df = reader.parquet(f"{parent_dir}/{{{name}}}")
    return stream_df.select(
        *(F.coalesce(*aliases).alias(name) for name, aliases in column_aliases.items())
    )


def rate_limited_reader(spark: SparkSession, max_bytes: int) -> DataStreamReader:
    """Return a reader that caps each micro-batch at ``max_bytes`` but reads at least one file."""
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: OutputFolder,
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint in ``output``.

    By default, returns once all available data is processed. If ``every`` is a trigger interval
    such as ``"30 seconds"``, runs until the query is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", output.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(
    df: DataFrame, output: OutputFolder, table_name: str, batch_id: int
) -> DataFrame:
    """Write a micro-batch to its own partition of ``table_name`` and return the stored rows."""
    return tables.write_parquet(
        df, output.path(f"{table_name}.parquet", f"batch_no={batch_id}")
    )


def read_appended_batches(
    output: OutputFolder, table_name: str, schema: StructType
) -> DataFrame:
    """Read all micro-batches that :func:`append_batch` has written to a table."""
    path = output.path(f"{table_name}.parquet")
    paths = [path] if storage.exists(output.spark, path) else []
    return output.spark.read.schema(schema).parquet(*paths).select(*schema.names)
